"""Block or allow URLs by rule, and propagate each block to the aliases of the blocked URL.

A blocked site can reappear under other URLs: short links that redirect to it, and mirrors that
declare it as canonical. Redirects and canonical links are therefore treated as graph edges, and a
block on any URL propagates to its whole connected component, except for explicitly allowed URLs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.components import find_connected_components
from airtally.llm.skew import skew_aware_join
from airtally.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Tracking query parameters, which don't affect page content.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid)=|^$"
# Also matches comments and scripts, so that tags inside them are skipped.
_LINK_META_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^>]*))"
)


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` for each page.

    A rule (``RULE_SCHEMA``) matches URLs on its host or any subdomain whose path starts with the
    rule's path. The longest rule wins, and ties go to the allow rule. A page with no matching rule
    is allowed unless ``links_df`` (``source`` and ``target`` URLs) connects it to a blocked URL,
    crawled or not; ``inherited_rule`` then holds the blocking rule. Allow rules do not propagate,
    since a blocked site could otherwise unblock its aliases by linking to an allowed URL.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Duplicate pages
    are preserved, rules and links are deduplicated, and other columns are ignored.
    """
    rules_df = rules_df.selectExpr("host AS suffix", "path AS rule_path", "verdict")
    rules_df = materialize(rules_df.dropna().distinct())
    numbered_df = pages_df.select(
        "page_id", "url", F.monotonically_increasing_id().alias("row")
    )
    classified_df = materialize(_match_rules(materialize(numbered_df), rules_df))
    blocked_aliases_df = _find_blocked_aliases(classified_df, rules_df, links_df)
    inherited_rule = F.when(F.col("rule").isNull(), F.col("inherited_rule"))
    verdict = F.coalesce(
        "verdict", F.when(inherited_rule.isNull(), ALLOW).otherwise(BLOCK)
    )
    return skew_aware_join(classified_df, blocked_aliases_df, ["alias"], "left").select(
        *("page_id", "url", "host", "path", "rule"),
        verdict.alias("verdict"),
        inherited_rule.alias("inherited_rule"),
    )


def extract_declared_links(pages_df: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects from ``html`` as absolute URLs.

    To include HTTP redirects logged by a crawler, ``union`` them with the result.
    """
    tags = F.array_remove(
        F.regexp_extract_all("html", F.lit(_LINK_META_TAG_PATTERN), 1), ""
    )
    refresh_url = F.regexp_extract(
        _extract_attribute("content"), r"""(?i)url\s*=\s*['"]?([^'"]+)""", 1
    )
    target = F.when(
        _extract_attribute("rel").rlike(r"(?i)\bcanonical\b"),
        _extract_attribute("href"),
    ).when(F.lower(_extract_attribute("http-equiv")) == "refresh", refresh_url)
    return (
        pages_df.select(F.col("url").alias("source"), F.explode(tags).alias("tag"))
        .select(
            "source", F.regexp_replace(F.trim(target), "&amp;", "&").alias("target")
        )
        .filter("target != ''")
        .withColumn("target", _resolve_url(F.col("target"), F.col("source")))
    )


def extract_host(url: Column) -> Column:
    """Return the text between the first ``://`` and the path, ASCII-lowercased; empty if absent."""
    return F.translate(_extract_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())


def extract_path(url: Column) -> Column:
    """Return the text between the host and the query or fragment; empty if absent."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize URL variants that servers conventionally redirect between; null without a host.

    Strips the scheme, ``www.``, default port, index file, trailing slash, tracking parameters and
    fragment.
    """
    host = F.regexp_replace(extract_host(url), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(extract_path(url), r"/(index\.(html?|php))?$", "")
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    return F.when(
        host != "", F.concat(host, path, F.lit("?"), F.array_join(query_params, "&"))
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _URL_PARTS_PATTERN, group_index
    )


def _extract_attribute(name: str) -> Column:
    value = F.regexp_extract("tag", rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return F.btrim(value, F.lit("\"'"))


def _resolve_url(target: Column, base_url: Column) -> Column:
    scheme = F.regexp_extract(base_url, "^([^:]*:)", 1)
    is_absolute = target.rlike("^([A-Za-z][A-Za-z0-9+.-]*:|//)")
    target_path, query_and_fragment = (
        F.regexp_extract(target, "(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    path = (
        F.when(target_path.startswith("/"), target_path)
        .when(target_path == "", extract_path(base_url))
        .otherwise(
            F.concat(
                F.regexp_extract(extract_path(base_url), "^(.*)/", 1),
                F.lit("/"),
                target_path,
            )
        )
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_extract(acc, "^(.*)/", 1))
            .when(segment.isin("", "."), acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    normalized_path = F.aggregate(F.split(path, "/"), F.lit(""), apply_segment)
    return (
        F.when(target.startswith("//"), F.concat(scheme, target))
        .when(is_absolute, target)
        .when(target.startswith("#"), base_url)
        .otherwise(
            F.concat(
                scheme,
                F.lit("//"),
                extract_host(base_url),
                normalized_path,
                query_and_fragment,
            )
        )
    )


def _match_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return distinct rows with ``host``, ``path``, ``alias``, ``rule`` and ``verdict`` added.

    URLs are joined to rules on their host suffixes, so the rule table can be of any size.
    """
    max_labels = rules_df.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    parsed_df = urls_df.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    suffixes = [
        F.substring_index("host", ".", -num_labels)
        for num_labels in range(1, max_labels + 1)
    ]
    exploded_df = parsed_df.withColumn(
        "suffix", F.explode(F.array_distinct(F.array(*suffixes)))
    )
    path_matches = F.col("path").startswith(F.col("rule_path"))
    rule = F.concat("suffix", "rule_path")
    priority = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    return (
        skew_aware_join(exploded_df, rules_df, ["suffix"], "left", [path_matches])
        .groupBy(*parsed_df.columns)
        .agg(F.max(priority).alias("best"))
        .select(*parsed_df.columns, "best.rule", "best.verdict")
        .withColumn("alias", normalize_url(F.col("url")))
    )


def _find_blocked_aliases(
    classified_df: DataFrame, rules_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Return each ``alias`` in a connected component that contains a blocked URL.

    ``inherited_rule`` is the lexicographically smallest blocking rule in the component.
    """
    links_df = materialize(links_df.select("source", "target").distinct())
    edges_df = links_df.select(
        *(normalize_url(F.col(name)).alias(name) for name in links_df.columns)
    )
    components_df = find_connected_components(edges_df).toDF("alias", "root")
    endpoints_df = links_df.select(
        F.explode(F.array("source", "target")).alias("url")
    ).distinct()
    all_urls_df = _match_rules(endpoints_df, rules_df).unionByName(
        classified_df, allowMissingColumns=True
    )
    directly_blocked_df = all_urls_df.filter(F.col("verdict") == BLOCK).dropna(
        subset="alias"
    )
    blocked_roots_df = materialize(
        skew_aware_join(directly_blocked_df, components_df, ["alias"], "left")
        .groupBy(F.coalesce("root", "alias").alias("root"))
        .agg(F.min("rule").alias("inherited_rule"))
    )
    members_df = skew_aware_join(components_df, blocked_roots_df, ["root"]).select(
        "alias", "inherited_rule"
    )
    return materialize(members_df.union(blocked_roots_df))
