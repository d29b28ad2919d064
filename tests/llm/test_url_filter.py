"""Tests for URL rule matching, link extraction and block propagation. All URLs are synthetic."""

import random

import pytest

from airtally.llm.components import find_connected_components
from airtally.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    extract_declared_links,
    classify_urls,
)
from tests.builders import rows_of
from tests.llm.corpus import with_conflicting_columns

RULES = [
    ("bad.test", "/", BLOCK),
    ("bad.test", "/", BLOCK),
    ("bad.test", "/fine/", ALLOW),
    ("very.bad.test", "/fine/", BLOCK),
    ("a.tie.test", "/", BLOCK),
    ("tie.test", "/aa", ALLOW),
    (None, "/", BLOCK),
]
EXPECTED_BY_URL = {
    "https://Sub.BAD.test/Page?q=/fine/#x": (
        "sub.bad.test",
        "/Page",
        "bad.test/",
        BLOCK,
    ),
    "http://bad.test/fine/1": ("bad.test", "/fine/1", "bad.test/fine/", ALLOW),
    "http://very.bad.test/fine/": (
        "very.bad.test",
        "/fine/",
        "very.bad.test/fine/",
        BLOCK,
    ),
    "http://a.tie.test/aa": ("a.tie.test", "/aa", "tie.test/aa", ALLOW),
    "http://notbad.test/": ("notbad.test", "/", None, ALLOW),
    "http://bad.test?x=/": ("bad.test", "", None, ALLOW),
    "x://É.test:81/a\nb://bad.test/": ("É.test:81", "/a\nb://bad.test/", None, ALLOW),
    f"x://{'a.' * 50_000}bad.test/": (
        f"{'a.' * 50_000}bad.test",
        "/",
        "bad.test/",
        BLOCK,
    ),
    "bad.test/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def judge(spark, pages, links=(), rules=RULES):
    pages = spark.createDataFrame(list(pages), "page_id long, url string")
    return classify_urls(
        with_conflicting_columns(pages, "host", "rule", "verdict", "row"),
        spark.createDataFrame(rules, RULE_SCHEMA),
        spark.createDataFrame(list(links), "source string, target string"),
    )


def test_longest_matching_rule_takes_precedence(spark):
    urls = list(EXPECTED_BY_URL)
    pages = [(None, urls[0]), (0, urls[0]), *enumerate(urls)]
    actual = rows_of(judge(spark, pages), "page_id", "host", "path", "rule", "verdict")
    assert actual == [(page_id, *EXPECTED_BY_URL[url]) for page_id, url in pages]


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    links = [
        ("http://short.test/1", "http://hop.test/1"),
        ("https://www.hop.test/1/?utm_source=x", "http://bad.test/never-crawled"),
        ("http://bad.test/fine/1", "http://hop.test/1"),
        ("http://mirror.test/1", "http://bad.test/fine/1"),
        ("http://clean.test/1", "http://bad.test/fine/2"),
        ("http://bad.test/2", "no address"),
        ("http://bad.test/2", None),
    ]
    expected = {
        "http://short.test/1#top": (BLOCK, "bad.test/"),
        "http://mirror.test/1": (BLOCK, "bad.test/"),
        "http://bad.test/fine/1": (ALLOW, None),
        "http://short.test/1?page=2": (ALLOW, None),
        "http://clean.test/1": (ALLOW, None),
        "no address": (ALLOW, None),
    }
    actual = rows_of(
        judge(spark, enumerate(expected), links), "url", "verdict", "inherited_rule"
    )
    assert {url: tuple(outcome) for url, *outcome in actual} == expected


def test_empty_pages_and_rules_return_no_rows(spark):
    assert judge(spark, [], rules=[]).isEmpty()


def test_extracts_canonical_links_and_redirects(spark):
    target_by_html = {
        '<link rel="canonical" href="http://b.test/?a=1&amp;b=2">': "http://b.test/?a=1&b=2",
        "<LINK HREF=/root REL=Canonical>": "https://a.test/root",
        "<link rel='canonical' href='../up/./x?q'/>": "https://a.test/one/up/x?q",
        "<link rel=canonical href='?page=1'>": "https://a.test/one/two/page?page=1",
        """<meta http-equiv="Refresh" content="0; URL='//c.test/x'">""": "https://c.test/x",
    }
    ignored_html = [
        None,
        "<link rel=stylesheet href=/s.css><meta http-equiv=refresh content=5>",
        "<!-- <link rel=canonical href=/old> --><script>'<link rel=canonical href=/js>'</script>",
    ]
    rows = [
        ("https://a.test/one/two/page?x", html)
        for html in [*target_by_html, *ignored_html]
    ]
    links = extract_declared_links(
        spark.createDataFrame(rows, "url string, html string")
    )
    assert rows_of(links, "target") == sorted(
        (target,) for target in target_by_html.values()
    )


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_connected_components_match_reference_implementation(spark, shape):
    rng = random.Random(shape)
    nodes = rng.sample(range(1_000), 40)
    edges = {
        "chain": list(zip(nodes, nodes[1:])),
        "star": [(max(nodes), node) for node in nodes] * 2,
        "random": [tuple(rng.choices(nodes, k=2)) for _ in range(30)],
    }[shape]
    roots = {node: node for node in nodes}
    for _ in nodes:
        for source, target in edges:
            roots[source] = roots[target] = min(roots[source], roots[target])
    components_df = find_connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    assert rows_of(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
