"""Quality filters with adaptive thresholds per language and source, using only built-in functions.

Word length varies by language, and symbols are normal on programming sites. So apart from two base
rules, each document is compared with its peer group: mergeable sketches estimate the quartiles of
each signal per language and source, and outliers far beyond them are rejected. Unlike a percentile
cutoff, these interquartile range (IQR) bounds reject nothing from an entirely clean group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.frames import spare_name
from airtally.llm.skew import skew_aware_join
from airtally.operators.lookup import broadcast_if_small
from airtally.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]+"


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts. ``slack`` is added to its IQR, which is zero when most values tie."""

    name: str
    numerator: str
    denominator: str
    slack: float
    can_be_low: bool = False
    can_be_high: bool = True

    @property
    def value(self) -> Column:
        """The ratio, or null if the denominator is 0."""
        return F.try_divide(self.numerator, self.denominator)


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.25, can_be_low=True),
    QualitySignal("symbols_per_word", "n_symbols", "n_words", 0.04),
    QualitySignal(
        "letter_share",
        "n_letters",
        "word_chars",
        0.07,
        can_be_low=True,
        can_be_high=False,
    ),
    QualitySignal("repeated_line_share", "n_dup_lines", "n_lines", 0.17),
    QualitySignal("repeated_word_share", "n_repeat_words", "n_words", 0.14),
)


@dataclass(frozen=True)
class QualityRules:
    """Outlier detection settings. Bounds lie ``spreads * (IQR + slack)`` beyond the quartiles.

    A (language, source) group with fewer than ``min_documents`` falls back to its language's
    bounds, and a language with too few falls back to the corpus bounds. The quantile sketch's rank
    error is 1 / ``sketch_accuracy``.
    """

    signals: Sequence[QualitySignal] = QUALITY_SIGNALS
    spreads: float = 3.0
    min_documents: int = 50
    sketch_accuracy: int = 1_000


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``compute_text_metrics`` columns and the filter result for each input row.

    ``peers`` is the level whose bounds apply (source, language or corpus), ``broken_rules`` lists
    the out-of-bounds signals, and ``kept`` is true if there are none and the base rules pass.
    Bounds are inclusive. A null language or source forms its own group; a null text has no words
    and fails the base rules; duplicate rows are counted separately. Other columns are ignored.
    """
    metrics = materialize(compute_text_metrics(documents))
    bounds = materialize(compute_outlier_bounds(metrics, rules))
    violations = F.array_compact(F.array(*map(_rule_name_if_violated, rules.signals)))
    keyed = metrics.withColumn("group", F.struct("lang", "source"))
    return (
        skew_aware_join(keyed, bounds, ["group"], "left")
        .select(*metrics.columns, "peers", violations.alias("broken_rules"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns unchanged.

    The join key is the id plus a content hash, so rows with duplicate or null ids are filtered
    independently.
    """
    id_col = spare_name("id")
    digest_col = spare_name("digest")
    rejected = (
        assess_quality(documents, rules)
        .filter("NOT kept")
        .select("doc_id", "row_digest")
    )
    rejected = broadcast_if_small(
        materialize(rejected.toDF(id_col, digest_col).distinct())
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        _row_digest() == F.col(digest_col)
    )
    return documents.join(rejected, join_condition, "anti")


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """Compute the counts used by all rules over each full text, and the ``base_failed`` flag.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts the words covered by any repeated word trigram.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tokenized = documents.select(
        "doc_id",
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
        _row_digest().alias("row_digest"),
        _count_matching_chars(text, _SYMBOL_PATTERN).alias("n_symbols"),
        _count_matching_chars(text, r"[\p{L}\p{M}]+").alias("n_letters"),
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )
    words = F.col("words")
    trigram_hashes = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, words[i + 1], words[i + 2]),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_duplicate_windows(F.col("windows")),
    }
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        tokenized.withColumn("windows", trigram_hashes)
        .withColumn("windows", _sort_windows_if_duplicated(F.col("windows")))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop("words", "lines", "windows")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
    )


def compute_outlier_bounds(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the ``peers`` level and signal bounds (``fences``) per (language, source) ``group``.

    Only documents that pass the base rules are included. Each task builds partial sketches, and
    only those are shuffled and merged, so a dominant source does not cause skew.
    """
    quartiles = [
        F.percentile_approx(signal.value, [0.25, 0.75], rules.sketch_accuracy).alias(
            signal.name
        )
        for signal in rules.signals
    ]
    peers = F.when(F.grouping("lang") == 1, "corpus").when(
        F.grouping("source") == 1, "language"
    )
    bounds = F.struct(
        *(_compute_signal_bounds(signal, rules.spreads) for signal in rules.signals)
    )
    is_eligible = (F.col("documents") >= rules.min_documents) | (
        F.col("peers") == "corpus"
    )
    eligible_bounds = F.when(is_eligible, F.struct("peers", bounds.alias("fences")))
    levels = materialize(
        metrics.filter("NOT base_failed")
        .rollup("lang", "source")
        .agg(
            peers.otherwise("source").alias("peers"),
            F.count("*").alias("documents"),
            *quartiles,
        )
        .select("peers", "lang", "source", eligible_bounds.alias("offer"))
    )
    corpus_bounds = levels.filter("peers = 'corpus'").select("offer").scalar()
    lang_bounds = levels.filter("peers = 'language'").selectExpr(
        "lang AS language", "offer AS wider"
    )
    return (
        levels.filter("peers = 'source'")
        .join(broadcast_if_small(lang_bounds), F.expr("lang <=> language"))
        .withColumn("offer", F.coalesce("offer", "wider", corpus_bounds))
        .select(F.struct("lang", "source").alias("group"), "offer.*")
    )


def _row_digest() -> Column:
    """Hash the text, language and source, adding null flags because ``xxhash64`` skips nulls."""
    values = [F.col(name).cast("string") for name in ("text", "lang", "source")]
    return F.xxhash64(*values, *(value.isNull() for value in values))


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def _sort_windows_if_duplicated(windows: Column) -> Column:
    """Return the windows as sorted (``key``, ``start``) structs, or null if all are distinct."""
    indexed = F.transform(
        windows, lambda key, i: F.struct(key.alias("key"), i.alias("start"))
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(indexed)
    )


def _count_words_in_duplicate_windows(sorted_windows: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return window["key"].isin(
            F.get(sorted_windows, i - 1)["key"], F.get(sorted_windows, i + 1)["key"]
        )

    starts = F.filter(sorted_windows, is_duplicate)["start"]
    covered = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.coalesce(F.array_size(F.array_distinct(covered)), F.lit(0))


def _compute_signal_bounds(signal: QualitySignal, iqr_multiplier: float) -> Column:
    q1 = F.col(signal.name)[0]
    q3 = F.col(signal.name)[1]
    margin = iqr_multiplier * (q3 - q1 + signal.slack)
    low = q1 - margin if signal.can_be_low else F.lit(float("-inf"))
    high = q3 + margin if signal.can_be_high else F.lit(float("inf"))
    return F.struct(low.alias("low"), high.alias("high")).alias(signal.name)


def _rule_name_if_violated(signal: QualitySignal) -> Column:
    bounds = F.col("fences")[signal.name]
    return F.when(
        ~signal.value.between(bounds["low"], bounds["high"]), F.lit(signal.name)
    )
