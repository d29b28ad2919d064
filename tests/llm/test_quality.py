"""Test text metrics against a Python reference, and outlier thresholds per language and source."""

import random
import re
from collections import Counter

import pytest

from airtally.llm.quality import (
    QualityRules,
    assess_quality,
    drop_low_quality,
    compute_text_metrics,
)
from tests.builders import rows_of
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
RULES = QualityRules(min_documents=10)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_text_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "#",
        "<&>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(300)]
    distinct_words = [f"w{n}" for n in range(100)]
    texts += [" ".join(distinct_words[:size]) for size in (49, 50)]
    texts += [
        " ".join(distinct_words[:size] + distinct_words[:25]) for size in (74, 75)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_text(rng, 150_000),
        "same " * 100_000,
    ]
    metrics_df = compute_text_metrics(make_numbered_documents(spark, texts))
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert rows_of(metrics_df, "doc_id", *COUNT_COLUMNS) == expected
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(metrics_df))


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return rows where symbols are normal in source ``code``, and long words in language ``long``."""
    rng = random.Random(1)
    text_generators = {
        "plain": lambda: generate_text(rng, 60),
        "symbols": lambda: generate_text(rng, 60).replace(" ", "# "),
        "long": lambda: " ".join(
            generate_text(rng, 3).replace(" ", "") for _ in range(60)
        ),
    }
    outliers = [
        ("symbols", "aa", "news"),
        ("long", "aa", "news"),
        ("plain", "long", "news"),
        ("plain", "long", "tiny"),
        ("long", "long", "tiny"),
        ("long", "rare", "news"),
        ("symbols", None, None),
    ]
    peers = [("plain", "aa", "news")] * 80 + [
        ("symbols", "aa", "code"),
        ("plain", None, None),
    ] * 12
    cases = outliers + peers + [("long", "long", "news")] * 12
    return [
        (n, text_generators[style](), lang, source)
        for n, (style, lang, source) in enumerate(cases)
    ]


def test_documents_are_assessed_against_most_specific_peer_group(spark, corpus):
    verdicts_df = assess_quality(documents(spark, corpus), RULES)
    actual = rows_of(verdicts_df, "doc_id", "peers", "broken_rules", "kept")
    assert actual[:7] == [
        (0, "source", ["symbols_per_word"], False),
        (1, "source", ["word_length"], False),
        (2, "source", ["word_length"], False),
        (3, "language", ["word_length"], False),
        (4, "language", [], True),
        (5, "corpus", ["word_length"], False),
        (6, "source", ["symbols_per_word"], False),
    ]
    assert actual[7:] == [(n, "source", [], True) for n in range(7, len(corpus))]


def test_filter_evaluates_rows_individually_and_preserves_columns(spark):
    good_text = generate_text(random.Random(2), 60)
    kept_rows = [
        (1, good_text, None, None),
        (1, good_text, None, None),
        (None, good_text, "aa", "news"),
    ]
    rejected_rows = [
        (1, "short", None, None),
        (None, None, "aa", "news"),
        (2, "", "aa", None),
    ]
    conflicting_columns = "kept", "n_words", "group", "row_digest"
    input_df = with_conflicting_columns(
        documents(spark, kept_rows + rejected_rows), *conflicting_columns
    )
    expected_df = with_conflicting_columns(
        documents(spark, kept_rows), *conflicting_columns
    )
    assert rows_of(drop_low_quality(input_df)) == rows_of(expected_df)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "all_short"])
def test_keeps_no_rows_when_no_document_passes_base_rules(spark, texts):
    verdicts_df = assess_quality(make_numbered_documents(spark, texts))
    assert rows_of(verdicts_df, "base_failed", "kept") == [(True, False)] * len(texts)
