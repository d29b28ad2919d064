"""Test the set trie and the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import jaccard
from airtally.llm.jaccard import drop_near_duplicates, similarity_classes
from airtally.llm.set_trie import SetBlock, find_similar_sets
from airtally.llm.shingles import SimilaritySettings, prefilter_candidates
from tests.builders import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_clusters(
    texts: list[str | None], threshold_percent: int = 80, shingle_width: int = 5
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_width + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_width]) for start in starts}
        )
    roots = np.arange(len(texts))
    link_counts = [0] * len(texts)
    for (a, first), (b, second) in combinations(enumerate(shingle_sets), 2):
        overlap = len(first & second)
        if overlap and 100 * overlap >= threshold_percent * (
            len(first) + len(second) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            roots[np.isin(roots, roots[[a, b]])] = roots[[a, b]].min()
    return list(
        zip(range(len(texts)), map(len, shingle_sets), roots.tolist(), link_counts)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "x", "x y"])
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return a shuffled mix of clusters, chains, shared passages, threshold pairs and edge cases."""
    rng = random.Random(0)
    base_text = generate_text(rng, 110)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    texts = [apply_random_edits(rng, base_text, rng.randrange(6)) for _ in range(120)]
    texts += [f"{passage} {generate_text(rng, rng.randrange(25))}" for _ in range(40)]
    chain_words = generate_text(rng, 200).split()
    texts += [" ".join(chain_words[start : start + 70]) for start in range(0, 60, 5)]
    for size in (4, 8, 40):
        words = generate_text(rng, 100).split()
        texts += [
            " ".join(words[: 4 + length]) for length in (size - 1, size, size * 5 // 4)
        ]
    texts += [
        generate_text(rng, rng.randrange(30)) for _ in range(40)
    ] + EDGE_CASE_TEXTS * 2
    texts += ["ONE", "Two\twords ", "two words", "É", "é", "a " * 9, "a " * 5, "a " * 4]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 500),
        f"{long_text[:9_000]} {generate_text(rng, 30_000)}",
    ]
    rng.shuffle(texts)
    return texts


ELEMENT_SETS = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12)


@settings(deadline=None, database=None)
@given(ELEMENT_SETS, ELEMENT_SETS, st.sets(st.integers(0, 9)), st.integers(1, 10))
def test_trie_finds_exactly_the_similar_pairs_with_allowed_first_common_element(
    left, right, allowed_first, threshold_tenths
):
    def expand_elements(elements: set[int]) -> np.ndarray:
        """Expand each element into 23 consecutive values so the sets span several bitset words."""
        return np.array(
            [
                23 * element + offset
                for element in sorted(elements)
                for offset in range(23)
            ],
            int,
        )

    indexed, probes = (
        SetBlock(
            [expand_elements(elements) for elements in side],
            23 * np.array([*map(len, side)]),
        )
        for side in (left, right)
    )
    results = find_similar_sets(
        indexed, probes, Fraction(threshold_tenths, 10), expand_elements(allowed_first)
    )
    assert sorted((a, b) for a, matches in results for b in matches) == [
        (a, b)
        for a, first in enumerate(left)
        for b, second in enumerate(right)
        if 10 * len(first & second) >= threshold_tenths * len(first | second)
        and min(first & second) in allowed_first
    ]


@pytest.mark.parametrize("count_links", [True, False], ids=["links", "components"])
def test_groups_spanning_multiple_blocks_match_reference(spark, texts, count_links):
    corpus_df = make_numbered_documents(spark, texts)
    result_df = similarity_classes(
        corpus_df, count_links=count_links, block_shingles=3_000
    )
    assert rows_of(result_df) == [
        row[: 3 + count_links] for row in reference_clusters(texts)
    ]


def test_dense_cluster_skips_pairwise_comparison_when_min_id_is_an_outlier(
    spark, monkeypatch
):
    rng = random.Random(3)
    text = generate_text(rng, 60)
    texts = [
        f"{text} {generate_text(rng, 14)}",
        *(f"{text} end{i}" for i in range(600)),
    ]
    original_fn = jaccard._opposite_seats
    indexed_ids = set()

    def record_indexed_ids(indexed, probes):
        indexed_ids.update(row.id for row in indexed.collect())
        return original_fn(indexed, probes)

    monkeypatch.setattr(jaccard, "_opposite_seats", record_indexed_ids)
    result_df = similarity_classes(
        make_numbered_documents(spark, texts), count_links=False, block_shingles=5_000
    )
    assert rows_of(result_df.groupBy("component_id").count()) == [(0, 1), (1, 600)]
    assert indexed_ids == {0}


def test_custom_threshold_and_shingle_width_match_reference(spark, texts):
    result_df = similarity_classes(
        make_numbered_documents(spark, texts), SimilaritySettings(0.55, 2)
    )
    assert rows_of(result_df) == reference_clusters(texts, 55, 2)


def test_prefilter_excludes_exact_duplicates_and_texts_sharing_only_one_line(spark):
    rng = random.Random(1)
    shared_line = generate_text(rng, 8)
    base_text = generate_text(rng, 300)
    texts = [
        base_text,
        base_text + " end",
        *(f"{shared_line} {generate_text(rng, 300)}" for _ in range(50)),
    ]
    prefiltered = prefilter_candidates(
        make_numbered_documents(spark, texts + [texts[2]] * 5), SimilaritySettings()
    )
    assert rows_of(
        prefiltered.sets.filter("may_link OR copies > 1"), "id", "copies", "may_link"
    ) == [
        (0, 1, True),
        (1, 1, True),
        (2, 6, False),
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(random.Random(2), 80)
    kept_rows = [(1, text), (4, None), (5, None), (6, "a"), (None, text), (None, text)]
    dropped_rows = [(1, text), (2, text.upper()), (3, text + " more"), (6, "b")]
    conflicting_columns = "id", "size", "component_id", "count"
    input_df = with_conflicting_columns(
        documents(spark, kept_rows + dropped_rows), *conflicting_columns
    )
    expected_df = with_conflicting_columns(
        documents(spark, kept_rows), *conflicting_columns
    )
    assert rows_of(drop_near_duplicates(input_df)) == rows_of(expected_df)


def test_null_and_blank_texts_have_no_links(spark):
    texts = [None, "", " ", None]
    assert rows_of(
        similarity_classes(make_numbered_documents(spark, texts))
    ) == reference_clusters(texts)
