"""Tests for tokenization, token hashing, batch slicing and training data sampling."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm.examples import SampleLimits, fit_on_sample
from airtally.llm.words import hash_alphanumeric_tokens, hash_whitespace_tokens
from airtally.llm.workers import iter_text_slices
from tests.llm.corpus import documents, generate_text, split_words


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbé\x00\x1c\u00a0 \n\x0b", max_size=60), min_size=1, max_size=6)
)
def test_hashes_are_equal_if_and_only_if_tokens_are_equal(texts):
    hashed = hash_whitespace_tokens(pa.array(texts))
    tokenized = [split_words(text.replace("A", "a")) for text in texts]
    assert hashed.counts.tolist() == [len(words) for words in tokenized]
    words = sum(tokenized, [])
    hashes = hashed.hashes.tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_long_tokens_with_swapped_chunks_do_not_collide():
    first, second = "a" * 8, "b" * 8
    words = [
        first + second,
        second + first,
        first + second + first,
        first + first + second,
    ]
    assert len(set(hash_whitespace_tokens(pa.array(words)).hashes)) == len(words)


def test_alphanumeric_token_hashes_ignore_case_and_punctuation():
    hashed = hash_alphanumeric_tokens(pa.array(["“Größe”, ÉTÉ!", "größe été"]))
    assert hashed.hashes[:2].tolist() == hashed.hashes[2:].tolist()


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["ab", None, "x" * 50, "c", "", "defg"])
    assert list(iter_text_slices(texts, 10)) == [slice(0, 3), slice(3, 6)]
    assert list(iter_text_slices(texts[:0])) == []


def test_sample_is_limited_per_label_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(n, generate_text(rng, 2), "many") for n in range(500)]
    rows += [(n, generate_text(rng, 25), "long") for n in range(500, 550)]
    rows += [(n, "copy", "copies") for n in range(550, 560)]
    rows += [(560, "unlabelled", None), (561, None, "many"), (None, "nameless", "many")]
    corpus_df = documents(spark, rows)
    limits = SampleLimits(rows=60, text_bytes=4_500)
    samples = [
        fit_on_sample(
            df, df.selectExpr("doc_id", "lang AS label"), limits, lambda sample: sample
        )
        for df in (corpus_df, corpus_df.coalesce(1))
    ]
    assert samples[0].texts == samples[1].texts
    assert samples[0].classes == ["copies", "long", "many"]
    texts, labels, _ = samples[0]
    duplicate_texts, long_texts, short_texts = (
        texts.filter(labels == label).tolist() for label in range(3)
    )
    assert (duplicate_texts, len(short_texts)) == (["copy"], 20)
    assert 1_200 < len("".join(long_texts)) <= 1_500
