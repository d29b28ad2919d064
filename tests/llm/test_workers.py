"""Tests for Python worker batch sizes and memory usage. All texts are synthetic."""

import random
import tracemalloc
from itertools import islice, product
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from airtally.llm import tokens
from airtally.llm.tokens import ID_TYPE, TextEncoder
from airtally.llm.workers import SLICE_BYTES, apply_text_udf
from tests.llm.corpus import generate_text
from tests.llm.test_packing import tokenizer_path

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_encoder() -> TextEncoder:
    encoder = TextEncoder(Path(tokenizer_path()).read_text("utf-8"))
    encoder.encode(pa.array(["ready"]))
    return encoder


def test_worker_buffers_about_one_slice_of_large_partition(spark):
    def get_buffer_sizes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.get_total_buffer_size()] * len(texts))

    session = spark.newSession()
    texts_df = session.range(0, 2_000, 1, 1).selectExpr("repeat('word ', 2000) AS text")
    buffer_sizes = [
        row[0]
        for row in texts_df.select(
            apply_text_udf(session, get_buffer_sizes, "long")
        ).collect()
    ]
    assert len(buffer_sizes) == 2_000
    assert max(buffer_sizes) < 1.1 * SLICE_BYTES


def test_user_configured_batch_size_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "32m")
    apply_text_udf(session, lambda texts: texts, "string")
    assert session.conf.get(BATCH_SETTING) == "32m"


def test_word_cache_has_low_memory_overhead_per_entry():
    words = [
        "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=5), 50_000)
    ]
    texts = pa.array([" ".join(words)])
    encoder = make_encoder()
    baseline_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(texts)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_arrow_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 50 * len(words)


def test_token_ids_stay_correct_across_cache_merges_and_evictions(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 20_000)
    rng = random.Random(0)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    encoder = make_encoder()
    baseline_arrow_bytes = pa.total_allocated_bytes()
    for _ in range(1_000):
        text = f"ready, {generate_text(rng, 4)}."
        [ids] = encoder.encode(pa.array([text]))
        expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, ID_TYPE).tolist() == expected
        assert pa.total_allocated_bytes() - baseline_arrow_bytes < 50_000
