"""Test tokenization against the reference tokenizer, and that packing round-trips exactly."""

import os
import random
from collections import defaultdict
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airtally.llm import tokens
from airtally.llm.packing import assemble_sequences, pack_best_fit, pack_pieces
from airtally.llm.queries import TOKENIZER_FILE
from airtally.llm.tokens import ID_TYPE, TextEncoder, tokenize_pieces
from tests.builders import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)


def tokenizer_path(filename: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def get_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return sequence lengths from (sequence, offset, length) rows, asserting no gap or overlap."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def packed_sequence_lengths(
    spark, lengths: list[int], capacity: int, **options
) -> list[int]:
    pieces_df = spark.createDataFrame(pa.table({"length": lengths}))
    placements = rows_of(
        pack_pieces(pieces_df, capacity, **options), "sequence_id", "offset", "length"
    )
    assert sorted(placement[2] for placement in placements) == sorted(lengths)
    return get_sequence_lengths(placements)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 300_000)
    rng = random.Random(0)
    fragments = [
        *"ab.,'  \n\t1ΣİéJ!\u0301\u030c\u00a0\x1c\x85漢😀",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = TextEncoder(Path(tokenizer_path(name)).read_text("utf-8"))
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)
        ]
        actual = [
            np.frombuffer(ids, ID_TYPE).tolist()
            for ids in encoder.encode(pa.array(texts))
        ]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
    assert encoder.encode(pa.array(["", ""])) == [b"", b""]


def test_best_fit_selects_the_tightest_bin():
    assert pack_best_fit([5, 7, 3, 4, 2, 1], 10) == (
        [0, 1, 1, 0, 4, 0],
        [0, 0, 7, 5, 0, 9],
    )


def test_packed_sequences_round_trip_to_document_pieces(spark):
    rng = random.Random(1)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(rng, 20_000)]
    rows = [
        *enumerate(texts + [generate_text(rng, rng.randrange(40)) for _ in range(100)])
    ]
    rows += [rows[-1], (None, "nameless")]
    expected = []
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, ids[start : start + 64]) for start in range(0, len(ids), 64)
        ]

    corpus_df = with_conflicting_columns(documents(spark, rows), "length", "ids")
    pieces_df = with_conflicting_columns(
        tokenize_pieces(corpus_df, tokenizer_path(), 1, 64), "offset", "item", "bin"
    )
    packed_df, actual = pack_pieces(pieces_df, 64), []
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE)
        assert len(ids) <= 64
        actual += zip(
            sequence.doc_ids,
            map(np.ndarray.tolist, np.split(ids, sequence.offsets[1:])),
        )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    boundary_rows = rows_of(
        packed_df.filter("doc_id IN (7, 8)"), "doc_id", "piece", "start", "length"
    )
    assert boundary_rows == [(7, 0, 0, 64), (8, 0, 0, 64), (8, 1, 64, 1)]


def test_merging_underfilled_bins_recovers_space_wasted_by_small_groups(spark):
    rng = random.Random(2)
    lengths = [min(ceil(rng.lognormvariate(5, 0.9)), 1_000) for _ in range(3_000)]
    sequence_lengths = packed_sequence_lengths(spark, lengths, 1_000, group_items=100)
    assert max(sequence_lengths) <= 1_000
    assert len(sequence_lengths) <= 1.01 * sum(lengths) / 1_000


def test_packing_terminates_when_underfilled_bins_cannot_merge(spark):
    assert packed_sequence_lengths(spark, [6] * 200, 10, group_items=20) == [6] * 200


def test_invalid_lengths_get_null_offset_and_empty_input_returns_no_rows(spark):
    pieces_df = spark.createDataFrame([(None,), (0,), (11,), (10,)], "length int")
    expected = [(None, None), (0, None), (10, 0), (11, None)]
    assert rows_of(pack_pieces(pieces_df, 10), "length", "offset") == expected
    assert pack_pieces(
        tokenize_pieces(make_numbered_documents(spark, []), tokenizer_path(), 1, 8), 8
    ).isEmpty()
