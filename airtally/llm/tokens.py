"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airtally.llm.words import concat_utf8
from airtally.llm.workers import (
    configure_text_workers,
    release_memory,
    iter_text_slices,
    sanitize_utf8,
)

ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# An Arrow table stores a word and its ids in a fifth of the memory that Python objects need.
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
# Word cache size limit; enough for over a million words.
_REMEMBERED_BYTES = 36 << 20
_MAX_CHUNKS = 64
_WORDS_PER_CALL = 1_000
_PROBE_TEXT = "It's a PROBE,\n\tof 12.5 wörds:  (more, or less.) Isn't it... so.or,so?"

_OTHER, _SPACE, _LETTER, _STOP = range(4)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if byte.isspace()
        else _LETTER if byte.islower() else _STOP if byte in b",." else _OTHER
    )
    for byte in (bytes([value]) for value in range(256))
)


class TextEncoder:
    """Tokenizer wrapper that produces the same ids but caches the result for each distinct word.

    Caching requires a tokenizer that uses an end-of-word suffix and discards whitespace. Other
    tokenizers fall back to encoding whole texts. Each worker keeps its own size-bounded cache.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._known = _WORD_CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each non-null text, packed as ``ID_TYPE`` bytes."""
        if self._ends_word is None:
            return self._encode_each(texts.to_pylist())
        words, word_offsets = _split_words(texts)
        distinct_word_ids = self._look_up(words.dictionary.cast(pa.string()))
        token_ids = pa.ListArray.from_arrays(
            word_offsets, distinct_word_ids.take(words.indices)
        )
        return pc.binary_join(token_ids, b"").to_pylist()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray | None:
        """End-of-word mask by token id, or None if words cannot be tokenized independently."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        text_ids, *word_ids = self._encode_each(
            [_PROBE_TEXT, *_split_words(pa.array([_PROBE_TEXT]))[0].to_pylist()]
        )
        if not suffix or text_ids != b"".join(word_ids):
            return None
        vocabulary = self._tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return is_word_end

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words. If the cache is full, evict all other words."""
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._known = cache_hits.combine_chunks()
        elif self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        new_entries = self._learn(cache_misses.to_numpy(zero_copy_only=False).tolist())
        self._known = pa.concat_tables([self._known, new_entries])
        entries = pa.concat_tables([cache_hits, new_entries])
        return entries["ids"].combine_chunks().take(pc.index_in(words, entries["word"]))

    def _learn(self, words: list[str]) -> pa.Table:
        """Tokenize uncached words. Alphabetic ones are batched and split at end-of-word tokens."""
        ids_by_word: dict[str, bytes] = {}
        alpha_words = [word for word in words if word.isalpha()]
        fallback_words = [word for word in words if not word.isalpha()]
        for start in range(0, len(alpha_words), _WORDS_PER_CALL):
            batch = alpha_words[start : start + _WORDS_PER_CALL]
            [token_ids] = self._encode_each([" ".join(batch)])
            word_ends = (
                np.flatnonzero(self._ends_word[np.frombuffer(token_ids, ID_TYPE)]) + 1
            )
            byte_ends = (word_ends * ID_TYPE.itemsize).tolist()
            if len(byte_ends) == len(batch):
                ids_by_word.update(
                    zip(
                        batch,
                        (token_ids[a:b] for a, b in zip([0, *byte_ends], byte_ends)),
                    )
                )
            else:
                fallback_words += batch
        ids_by_word.update(zip(fallback_words, self._encode_each(fallback_words)))
        return pa.table(
            {"word": [*ids_by_word], "ids": [*ids_by_word.values()]},
            schema=_WORD_CACHE_SCHEMA,
        )

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


def tokenize_pieces(
    documents_df: DataFrame, tokenizer_path: str, eos_token_id: int, max_length: int
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` and split into pieces of up to ``max_length``.

    Each row has ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document),
    ``length`` and ``ids`` (unsigned 32-bit, little-endian). Only a document's last piece may be
    shorter than ``max_length``. Null or empty text yields only ``eos_token_id``. Every input row is
    treated as a document, even if it is a duplicate or has a null id. Other columns are ignored.
    The tokenizer file is read on the driver; executors don't need access to it.
    """
    spark = documents_df.sparkSession
    configure_text_workers(spark)
    broadcast_encoder = spark.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_path).read_text("utf-8"))
    )
    eos_bytes = np.array([eos_token_id], ID_TYPE).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                encoded_texts = broadcast_encoder.value.encode(
                    batch["text"][row_slice].fill_null("")
                )
                yield _cut(
                    batch["doc_id"][row_slice],
                    [ids + eos_bytes for ids in encoded_texts],
                    max_length,
                )
        release_memory()

    texts_df = documents_df.select(F.col("doc_id").cast("long"), sanitize_utf8("text"))
    return texts_df.mapInArrow(tokenize, _PIECE_SCHEMA)


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words, dictionary-encoded, and the offset of each text's first word.

    Words are split on whitespace, and before a comma or period that follows a letter from a to z.
    """
    data, byte_offsets = concat_utf8(texts)
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    previous = byte_classes[:-1]
    current = byte_classes[1:]
    is_word_start = (previous == _SPACE) & (current != _SPACE) | (
        previous == _LETTER
    ) & (current == _STOP)
    word_starts = np.flatnonzero(is_word_start) + 1
    buffers = [
        None,
        pa.py_buffer(np.append(word_starts, len(data))),
        pa.py_buffer(data),
    ]
    untrimmed_words = pa.Array.from_buffers(
        pa.large_string(), len(word_starts), buffers
    )
    word_offsets = np.searchsorted(word_starts, byte_offsets).astype(np.int32)
    return pc.ascii_rtrim_whitespace(untrimmed_words).dictionary_encode(), word_offsets


def _cut(
    doc_ids: pa.Array, encoded_texts: list[bytes], max_length: int
) -> pa.RecordBatch:
    piece_bytes = max_length * ID_TYPE.itemsize
    row_indices, piece_indices, pieces = zip(
        *(
            (row_index, piece_index, token_ids[start : start + piece_bytes])
            for row_index, token_ids in enumerate(encoded_texts)
            for piece_index, start in enumerate(range(0, len(token_ids), piece_bytes))
        )
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(pa.array(row_indices)),
            "piece": pa.array(piece_indices, pa.int32()),
            "start": np.array(piece_indices, np.int64) * max_length,
            "length": np.array([len(piece) for piece in pieces], np.int64)
            // ID_TYPE.itemsize,
            "ids": pa.array(pieces, pa.binary()),
        }
    )
