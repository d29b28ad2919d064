"""Vectorized tokenization and token hashing that avoids creating a Python object per token."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables for ``bytes.translate``: 1 for token bytes, 0 for delimiters.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_NOT_PUNCTUATION = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_CHUNK = 8
_LOW_BYTES = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(_CHUNK + 1)], np.uint64
)


class WordHashes(NamedTuple):
    """Flat array of 64-bit token hashes; text ``i`` maps to ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each token."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.int32), self.counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values.

    Avoids ``np.unique``, whose hash table is several times slower on random integers.
    """
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate non-null texts into a UTF-8 buffer, prefixing each with a space.

    Returns the buffer and the offsets of those spaces.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    # Pad with trailing spaces so that a full chunk can be read from any offset within a token.
    return b" ".join([b"", *encoded, b" " * _CHUNK]), offsets


def hash_whitespace_tokens(texts: pa.Array) -> WordHashes:
    """Lowercase ASCII letters, split on ASCII whitespace and hash the tokens."""
    return _hash_words(pc.ascii_lower(texts), NOT_WHITE_SPACE)


def hash_alphanumeric_tokens(texts: pa.Array) -> WordHashes:
    """Hash the lowercased runs of Unicode letters, marks and digits."""
    normalized = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    return _hash_words(pc.utf8_lower(normalized), _NOT_PUNCTUATION)


def _hash_words(texts: pa.Array, token_byte_table: bytes) -> WordHashes:
    data, offsets = concat_utf8(texts)
    is_token_byte = np.frombuffer(data.translate(token_byte_table), bool)
    edges = np.flatnonzero(is_token_byte[1:] != is_token_byte[:-1]) + 1
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    chunk_view = np.ndarray(len(data) - _CHUNK + 1, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash chunks, salted with the token's ``remaining`` bytes to be position-dependent."""
        chunks = chunk_view[positions] & _LOW_BYTES[np.minimum(remaining, _CHUNK)]
        return mix64(chunks + remaining.astype(np.uint64) * GOLDEN_RATIO)

    hashes = hash_chunks(starts, lengths)
    long_tokens = np.flatnonzero(lengths > _CHUNK)
    tail_counts = (lengths[long_tokens] - 1) // _CHUNK
    tail_starts = np.cumsum(tail_counts) - tail_counts
    token_indices = np.repeat(long_tokens, tail_counts)
    chunk_offsets = (
        np.arange(len(token_indices)) - np.repeat(tail_starts, tail_counts) + 1
    ) * _CHUNK
    tail_hashes = hash_chunks(
        starts[token_indices] + chunk_offsets, lengths[token_indices] - chunk_offsets
    )
    hashes[long_tokens] += np.add.reduceat(tail_hashes, tail_starts)
    return WordHashes(hashes, np.searchsorted(starts, offsets))
