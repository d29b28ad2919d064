"""Bloom filter that identifies rows with no join match without a shuffle, for any number of keys.

The filter is stored as a table of bounded size: each key sets three bits of one 64-bit word.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.operators.lookup import fits_broadcast

_BLOOM_FILTER_WORDS = 2**19


def build_bloom_filter(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over the ``key`` columns of ``df``."""
    word_index, mask = _bloom_word_and_mask(key)
    return df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )


def split_by_bloom_filter(
    df: DataFrame, key: Sequence[str], bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in the filter and rows whose key is certainly not."""
    if not fits_broadcast(bloom_filter):
        return df, df.limit(0)
    word_index, mask = _bloom_word_and_mask(key)
    probed_df = df.join(
        F.broadcast(bloom_filter), word_index == F.col("sieve_word"), "left"
    )
    may_match = F.col("sieve_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidate_df = probed_df.filter(may_match)
    unmatched_df = probed_df.filter(~may_match)
    return candidate_df.select(*df.columns), unmatched_df.select(*df.columns)


def _bloom_word_and_mask(key: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. Like the hash, both depend on the column types."""
    hash_expr = f"xxhash64({', '.join(key)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
        for offset in (40, 46, 52)
    )
    return F.expr(f"{hash_expr} & {_BLOOM_FILTER_WORDS - 1}"), F.expr(
        " | ".join(bit_exprs)
    )
