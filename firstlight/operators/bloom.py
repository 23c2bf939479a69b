"""A Bloom filter stored as a table, so its size is not limited by a single machine's memory.

This is a split-block filter: a key hashes to a block of eight 64-bit words and sets one bit in each.
Each block is a row, so building the filter is an aggregation and probing it is an equi-join.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_COLUMNS = [f"word{index}" for index in range(8)]

# About 20 bits per key, which gives a false positive rate below 0.1%.
_KEYS_PER_BLOCK = 25


def build_bloom_filter(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Build a filter sized for the distinct keys in `df`. Each row stores the total block count."""
    hashes_df = df.select(F.xxhash64(*key_cols).alias("_hash"))
    num_blocks = (
        hashes_df.agg(F.approx_count_distinct("_hash")).first()[0] // _KEYS_PER_BLOCK
        + 1
    )
    words = (
        F.bit_or(_bit_mask(index)).alias(word)
        for index, word in enumerate(_WORD_COLUMNS)
    )
    return (
        hashes_df.groupBy(_block_index(num_blocks))
        .agg(*words)
        .withColumn("blocks", F.lit(num_blocks))
    )


def with_bloom_flag(
    df: DataFrame, bloom_df: DataFrame, key_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Add the boolean `flag_col`: true for every key in the filter, with rare false positives."""
    size_row = bloom_df.select("blocks").first()
    probe_df = df.withColumn("_hash", F.xxhash64(*key_cols))
    probe_df = probe_df.select("*", _block_index(size_row.blocks if size_row else 1))
    bit_checks = (
        F.col(word).bitwiseAND(_bit_mask(index)) != 0
        for index, word in enumerate(_WORD_COLUMNS)
    )
    might_contain = F.coalesce(reduce(and_, bit_checks), F.lit(False))
    return probe_df.join(bloom_df, "block", "left").select(
        *df.columns, might_contain.alias(flag_col)
    )


def _block_index(num_blocks: int) -> Column:
    return F.pmod("_hash", F.lit(num_blocks)).alias("block")


def _bit_mask(index: int) -> Column:
    return F.expr(f"shiftleft(1L, int(xxhash64(_hash, {index}) & 63))")
