"""A Bloom filter stored as a table, so it scales with the data and can be probed with a join.

Spark's built-in filter is a single object that must fit in one process. This is a split-block filter:
each key hashes to one block, stored as one row, and sets one bit in each of the block's words.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import all_of

WORD_COLUMNS = [f"word_{index}" for index in range(8)]
BLOCK_BITS = 64 * len(WORD_COLUMNS)

# Gives a false positive rate of about 0.5%.
BITS_PER_KEY = 12


def _with_block_and_hash(
    df: DataFrame, keys: Sequence[str], block_count: int
) -> DataFrame:
    """Add each key's block ID and a second hash whose six-bit groups select the bit in each word."""
    block = F.pmod(F.xxhash64(*keys), F.lit(block_count).cast("bigint"))
    return df.withColumns({"block": block, "_picks": F.xxhash64(F.lit("bits"), *keys)})


def _bit_mask(word_index: int) -> Column:
    bit_position = (
        F.shiftrightunsigned("_picks", 6 * word_index).bitwiseAND(63).cast("int")
    )
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)


def build_bloom_filter(
    df: DataFrame, keys: Sequence[str], bits_per_key: int = BITS_PER_KEY
) -> DataFrame:
    """Build a Bloom filter of the keys in `df`, with one row per non-empty block. Every row stores block_count."""
    block_count = max(1, math.ceil(df.count() * bits_per_key / BLOCK_BITS))
    blocks = _with_block_and_hash(df, keys, block_count).groupBy("block")
    words = blocks.agg(
        *[
            F.bit_or(_bit_mask(index)).alias(word)
            for index, word in enumerate(WORD_COLUMNS)
        ]
    )
    return words.withColumn("block_count", F.lit(block_count).cast("bigint"))


def might_contain(
    df: DataFrame, bloom: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, false if the key is definitely absent. Key types must match those used to build the filter."""
    first_block = bloom.select("block_count").first()
    if first_block is None:
        return df.withColumn(flag_col, F.lit(False))
    all_bits_set = all_of(
        F.col(word).bitwiseAND(_bit_mask(index)) != 0
        for index, word in enumerate(WORD_COLUMNS)
    )
    probed = lookup_join(
        _with_block_and_hash(df, keys, first_block.block_count),
        bloom.select("block", *WORD_COLUMNS),
        ["block"],
    )
    return probed.select(
        *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(flag_col)
    )
