"""Deterministic, collision-free surrogate keys that are cheap to attach to a large fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join

RANK_BITS = 8


def _hash_part(columns: Sequence[str], rank_bits: int) -> Column:
    return F.shiftleft(F.xxhash64(*columns), rank_bits)


def with_surrogate_key(
    dimension: DataFrame, key: str, rank_bits: int = RANK_BITS
) -> DataFrame:
    """Add a surrogate key to distinct rows: the row hash in the high bits, its rank within that hash in the low bits.

    The rank is 0 unless hashes collide, so nearly all keys are stable across loads.
    """
    hash_part = _hash_part(dimension.columns, rank_bits)
    rank = (
        F.row_number().over(Window.partitionBy(hash_part).orderBy(*dimension.columns))
        - 1
    )
    overflow = F.raise_error(
        F.lit(f"Over {1 << rank_bits} rows share one hash; use more rank bits.")
    )
    return dimension.withColumn(
        key, F.when(rank < (1 << rank_bits), hash_part + rank).otherwise(overflow)
    )


def attach_surrogate_key(
    df: DataFrame, dimension: DataFrame, key: str, rank_bits: int = RANK_BITS
) -> DataFrame:
    """Add each row's surrogate key from a dimension built by `with_surrogate_key`.

    The hash is recomputed on `df`, so only the rare dimension rows with a nonzero collision rank need a join.
    """
    natural_keys = [name for name in dimension.columns if name != key]
    hash_part = _hash_part(natural_keys, rank_bits)
    collisions = dimension.filter(F.col(key) != hash_part)
    if collisions.isEmpty():
        return df.withColumn(key, hash_part)
    return lookup_join(df, collisions, natural_keys).withColumn(
        key, F.coalesce(key, hash_part)
    )
