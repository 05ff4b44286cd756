"""Exact pair co-occurrence counts for short item lists, without shuffling one row per pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import repartition_by_workload
from tillstar.operators.rows import union_by_name

# The most frequent items form few distinct pairs, but with high counts. Every other item is a small share of the rows.
COMMON_ITEMS = 256


def count_total_pairs(item_lists: DataFrame) -> int:
    """Count the pairs within all `items` arrays, including duplicates."""
    size = F.size("items").cast("bigint")
    return item_lists.agg(F.zeroifnull(F.sum(size * (size - 1)))).first()[0] // 2


def build_partner_lists(item_lists: DataFrame) -> DataFrame:
    """Pair each of the sorted, distinct `items` with its predecessors, as (item_b, partners, together=1) rows."""
    entries = item_lists.select(
        "items", F.posexplode("items").alias("before", "item_b")
    ).filter(F.col("before") > 0)
    return entries.select(
        "item_b",
        F.slice("items", 1, F.col("before")).alias("partners"),
        F.lit(1).alias("together"),
    )


def count_cooccurrences(partner_lists: DataFrame, pair_count: int) -> DataFrame:
    """Aggregate `build_partner_lists` output containing about `pair_count` pairs into (item_a, item_b, together).

    Items are ranked from 1 by descending frequency, so each pair is keyed by its less frequent item. Lists are
    shuffled as arrays and exploded in the partition that counts that item's pairs. Only the most frequent items,
    which would cause skew, are pre-aggregated before the shuffle.
    """
    is_hot = F.col("item_b") <= COMMON_ITEMS
    return union_by_name(
        df.select(F.explode("partners").alias("item_a"), "item_b", "together")
        .groupBy("item_a", "item_b")
        .agg(F.sum("together").alias("together"))
        for df in (
            partner_lists.filter(is_hot),
            repartition_by_workload(
                partner_lists.filter(~is_hot), ["item_b"], pair_count
            ),
        )
    )
