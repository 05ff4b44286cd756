"""Projections, filters and deduplication."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def is_complete(required_cols: Sequence[str]) -> Column:
    return all_of(F.col(name).isNotNull() for name in required_cols)


def is_first_in_partition() -> Column:
    """True for the first row of each partition. The low 33 bits of a row ID are its offset in the partition."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0


def drop_missing(rows: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in a required column. Unlike `dropna`, this allows predicate pushdown and keeps NaN."""
    return rows.filter(is_complete(required_cols))


def rename_positional(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the columns by position."""
    if len(names) != len(rows.columns):
        raise ValueError(
            f"Got {len(names)} names for the {len(rows.columns)} columns {rows.columns}."
        )
    return rows.toDF(*names)


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but `expr` is evaluated once per row regardless of how it is used downstream.

    Catalyst inlines a projected expression into every filter that references it. A generator prevents this.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def summary_rows(rows: DataFrame, summaries: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates in `summaries`, all computed in a single pass over `rows`."""
    return rows.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def _rank_within(keys: Sequence[str], order: Sequence[Column | str]) -> Column:
    sort_cols = [
        F.asc_nulls_last(col) if isinstance(col, str) else col for col in order
    ]
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first `n` rows per key, ranked in `rank_col`. Column names in `order` sort ascending, nulls last.

    Spark plans a limit on `row_number` as a partial group limit before the shuffle (for `n` up to
    1,000), so even a skewed key shuffles at most `n` rows per input partition.
    """
    return rows.withColumn(rank_col, _rank_within(keys, order)).filter(
        F.col(rank_col) <= n
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order`. Unlike `dropDuplicates`, this is deterministic."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def flag_repeats(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], flag_col: str
) -> DataFrame:
    """Keep every row, and set `flag_col` on all but the one that `first_per_key` would keep.

    Rows are first ranked within their input partition, using its ID as a salt. Only the top row per key from
    each partition is then ranked globally, so the duplicates of a skewed key are never all sent to one task.
    """
    global_salt = -1
    is_first = _rank_within([*keys, "_heat"], order) == 1
    return (
        rows.withColumn("_heat", F.spark_partition_id())
        .withColumn("_heat", F.when(is_first, global_salt).otherwise(F.col("_heat")))
        .withColumn(flag_col, ~(is_first & (F.col("_heat") == global_salt)))
        .drop("_heat")
    )


def first_rows(rows: DataFrame, n: int) -> DataFrame:
    """Return the first `n` rows sorted by all columns, as a preview that does not depend on partitioning."""
    return rows.orderBy(*[F.asc_nulls_last(name) for name in rows.columns]).limit(n)
