"""Running totals, ranks, quantiles and as-of joins that avoid processing a whole key or table in one task.

A standard window sorts all rows of a key in a single task. Here the rows are first split into evenly sized
range partitions. Each range is scanned independently and combined with the aggregate of the preceding ranges.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import drop_missing, union_by_name
from tillstar.storage import materialize

_RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of `value` whose partial results can be re-aggregated or combined pairwise."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> MergeableAggregate:
    """Return a cumulative sum aggregate, which is 0 before the first value."""
    return MergeableAggregate(
        value, F.sum, lambda acc, x: F.coalesce(acc, F.lit(0)) + F.coalesce(x, F.lit(0))
    )


def min_aggregate(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, F.least)


def max_aggregate(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, F.greatest)


def position() -> MergeableAggregate:
    """Return an aggregate that computes the 1-based row number."""
    return total(F.lit(1))


@dataclass(frozen=True)
class Ordered:
    """Rows range-partitioned by `keys`, then `order`. Without keys, the whole table is treated as one group."""

    ranged: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    range_count: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "Ordered":
        # Range boundaries are sampled, so materialize once to give every consumer the same partitioning.
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
        partitioned = materialize(partitioned, "ranges")
        return cls(partitioned, keys, order, range_count=len(partitioned.inputFiles()))

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop(_RANGE_COLUMN)

    def running(self, **aggregates: MergeableAggregate) -> "Ordered":
        """Add each aggregate, computed over the key's rows up to and including the current row."""
        return self._scan(aggregates, Window.currentRow)

    def preceding(self, **aggregates: MergeableAggregate) -> "Ordered":
        """Add each aggregate, computed over the key's rows before the current row."""
        return self._scan(aggregates, -1)

    def _scan(
        self, aggregates: Mapping[str, MergeableAggregate], frame_end: int
    ) -> "Ordered":
        partition_cols = [*self.keys, _RANGE_COLUMN]
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        if self.range_count > 1:
            # Without keys there are only as many window partitions as tasks, so hash collisions would cause skew.
            df = (
                self.ranged
                if self.keys
                else self.ranged.repartitionById(self.range_count, _RANGE_COLUMN)
            )
            with_carry = lookup_join(
                df, F.broadcast(self._carried(aggregates)), partition_cols
            )
        else:
            with_carry = self.ranged.withColumns(
                {f"_carried_{name}": F.lit(None) for name in aggregates}
            )
        cumulative_cols = [
            agg.combine(
                F.col(f"_carried_{name}"), agg.aggregate(agg.value).over(window)
            ).alias(name)
            for name, agg in aggregates.items()
        ]
        return replace(
            self, ranged=with_carry.select(*self.ranged.columns, *cumulative_cols)
        )

    def _carried(self, aggregates: Mapping[str, MergeableAggregate]) -> DataFrame:
        """For each key that continues into a range, compute the aggregates over its preceding ranges.

        Only the first key in a range can have started in an earlier one. The boundary keys, the result and each
        window partition are therefore all bounded in size by the number of shuffle partitions.
        """
        df = self.ranged
        if self.keys:
            boundary_keys = (
                df.groupBy(_RANGE_COLUMN)
                .agg(F.min(F.struct(*self.keys)).alias("key"))
                .select("key.*")
            )
            df = lookup_join(df, F.broadcast(boundary_keys), self.keys, "left_semi")
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(_RANGE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_cols = [
            agg.aggregate(name).over(window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ]
        return (
            df.groupBy(*self.keys, _RANGE_COLUMN)
            .agg(
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
            .select(
                *self.keys,
                _RANGE_COLUMN,
                *carry_cols,
                F.count("*").over(window).alias("_earlier_ranges"),
            )
            .filter(F.col("_earlier_ranges") > 0)
            .drop("_earlier_ranges")
        )


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    probabilities: Mapping[str, Fraction],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute exact quantiles per key, one column per probability, plus the total weight and any `aggregates`.

    `histogram` has one row per key and value. This uses the nearest-rank method without interpolation: the
    quantile for probability p of n values is the value at position ceil(n * p) in ascending order.
    """
    ordered = Ordered.of(histogram, keys, [value_col])
    totals = ordered.rows.groupBy(*keys).agg(F.sum(weight_col).alias("_total"))
    cumulative = lookup_join(
        ordered.running(_reached=total(weight_col)).rows, totals, keys
    )

    def quantile(probability: Fraction) -> Column:
        meets_rank = (
            F.col("_reached") * probability.denominator
            >= F.col("_total") * probability.numerator
        )
        return F.min(F.when(meets_rank, F.col(value_col)))

    quantiles = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    return cumulative.groupBy(*keys).agg(
        F.sum(weight_col).alias(weight_col), *quantiles, *aggregates
    )


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_on: str, right_on: str
) -> DataFrame:
    """Left-join each row to the latest right row with the same key and `right_on <= left_on`.

    Ties on `right_on` are broken by taking the greatest row by the remaining columns, in column order.
    Both sides are unioned and sorted, which avoids a Cartesian product.
    """
    right_cols = [name for name in right.columns if name not in (*keys, right_on)]
    left_cols = [name for name in left.columns if name not in (*keys, left_on)]
    candidates = drop_missing(right, [*keys, right_on]).select(
        *keys,
        F.col(right_on).alias(left_on),
        F.struct(right_on, *right_cols).alias("_offer"),
    )
    # Right rows sort first on ties. The hash lets many left rows with the same `left_on` span several ranges.
    order = [left_on, F.col("_offer").isNull(), F.xxhash64("_offer", *left_cols)]
    merged = Ordered.of(union_by_name([left, candidates]), keys, order).running(
        _match=max_aggregate("_offer")
    )
    return merged.rows.filter(F.col("_offer").isNull()).select(
        *left.columns, "_match.*"
    )
