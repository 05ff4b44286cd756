"""Streaming jobs that consume raw invoice lines."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import STANDARD, hours, time_bucket, start_of_hour
from tillstar.lines import (
    deduplicate_lines,
    is_return,
    is_sale,
    rejection_reason,
    filter_valid_lines,
)
from tillstar.operators.joins import lookup_join, salted_lookup
from tillstar.operators.rows import (
    first_per_key,
    is_complete,
    with_column_evaluated_once,
)
from tillstar.plans.star import labelled_rows
from tillstar.sinks.partitioned import Partitioning, partition_by_period
from tillstar.specs import (
    BIGINT,
    CLEAN_LINES,
    CUSTOMERS,
    INVOICE_LINES,
    LINE_KEY,
    ORDERS,
    STOCK,
    STRING,
    TIMESTAMP_NTZ,
    TableSpec,
)
from tillstar.storage import cached
from tillstar.streaming.job import DEFAULT_LAYOUT, StreamJob, TableLayout


class LineCleaner(StreamJob):
    """Stages each valid line exactly once, even if it is duplicated or late, and quarantines invalid rows."""

    QUARANTINE = TableSpec("quarantine", {**INVOICE_LINES.columns, "reason": STRING})

    def __init__(
        self, spark: SparkSession, target: str, layout: TableLayout = DEFAULT_LAYOUT
    ):
        super().__init__(spark, target)
        self.staged = self.table(CLEAN_LINES, layout.by_time("invoice_date"))
        self.quarantine = self.log(self.QUARANTINE)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = with_column_evaluated_once(
            batch_df, "parsed_date", STANDARD.parse("invoice_date")
        )
        with cached(
            parsed_df.withColumn("reason", rejection_reason(F.col("parsed_date")))
        ) as checked_df:
            self.quarantine.write(
                checked_df.filter(F.col("reason").isNotNull()), batch_id
            )
            valid_df = checked_df.filter(F.col("reason").isNull()).withColumn(
                "invoice_date", F.col("parsed_date")
            )
            self.staged.insert_missing(
                deduplicate_lines(valid_df.select(*CLEAN_LINES.names))
            )

    def result(self) -> DataFrame:
        return self.staged.read()


class StarUpkeep(StreamJob):
    """Inserts new facts and upserts the latest product and customer attributes (SCD Type 1).

    Each dimension row stores its invoice timestamp, so late-arriving lines cannot overwrite newer values.
    """

    def __init__(
        self, spark: SparkSession, target: str, layout: TableLayout = DEFAULT_LAYOUT
    ):
        super().__init__(spark, target)
        self.orders = self.table(ORDERS, layout.by_time("invoice_date"))
        self.dimensions = [
            (spec, self.keyed_table(spec.extended(invoice_date=TIMESTAMP_NTZ), layout))
            for spec in (STOCK, CUSTOMERS)
        ]

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            filter_valid_lines(batch_df.select(*CLEAN_LINES.names))
        ) as lines_df:
            self.orders.insert_missing(lines_df.select(*LINE_KEY).distinct())
            for spec, table in self.dimensions:
                keep_latest = partial(
                    first_per_key,
                    keys=spec.key,
                    order=[F.desc("invoice_date"), *spec.attributes],
                )
                table.merge(str(batch_id), lines_df, keep_latest)

    def result(self) -> DataFrame:
        dimensions = {
            spec.name: table.read().select(*spec.names)
            for spec, table in self.dimensions
        }
        return labelled_rows({ORDERS.name: self.orders.read(), **dimensions})


class HourlySales(StreamJob):
    """Aggregates deduplicated lines by invoice hour and product.

    Rows more than `grace_hours` late go to a separate table. Lateness is measured from each row's
    `invoice_date` to its `received_at`, because a watermark would depend on arrival order.
    """

    TOTALS = TableSpec(
        "hourly_sales",
        {
            "hour_start": TIMESTAMP_NTZ,
            "stock_code": STRING,
            "line_count": BIGINT,
            "units_sold": BIGINT,
            "units_returned": BIGINT,
        },
        key=("hour_start", "stock_code"),
    )

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        grace_hours: int = 72,
        layout: TableLayout = DEFAULT_LAYOUT,
    ):
        super().__init__(spark, target)
        self.grace_hours = grace_hours
        self.counted = self.ledger(
            replace(ORDERS, name="counted_lines"), layout.by_time("invoice_date")
        )
        self.totals = self.table(self.TOTALS, layout.by_time("hour_start"))
        self.late = self.log(
            replace(CLEAN_LINES.extended(received_at=TIMESTAMP_NTZ), name="late_lines")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_on_time = F.col("received_at") <= F.col("invoice_date") + hours(
            self.grace_hours
        )
        lines_df = filter_valid_lines(batch_df)
        self.late.write(lines_df.filter(~is_on_time), batch_id)
        new_lines_df = self.counted.admit(
            lines_df.filter(is_on_time).select(*LINE_KEY).distinct(), batch_id
        )
        quantity = F.col("quantity").cast("bigint")
        increments_df = new_lines_df.select(
            start_of_hour("invoice_date").alias("hour_start"),
            "stock_code",
            F.lit(1).alias("line_count"),
            F.greatest(quantity, F.lit(0)).alias("units_sold"),
            F.greatest(-quantity, F.lit(0)).alias("units_returned"),
        )
        self.totals.merge(str(batch_id), increments_df, self._summed)

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.TOTALS.key).agg(
            *[F.sum(name).alias(name) for name in self.TOTALS.attributes]
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class QualityMonitor(StreamJob):
    """Counts data quality failures in 24-hour arrival-time windows that slide every 6 hours.

    State grows by only four rows a day, so this uses Spark's windowed aggregation without a watermark. Adaptive
    skew handling is unavailable in stateful streams, so the dimension joins are salted instead.
    """

    output_mode = "update"

    COUNTS = (
        "row_count",
        "incomplete_rows",
        "bad_dates",
        "unknown_stock",
        "unknown_customers",
    )
    WINDOWS = TableSpec(
        "window_counts",
        {"window_start": TIMESTAMP_NTZ, **dict.fromkeys(COUNTS, BIGINT)},
    )

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        stock_df: DataFrame,
        customers_df: DataFrame,
        salts: int = 16,
    ):
        super().__init__(spark, target)
        self.dimensions = {"stock_code": stock_df, "customer_id": customers_df}
        self.salts = salts
        self.windows = self.table(
            self.WINDOWS, partition_by_period("window_start", "month")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        failure_flags = {
            "incomplete_rows": ~is_complete(LINE_KEY),
            "bad_dates": F.col("invoice_date").isNotNull()
            & STANDARD.parse("invoice_date").isNull(),
        }
        lines_df = stream_df.select(*LINE_KEY, "received_at")
        for flag, (join_key, dimension_df) in zip(
            ("unknown_stock", "unknown_customers"), self.dimensions.items()
        ):
            known_keys_df = (
                dimension_df.select(join_key)
                .distinct()
                .withColumn(f"known_{join_key}", F.lit(True))
            )
            lines_df = salted_lookup(lines_df, known_keys_df, [join_key], self.salts)
            failure_flags[flag] = (
                F.col(join_key).isNotNull() & F.col(f"known_{join_key}").isNull()
            )
        return (
            lines_df.withColumns(failure_flags)
            .groupBy(F.window("received_at", "24 hours", "6 hours"))
            .agg(
                F.count("*").alias("row_count"),
                *[F.count_if(flag).alias(flag) for flag in failure_flags],
            )
            .select(F.col("window.start").alias("window_start"), *self.COUNTS)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        keep_highest_count = partial(
            first_per_key, keys=["window_start"], order=[F.desc("row_count")]
        )
        with cached(batch_df):
            self.windows.merge(str(batch_id), batch_df, keep_highest_count)

    def result(self) -> DataFrame:
        return self.windows.read()


class UnmatchedReturns(StreamJob):
    """Flags returns with no purchase for the same customer and product in the preceding `within_hours`.

    Rows are assigned to time buckets (`slot`) of that length. A return only needs checking against the first
    purchase in its own bucket and the last in the previous one, so only min and max purchase timestamps are
    stored. A late-arriving purchase that matches clears the flag.
    """

    HOLDING = ("customer_id", "stock_code", "slot")
    PURCHASES = TableSpec(
        "purchase_times",
        {
            "customer_id": BIGINT,
            "stock_code": STRING,
            "slot": BIGINT,
            "first_at": TIMESTAMP_NTZ,
            "last_at": TIMESTAMP_NTZ,
        },
    )

    def __init__(self, spark: SparkSession, target: str, within_hours: int = 720):
        super().__init__(spark, target)
        self.within_hours = within_hours
        self.slot = time_bucket("invoice_date", within_hours * 60)
        self.purchases = self.table(
            self.PURCHASES, Partitioning("period", F.col("slot"))
        )
        self.flagged = self.table(
            replace(ORDERS, name="unmatched_returns"), Partitioning("period", self.slot)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            filter_valid_lines(batch_df.select(*LINE_KEY)).withColumn("slot", self.slot)
        ) as lines_df:
            # Only the min and max timestamps are used, so appending a replayed batch does not change the result.
            time_bounds = F.min("invoice_date").alias("first_at"), F.max(
                "invoice_date"
            ).alias("last_at")
            self.purchases.append(
                lines_df.filter(is_sale()).groupBy(*self.HOLDING).agg(*time_bounds)
            )
            affected_partitions = self.purchases.partitions_of(lines_df)

            def shift_slots(*offsets: int) -> set[str]:
                return {
                    str(int(slot) + offset)
                    for slot in affected_partitions
                    for offset in offsets
                }

            # New purchases can match returns up to one bucket later, and every return also needs its previous bucket.
            returns_df = lines_df.filter(is_return()).drop("slot")
            purchases_df = self.purchases.read(shift_slots(-1, 0, 1))
            self.flagged.rewrite(
                str(batch_id),
                shift_slots(0, 1),
                lambda stored_df: self._unmatched(
                    returns_df.unionByName(stored_df), purchases_df
                ),
            )

    def _unmatched(self, returns_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
        returns_df = returns_df.distinct().withColumn("slot", self.slot)
        offset = F.col("ahead")
        return_time = F.col("invoice_date")
        candidates_df = purchases_df.withColumn(
            "ahead", F.explode(F.lit([0, 1]))
        ).withColumn("slot", F.col("slot") + offset)
        purchase_bounds_df = (
            lookup_join(
                candidates_df,
                returns_df.select(*self.HOLDING).distinct(),
                self.HOLDING,
                "left_semi",
            )
            .groupBy(*self.HOLDING)
            .agg(
                F.min(F.when(offset == 0, F.col("first_at"))).alias("first_within"),
                F.max(F.when(offset == 1, F.col("last_at"))).alias("last_before"),
            )
        )
        is_matched = (F.col("first_within") <= return_time) | (
            F.col("last_before") >= return_time - hours(self.within_hours)
        )
        return lookup_join(returns_df, purchase_bounds_df, self.HOLDING).filter(
            ~is_matched.eqNullSafe(True)
        )

    def result(self) -> DataFrame:
        return self.flagged.read()
