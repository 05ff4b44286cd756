"""Incremental loads that update part of the fact table without rewriting the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import month_of
from tillstar.functions.numbers import sum_if
from tillstar.lines import get_distinct_line_keys
from tillstar.operators.bloom import build_bloom_filter, might_contain
from tillstar.sinks.partitioned import PartitionedTable, partition_by_period
from tillstar.specs import LINE_KEY, ORDERS
from tillstar.storage import materialize, release, write_table


def monthly_fact_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the fact table, partitioned by calendar month of the invoice date."""
    return PartitionedTable(
        spark, path, ORDERS, partition_by_period("invoice_date", "month")
    )


def merge_new_orders(raw: DataFrame, fact_table: PartitionedTable) -> DataFrame:
    """Insert and return the lines not already in `fact_table`. Only the affected monthly partitions are read."""
    return fact_table.insert_new(get_distinct_line_keys(raw))


def backfill_months(raw: DataFrame, fact_table: PartitionedTable) -> DataFrame:
    """Overwrite the monthly partitions covered by `raw` with its line keys, and report changes per stored month."""
    incoming = materialize(get_distinct_line_keys(raw), "keys")
    existing = fact_table.read(fact_table.partitions_of(incoming))
    deltas = incoming.withColumn("move", F.lit(1)).unionByName(
        existing.withColumn("move", F.lit(-1))
    )
    delta = F.col("move")
    changes = (
        deltas.groupBy(*LINE_KEY)
        .agg(F.sum(delta).alias("move"))
        .groupBy(month_of("invoice_date").alias("invoice_month"))
        .agg(
            sum_if(delta > 0, delta).alias("rows_added"),
            sum_if(delta < 0, -delta).alias("rows_removed"),
        )
        .withColumn("replaced", F.lit(True))
    )

    def get_monthly_counts(count_col: str) -> DataFrame:
        return (
            fact_table.sizes()
            .select(F.to_date("partition"), "row_count")
            .toDF("invoice_month", count_col)
        )

    # This part of the report reads the existing partitions, so materialize it before they are overwritten.
    before = materialize(
        get_monthly_counts("rows_before").join(changes, "invoice_month", "full"),
        "changes",
    )
    fact_table.replace_partitions(incoming)
    release(incoming)
    report = (
        get_monthly_counts("rows_after")
        .join(before, "invoice_month", "left")
        .fillna(0)
        .fillna(False)
    )
    return report.select(
        "invoice_month",
        "replaced",
        "rows_before",
        "rows_after",
        "rows_added",
        "rows_removed",
    )


def write_loaded_lines_filter(orders: DataFrame, path: str) -> None:
    """Write a Bloom filter of the published facts, using about 1.5 bytes per line."""
    write_table(build_bloom_filter(ORDERS.conform(orders), LINE_KEY), path)


def flag_maybe_loaded_lines(raw: DataFrame, path: str) -> DataFrame:
    """Add maybe_loaded to each incoming line key using only the stored Bloom filter, with no false negatives."""
    bloom_filter = raw.sparkSession.read.parquet(path)
    return might_contain(
        ORDERS.conform(get_distinct_line_keys(raw)),
        bloom_filter,
        LINE_KEY,
        "maybe_loaded",
    )
