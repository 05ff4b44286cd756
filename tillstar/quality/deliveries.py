"""Quality checks per delivery. A delivery is the batch of raw rows received on one calendar day."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import day_of, minutes_between
from tillstar.functions.numbers import sum_if, to_wide_decimal
from tillstar.functions.text import first_matching_label
from tillstar.lines import filter_valid_dates, prepare_staging_lines
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import is_complete
from tillstar.operators.scans import exact_quantiles
from tillstar.quality.gate import count_gate_violations
from tillstar.specs import RAW_LINES
from tillstar.storage import materialize, write_table


def validate_deliveries(
    raw_df: DataFrame, staging_path: str, quarantine_path: str
) -> DataFrame:
    """Validate each delivery independently, so one failure does not block the others, and return the results.

    Overwrites `staging_path` with the cleaned lines of passing deliveries and `quarantine_path` with all raw
    rows of failing deliveries. Both tables include delivery_date.
    """
    deliveries_df = raw_df.withColumn("delivery_date", day_of("received_at"))
    cleaned_df = materialize(
        prepare_staging_lines(deliveries_df, within=["delivery_date"]), "cleaned"
    )
    counts_df = deliveries_df.groupBy("delivery_date").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(is_complete(RAW_LINES.required)).alias("complete_rows"),
    )
    violations_df = count_gate_violations(cleaned_df, by=["delivery_date"]).select(
        "delivery_date",
        F.col("row_count").alias("cleaned_rows"),
        F.col("null_invoice_date").alias("null_dates"),
        F.col("duplicates").alias("duplicate_groups"),
    )
    failure_rules = {
        "failed_nulls": F.col("null_dates") > 0,
        "failed_duplicates": F.col("duplicate_groups") > 0,
    }
    metrics_df = counts_df.join(violations_df, "delivery_date", "left").fillna(0)
    results_df = materialize(
        metrics_df.withColumn("verdict", first_matching_label(failure_rules, "passed")),
        "verdicts",
    )

    failed_dates_df = results_df.filter(F.col("verdict") != "passed").select(
        "delivery_date"
    )
    write_table(
        lookup_join(cleaned_df, failed_dates_df, ["delivery_date"], "left_anti"),
        staging_path,
    )
    write_table(
        lookup_join(deliveries_df, failed_dates_df, ["delivery_date"], "left_semi"),
        quarantine_path,
    )
    return results_df


def lag_report(raw_df: DataFrame) -> DataFrame:
    """Report ingestion lag in minutes per invoice day, and how many rows a same-day refresh would miss."""
    lag_minutes = minutes_between(F.col("invoice_date"), F.col("received_at"))
    histogram_df = (
        filter_valid_dates(raw_df)
        .groupBy(day_of("invoice_date").alias("invoice_day"), lag_minutes.alias("lag"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(day_of("received_at") > day_of("invoice_date")).alias(
                "missed_rows"
            ),
        )
    )
    quantiles = {"median_lag": Fraction(1, 2), "p95_lag": Fraction(95, 100)}
    aggregates = [
        sum_if(F.col("lag") < 0, "row_count").alias("early_rows"),
        F.sum("missed_rows").alias("missed_rows"),
        F.max("lag").alias("max_lag"),
    ]
    report_df = exact_quantiles(
        histogram_df, ["invoice_day"], "lag", "row_count", quantiles, aggregates
    )
    return report_df.select(
        "invoice_day", "row_count", "early_rows", "missed_rows", *quantiles, "max_lag"
    )


def drift_alerts(
    raw_df: DataFrame, baseline_days: int = 28, threshold: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Flag each delivery and column whose null rate exceeds the trailing baseline by more than `threshold`."""
    daily_counts_df = raw_df.groupBy(day_of("received_at").alias("delivery_date")).agg(
        F.count("*").alias("row_count"),
        *[F.count_if(F.col(name).isNull()).alias(name) for name in RAW_LINES.names],
    )
    # Each window partition holds only one row per calendar day.
    baseline_window = Window.partitionBy("column_name").orderBy(
        F.unix_date("delivery_date")
    )
    baseline_window = baseline_window.rangeBetween(-baseline_days, -1)
    metrics_df = daily_counts_df.unpivot(
        ["delivery_date", "row_count"], RAW_LINES.names, "column_name", "nulls"
    ).select(
        "*",
        F.sum("nulls").over(baseline_window).alias("past_nulls"),
        F.sum("row_count").over(baseline_window).alias("past_rows"),
    )
    scaled_increase = to_wide_decimal("nulls") * F.col("past_rows") - to_wide_decimal(
        "past_nulls"
    ) * F.col("row_count")
    has_drift = (
        scaled_increase * threshold.denominator
        > to_wide_decimal("row_count") * F.col("past_rows") * threshold.numerator
    )
    return metrics_df.select(
        "delivery_date",
        "column_name",
        "row_count",
        (F.col("nulls") / F.col("row_count")).alias("null_share"),
        (F.col("past_nulls") / F.col("past_rows")).alias("baseline_share"),
        F.coalesce(has_drift, F.lit(False)).alias("alert"),
    )
