"""Exact profiling of raw lines: null counts, value distributions, duplicate keys and date formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillstar.functions.dates import DELIVERY_FORMATS, DateFormats
from tillstar.functions.numbers import is_finite
from tillstar.functions.text import first_matching_label
from tillstar.lines import filter_valid_lines
from tillstar.operators.checks import key_counts
from tillstar.operators.rows import drop_missing, is_complete, summary_rows
from tillstar.specs import CLEAN_LINES, LINE_KEY


def null_profile(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return the row count and per-column null counts `before` and `after` incomplete rows are dropped."""
    stage_stats = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.count_if(stage_filter).alias("row_count"),
            *[
                F.count_if(stage_filter & F.col(name).isNull()).alias(f"{name}_nulls")
                for name in df.columns
            ],
        )
        for stage, stage_filter in {
            "before": F.lit(True),
            "after": is_complete(required),
        }.items()
    ]
    return summary_rows(df, stage_stats)


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's non-null count, distinct count, mode frequency, minimum, maximum and mean.

    Minimum, maximum and mean use finite values for numeric columns and value lengths for all others. Value
    frequencies for all columns are computed in one scan, and every statistic is derived from them.
    """
    frequency = F.col("_copies")

    def build_measure(name: str) -> Column:
        if isinstance(df.schema[name].dataType, NumericType):
            return F.when(
                is_finite(F.col(name).cast("double")), F.col(name).cast("double")
            )
        return F.length(name).cast("double")

    def build_profile(name: str) -> Column:
        non_null_frequency = F.when(F.col(name).isNotNull(), frequency)
        measure_count = F.sum(F.when(build_measure(name).isNotNull(), frequency))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce(F.sum(non_null_frequency), F.lit(0)).alias("value_count"),
            F.count(name).alias("distinct_count"),
            F.coalesce(F.max(non_null_frequency), F.lit(0)).alias("top_count"),
            F.min(build_measure(name)).alias("minimum"),
            F.max(build_measure(name)).alias("maximum"),
            (F.sum(build_measure(name) * frequency) / measure_count).alias("mean"),
        )

    grouping_sets = [[name] for name in df.columns]
    value_counts_df = df.groupingSets(grouping_sets, *df.columns).agg(
        F.count("*").alias("_copies")
    )
    return summary_rows(value_counts_df, map(build_profile, df.columns))


def duplicate_groups(raw_df: DataFrame) -> DataFrame:
    """Return duplicate line keys, showing whether their rows conflict or differ only in date formatting."""
    lines_df = filter_valid_lines(raw_df.withColumn("date_text", F.col("invoice_date")))
    # Parseable date strings for the same timestamp can differ only in the zero-padding of month, day and hour.
    date_text = F.col("date_text")
    padding_flags = [
        date_text.startswith("0"),
        F.substring_index(date_text, "/", -2).startswith("0"),
        date_text.like("% 0_:__"),
    ]
    padding_mask = sum(
        flag.cast("int") * (1 << bit) for bit, flag in enumerate(padding_flags)
    )
    variants_df = lines_df.groupBy(*LINE_KEY, *CLEAN_LINES.attributes).agg(
        F.count("*").alias("row_count"),
        F.bit_or(F.call_function("shiftleft", F.lit(1), padding_mask)).alias(
            "spellings"
        ),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    groups_df = variants_df.groupBy(*LINE_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("variants"),
        F.bit_count(F.bit_or("spellings")).cast("bigint").alias("date_spellings"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )
    return groups_df.filter(F.col("row_count") > 1)


def date_layouts(
    raw_df: DataFrame, formats: DateFormats = DELIVERY_FORMATS
) -> DataFrame:
    """Return each distinct invoice date string with its matching format. Only distinct strings are parsed."""
    date_counts_df = key_counts(
        drop_missing(raw_df, ["invoice_date"]), ["invoice_date"]
    )
    parsed_df = date_counts_df.withColumns(
        {fmt.name: fmt.parse("invoice_date") for fmt in formats}
    )
    format_matches = {fmt.name: F.col(fmt.name).isNotNull() for fmt in formats}
    return parsed_df.select(
        F.col("invoice_date").alias("date_text"),
        first_matching_label(format_matches, "unreadable").alias("layout"),
        F.coalesce(*format_matches).alias("parsed_at"),
        "row_count",
    )
