"""Constraint checks. Each scans its table once and returns a report; the caller handles any violations."""

from collections.abc import Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillstar.functions.numbers import sum_if
from tillstar.operators.rows import any_of, summary_rows


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls, returning one row per column with column_name, null_count and passed."""
    counts = df.agg(*[F.count_if(F.col(name).isNull()).alias(name) for name in columns])
    report = counts.unpivot([], list(columns), "column_name", "null_count")
    return report.withColumn("passed", F.col("null_count") == 0)


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row_count for each key. Nulls are treated as equal."""
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"))


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row_count."""
    return key_counts(df, keys).filter(F.col("row_count") > 1)


def uniqueness_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with duplicate_groups (duplicate keys), excess_rows (rows beyond the first per key) and passed."""
    row_count = F.col("row_count")
    report = key_counts(df, keys).agg(
        F.count_if(row_count > 1).alias("duplicate_groups"),
        sum_if(row_count > 1, row_count - 1).alias("excess_rows"),
    )
    return report.withColumn("passed", F.col("duplicate_groups") == 0)


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the null and duplicate values of a key column as key_value (a string), problem and row_count."""
    is_null = F.col(key).isNull()
    return (
        key_counts(df, [key])
        .filter(is_null | (F.col("row_count") > 1))
        .select(
            F.col(key).cast("string").alias("key_value"),
            F.when(is_null, "null").otherwise("repeated").alias("problem"),
            "row_count",
        )
    )


def is_too_long(max_lengths: Mapping[str, int]) -> Column:
    """Return whether any column exceeds its maximum length in code points. The result is never null."""
    return F.coalesce(
        any_of(F.length(name) > limit for name, limit in max_lengths.items()),
        F.lit(False),
    )


def length_report(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return one row per column in `max_lengths` with column_name, max_allowed, value_count, too_long and longest."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(limit).alias("max_allowed"),
            F.count(name).alias("value_count"),
            F.count_if(F.length(name) > limit).alias("too_long"),
            F.max(F.length(name)).alias("longest"),
        )
        for name, limit in max_lengths.items()
    ]
    return summary_rows(df, column_stats)


def schema_differences(
    actual: StructType, expected: StructType, check_nullability: bool = False
) -> list[str]:
    """Compare schemas by position and return one message for each column whose name or type differs.

    The nullability check is opt-in, because file sources report every column as nullable.
    """

    def format_field(field: StructField | None) -> str:
        if field is None:
            return "nothing"
        suffix = " not null" if check_nullability and not field.nullable else ""
        return f"{field.name} {field.dataType.simpleString()}{suffix}"

    return [
        f"column {position}: expected {format_field(expected_field)}, found {format_field(actual_field)}"
        for position, (actual_field, expected_field) in enumerate(
            zip_longest(actual, expected), start=1
        )
        if format_field(actual_field) != format_field(expected_field)
    ]
