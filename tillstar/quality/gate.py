"""Data quality gate that checks for required-column nulls, duplicate keys and schema violations in one pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.numbers import sum_if
from tillstar.operators.checks import schema_differences
from tillstar.operators.rows import summary_rows
from tillstar.reporting import SAMPLE_ROWS, log, log_sample
from tillstar.sources.cells import is_type_mismatch, typed_column_names
from tillstar.sources.staged import read_staging_folder
from tillstar.sources.tables import inspect_table
from tillstar.specs import CLEAN_LINES, LINE_KEY, TableSpec
from tillstar.storage import create_empty_dataframe

# Check names, in evaluation order.
CHECKS = (*[f"null_{name}" for name in LINE_KEY], "duplicates", "schema")


class GateFailure(ValueError):
    """Raised when data fails a quality check and must not be loaded."""

    def __init__(self, check: str, violations: int, details: Sequence[str] = ()):
        super().__init__(
            "; ".join([f"Check {check} failed with {violations} violations", *details])
        )
        self.check = check
        self.violations = violations


def count_gate_violations(
    lines_df: DataFrame, by: Sequence[str] = (), extras: Sequence[Column] = ()
) -> DataFrame:
    """Return each check's violation count, `excess_rows` and `row_count`, optionally grouped by `by`.

    `duplicates` counts duplicate keys, and `excess_rows` counts their rows beyond the first. `schema` counts
    rows flagged as `malformed` by the reader. `extras` are additional aggregates over the keys and their
    `copies` count. Everything, including `extras`, is computed with one scan and one shuffle of the keys.
    """
    malformed = F.col("malformed") if "malformed" in lines_df.columns else F.lit(False)
    key_counts_df = lines_df.groupBy(*LINE_KEY, *by).agg(
        F.count("*").alias("copies"), F.count_if(malformed).alias("malformed")
    )
    key_count = F.col("copies")
    return key_counts_df.groupBy(*by).agg(
        *[
            sum_if(F.col(name).isNull(), key_count).alias(f"null_{name}")
            for name in LINE_KEY
        ],
        F.count_if(key_count > 1).alias("duplicates"),
        F.zeroifnull(F.sum("malformed")).alias("schema"),
        F.zeroifnull(F.sum(key_count - 1)).alias("excess_rows"),
        F.zeroifnull(F.sum(key_count)).alias("row_count"),
        *extras,
    )


def _sample_duplicate_keys() -> Column:
    """Build an aggregate that picks the most duplicated key per hash bucket, for a bounded sample without a sort."""
    key_count = F.col("copies")
    bucket = F.pmod(F.xxhash64(*LINE_KEY), F.lit(SAMPLE_ROWS))
    key_struct = F.struct(
        key_count, *[F.col(name).cast("string").alias(name) for name in LINE_KEY]
    )
    top_keys = [
        F.max(F.when((key_count > 1) & (bucket == bucket_id), key_struct))
        for bucket_id in range(SAMPLE_ROWS)
    ]
    return F.array_compact(F.array(*top_keys)).alias("repeated_keys")


@dataclass(frozen=True)
class GateResult:
    """Result of a quality gate run. Includes counts for every check, even if an earlier one failed."""

    counts: Row
    differences: list[str]
    refuse_empty: bool = False

    @property
    def violations(self) -> dict[str, int]:
        """Violation counts by check. Each column that differs from the declared schema adds a schema violation."""
        return {
            check: self.counts[check] + len(self.differences) * (check == "schema")
            for check in CHECKS
        }

    @property
    def failure(self) -> GateFailure | None:
        """The error for the first failed check, or None if all checks passed."""
        for check, count in self.violations.items():
            if count:
                return GateFailure(check, count, self.differences)
        if self.refuse_empty and not self.counts.row_count:
            return GateFailure("not_empty", 1, ["there are no lines to publish"])
        return None


def read_checked_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Read a table for publishing. Raise `GateFailure` if column names, order or types differ from `spec`."""
    df, differences = inspect_table(spark, data_dir, spec)
    if differences:
        raise GateFailure("schema", len(differences), differences)
    return df


def run_gate_checks(
    lines_df: DataFrame,
    source_differences: Sequence[str] = (),
    refuse_empty: bool = False,
) -> GateResult:
    """Run all checks, compare the columns with the declared schema, and log any violations.

    `source_differences` lists the source table's schema differences. No rows are counted if a key column is missing.
    """
    differences = [
        *source_differences,
        *schema_differences(lines_df.drop("malformed").schema, CLEAN_LINES.schema),
    ]
    if not set(LINE_KEY) <= set(lines_df.columns):
        lines_df = create_empty_dataframe(lines_df.sparkSession, CLEAN_LINES.schema)
    counts = count_gate_violations(lines_df, extras=[_sample_duplicate_keys()]).first()
    log.info(
        "Violations in %d lines: %s",
        counts.row_count,
        {check: counts[check] for check in CHECKS},
    )
    for key in counts.repeated_keys:
        log.warning("Repeated key: %s", key.asDict())
    for difference in differences:
        log.warning("Schema difference in %s", difference)
    return GateResult(counts, differences, refuse_empty)


def gate_report(
    lines_df: DataFrame, source_differences: Sequence[str] = ()
) -> DataFrame:
    """Return the `run_gate_checks` result as one row per check, with `passed` and `first_failure` flags."""
    result = run_gate_checks(lines_df, source_differences)
    counts = result.violations
    excess_rows = result.counts.excess_rows
    failed_checks = [check for check in CHECKS if counts[check]]
    check_structs = [
        F.struct(
            F.lit(check_no).alias("check_no"),
            F.lit(check).alias("check_name"),
            F.lit(counts[check]).cast("bigint").alias("violations"),
            F.lit(excess_rows if check == "duplicates" else None)
            .cast("bigint")
            .alias("excess_rows"),
            F.lit(check not in failed_checks).alias("passed"),
            F.lit(check in failed_checks[:1]).alias("first_failure"),
        )
        for check_no, check in enumerate(CHECKS, start=1)
    ]
    return lines_df.sparkSession.tvf.inline(F.array(*check_structs))


def enforce_gate(lines_df: DataFrame, refuse_empty: bool = False) -> int:
    """Raise `GateFailure` for the first failed check. Otherwise return the row count."""
    result = run_gate_checks(lines_df, refuse_empty=refuse_empty)
    if result.failure:
        raise result.failure
    return result.counts.row_count


def validate_staging_folder(spark: SparkSession, staging_dir: str) -> int:
    """Run the quality gate on a folder of staged CSV files and return the row count if it passes."""
    lines_df = read_staging_folder(spark, staging_dir)
    log_sample("Lines to validate", lines_df)
    return enforce_gate(lines_df)


def find_cell_errors(cells_df: DataFrame, spec: TableSpec = CLEAN_LINES) -> DataFrame:
    """What a typed read would hide: a row per unfitting cell, and per record with a wrong number of cells."""

    def build_error(name: str, condition: Column, cell_text: Column) -> Column:
        return F.when(
            condition,
            F.struct(F.lit(name).alias("fault"), cell_text.alias("cell_text")),
        )

    errors = [
        build_error(name, is_type_mismatch(name, spec), F.col(name))
        for name in typed_column_names(spec)
    ]
    errors.append(
        build_error("cell_count", F.col("wrong_cell_count"), F.lit(None).cast("string"))
    )
    passthrough_columns = [
        name
        for name in cells_df.columns
        if name not in (*spec.names, "cell_count", "wrong_cell_count")
    ]
    return cells_df.select(
        *passthrough_columns, F.inline(F.array(*errors)), "cell_count"
    ).filter(F.col("fault").isNotNull())


def type_report(cells_df: DataFrame, spec: TableSpec = CLEAN_LINES) -> DataFrame:
    """Count the non-null cells and type mismatches in each declared column."""
    column_stats = [
        F.struct(
            F.lit(position).alias("column_no"),
            F.lit(name).alias("column_name"),
            F.lit(data_type.simpleString()).alias("declared_type"),
            F.count(name).alias("value_count"),
            F.count_if(is_type_mismatch(name, spec)).alias("unfitting"),
        )
        for position, (name, data_type) in enumerate(spec.columns.items(), start=1)
    ]
    return summary_rows(cells_df, column_stats).withColumn(
        "passed", F.col("unfitting") == 0
    )


def stored_schema_report(stored_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Build the equivalent of `type_report` for a typed table. Declared and stored columns must match by position."""
    column_stats = []
    for position, (declared_field, stored_field) in enumerate(
        zip_longest(spec.schema, stored_df.schema), start=1
    ):
        value = stored_df[position - 1] if stored_field else F.lit(None)
        cast_value = (
            value.cast("string").try_cast(declared_field.dataType)
            if declared_field
            else F.lit(None)
        )
        field_info = {
            "column_name": declared_field and declared_field.name,
            "declared_type": declared_field and declared_field.dataType.simpleString(),
            "stored_name": stored_field and stored_field.name,
            "stored_type": stored_field and stored_field.dataType.simpleString(),
        }
        column_stats.append(
            F.struct(
                F.lit(position).alias("column_no"),
                *[
                    F.lit(text).cast("string").alias(name)
                    for name, text in field_info.items()
                ],
                F.count(value).alias("value_count"),
                (
                    F.count(value)
                    - F.count(value if declared_field == stored_field else cast_value)
                ).alias("unfitting"),
                F.lit(declared_field == stored_field).alias("passed"),
            )
        )
    return summary_rows(stored_df, column_stats)
