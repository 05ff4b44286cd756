"""Full refreshes of the star schema: clean, stage, validate, then replace the three tables.

The variants differ in how they handle invalid input. `refresh_star` raises, `refresh_if_valid` reports the
failure and keeps the existing tables, and `refresh_with_quarantine` publishes only the valid rows. These three
write all tables before replacing any. `resumable_refresh` replaces one table at a time and checkpoints its
progress, so a restart loads the remaining tables.

Empty input is more likely to mean a failed download than no sales. With `refuse_empty`, each refresh treats
it as a quality gate failure.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import STANDARD, STANDARD_ONLY, DateFormats
from tillstar.lines import clean_lines, prepare_staging_lines, rejection_reason
from tillstar.operators.checks import key_counts
from tillstar.operators.rows import flag_repeats, union_by_name
from tillstar.plans.star import publish_star, row_counts, table_rows
from tillstar.plans.steps import run_steps
from tillstar.quality.gate import enforce_gate, run_gate_checks
from tillstar.reporting import NullCountObserver, log, log_sample
from tillstar.sinks.csv_files import read_back, write_csv
from tillstar.sinks.warehouse import Warehouse
from tillstar.sources.archives import (
    extract_archive_chunks,
    parse_chunks,
    read_archives,
    find_unreadable_archives,
)
from tillstar.sources.csv_files import read_csv_typed
from tillstar.specs import CLEAN_LINES, LINE_KEY, RAW_LINES, STAR_TABLES, TableSpec
from tillstar.storage import materialize, release, write_table


def write_staging_folder(lines_df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `lines_df` as headerless CSV and read it back. Only empty strings change, to null."""
    write_csv(lines_df.select(*CLEAN_LINES.names), path)
    return read_back(lines_df.sparkSession, path, CLEAN_LINES)


def stage_as_csv(
    raw_df: DataFrame, path: str, formats: DateFormats = STANDARD_ONLY
) -> DataFrame:
    """Clean raw lines, stage them as headerless CSV, then read back and return the staged data."""
    null_observer = NullCountObserver(raw_df, RAW_LINES.required)
    log_sample("Raw lines", raw_df)
    staged_df = write_staging_folder(
        prepare_staging_lines(null_observer.rows, formats), path
    )
    null_observer.report()
    log_sample("Staged lines", staged_df)
    return staged_df


def stage_csv_files(
    spark: SparkSession,
    source: str,
    staging_dir: str,
    formats: DateFormats = STANDARD_ONLY,
    **csv_options,
) -> DataFrame:
    """Run `stage_as_csv` on raw CSV files with a header, logging the number of malformed records."""
    return stage_as_csv(
        read_csv_typed(spark, source, RAW_LINES, header=True, **csv_options),
        staging_dir,
        formats,
    )


def stage_as_parquet(
    raw_df: DataFrame, path: str, formats: DateFormats = STANDARD_ONLY
) -> DataFrame:
    """Clean raw lines and stage them as Parquet, enabling column pruning for the quality gate and each load."""
    null_observer = NullCountObserver(
        raw_df.select(*RAW_LINES.names), RAW_LINES.required
    )
    staged_df = write_table(prepare_staging_lines(null_observer.rows, formats), path)
    null_observer.report()
    log_sample("Staged lines", staged_df)
    return staged_df


def refresh_star(
    raw_df: DataFrame,
    staging_dir: str,
    warehouse: Warehouse,
    formats: DateFormats = STANDARD_ONLY,
    refuse_empty: bool = False,
) -> None:
    """Stage and publish raw lines. Failed validation raises `GateFailure` before any live table is modified."""
    staged_df = stage_as_parquet(raw_df, f"{staging_dir}/lines", formats)
    line_count = enforce_gate(staged_df, refuse_empty)
    publish_star(staged_df, warehouse)
    log.info("Published %d lines", line_count)


def refresh_from_archives(
    spark: SparkSession,
    source: str,
    staging_dir: str,
    warehouse: Warehouse,
    formats: DateFormats = STANDARD_ONLY,
    refuse_empty: bool = False,
) -> None:
    """Run the daily `refresh_star` on the archives at `source`, recording unreadable ones under `staging_dir`."""
    archives_df = read_archives(spark, source)
    chunks_df = materialize(extract_archive_chunks(archives_df), "pieces")
    unreadable_df = find_unreadable_archives(archives_df.drop("content"), chunks_df)
    log_sample(
        "Some unreadable archives",
        write_table(unreadable_df, f"{staging_dir}/unreadable_archives"),
    )
    refresh_star(parse_chunks(chunks_df), staging_dir, warehouse, formats, refuse_empty)
    release(chunks_df)


def refresh_if_valid(
    raw_df: DataFrame,
    staging_dir: str,
    warehouse: Warehouse,
    refuse_empty: bool = False,
) -> DataFrame:
    """Replace live tables only if validation passes. Return the before, candidate and after row counts per table."""
    staged_df = stage_as_parquet(raw_df, f"{staging_dir}/lines")
    gate_result = run_gate_checks(staged_df, refuse_empty=refuse_empty)
    counts_before = row_counts(warehouse)
    if gate_result.failure:
        log.warning("The tables stay as they are: %s", gate_result.failure)
    else:
        publish_star(staged_df, warehouse)
    counts_after = row_counts(warehouse)
    return union_by_name(
        table_rows(staged_df, spec).select(
            F.lit(spec.name).alias("table_name"),
            F.lit(counts_before[spec.name]).cast("bigint").alias("rows_before"),
            F.count("*").alias("candidate_rows"),
            F.lit(counts_after[spec.name]).cast("bigint").alias("rows_after"),
            F.lit(gate_result.counts.null_invoice_date)
            .cast("bigint")
            .alias("null_dates"),
            F.lit(gate_result.counts.duplicates)
            .cast("bigint")
            .alias("duplicate_groups"),
            F.lit(gate_result.failure is None).alias("published"),
        )
        for spec in STAR_TABLES
    )


def refresh_with_quarantine(
    raw_df: DataFrame,
    quarantine_path: str,
    warehouse: Warehouse,
    refuse_empty: bool = False,
) -> DataFrame:
    """Publish valid lines and write rejected rows, unchanged, to `quarantine_path` with a rejection reason.

    Returns the quarantined rows. Every input row is either quarantined or published as a fact.
    """
    parsed_df = raw_df.withColumn("parsed_date", STANDARD.parse("invoice_date"))
    dedup_key = ["parsed_date" if name == "invoice_date" else name for name in LINE_KEY]
    # Order by the attributes, then break ties on the remaining columns so deduplication is deterministic.
    order_by = [
        *[name for name in raw_df.columns if name not in LINE_KEY],
        "invoice_date",
    ]
    reason = F.coalesce(
        rejection_reason(F.col("parsed_date")), F.when(F.col("repeated"), "duplicate")
    )
    flagged_df = materialize(
        flag_repeats(parsed_df, dedup_key, order_by, "repeated").withColumn(
            "reason", reason
        ),
        "judged",
    )

    rejected_df = write_table(
        flagged_df.filter(F.col("reason").isNotNull()).select(
            *raw_df.columns, "reason"
        ),
        quarantine_path,
    )
    valid_df = flagged_df.filter(F.col("reason").isNull()).withColumn(
        "invoice_date", F.col("parsed_date")
    )
    enforce_gate(valid_df.select(*CLEAN_LINES.names), refuse_empty)
    publish_star(valid_df, warehouse)
    release(flagged_df)
    log.info("Quarantined: %s", dict(key_counts(rejected_df, ["reason"]).collect()))
    log.info("Published: %s", row_counts(warehouse))
    return rejected_df


def resumable_refresh(
    raw_df: DataFrame,
    run_dir: str,
    warehouse: Warehouse,
    stop_after: str | None = None,
    retry_delay: float = 0,
    refuse_empty: bool = False,
) -> bool:
    """Stage, validate and publish the clean lines in steps. Return whether all three tables are written.

    `run_dir` holds the staged lines and step completion markers. Reuse the directory to resume a run, and
    use a new one for the next refresh. `stop_after` names a step after which to pause: `stage`, `validate`
    or a table name.
    """
    spark = raw_df.sparkSession
    staging_path = f"{run_dir}/lines"

    def read_staged_lines() -> DataFrame:
        return spark.read.schema(CLEAN_LINES.schema).parquet(staging_path)

    def load_table(spec: TableSpec) -> None:
        warehouse.overwrite(spec, table_rows(read_staged_lines(), spec))

    steps = {
        "stage": lambda: write_table(clean_lines(raw_df), staging_path),
        "validate": lambda: enforce_gate(read_staged_lines(), refuse_empty),
        **{spec.name: partial(load_table, spec) for spec in STAR_TABLES},
    }
    is_complete = run_steps(
        spark, f"{run_dir}/finished", steps, stop_after, retry_delay
    )
    log.info(
        "The refresh %s",
        "succeeded" if is_complete else f"is paused after {stop_after}",
    )
    return is_complete
