"""Read staged lines (headerless CSV with the eight line columns in order) from a folder or a table of records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.csv_text import extract_single_record, strip_byte_order_mark
from tillstar.operators.rows import with_column_evaluated_once
from tillstar.sources.cells import split_record_cells, cast_cells
from tillstar.sources.csv_files import read_csv_typed
from tillstar.specs import CLEAN_LINES


def read_staging_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a staging folder into typed lines with a `malformed` flag."""
    return read_csv_typed(spark, folder, CLEAN_LINES)


def parse_staged_cells(records_df: DataFrame) -> DataFrame:
    """Split the CSV record in each row's `csv_text` into cells, skipping empty lines."""
    record = extract_single_record(strip_byte_order_mark(F.col("csv_text")))
    non_empty_df = with_column_evaluated_once(records_df, "record", record).filter(
        F.col("record") != ""
    )
    return split_record_cells(non_empty_df.drop("csv_text"), CLEAN_LINES)


def staged_lines(records_df: DataFrame) -> DataFrame:
    """Parse a table of staged records into typed lines with a `malformed` flag."""
    return cast_cells(parse_staged_cells(records_df.select("csv_text")), CLEAN_LINES)
