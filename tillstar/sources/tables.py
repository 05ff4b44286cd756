"""Read the shop's source tables, stored in one folder as `<name>.parquet` files or subfolders."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from tillstar.lines import clean_lines
from tillstar.operators.checks import schema_differences
from tillstar.specs import INVOICE_LINES, STAR_TABLES, TIMESTAMP_NTZ, TableSpec
from tillstar.storage import create_empty_dataframe

BATCH_BYTES = 64 << 30


def table_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{spec.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema, so that no files are read until an action runs."""
    return spark.read.schema(spec.schema).parquet(table_path(data_dir, spec))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Read a table with the merged schema of its files. Timestamps are read as TIMESTAMP_NTZ, as elsewhere."""
    stored_schema = (
        spark.read.option("mergeSchema", True)
        .parquet(table_path(data_dir, spec))
        .schema
    )
    fields = [
        StructField(
            field.name,
            TIMESTAMP_NTZ if field.dataType == TimestampType() else field.dataType,
        )
        for field in stored_schema
    ]
    return spark.read.schema(StructType(fields)).parquet(table_path(data_dir, spec))


def inspect_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> tuple[DataFrame, list[str]]:
    """Return the rows cast to the declared schema on a best-effort basis, and a list of schema differences."""
    try:
        stored_df = read_with_inferred_schema(spark, data_dir, spec)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return create_empty_dataframe(spark, spec.schema), [
            f"{spec.name}: its files disagree on the type of a column"
        ]
    column_exprs = {
        name: F.col(name) if name in stored_df.columns else F.lit(None)
        for name in spec.names
    }
    conformed_df = stored_df.select(
        *[
            expr.try_cast(spec.columns[name]).alias(name)
            for name, expr in column_exprs.items()
        ]
    )
    return conformed_df, [
        f"{spec.name} {difference}"
        for difference in schema_differences(stored_df.schema, spec.schema)
    ]


def read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(read_table(spark, data_dir, INVOICE_LINES))


def read_star_schema(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the published orders, stock and customers tables, in that order."""
    return [read_table(spark, data_dir, spec) for spec in STAR_TABLES]


def stream_files(
    spark: SparkSession, location: str, spec: TableSpec, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that arrive at `location`, in micro-batches of about `batch_bytes`."""
    return (
        spark.readStream.schema(spec.schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(location)
    )


def stream_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Stream a source table, using a glob because the file stream source does not accept a single-file path."""
    return stream_files(spark, f"{data_dir}/{{{spec.name}}}.parquet", spec)
