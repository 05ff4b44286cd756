"""Parallel CSV writers. Spaces, quotes, backslashes and line breaks are preserved in a round trip."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillstar.functions.csv_text import render_record
from tillstar.functions.dates import STAGED_OUTPUT_PATTERN
from tillstar.operators.rows import is_first_in_partition
from tillstar.sources.cells import cast_cells
from tillstar.specs import STRING, TableSpec

CRLF = "\r\n"

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": STAGED_OUTPUT_PATTERN,
    "lineSep": "\n",
}


def write_csv(
    df: DataFrame, path: str, header: bool = False, files: int | None = None
) -> None:
    """Overwrite `path` with CSV, one file per task. Set `files` only if a consumer needs a specific file count."""
    if files:
        df = df.repartition(files)
    df.write.mode("overwrite").options(header=header, **_DIALECT).csv(path)


def export_csv(df: DataFrame, path: str, headers: Mapping[str, str]) -> None:
    """Overwrite `path` with CRLF files for external consumers. `headers` maps column names to header labels.

    With a CRLF separator, Spark's CSV writer also rewrites line breaks inside values. To avoid that, records are
    rendered with Spark expressions and written as text, with the header prepended to each partition.
    """
    records = df.select(
        render_record([F.col(name) for name in headers]).alias("record")
    )
    # Spark's first task writes a file even if it has no rows. The placeholder ensures that file has a header.
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).cast("string").alias("record")
    )
    header = render_record([F.lit(label) for label in headers.values()])
    text = placeholder.union(records).select(
        F.concat_ws(CRLF, F.when(is_first_in_partition(), header), "record")
    )
    text.write.mode("overwrite").options(lineSep=CRLF, maxRecordsPerFile=0).text(path)


def read_back(
    spark: SparkSession, path: str, spec: TableSpec, exported: bool = False
) -> DataFrame:
    """Read the output of `write_csv`, or of `export_csv` if `exported` is set, preserving NaN and infinite values.

    These files have a known line ending and each fits in one task, so Spark's native CSV source can read them
    without Python workers. Use `sources.csv_files` for any other files.
    """
    string_schema = StructType([StructField(name, STRING) for name in spec.names])
    options = {
        "escape": '"',
        "multiLine": True,
        "header": exported,
        "lineSep": CRLF if exported else "\n",
    }
    cells = (
        spark.read.schema(string_schema)
        .options(**options)
        .csv(path)
        .withColumn("wrong_cell_count", F.lit(False))
    )
    return cast_cells(cells, spec, non_finite=True).drop("malformed")
