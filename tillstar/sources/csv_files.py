"""Read CSV files using the same dialect as the records stored in tables and archives.

Spark's CSV source either splits a file at line breaks inside cells or cannot split it at all, and it expects uniform
line endings. Here, Python only splits files into chunks at record boundaries, and Spark expressions parse them.
"""

from collections.abc import Callable
from functools import partial
from itertools import groupby, pairwise

from pyarrow.fs import FileInfo, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.csv_text import cell_value, split_cells, split_records
from tillstar.sources.cells import split_record_cells, cast_cells
from tillstar.sources.files import (
    assign_tasks_by_size,
    list_files,
    map_tasks,
    compute_bytes_per_task,
)
from tillstar.sources.record_pieces import (
    SplitPoint,
    file_pieces,
    scan_span_quote_states,
)
from tillstar.specs import EXTERNAL_NAMES, RAW_LINES, TableSpec

# Files with these extensions are not split. Each is decompressed on read by a single task.
COMPRESSED_EXTENSIONS = (".bz2", ".gz", ".lz4", ".zst")


def is_csv(path: str) -> bool:
    return path.lower().endswith(".csv")


def is_data(path: str) -> bool:
    """Return whether `path` is a data file rather than a marker, checksum or uncommitted task output."""
    parts = path.split("/")
    return "_temporary" not in parts and (
        is_csv(path) or not any(part.startswith(("_", ".")) for part in parts)
    )


def read_records(
    spark: SparkSession,
    location: str,
    encoding: str = "UTF-8",
    wanted: Callable[[str], bool] = is_data,
) -> DataFrame:
    """Read (path, is_first, record) from the file at `location` or the `wanted` files under it, skipping empty lines."""
    if '",\r\n'.encode(encoding) != b'",\r\n':
        raise ValueError(
            f"{encoding} does not write quotes, commas and line breaks as ASCII does."
        )
    fs, file_infos = list_files(spark, location, wanted)
    bytes_per_task = compute_bytes_per_task(spark, file_infos)
    split_points = _compute_split_points(spark, fs, file_infos, bytes_per_task)
    spans = [
        (entry, span)
        for entry in file_infos
        for span in list(pairwise(split_points.get(entry.path, ()))) or [None]
    ]
    sizes = [
        span[1].position - span[0].position if span else entry.size
        for entry, span in spans
    ]
    tasks = [
        [(entry.path, span, encoding) for _, (entry, span) in group]
        for _, group in groupby(
            zip(assign_tasks_by_size(sizes, bytes_per_task), spans),
            key=lambda pair: pair[0],
        )
    ]
    chunks = map_tasks(
        spark,
        tasks,
        partial(file_pieces, fs),
        "path string, opens_file boolean, piece string",
    )
    records = chunks.select(
        "path",
        "opens_file",
        F.posexplode(split_records(F.col("piece"))).alias("place", "record"),
    )
    return records.select(
        "path",
        (F.col("opens_file") & (F.col("place") == 0)).alias("is_first"),
        "record",
    )


def read_csv_typed(
    spark: SparkSession, location: str, spec: TableSpec, header: bool = False, **options
) -> DataFrame:
    """Read CSV files into the columns of `spec` by position, plus `malformed`. Cells that fail to cast become null.

    If `header` is set, each file must start with the external column names (case-insensitive), or the read fails.
    `options` are passed to `read_records`.
    """
    records = read_records(spark, location, **options)
    if header:
        names = F.transform(
            split_cells(F.col("record")), lambda cell: F.lower(cell_value(cell))
        )
        header_matches = names == F.lit(
            [EXTERNAL_NAMES[name].lower() for name in spec.names]
        )
        message = F.format_string(
            "The header does not conform in %s: %s", "path", "record"
        )
        is_data_row = (
            F.when(~F.col("is_first"), True)
            .when(header_matches, False)
            .otherwise(F.raise_error(message))
        )
        records = records.filter(is_data_row)
    return cast_cells(split_record_cells(records.select("record"), spec), spec)


def read_raw_lines(spark: SparkSession, location: str, **options) -> DataFrame:
    """Read raw invoice lines from files with the standard header. The invoice date remains a string.

    The read fails if column names or order differ; use `sources.exports` to map such files by header.
    """
    return read_csv_typed(spark, location, RAW_LINES, header=True, **options).drop(
        "malformed"
    )


def read_csv_inferred(spark: SparkSession, location: str, **options) -> DataFrame:
    """Read files that share a header and infer the schema from all rows, at the cost of a second pass."""
    records = read_records(spark, location, **options)
    headers = [
        header for (header,) in records.filter("is_first").select("record").take(1)
    ]
    lines = records.filter(~F.col("is_first") | F.col("record").isin(headers)).select(
        "record"
    )
    # Only the JVM reader accepts a Dataset[String], which avoids sending every record through Python.
    string_dataset = getattr(lines._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(
        spark.read.options(header=True, inferSchema=True, escape='"')._jreader.csv(
            string_dataset
        ),
        spark,
    )


def _compute_split_points(
    spark: SparkSession, fs: FileSystem, file_infos: list[FileInfo], bytes_per_task: int
) -> dict[str, list[SplitPoint]]:
    """Return each large file's split points, including both ends. Collects two quote-state flags per span."""
    large_files = [
        entry
        for entry in file_infos
        if entry.size > 2 * bytes_per_task
        and not entry.path.endswith(COMPRESSED_EXTENSIONS)
    ]
    spans = [
        (entry.path, start, min(start + bytes_per_task, entry.size))
        for entry in large_files
        for start in range(0, entry.size, bytes_per_task)
    ]
    split_points = {
        entry.path: [SplitPoint(0, in_quotes=False)] for entry in large_files
    }
    if spans:
        tasks = [[span] for span in spans]
        quote_states = map_tasks(
            spark,
            tasks,
            lambda *span: [scan_span_quote_states(fs, *span)],
            "outside boolean, inside boolean",
        )
        for (path, _, end), end_states in zip(
            spans, quote_states.collect(), strict=True
        ):
            split_points[path].append(
                SplitPoint(end, end_states[split_points[path][-1].in_quotes])
            )
    return split_points
