"""Read downloaded zip archives, one per row, and extract them on the executors.

An archive is *readable* if every member can be fully extracted. Unreadable archives produce no records.
"""

from collections.abc import Callable, Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.functions.csv_text import decode_utf8, split_records
from tillstar.operators.joins import lookup_join
from tillstar.sources.cells import split_record_cells, cast_cells
from tillstar.sources.files import (
    assign_tasks_by_size,
    list_files,
    compute_bytes_per_task,
)
from tillstar.sources.zip_members import csv_pieces, extract_files, map_archives
from tillstar.specs import ARCHIVES, RAW_LINES
from tillstar.storage import materialize, to_uri

# Small enough that a batch of stored chunks fits in memory.
CHUNK_BYTES = 1 << 14


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read archives from a Parquet table named `*.parquet`, or recursively from a directory of zip files."""
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.schema(ARCHIVES.schema).parquet(location)
    fs, file_infos = list_files(
        spark, location, lambda path: path.lower().endswith(".zip")
    )
    task_ids = assign_tasks_by_size(
        (entry.size for entry in file_infos), compute_bytes_per_task(spark, file_infos)
    )
    listing = [
        (entry.path, entry.mtime, task_id)
        for entry, task_id in zip(file_infos, task_ids)
    ]
    listing = spark.createDataFrame(
        listing, "path string, modified_at timestamp, task int"
    )

    @F.arrow_udf("binary")
    def read_content(paths: pa.Array) -> pa.Array:
        return pa.array(
            [fs.open_input_file(path).read() for path in paths.to_pylist()], pa.binary()
        )

    return listing.repartitionById(max(task_ids, default=0) + 1, "task").select(
        F.xxhash64("path").alias("archive_id"),
        F.col("path").alias("file_name"),
        F.convert_timezone(None, F.lit("UTC"), "modified_at").alias("received_at"),
        read_content("path").alias("content"),
    )


def _flat_map_archives(
    archives: DataFrame,
    rows_of: Callable[[int, bytes], Iterable[tuple]],
    columns_ddl: str,
) -> DataFrame:
    schema = StructType.fromDDL(f"archive_id bigint, {columns_ddl}")
    map_batches = partial(map_archives, rows_of=rows_of, schema=to_arrow_schema(schema))
    return archives.select("archive_id", "content").mapInArrow(map_batches, schema)


def extract_archive_chunks(
    archives: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Split CSV members into (archive_id, starts_member, piece) rows. An unreadable archive yields one null chunk."""
    return _flat_map_archives(
        archives,
        lambda _, content: csv_pieces(content, chunk_bytes),
        "starts_member boolean, piece binary",
    )


def find_unreadable_archives(archives: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the rows of `archives` that `extract_archive_chunks` found to be truncated, corrupt or not zip files."""
    ids = materialize(
        chunks.where(F.col("starts_member").isNull()).select("archive_id"), "unreadable"
    )
    return archives.join(ids, "archive_id", "left_semi")


def parse_chunks(chunks: DataFrame) -> DataFrame:
    """Parse the records in `chunks` into archive_id and the raw line columns, skipping each member's header."""
    exploded = F.posexplode(split_records(decode_utf8(F.col("piece")))).alias(
        "place", "record"
    )
    records = (
        chunks.select("archive_id", "starts_member", exploded)
        .where(~(F.col("starts_member") & (F.col("place") == 0)))
        .select("archive_id", "record")
    )
    return cast_cells(split_record_cells(records, RAW_LINES), RAW_LINES).drop(
        "malformed"
    )


def extract_archive_lines(
    archives: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Extract the readable archives and parse them into raw lines with `parse_chunks`.

    Python only handles decompression. Chunks are rebalanced so that one large archive is parsed by many tasks.
    """
    return parse_chunks(extract_archive_chunks(archives, chunk_bytes).hint("rebalance"))


def unpack(archives: DataFrame, landing_dir: str) -> DataFrame:
    """Extract every file to `<landing_dir>/<archive_id>/<path>` and return the manifest.

    The manifest has one row per extracted file, with its size, checksum and number of identical `copies` across
    all archives, plus one row per unreadable archive. A rerun rewrites the same files.
    """
    extract = partial(
        extract_files, landing_uri=to_uri(archives.sparkSession, landing_dir)
    )
    columns_ddl = "member_name string, status string, size_bytes bigint, sha256 string"
    manifest = materialize(
        _flat_map_archives(archives, extract, columns_ddl), "manifest"
    )
    copy_counts = (
        manifest.where(F.col("sha256").isNotNull())
        .groupBy("sha256")
        .agg(F.count("*").alias("copies"))
    )
    return lookup_join(manifest, copy_counts, ["sha256"])
