"""Manage temporary folders on storage shared by all executors, and marker files on any Hadoop file system."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillstar.session import is_single_process

# Maps each DataFrame returned by `materialize` to its temporary folder. `release` deletes only these folders.
_TEMP_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def shared_root(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a single-process session may fall back to local disk."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_temp_root().name


@cache
def _local_temp_root() -> tempfile.TemporaryDirectory:
    """Return a private temporary folder that is deleted when this process exits."""
    return tempfile.TemporaryDirectory(prefix="tillstar-", ignore_cleanup_errors=True)


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a unique temporary folder under the shared root. It is deleted when the application exits."""
    folder = f"{shared_root(spark).rstrip('/')}/tillstar-{label}-{uuid.uuid4().hex}"
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new temporary folder and delete it when the context exits."""
    folder = create_temp_folder(spark, label)
    try:
        yield folder
    finally:
        _remove_temp_folder(spark, folder)


def _remove_temp_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _resolve(spark, folder)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a temporary table on shared storage and return a DataFrame that reads it.

    This truncates lineage, and the result survives executor loss. Unlike a checkpoint, it also supports column
    pruning and provides accurate size statistics for join planning. Disabling dictionary encoding speeds up
    the write and keeps the stored size close to the broadcast size.
    """
    folder = create_temp_folder(rows.sparkSession, label)
    materialized_df = write_table(rows, f"{folder}/rows", dictionaries=False)
    _TEMP_FOLDERS[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete temporary tables that will not be read again. DataFrames not returned by `materialize` are ignored."""
    for df in dfs:
        if folder := _TEMP_FOLDERS.pop(df, None):
            _remove_temp_folder(df.sparkSession, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lineage is preserved, so data on a lost executor can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def write_table(rows: DataFrame, location: str, dictionaries: bool = True) -> DataFrame:
    """Overwrite the Parquet table at `location` and return a DataFrame that reads it."""
    rows.write.mode("overwrite").option(
        "parquet.enable.dictionary", dictionaries
    ).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def with_isolated_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure `writer` to append with a unique application attempt ID.

    Hadoop's output committer publishes every completed task under the job's attempt ID. With the default
    ID, this includes tasks from an earlier append that was killed, which would duplicate their rows.
    """
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
    )


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, to represent a table before its first write."""
    return spark.createDataFrame([], schema).limit(0)


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = _resolve(spark, location)
    fs.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, with any missing parent folders."""
    fs, path = _resolve(spark, location)
    fs.create(path, True).close()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def move(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or folder, creating any missing parent folders. Raise OSError if the destination exists."""
    (fs, path), (_, new_path) = _resolve(spark, location), _resolve(spark, new_location)
    if fs.exists(new_path) or not (
        fs.mkdirs(new_path.getParent()) and fs.rename(path, new_path)
    ):
        raise OSError(f"Could not rename {location} to {new_location}.")


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly inside `folder`, or an empty list if it does not exist."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def to_uri(spark: SparkSession, location: str) -> str:
    """Convert `location` to a fully qualified, Arrow-compatible URI so that Python tasks resolve the same path."""
    fs, path = _resolve(spark, location)
    return re.sub("^s3a:", "s3:", fs.makeQualified(path).toUri().toASCIIString())
