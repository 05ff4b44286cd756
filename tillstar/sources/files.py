"""List input files and distribute them across Python tasks.

Spark's file index skips empty files and names that start with `_` or `.`. A delivery can contain any of these, so
files are listed and opened with Arrow's file systems, which support local disks, HDFS and common object stores.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.storage import to_uri

# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_FILE_OPEN_COST_BYTES = 1 << 18


def list_files(
    spark: SparkSession, location: str, path_filter: Callable[[str], bool]
) -> tuple[FileSystem, list[FileInfo]]:
    """Return the file system and the files at `location`, sorted by path.

    A folder is listed recursively, with `path_filter` applied to relative paths. A single file is not filtered.
    """
    fs, path = FileSystem.from_uri(to_uri(spark, location))
    if (file_info := fs.get_file_info(path)).is_file:
        return fs, [file_info]
    entries = fs.get_file_info(FileSelector(path, recursive=True))
    matches = [
        entry
        for entry in entries
        if entry.is_file and path_filter(entry.path.removeprefix(path).lstrip("/"))
    ]
    return fs, sorted(matches, key=lambda entry: entry.path)


def compute_bytes_per_task(spark: SparkSession, file_infos: Sequence[FileInfo]) -> int:
    """Return the target input size per task: bytes per core, capped at the session's maximum partition size."""
    bytes_per_core = (
        sum(entry.size + _FILE_OPEN_COST_BYTES for entry in file_infos)
        // spark.sparkContext.defaultParallelism
    )
    return min(
        max(bytes_per_core, 4 * _FILE_OPEN_COST_BYTES),
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
    )


def assign_tasks_by_size(sizes: Iterable[int], max_bytes: int) -> list[int]:
    """Return a task ID for each size, bin-packing consecutive items until a task would exceed `max_bytes`."""
    task_ids, task_id, task_bytes = [], 0, 0
    for size in sizes:
        if task_bytes and task_bytes + size > max_bytes:
            task_id, task_bytes = task_id + 1, 0
        task_ids.append(task_id)
        task_bytes += size + _FILE_OPEN_COST_BYTES
    return task_ids


def map_tasks(
    spark: SparkSession,
    tasks: Sequence[Sequence[tuple]],
    rows_of: Callable[..., Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Return the rows that `rows_of` yields for each argument tuple, running one Spark task per list of tuples."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def run_tasks(task_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (
            task for batch in task_batches for task in batch["task"].to_pylist()
        ):
            for args in pickle.loads(task):
                yield from (
                    pa.record_batch([[value] for value in row], schema)
                    for row in rows_of(*args)
                )

    task_ids = pa.array(range(len(tasks)), pa.int32())
    pickled_tasks = pa.array(map(cloudpickle.dumps, tasks), pa.binary())
    tasks_df = spark.createDataFrame(
        pa.table({"number": task_ids, "task": pickled_tasks})
    )
    if len(tasks) > spark.sparkContext.defaultParallelism:
        tasks_df = tasks_df.repartitionById(len(tasks), "number")
    return tasks_df.mapInArrow(run_tasks, schema_ddl)
