"""Write JSON Lines with arbitrarily large nested arrays."""

import io
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, dropwhile, takewhile

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.rows import union_by_name
from tillstar.sinks.whole_files import whole_file
from tillstar.sources.files import list_files, map_tasks
from tillstar.storage import scratch_folder, to_uri, touch


def write_nested_json(
    df: DataFrame,
    output_dir: str,
    key: str,
    aggregates: Mapping[str, Column],
    array_name: str,
    fields: Sequence[str],
) -> None:
    """Overwrite `output_dir` with one document per `key`, holding its `aggregates` and its rows under `array_name`.

    Array elements contain `fields` and are sorted by them. Arrays are never built in memory, and a large group is
    sorted and serialized across many tasks. A document must be contiguous in one file, so a single task then streams
    the serialized text to that file.
    """
    spark = df.sparkSession
    parts = document_parts(df, key, aggregates, array_name, fields)
    with scratch_folder(spark, "documents") as scratch_dir:
        parts.write.option("maxRecordsPerFile", 0).text(f"{scratch_dir}/ranges")
        empty_writer = parts.limit(0).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        empty_writer.mode("overwrite").text(output_dir)
        _write_document_parts(spark, f"{scratch_dir}/ranges", output_dir)
    touch(spark, f"{output_dir}/_SUCCESS")


def document_parts(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    array_name: str,
    fields: Sequence[str],
) -> DataFrame:
    """Return sorted, range-partitioned JSON fragments: each document's prefix, followed by its array elements."""

    def as_json(*columns: str) -> Column:
        return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})

    summaries = df.groupBy(key).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    parts = union_by_name(
        [summaries, df.select(key, *fields, F.lit(True).alias("_is_element"))]
    )
    sort_cols = [key, "_is_element", *fields]
    prefix = F.concat(
        F.rtrim(as_json(key, *aggregates), F.lit("}")), F.lit(f',"{array_name}":[')
    )
    text = F.when(F.col("_is_element"), as_json(*fields)).otherwise(prefix)
    return (
        parts.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(text.alias("text"))
    )


def _write_document_parts(spark: SparkSession, parts_dir: str, output_dir: str) -> None:
    """Assemble documents. Each task writes those starting in its partition, reading ahead to complete the last one."""
    source_fs, file_infos = list_files(
        spark, parts_dir, lambda name: name.startswith("part-")
    )
    paths = [
        entry.path
        for entry in sorted(
            file_infos, key=lambda entry: int(entry.base_name.split("-")[1])
        )
    ]
    target_fs, target_dir = FileSystem.from_uri(to_uri(spark, output_dir))

    def read_lines(path: str) -> Iterator[bytes]:
        with io.BufferedReader(source_fs.open_input_file(path), 1 << 20) as source:
            yield from source

    def is_element(line: bytes) -> bool:
        return not line.endswith(b"[\n")

    def write_documents(partition_id: int) -> tuple:
        lines = dropwhile(is_element, read_lines(paths[partition_id]))
        if (previous := next(lines, None)) is not None:
            continuation = takewhile(
                is_element,
                chain.from_iterable(map(read_lines, paths[partition_id + 1 :])),
            )
            with whole_file(
                target_fs, f"{target_dir}/part-{partition_id:05d}.json"
            ) as output:
                for line in chain(lines, continuation):
                    output.write(
                        previous[:-1]
                        + (b"," * is_element(previous) if is_element(line) else b"]}\n")
                    )
                    previous = line
                output.write(previous[:-1] + b"]}\n")
        return ()

    map_tasks(
        spark,
        [[(index,)] for index in range(len(paths))],
        write_documents,
        "nothing int",
    ).collect()
