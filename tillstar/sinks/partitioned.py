"""Plain partitioned Parquet tables that incremental and streaming jobs update in place.

Each update reads and writes only the affected partitions and is safe to retry after a failure.
Concurrent writers are not supported.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import day_of, month_of, week_of
from tillstar.operators.joins import lookup_join
from tillstar.specs import STRING, TableSpec
from tillstar.storage import (
    with_isolated_append,
    cached,
    list_entry_names,
    move,
    create_empty_dataframe,
    touch,
)

Transform = Callable[[DataFrame], DataFrame]

DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class Partitioning:
    """A partition column and its expression. Values are calendar periods or hash buckets, so cardinality is low."""

    name: str
    value: Column


def partition_by_period(time_col: str, period: str) -> Partitioning:
    """Partition by the start date of the `day`, `week` or `month` containing `time_col`."""
    return Partitioning(
        period, {"day": day_of, "week": week_of, "month": month_of}[period](time_col)
    )


class PartitionedTable:
    """A partitioned Parquet table at `location`. Reads return no rows until the first write."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        partitioning: Partitioning,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.spec = spec
        self._level = partitioning.name
        self._value = partitioning.value.cast("string")
        self._journal = f"{self.location}.journal"

    def partitions(self) -> set[str]:
        """Return the partition values that have a directory."""
        return _suffixes(list_entry_names(self.spark, self.location), f"{self._level}=")

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of `df`."""
        return {value for (value,) in df.select(self._value).distinct().collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        return self._scan(partitions).select(*self.spec.names)

    def sizes(self) -> DataFrame:
        """Return (partition, row_count), reading only the Parquet footers."""
        return self._scan().groupBy(self._level).count().toDF("partition", "row_count")

    def append(self, df: DataFrame) -> None:
        with_isolated_append(self._writer(df)).parquet(self.location)

    def insert_missing(self, df: DataFrame) -> set[str]:
        """Append the rows whose key is not in the table yet, and return the partition values of all rows in `df`.

        `df` must have one row per key, and the key must determine the partition.
        """
        if not self.partitions():
            self.append(df)
            return self.partitions()
        with cached(df):
            affected_partitions = self.partitions_of(df)
            self._append_unless_in(self.read(affected_partitions), df)
        return affected_partitions

    def insert_new(self, df: DataFrame) -> DataFrame:
        """Like `insert_missing`, but return the inserted rows, read from the new files to avoid a row-level diff."""
        with cached(df):
            affected_partitions = self.partitions_of(df)
            existing = self.read(affected_partitions)
            self._append_unless_in(existing, df)
        new_files = set(self.read(affected_partitions).inputFiles()) - set(
            existing.inputFiles()
        )
        if not new_files:
            return create_empty_dataframe(self.spark, self.spec.schema)
        return self.spark.read.schema(self.spec.schema).parquet(
            *map(unquote, new_files)
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.location)

    def merge(self, commit_id: str, changes: DataFrame, combine: Transform) -> None:
        """Upsert `changes`, applying `combine` to the union of new and existing rows in the affected partitions."""
        changes = self.spec.conform(changes)
        self.recover()
        affected_partitions = self.partitions_of(changes) if self.partitions() else ()
        self.rewrite(
            commit_id,
            affected_partitions,
            lambda existing: combine(changes.unionByName(existing)),
        )

    def rewrite(
        self, commit_id: str, partitions: Collection[str], transform: Transform
    ) -> None:
        """Rewrite `partitions` by applying `transform` exactly once, even if the latest `commit_id` is retried.

        Output rows must belong to `partitions` or to partitions that do not exist yet. They are written once, to a
        journal next to the table, whose directories are then swapped with the live ones. A failure before the journal
        is complete leaves the table unchanged; after that point, the next call finishes the swap.
        """
        if self.recover() == commit_id:
            return
        writer = self._writer(transform(self.read(partitions))).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(self._journal)
        for value in self.partitions() & set(partitions):
            touch(self.spark, f"{self._journal}/_replaces-{value}")
        touch(self.spark, f"{self._journal}/_pending-{commit_id}")
        self.recover()

    def recover(self) -> str | None:
        """Apply the journal if it is complete and still pending. Return its commit ID, if any."""
        markers = list_entry_names(self.spark, self._journal)
        for commit_id in _suffixes(markers, "_pending-"):
            to_remove = _suffixes(markers, "_replaces-") - _suffixes(
                markers, "_previous-"
            )
            to_add = _suffixes(markers, f"{self._level}=")
            for value in sorted(to_remove | to_add):
                if value in to_remove:
                    move(
                        self.spark,
                        self._folder(value),
                        f"{self._journal}/_previous-{value}",
                    )
                if value in to_add:
                    move(
                        self.spark,
                        f"{self._journal}/{self._level}={value}",
                        self._folder(value),
                    )
            # A single marker holds the state, so a partially overwritten journal is never mistaken for a pending one.
            move(
                self.spark,
                f"{self._journal}/_pending-{commit_id}",
                f"{self._journal}/_applied-{commit_id}",
            )
            return commit_id
        return min(_suffixes(markers, "_applied-"), default=None)

    def _append_unless_in(self, existing: DataFrame, df: DataFrame) -> None:
        self.append(
            lookup_join(df, existing.select(*self.spec.key), self.spec.key, "left_anti")
        )

    def _scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        existing = self.partitions()
        schema = self.spec.schema.add(self._level, STRING)
        selected = existing if partitions is None else existing & set(partitions)
        if not selected:
            return create_empty_dataframe(self.spark, schema)
        paths = (
            [self.location]
            if selected == existing
            else [self._folder(value) for value in sorted(selected)]
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.location)
            .parquet(*paths)
        )

    def _folder(self, value: str) -> str:
        return f"{self.location}/{self._level}={value}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        output_df = self.spec.conform(df).withColumn(self._level, self._value)
        return output_df.hint("rebalance", self._level).write.partitionBy(self._level)


def bucketed_table(
    spark: SparkSession, location: str, spec: TableSpec, buckets: int | None = None
) -> PartitionedTable:
    """Open a table that is hash-partitioned by key. The bucket count is persisted when it is first opened.

    An update rewrites every affected bucket, so choose far more buckets than there are keys in a batch.
    """
    stored = [
        int(count)
        for count in _suffixes(list_entry_names(spark, location), "_buckets-")
    ]
    if buckets is not None and (buckets < 1 or stored and buckets not in stored):
        raise ValueError(
            f"{location} cannot have {buckets} buckets; its stored count is {stored or 'not set yet'}."
        )
    (count,) = stored or [buckets or DEFAULT_BUCKETS]
    if not stored:
        touch(spark, f"{location}/_buckets-{count}")
    return PartitionedTable(
        spark,
        location,
        spec,
        Partitioning("bucket", F.pmod(F.xxhash64(*spec.key), F.lit(count))),
    )


def _suffixes(names: Sequence[str], prefix: str) -> set[str]:
    return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}
