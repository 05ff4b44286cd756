"""Shared streaming components: query startup, checkpoint recovery, and deduplication across micro-batches."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.sinks.partitioned import (
    PartitionedTable,
    Partitioning,
    bucketed_table,
    partition_by_period,
)
from tillstar.specs import BIGINT, TableSpec
from tillstar.storage import list_entry_names, create_empty_dataframe, write_table


@dataclass(frozen=True)
class TableLayout:
    """Partition granularity for a job's tables. Use finer partitions for larger feeds.

    Do not change `period` for an existing target. Keyed tables persist their own `buckets` setting.
    """

    period: str = "week"
    buckets: int | None = None

    def by_time(self, time_column: str) -> Partitioning:
        return partition_by_period(time_column, self.period)


DEFAULT_LAYOUT = TableLayout()


class StreamJob(ABC):
    """Base class for streaming jobs that maintain their tables and checkpoint under `target`.

    On restart, Spark replays the unfinished micro-batch, so `process` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `process`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Trigger every `interval` (e.g. "1 minute") if set, else stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def table(self, spec: TableSpec, partitioning: Partitioning) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.target}/{spec.name}", spec, partitioning
        )

    def keyed_table(self, spec: TableSpec, layout: TableLayout) -> PartitionedTable:
        return bucketed_table(
            self.spark, f"{self.target}/{spec.name}", spec, layout.buckets
        )

    def log(self, spec: TableSpec) -> "BatchLog":
        return BatchLog(self.spark, f"{self.target}/{spec.name}", spec)

    def ledger(self, spec: TableSpec, partitioning: Partitioning) -> "Ledger":
        return Ledger(self.table(spec.extended(batch_id=BIGINT), partitioning))


class BatchLog:
    """An append-only table partitioned by batch ID. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.location = location
        self.spec = spec

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows and return a DataFrame that reads them back."""
        return write_table(
            self.spec.conform(df), f"{self.location}/batch_id={batch_id}"
        )

    def read(self) -> DataFrame:
        """Read all rows, including the `batch_id` column."""
        schema = self.spec.schema.add("batch_id", BIGINT)
        if not list_entry_names(self.spark, self.location):
            return create_empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.location)


class Ledger:
    """Deduplicates a stream by storing each distinct row with the ID of the first micro-batch that contained it."""

    def __init__(self, table: PartitionedTable):
        self.table = table

    def admit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Insert and return unseen rows. `df` must be unique by key. A replayed batch returns the same rows."""
        affected_partitions = self.table.insert_missing(
            df.withColumn("batch_id", F.lit(batch_id))
        )
        return (
            self.table.read(affected_partitions)
            .filter(F.col("batch_id") == batch_id)
            .drop("batch_id")
        )
