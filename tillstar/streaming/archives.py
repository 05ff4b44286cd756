"""Streaming ingestion of invoice lines from archives as they are downloaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.sources.archives import (
    extract_archive_chunks,
    parse_chunks,
    find_unreadable_archives,
)
from tillstar.specs import ARCHIVES, BIGINT, RAW_LINES, STRING, TIMESTAMP_NTZ, TableSpec
from tillstar.storage import cached, materialize, release
from tillstar.streaming.job import StreamJob

DIGEST_COLUMN = "content_sha256"
DELIVERIES = TableSpec(
    "deliveries",
    {
        DIGEST_COLUMN: STRING,
        "archive_id": BIGINT,
        "file_name": STRING,
        "received_at": TIMESTAMP_NTZ,
    },
)
LANDED_LINES = TableSpec("landed_lines", {DIGEST_COLUMN: STRING, **RAW_LINES.columns})
UNREADABLE_ARCHIVES = TableSpec(
    "unreadable_archives", {DIGEST_COLUMN: STRING, **ARCHIVES.columns}
)


class ArchiveIngest(StreamJob):
    """Ingest the raw lines of each distinct archive once, deduplicating repeated downloads by content digest."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.deliveries = self.log(DELIVERIES)
        self.lines = self.log(LANDED_LINES)
        self.unreadable = self.log(UNREADABLE_ARCHIVES)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries_df = self.deliveries.write(
            batch_df.withColumn(DIGEST_COLUMN, F.sha2("content", 256)), batch_id
        )
        seen_digests_df = (
            self.deliveries.read()
            .filter(F.col("batch_id") < batch_id)
            .select(DIGEST_COLUMN)
            .distinct()
        )
        # Deduplicate on digests alone to avoid shuffling the archive contents.
        deduped_df = deliveries_df.groupBy(DIGEST_COLUMN).agg(
            F.min("archive_id").alias("archive_id")
        )
        with cached(
            deduped_df.join(seen_digests_df, DIGEST_COLUMN, "left_anti")
        ) as deduped_df:
            if not deduped_df.count():
                return
            chunks_df = materialize(
                extract_archive_chunks(
                    lookup_join(batch_df, deduped_df, ["archive_id"], "left_semi")
                ),
                "pieces",
            )
            self.lines.write(
                lookup_join(parse_chunks(chunks_df), deduped_df, ["archive_id"]),
                batch_id,
            )
            self.unreadable.write(
                lookup_join(
                    find_unreadable_archives(batch_df, chunks_df),
                    deduped_df,
                    ["archive_id"],
                ),
                batch_id,
            )
            release(chunks_df)

    def result(self) -> DataFrame:
        """Return the delivery count, readable flag, ingested line count and net quantity per content digest."""
        delivery_counts_df = (
            self.deliveries.read()
            .groupBy(DIGEST_COLUMN)
            .agg(F.count("*").alias("deliveries"))
        )
        unreadable_df = self.unreadable.read().select(
            DIGEST_COLUMN, F.lit(False).alias("readable")
        )
        line_totals_df = (
            self.lines.read()
            .groupBy(DIGEST_COLUMN)
            .agg(
                F.count("*").alias("line_count"),
                F.sum("quantity").alias("net_quantity"),
            )
        )
        report_df = delivery_counts_df.join(unreadable_df, DIGEST_COLUMN, "left").join(
            line_totals_df, DIGEST_COLUMN, "left"
        )
        return report_df.fillna({"readable": True, "line_count": 0, "net_quantity": 0})
