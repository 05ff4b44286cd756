"""Streaming jobs that consume the stock service's request log. Duplicate entries are counted once."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import minutes, time_bucket
from tillstar.operators.rows import union_by_name
from tillstar.service.stock_posts import (
    CURRENT_STOCK,
    EXPORT_ENDPOINT,
    POST_ENDPOINT,
    get_accepted_items,
)
from tillstar.specs import BIGINT, DOUBLE, REQUESTS, STRING, TIMESTAMP_NTZ, TableSpec
from tillstar.storage import cached
from tillstar.streaming.job import DEFAULT_LAYOUT, StreamJob, TableLayout


class LatestStockItems(StreamJob):
    """Maintains the latest accepted item per stock code, with the count and price range of its accepted posts."""

    POSTS = replace(CURRENT_STOCK, name="accepted_posts", key=REQUESTS.key)
    ITEMS = CURRENT_STOCK.extended(
        post_count=BIGINT, min_price=DOUBLE, max_price=DOUBLE
    )

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        accounts_df: DataFrame,
        layout: TableLayout = DEFAULT_LAYOUT,
    ):
        super().__init__(spark, target)
        self.accounts = accounts_df
        self.posts = self.ledger(self.POSTS, layout.by_time("received_at"))
        self.items = self.keyed_table(self.ITEMS, layout)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        price = F.col("unit_price")
        new_posts_df = self.posts.admit(
            get_accepted_items(batch_df, self.accounts), batch_id
        )
        updates_df = new_posts_df.withColumns(
            {"post_count": F.lit(1), "min_price": price, "max_price": price}
        )
        self.items.merge(str(batch_id), updates_df, self._per_code)

    @staticmethod
    def _per_code(items_df: DataFrame) -> DataFrame:
        merged_df = items_df.groupBy("stock_code").agg(
            F.max(
                F.struct("received_at", "request_id", "description", "unit_price")
            ).alias("latest"),
            F.sum("post_count").alias("post_count"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
        return merged_df.select("*", "latest.*")

    def result(self) -> DataFrame:
        return (
            self.items.read()
            .withColumnRenamed("received_at", "posted_at")
            .drop("request_id")
        )


class ApiSessions(StreamJob):
    """Groups each user's requests into sessions, which end after more than `gap_minutes` of inactivity.

    Spark's session windows either drop late requests or rewrite all sessions in every batch. This job
    partitions sessions by end time, so a batch rewrites only the partitions of the sessions it affects.
    """

    COUNTS = ("request_count", "posts", "exports", "expired_requests")
    SESSIONS = TableSpec(
        "sessions",
        {
            "username": STRING,
            "session_start": TIMESTAMP_NTZ,
            "session_end": TIMESTAMP_NTZ,
            **dict.fromkeys(COUNTS, BIGINT),
        },
    )
    SEEN = TableSpec(
        "counted_requests",
        {
            name: data_type
            for name, data_type in REQUESTS.columns.items()
            if name != "payload"
        },
        REQUESTS.key,
    )

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        gap_minutes: int = 30,
        layout: TableLayout = DEFAULT_LAYOUT,
    ):
        super().__init__(spark, target)
        self.gap_minutes = gap_minutes
        self.requests = self.ledger(self.SEEN, layout.by_time("received_at"))
        self.sessions = self.table(self.SESSIONS, layout.by_time("session_end"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        user_requests_df = (
            batch_df.filter(F.col("username").isNotNull())
            .select(*self.SEEN.names)
            .distinct()
        )
        with cached(
            self._bursts(self.requests.admit(user_requests_df, batch_id))
        ) as new_sessions_df:
            self.sessions.recover()
            partitions = (
                self._periods_joined(new_sessions_df)
                if self.sessions.partitions()
                else ()
            )
            self.sessions.rewrite(
                str(batch_id),
                partitions,
                lambda stored_df: self._joined(new_sessions_df.unionByName(stored_df)),
            )

    def _periods_joined(self, new_sessions_df: DataFrame) -> set[str]:
        """Return the partitions of the new partial sessions and of the stored sessions they merge with.

        A long session can end in any later partition. File statistics let Spark skip later files that contain none.
        """
        gap = minutes(self.gap_minutes)
        lookback_partitions = self.sessions.partitions_of(
            new_sessions_df.withColumn("session_end", F.col("session_start") - gap)
        )
        scan_partitions = {
            period
            for period in self.sessions.partitions()
            if lookback_partitions and period >= min(lookback_partitions)
        }
        (latest_start,) = new_sessions_df.agg(
            (F.max("session_end") + gap).cast("string")
        ).first()
        candidates_df = self.sessions.read(scan_partitions).filter(
            F.col("session_start") <= F.lit(latest_start).cast(TIMESTAMP_NTZ)
        )
        sessions_df = union_by_name(
            [
                new_sessions_df.withColumn("is_new", F.lit(True)),
                candidates_df.join(new_sessions_df, "username", "left_semi"),
            ]
        )
        is_affected = F.bool_or("is_new").over(
            Window.partitionBy("username", "session_start")
        )
        return self.sessions.partitions_of(
            self._aligned(sessions_df)
            .withColumn("is_joined", is_affected)
            .filter("is_joined")
        )

    def _bursts(self, requests_df: DataFrame) -> DataFrame:
        """Pre-aggregate requests into one partial session per user and time bucket of `gap_minutes`.

        A user's requests in one bucket always share a session. This bounds the rows per user by the time
        range, regardless of request volume.
        """
        grouped_requests = requests_df.groupBy(
            "username", time_bucket("received_at", self.gap_minutes)
        )
        return grouped_requests.agg(
            F.min("received_at").alias("session_start"),
            F.max("received_at").alias("session_end"),
            F.count("*").alias("request_count"),
            F.count_if(F.col("endpoint") == POST_ENDPOINT).alias("posts"),
            F.count_if(F.col("endpoint") == EXPORT_ENDPOINT).alias("exports"),
            F.count_if(F.col("token_expires_at") < F.col("received_at")).alias(
                "expired_requests"
            ),
        ).select(*self.SESSIONS.names)

    def _aligned(self, sessions_df: DataFrame) -> DataFrame:
        """Assign the same `session_start` to a user's sessions that overlap or are at most `gap_minutes` apart."""
        user_window = Window.partitionBy("username").orderBy("session_start")
        max_previous_end = F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = F.col("session_start") <= max_previous_end + minutes(
            self.gap_minutes
        )
        boundaries_df = sessions_df.withColumn(
            "opened_at", F.when(is_within_gap, None).otherwise(F.col("session_start"))
        )
        return boundaries_df.withColumn(
            "session_start", F.max("opened_at").over(user_window)
        )

    def _joined(self, sessions_df: DataFrame) -> DataFrame:
        aggregations = [
            F.max("session_end").alias("session_end"),
            *[F.sum(name).alias(name) for name in self.COUNTS],
        ]
        return (
            self._aligned(sessions_df)
            .groupBy("username", "session_start")
            .agg(*aggregations)
        )

    def result(self) -> DataFrame:
        return self.sessions.read()
