"""Validate, authorize and bulk-load stock items posted as JSON."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import time_bucket
from tillstar.functions.json_text import number_field, parse_object, string_field
from tillstar.functions.text import first_matching_label
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import first_per_key, with_column_evaluated_once
from tillstar.service.accounts import authorize
from tillstar.sinks.partitioned import PartitionedTable, bucketed_table
from tillstar.sinks.warehouse import Warehouse
from tillstar.specs import (
    BIGINT,
    EXTERNAL_NAMES,
    LINE_KEY,
    STOCK,
    STRING,
    TIMESTAMP_NTZ,
    TableSpec,
)
from tillstar.storage import with_isolated_append, materialize, release, write_table

# The service's two endpoints: one adds a stock item, the other exports the stock table.
POST_ENDPOINT = "additem"
EXPORT_ENDPOINT = "pulllist"

# Approximate number of candidate prices each sale is compared with in the range join.
PRICES_PER_TIME_BUCKET = 16

# Each row records its source request, so a late-arriving request cannot overwrite a newer one.
CURRENT_STOCK = TableSpec(
    "current_stock",
    {**STOCK.columns, "received_at": TIMESTAMP_NTZ, "request_id": BIGINT},
    key=STOCK.key,
)


def get_stock_posts(requests: DataFrame) -> DataFrame:
    """Return the deduplicated requests that post an item. Duplicates in the log are always identical rows."""
    return requests.filter(F.col("endpoint") == POST_ENDPOINT).distinct()


def validate_records(posts: DataFrame) -> DataFrame:
    """Validate each `payload`, adding `verdict` and the three item columns, which are null unless it is `accepted`.

    A valid record is a single JSON object with a string code, a string description and a numeric price.
    """
    body = F.col("_body")
    fields = [
        (string_field if data_type == STRING else number_field)(
            body, EXTERNAL_NAMES[name]
        ).alias(name)
        for name, data_type in STOCK.columns.items()
    ]
    parsed = with_column_evaluated_once(posts, "_body", parse_object(F.col("payload")))
    decoded = with_column_evaluated_once(parsed, "_item", F.struct(*fields))
    item = F.col("_item")
    errors = {
        "not_an_object": body.isNull(),
        **{f"bad_{name}": item[name].isNull() for name in STOCK.names},
    }
    values = [
        F.when(F.col("verdict") == "accepted", item[name]).alias(name)
        for name in STOCK.names
    ]
    return decoded.withColumn(
        "verdict", first_matching_label(errors, "accepted")
    ).select(*posts.columns, "verdict", *values)


def split_records(
    requests: DataFrame, accepted_path: str, rejected_path: str
) -> DataFrame:
    """Write valid records as typed rows to `accepted_path`, and invalid payloads with their verdict to `rejected_path`.

    Returns the verdict and item columns of every post, without checking authorization.
    """
    posts = get_stock_posts(requests.select("request_id", "endpoint", "payload"))
    validated = materialize(validate_records(posts), "records")
    is_accepted = F.col("verdict") == "accepted"
    write_table(
        validated.filter(is_accepted).select("request_id", *STOCK.names), accepted_path
    )
    write_table(
        validated.filter(~is_accepted).select("request_id", "payload", "verdict"),
        rejected_path,
    )
    return validated.select("request_id", "verdict", *STOCK.names)


def validate_posts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each post with its item columns and `refusal`: the authorization or validation error, or null."""
    validated = validate_records(authorize(get_stock_posts(requests), accounts))
    reason = F.when(~F.col("allowed"), F.col("status")).otherwise(
        F.nullif(F.col("verdict"), F.lit("accepted"))
    )
    return validated.select(*requests.columns, *STOCK.names, reason.alias("refusal"))


def get_accepted_items(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the valid items posted by active accounts with a valid token, including received_at and request_id."""
    return (
        validate_posts(requests, accounts)
        .filter(F.col("refusal").isNull())
        .select(*CURRENT_STOCK.names)
    )


def append_items(
    requests: DataFrame, accounts: DataFrame, warehouse: Warehouse, rejected_path: str
) -> None:
    """Append one stock row per accepted post, and append rejected posts with their reason to `rejected_path`.

    Not idempotent: stored rows are never updated or deduplicated, so do not append the same requests twice.
    """
    validated = materialize(validate_posts(requests, accounts), "posts")
    is_accepted = F.col("refusal").isNull()
    warehouse.append(STOCK, validated.filter(is_accepted))
    with_isolated_append(
        validated.filter(~is_accepted).drop(*STOCK.names).write
    ).parquet(rejected_path)
    release(validated)


def current_stock_table(
    spark: SparkSession, location: str, buckets: int | None = None
) -> PartitionedTable:
    """Open a stock table with one row per stock code. See `bucketed_table` for `buckets`."""
    return bucketed_table(spark, location, CURRENT_STOCK, buckets)


def seed_current_stock(stock: DataFrame, table: PartitionedTable) -> None:
    """Seed an empty `current_stock_table` from the published stock, keeping each code's first row in sort order."""
    deduplicated = first_per_key(stock, STOCK.key, STOCK.attributes)
    table.append(
        deduplicated.withColumns(
            {"received_at": F.lit(None), "request_id": F.lit(None)}
        )
    )


def latest_per_code(items: DataFrame) -> DataFrame:
    return first_per_key(
        items, STOCK.key, [F.desc("received_at"), F.desc("request_id")]
    )


def upsert_items(items: DataFrame, table: PartitionedTable) -> None:
    """Upsert accepted items into a `current_stock_table`, keeping the latest per code regardless of merge order."""
    latest = materialize(latest_per_code(items), "items")
    table.merge(uuid.uuid4().hex, latest, latest_per_code)
    release(latest)


def classify_stock_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each row of the keyed table `after` as inserted, updated or unchanged since `before`."""
    values = F.struct(*STOCK.attributes)
    previous = before.select(*STOCK.key, values.alias("earlier"))
    actions = {
        "inserted": F.col("earlier").isNull(),
        "unchanged": F.col("earlier") == values,
    }
    joined = after.join(previous, list(STOCK.key), "left")
    return joined.select(
        *STOCK.names, first_matching_label(actions, "updated").alias("action")
    )


def posted_price_at_sale(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Return each line's key and price, with its product's latest posted price and post time as of the sale minute.

    The posts are few, so they are converted to validity intervals and range-joined, which avoids sorting the lines.
    Products with many prices are split into time buckets, so a line is compared only with intervals that overlap
    its bucket.
    """
    intervals = materialize(_build_price_intervals(items), "prices")
    bucket_cols = ["first_minute", "last_minute", "slot_minutes"]
    minute = F.col("minute")

    def bucket_index(minute_expr: str):
        return F.expr(
            f"coalesce((least({minute_expr}, last_minute) - first_minute) div slot_minutes, 0)"
        )

    bucketed = intervals.withColumn(
        "slot",
        F.explode(F.sequence(bucket_index("valid_from"), bucket_index("valid_to - 1"))),
    ).drop(*bucket_cols)
    hot_keys = intervals.filter(
        F.col("valid_to").isNull() & (bucket_index("valid_from") > 0)
    ).select("stock_code", *bucket_cols)
    sales = lines.select(
        *LINE_KEY, "unit_price", time_bucket("invoice_date", 1).alias("minute")
    )
    sales = lookup_join(sales, materialize(hot_keys, "grids"), STOCK.key).withColumn(
        "slot", bucket_index("minute")
    )
    in_interval = (minute >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (minute < F.col("valid_to"))
    )
    joined = lookup_join(sales, bucketed, [*STOCK.key, "slot"], where=in_interval)
    return joined.select(*LINE_KEY, "unit_price", "posted_price", "posted_at")


def _build_price_intervals(items: DataFrame) -> DataFrame:
    """Build price validity intervals at minute granularity, which limits each product to one row per minute."""
    adjusted_time = F.col("received_at") - F.expr("INTERVAL 1 MICROSECOND")
    rounded = items.withColumn("valid_from", adjusted_time).withColumn(
        "valid_from", time_bucket("valid_from", 1) + 1
    )
    latest = first_per_key(
        rounded,
        [*STOCK.key, "valid_from"],
        [F.desc("received_at"), F.desc("request_id")],
    )
    window = Window.partitionBy(*STOCK.key)
    first = F.min("valid_from").over(window)
    last = F.max("valid_from").over(window)
    return latest.select(
        "stock_code",
        F.col("unit_price").alias("posted_price"),
        F.col("received_at").alias("posted_at"),
        "valid_from",
        F.lead("valid_from").over(window.orderBy("valid_from")).alias("valid_to"),
        first.alias("first_minute"),
        last.alias("last_minute"),
        F.ceil(
            (last - first + 1)
            / F.ceil(F.count("*").over(window) / PRICES_PER_TIME_BUCKET)
        ).alias("slot_minutes"),
    )
