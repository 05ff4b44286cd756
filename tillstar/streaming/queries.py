"""Query wrappers for the streaming jobs. Each streams all available source data into a new target."""

from pyspark.sql import DataFrame, SparkSession

from tillstar import sql
from tillstar.sources.tables import read_table, stream_table
from tillstar.specs import ACCOUNTS, ARCHIVES, CUSTOMERS, INVOICE_LINES, REQUESTS, STOCK
from tillstar.storage import create_temp_folder
from tillstar.streaming.archives import ArchiveIngest
from tillstar.streaming.job import TableLayout
from tillstar.streaming.lines import (
    HourlySales,
    LineCleaner,
    QualityMonitor,
    StarUpkeep,
    UnmatchedReturns,
)
from tillstar.streaming.requests import ApiSessions, LatestStockItems


def stream_ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the lines of each distinct archive once and return a per-archive report."""
    job = ArchiveIngest(spark, create_temp_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, ARCHIVES))


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and stage valid lines, then return the staging table."""
    job = LineCleaner(spark, create_temp_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, INVOICE_LINES))


def stream_star_upkeep(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Incrementally update a star schema and return all rows of its three tables."""
    job = StarUpkeep(
        spark, create_temp_folder(spark, "stream"), TableLayout(buckets=buckets)
    )
    return job.catch_up(stream_table(spark, data_dir, INVOICE_LINES))


CURRENT_STAR_SQL = f"""
WITH usable AS {sql.VALID_LINES}
SELECT table_name, {sql.LINE_COLUMNS} FROM (
    SELECT DISTINCT 'orders_table' AS table_name, {sql.KEY_COLUMNS} FROM usable
    UNION ALL BY NAME (
        SELECT 'stock_table' AS table_name, stock_code, description, unit_price FROM usable
        QUALIFY row_number() OVER (
            PARTITION BY stock_code ORDER BY invoice_date DESC, description NULLS LAST, unit_price NULLS LAST) = 1)
    UNION ALL BY NAME (
        SELECT 'customers_table' AS table_name, customer_id, country FROM usable
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date DESC, country NULLS LAST) = 1))"""


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate on-time lines by invoice hour and product."""
    job = HourlySales(spark, create_temp_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, INVOICE_LINES))


HOURLY_SALES_SQL = f"""
SELECT date_trunc('hour', invoice_date) AS hour_start, stock_code, count(*) AS line_count,
    sum(greatest(quantity, 0))::BIGINT AS units_sold, (-sum(least(quantity, 0)))::BIGINT AS units_returned
FROM (SELECT DISTINCT {sql.KEY_COLUMNS} FROM {sql.VALID_LINES} WHERE received_at <= invoice_date + INTERVAL 72 HOUR)
GROUP BY ALL"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming lines that fail data quality checks in sliding windows."""
    dimensions = read_table(spark, data_dir, STOCK), read_table(
        spark, data_dir, CUSTOMERS
    )
    job = QualityMonitor(spark, create_temp_folder(spark, "stream"), *dimensions)
    return job.catch_up(stream_table(spark, data_dir, INVOICE_LINES))


WINDOWED_QUALITY_SQL = f"""
SELECT window_start, count(*) AS row_count, count(*) FILTER (NOT {sql.IS_COMPLETE}) AS incomplete_rows,
    count(invoice_date) - count({sql.PARSED_DATE}) AS bad_dates,
    count(stock_code) FILTER (stock_code NOT IN (SELECT stock_code FROM stock_table)) AS unknown_stock,
    count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM customers_table)) AS unknown_customers
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM invoice_lines)
GROUP BY window_start"""


def stream_unmatched_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag returns with no matching purchase in the preceding 30 days."""
    job = UnmatchedReturns(spark, create_temp_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, INVOICE_LINES))


UNMATCHED_RETURNS_SQL = f"""
WITH usable AS {sql.LINE_KEYS}
SELECT * FROM usable r
WHERE quantity < 0 AND NOT EXISTS (
    SELECT 1 FROM usable p
    WHERE p.quantity > 0 AND p.customer_id = r.customer_id AND p.stock_code = r.stock_code
        AND p.invoice_date BETWEEN r.invoice_date - INTERVAL 720 HOUR AND r.invoice_date)"""


def stream_latest_stock_items(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Maintain the latest accepted item and the posted price range for each stock code."""
    accounts_df = read_table(spark, data_dir, ACCOUNTS)
    job = LatestStockItems(
        spark,
        create_temp_folder(spark, "stream"),
        accounts_df,
        TableLayout(buckets=buckets),
    )
    return job.catch_up(stream_table(spark, data_dir, REQUESTS))


LATEST_ITEMS_SQL = f"""
SELECT stock_code, description, unit_price, received_at AS posted_at, count(*) OVER code AS post_count,
    min(unit_price) OVER code AS min_price, max(unit_price) OVER code AS max_price
FROM {sql.ACCEPTED_ITEMS} WINDOW code AS (PARTITION BY stock_code)
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY received_at DESC, request_id DESC) = 1"""


def stream_api_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's requests into sessions."""
    job = ApiSessions(spark, create_temp_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, REQUESTS))


API_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY username ORDER BY received_at) + INTERVAL 30 MINUTE
        AS after_silence
    FROM (SELECT DISTINCT * FROM api_requests WHERE username IS NOT NULL)),
numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY username ORDER BY received_at) AS session_no
    FROM marked)
SELECT username, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS request_count,
    count(*) FILTER (endpoint = 'additem') AS posts, count(*) FILTER (endpoint = 'pulllist') AS exports,
    count(*) FILTER (token_expires_at < received_at) AS expired_requests
FROM numbered GROUP BY username, session_no"""
