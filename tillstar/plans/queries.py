"""Load plans exposed as queries over a directory of source tables.

Each plan that writes output targets a new temporary directory and returns the data read back from it.
"""

import uuid
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import lines, sql
from tillstar.plans import dimensions, exports, incremental, refresh
from tillstar.plans.provision import provision_tables
from tillstar.quality.gate import GateFailure, read_checked_table
from tillstar.reporting import log
from tillstar.sinks.partitioned import PartitionedTable
from tillstar.sinks.sqlite import SqliteWarehouse
from tillstar.sources.staged import staged_lines
from tillstar.sources.tables import (
    read_clean_lines,
    read_star_schema,
    read_table,
    table_path,
)
from tillstar.specs import (
    ACCOUNTS,
    ARCHIVES,
    CUSTOMERS,
    INVOICE_LINES,
    ORDERS,
    STAGED_RECORDS,
    STAR_TABLES,
    STOCK,
    STRING,
)
from tillstar.storage import (
    materialize,
    create_temp_folder,
    create_empty_dataframe,
    write_table,
)


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INVOICE_LINES).drop("received_at")


def _read_checked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked_table(spark, data_dir, INVOICE_LINES)


def _copy_fact_table(spark: SparkSession, data_dir: str) -> PartitionedTable:
    fact_table = incremental.monthly_fact_table(
        spark, f"{create_temp_folder(spark, 'warehouse')}/{ORDERS.name}"
    )
    fact_table.append(read_table(spark, data_dir, ORDERS))
    return fact_table


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines with no null key columns."""
    return lines.drop_incomplete_lines(_read_raw_lines(spark, data_dir))


COMPLETE_LINES_SQL = (
    f"SELECT {sql.LINE_COLUMNS} FROM invoice_lines WHERE {sql.IS_COMPLETE}"
)


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete raw lines and deduplicate by key, leaving the date as a string."""
    return lines.deduplicate_lines(
        lines.drop_incomplete_lines(_read_raw_lines(spark, data_dir))
    )


DISTINCT_LINES_SQL = f"SELECT * FROM {sql.DISTINCT_LINES}"


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of every raw line. Unparseable dates become null."""
    return lines.parse_dates(_read_raw_lines(spark, data_dir))


PARSED_LINES_SQL = f"SELECT {sql.LINE_COLUMNS} FROM {sql.PARSED_LINES}"


FACT_ROWS_SQL = f"SELECT {sql.KEY_COLUMNS} FROM {sql.STAGING_LINES}"


STOCK_DIMENSION_SQL = (
    f"SELECT DISTINCT stock_code, description, unit_price FROM {sql.STAGING_LINES}"
)


CUSTOMER_DIMENSION_SQL = (
    f"SELECT DISTINCT customer_id, country FROM {sql.STAGING_LINES}"
)

_CSV_ROUND_TRIP_SQL = """* REPLACE (nullif(invoice_no, '') AS invoice_no, nullif(stock_code, '') AS stock_code,
    nullif(description, '') AS description, nullif(country, '') AS country)"""


def sink_csv_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the clean lines as headerless CSV. They are guaranteed to pass the quality gate."""
    staging_dir = f"{create_temp_folder(spark, 'staging')}/lines"
    return refresh.write_staging_folder(read_clean_lines(spark, data_dir), staging_dir)


STAGED_CLEAN_LINES_SQL = f"SELECT {_CSV_ROUND_TRIP_SQL} FROM {sql.CLEAN_LINES}"


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete rows, remove duplicates, parse the date and stage the lines as headerless CSV."""
    return refresh.stage_as_csv(
        _read_raw_lines(spark, data_dir),
        f"{create_temp_folder(spark, 'staging')}/lines",
    )


STAGED_TRANSACTIONS_SQL = f"SELECT {_CSV_ROUND_TRIP_SQL} FROM {sql.STAGING_LINES}"


LOADED_STAR_SQL = sql.union_star_tables(sql.STAGED_LINES)


GATED_REFRESH_SQL = f"""
WITH staged AS {sql.STAGING_LINES},
gate AS (
    SELECT (SELECT count(*) FROM staged WHERE invoice_date IS NULL) AS null_dates,
        (SELECT count(*) FROM (SELECT 1 FROM staged GROUP BY {sql.KEY_COLUMNS} HAVING count(*) > 1))
            AS duplicate_groups),
sizes (table_name, rows_before, candidate_rows) AS (
    SELECT 'orders_table', (SELECT count(*) FROM orders_table), (SELECT count(*) FROM staged)
    UNION ALL SELECT 'stock_table', (SELECT count(*) FROM stock_table),
        (SELECT count(*) FROM (SELECT DISTINCT stock_code, description, unit_price FROM staged))
    UNION ALL SELECT 'customers_table', (SELECT count(*) FROM customers_table),
        (SELECT count(*) FROM (SELECT DISTINCT customer_id, country FROM staged))),
judged AS (
    SELECT *, (SELECT null_dates FROM gate) AS null_dates, (SELECT duplicate_groups FROM gate) AS duplicate_groups,
        (SELECT null_dates + duplicate_groups = 0 FROM gate) AS published
    FROM sizes)
SELECT table_name, rows_before, candidate_rows, if(published, candidate_rows, rows_before) AS rows_after,
    null_dates, duplicate_groups, published
FROM judged"""


REFRESHED_SIZES_SQL = f"""
WITH clean AS {sql.CLEAN_LINES}
SELECT 'orders_table' AS table_name, count(*) AS row_count, count(DISTINCT invoice_no) AS distinct_ids,
    coalesce(sum(quantity), 0)::BIGINT AS net_quantity
FROM clean
UNION ALL SELECT 'stock_table', count(*), count(DISTINCT stock_code), NULL
FROM (SELECT DISTINCT stock_code, description, unit_price FROM clean)
UNION ALL SELECT 'customers_table', count(*), count(DISTINCT customer_id), NULL
FROM (SELECT DISTINCT customer_id, country FROM clean)"""


QUARANTINE_SQL = f"""
SELECT * EXCLUDE (parsed), CASE
    WHEN invoice_no IS NULL THEN 'missing_invoice_no'
    WHEN stock_code IS NULL THEN 'missing_stock_code'
    WHEN quantity IS NULL THEN 'missing_quantity'
    WHEN invoice_date IS NULL THEN 'missing_invoice_date'
    WHEN customer_id IS NULL THEN 'missing_customer_id'
    WHEN parsed IS NULL THEN 'bad_date'
    WHEN row_number() OVER (
        PARTITION BY invoice_no, stock_code, quantity, parsed, customer_id
        ORDER BY description NULLS LAST, unit_price NULLS LAST, country NULLS LAST, received_at, invoice_date
    ) > 1 THEN 'duplicate' END AS reason
FROM (SELECT *, {sql.PARSED_DATE} AS parsed FROM invoice_lines)
QUALIFY reason IS NOT NULL"""


REBUILD_OUTCOMES_SQL = """
WITH stock AS (
    SELECT stock_code, CASE WHEN too_long THEN 'too_long'
        WHEN row_number() OVER (PARTITION BY stock_code, too_long) > 1 THEN 'repeated_key'
        ELSE 'loaded' END AS outcome
    FROM (SELECT *, greatest(length(stock_code), length(description)) > 255 AS too_long FROM stock_table)),
customers AS (
    SELECT customer_id, CASE WHEN too_long THEN 'too_long'
        WHEN row_number() OVER (PARTITION BY customer_id, too_long) > 1 THEN 'repeated_key'
        ELSE 'loaded' END AS outcome
    FROM (SELECT *, coalesce(length(country), 0) > 255 AS too_long FROM customers_table)),
facts AS (
    SELECT CASE WHEN greatest(length(invoice_no), length(stock_code)) > 255 THEN 'too_long'
        WHEN stock_code NOT IN (SELECT stock_code FROM stock WHERE outcome = 'loaded') THEN 'no_stock'
        WHEN customer_id NOT IN (SELECT customer_id FROM customers WHERE outcome = 'loaded') THEN 'no_customer'
        ELSE 'loaded' END AS outcome
    FROM orders_table)
SELECT 'orders_table' AS table_name, outcome, count(*) AS row_count FROM facts GROUP BY outcome
UNION ALL SELECT 'stock_table', outcome, count(*) FROM stock GROUP BY outcome
UNION ALL SELECT 'customers_table', outcome, count(*) FROM customers GROUP BY outcome"""


_CHECKSUM_TEMPLATE = """
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
    count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
    if({is_text}, coalesce(sum(length({column}::VARCHAR)), 0), NULL)::BIGINT AS total_chars
FROM {table}"""

COLUMN_CHECKSUMS_SQL = " UNION ALL ".join(
    _CHECKSUM_TEMPLATE.format(table=spec.name, column=name, is_text=data_type == STRING)
    for spec in STAR_TABLES
    for name, data_type in spec.columns.items()
)


DECLARED_COLUMNS_SQL = """
WITH stock AS (
    SELECT * FROM stock_table WHERE greatest(length(stock_code), length(description)) <= 255
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY description NULLS LAST, unit_price NULLS LAST) = 1),
customers AS (
    SELECT customer_id, min(country) AS country FROM customers_table
    WHERE coalesce(length(country), 0) <= 255 GROUP BY customer_id),
facts AS (
    SELECT DISTINCT * FROM orders_table
    WHERE length(invoice_no) <= 255 AND stock_code IN (SELECT stock_code FROM stock)
        AND customer_id IN (SELECT customer_id FROM customers)),
users AS (
    SELECT * FROM api_users
    WHERE greatest(length(username), length(full_name), length(email)) <= 50 AND length(hashed_password) <= 100)
SELECT * FROM (VALUES
    ('orders_table', 'InvoiceNo', 1, 255, true, true, NULL, (SELECT count(*) FROM facts)),
    ('orders_table', 'InvoiceDate', 2, NULL, true, true, NULL, (SELECT count(*) FROM facts)),
    ('orders_table', 'CustomerID', 3, NULL, true, true, 'customers_table', (SELECT count(*) FROM facts)),
    ('orders_table', 'StockCode', 4, 255, true, true, 'stock_table', (SELECT count(*) FROM facts)),
    ('orders_table', 'Quantity', 5, NULL, true, true, NULL, (SELECT count(*) FROM facts)),
    ('stock_table', 'StockCode', 1, 255, true, true, NULL, (SELECT count(*) FROM stock)),
    ('stock_table', 'Description', 2, 255, false, false, NULL, (SELECT count(description) FROM stock)),
    ('stock_table', 'UnitPrice', 3, NULL, false, false, NULL, (SELECT count(unit_price) FROM stock)),
    ('customers_table', 'CustomerID', 1, NULL, true, true, NULL, (SELECT count(*) FROM customers)),
    ('customers_table', 'Country', 2, 255, false, false, NULL, (SELECT count(country) FROM customers)),
    ('users', 'username', 1, 50, true, true, NULL, (SELECT count(*) FROM users)),
    ('users', 'full_name', 2, 50, false, false, NULL, (SELECT count(full_name) FROM users)),
    ('users', 'email', 3, 50, false, false, NULL, (SELECT count(email) FROM users)),
    ('users', 'hashed_password', 4, 100, true, false, NULL, (SELECT count(*) FROM users)),
    ('users', 'disabled', 5, NULL, false, false, NULL, (SELECT count(disabled) FROM users))
) AS declared (table_name, column_name, column_no, max_length, required, in_primary_key, refers_to, value_count)"""


STAR_JOIN_SQL = f"""
SELECT {sql.KEY_COLUMNS}, description, unit_price, country
FROM orders_table
LEFT JOIN {sql.DEDUPLICATED_STOCK} USING (stock_code)
LEFT JOIN (SELECT customer_id, min(country) AS country FROM customers_table GROUP BY ALL) USING (customer_id)"""


def merge_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw lines into a copy of the fact table, and return it with the inserted rows flagged."""
    fact_table = _copy_fact_table(spark, data_dir)
    existing_df = fact_table.read()
    inserted_df = incremental.merge_new_orders(
        _read_checked_lines(spark, data_dir), fact_table
    )
    return existing_df.withColumn("inserted", F.lit(False)).union(
        inserted_df.withColumn("inserted", F.lit(True))
    )


MERGED_ORDERS_SQL = f"""
SELECT *, false AS inserted FROM orders_table
UNION ALL SELECT *, true FROM ({sql.LINE_KEYS} EXCEPT SELECT * FROM orders_table)"""


def backfill_order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the monthly partitions covered by the raw lines in a copy of the fact table."""
    return incremental.backfill_months(
        _read_checked_lines(spark, data_dir), _copy_fact_table(spark, data_dir)
    )


BACKFILL_REPORT_SQL = f"""
WITH months AS (
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month, coalesce(sum(copies), 0)::BIGINT AS old_rows,
        count(is_there) AS new_rows, count(copies) FILTER (is_there) AS same_rows
    FROM (SELECT *, count(*) AS copies FROM orders_table GROUP BY ALL)
    FULL JOIN (SELECT *, true AS is_there FROM {sql.LINE_KEYS}) USING ({sql.KEY_COLUMNS})
    GROUP BY ALL)
SELECT invoice_month, new_rows > 0 AS replaced, old_rows AS rows_before,
    if(new_rows > 0, new_rows, old_rows) AS rows_after, new_rows - same_rows AS rows_added,
    if(new_rows > 0, old_rows - same_rows, 0) AS rows_removed
FROM months"""


def approx_loaded_line_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the published facts and check the raw line keys against it."""
    filter_path = f"{create_temp_folder(spark, 'summary')}/loaded_lines"
    incremental.write_loaded_lines_filter(
        read_table(spark, data_dir, ORDERS), filter_path
    )
    return incremental.flag_maybe_loaded_lines(
        _read_raw_lines(spark, data_dir), filter_path
    )


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each customer's country history as an SCD Type 2 dimension."""
    history_df = dimensions.build_country_history(_read_raw_lines(spark, data_dir))
    return write_table(
        history_df, f"{create_temp_folder(spark, 'warehouse')}/customer_history"
    )


COUNTRY_HISTORY_SQL = f"""
WITH sightings AS (
    SELECT customer_id, invoice_date, min(lower(trim(country, ' '))) AS country FROM {sql.PARSED_LINES}
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND trim(country, ' ') <> ''
    GROUP BY ALL),
moves AS (
    SELECT * FROM sightings
    QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY customer_id ORDER BY invoice_date))
SELECT customer_id, (row_number() OVER w)::INTEGER AS version_no, country, invoice_date AS valid_from,
    lead(invoice_date) OVER w AS valid_to, lead(invoice_date) OVER w IS NULL AS is_current
FROM moves WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date)"""


def stock_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each product's price history."""
    history_df = dimensions.build_price_history(read_clean_lines(spark, data_dir))
    return write_table(
        history_df, f"{create_temp_folder(spark, 'warehouse')}/price_history"
    )


PRICE_HISTORY_SQL = f"""
WITH daily AS (
    SELECT stock_code, invoice_date::DATE AS sold_on, unit_price FROM {sql.CLEAN_LINES}
    WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
    GROUP BY stock_code, invoice_date::DATE, unit_price
    QUALIFY row_number() OVER (PARTITION BY stock_code, invoice_date::DATE ORDER BY count(*) DESC, unit_price) = 1),
changes AS (
    SELECT *, unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY stock_code ORDER BY sold_on) AS changed
    FROM daily),
versions AS (
    SELECT stock_code, version_no, unit_price, min(sold_on) AS valid_from, count(*) AS selling_days
    FROM (SELECT *, sum(changed::INTEGER) OVER (PARTITION BY stock_code ORDER BY sold_on) AS version_no FROM changes)
    GROUP BY ALL)
SELECT stock_code, valid_from, lead(valid_from) OVER (PARTITION BY stock_code ORDER BY valid_from) AS valid_to,
    unit_price, selling_days
FROM versions"""


def stock_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a stock dimension with one master record per product."""
    master_df = dimensions.build_master_records(read_clean_lines(spark, data_dir))
    return write_table(
        master_df, f"{create_temp_folder(spark, 'warehouse')}/stock_master"
    )


MASTER_RECORDS_SQL = f"""
WITH coded AS (
    SELECT *, translate(trim(stock_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code,
        trim(description, ' ') AS title
    FROM {sql.CLEAN_LINES}),
titles AS (
    SELECT code, title FROM coded WHERE title <> '' GROUP BY code, title
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, title) = 1),
prices AS (
    SELECT code, unit_price FROM coded WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY invoice_date DESC, unit_price) = 1)
SELECT code AS stock_code, title AS description, unit_price, line_count, code_spellings
FROM (SELECT code, count(*) AS line_count, count(DISTINCT stock_code) AS code_spellings FROM coded GROUP BY code)
LEFT JOIN titles USING (code) LEFT JOIN prices USING (code)
WHERE code <> ''"""


def stock_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes a full reload would make to the published stock table."""
    return dimensions.stock_reload_diff(
        read_clean_lines(spark, data_dir), read_table(spark, data_dir, STOCK)
    )


STOCK_RELOAD_DIFF_SQL = f"""
WITH incoming AS (SELECT stock_code, description, unit_price FROM {sql.CLEAN_LINES}),
variants AS (
    SELECT stock_code, 'added' AS fate FROM (FROM incoming EXCEPT FROM stock_table)
    UNION ALL SELECT stock_code, 'removed' FROM (FROM stock_table EXCEPT FROM incoming)
    UNION ALL SELECT stock_code, 'kept' FROM (FROM stock_table INTERSECT FROM incoming))
SELECT stock_code, if(count(DISTINCT fate) = 1, min(fate), 'changed') AS change_type,
    count(*) FILTER (fate = 'added') AS variants_added, count(*) FILTER (fate = 'removed') AS variants_removed,
    count(*) FILTER (fate = 'kept') AS variants_kept
FROM variants GROUP BY stock_code HAVING bool_or(fate <> 'kept')"""


def repair_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw lines, imputing missing customer IDs and descriptions from other lines where possible."""
    return dimensions.repair_missing_values(_read_raw_lines(spark, data_dir))


REPAIRED_LINES_SQL = """
WITH buyers AS (
    SELECT invoice_no, min(customer_id) AS buyer FROM invoice_lines GROUP BY invoice_no
    HAVING count(DISTINCT customer_id) = 1),
titles AS (
    SELECT stock_code, description AS title FROM invoice_lines WHERE description IS NOT NULL
    GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1)
SELECT l.invoice_no, l.stock_code, coalesce(l.description, title) AS description, quantity, invoice_date,
    unit_price, coalesce(l.customer_id, buyer) AS customer_id, country,
    l.customer_id IS NULL AND buyer IS NOT NULL AS customer_filled,
    l.description IS NULL AND title IS NOT NULL AS description_filled
FROM invoice_lines l LEFT JOIN buyers USING (invoice_no) LEFT JOIN titles USING (stock_code)"""


def export_stock_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stock table as CSV with a header, then read back and return the export."""
    export_dir = f"{create_temp_folder(spark, 'export')}/stock"
    exports.export_stock(read_table(spark, data_dir, STOCK), export_dir)
    return exports.read_stock_export(spark, export_dir)


STOCK_EXPORT_SQL = """
SELECT nullif(stock_code, '') AS stock_code, nullif(description, '') AS description, unit_price FROM stock_table"""


def export_invoice_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON document per invoice, then read back and summarize each document."""
    export_dir = f"{create_temp_folder(spark, 'export')}/invoices"
    exports.export_invoices(read_clean_lines(spark, data_dir), export_dir)
    return exports.read_invoice_documents(spark, export_dir, ["stock_code"]).select(
        "invoice_no",
        "first_at",
        F.size("lines").cast("bigint").alias("line_count"),
        "total_cents",
        F.array_join("lines.stock_code", "|").alias("stock_codes"),
    )


INVOICE_SUMMARIES_SQL = f"""
SELECT invoice_no, min(invoice_date) AS first_at, count(*) AS line_count, sum({sql.AMOUNT_CENTS})::BIGINT AS total_cents,
    string_agg(stock_code, '|' ORDER BY stock_code) AS stock_codes
FROM {sql.CLEAN_LINES} GROUP BY invoice_no"""


def sort_by_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw lines sorted by invoice, and return them with their invoice's start position."""
    raw_df = (
        read_table(spark, data_dir, INVOICE_LINES)
        .select("*", "_metadata.row_index")
        .drop("received_at")
    )
    return exports.write_in_invoice_order(
        raw_df, f"{create_temp_folder(spark, 'export')}/sorted_lines"
    )


INVOICE_POSITIONS_SQL = f"""
SELECT rank() OVER (ORDER BY invoice_no NULLS FIRST) AS start_position, {sql.LINE_COLUMNS} FROM invoice_lines"""
