"""Stock service jobs, exposed as queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillstar import sql
from tillstar.operators.rows import drop_missing
from tillstar.service import accounts, stock_posts
from tillstar.service.replay import replay_requests
from tillstar.sources.tables import read_clean_lines, read_table
from tillstar.specs import ACCOUNTS, NEW_ACCOUNTS, REQUESTS, SERVED_STOCK, STOCK
from tillstar.storage import create_temp_folder


def _read_requests_and_accounts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, REQUESTS), read_table(spark, data_dir, ACCOUNTS)


def lookup_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct username in the request log with its account status."""
    requests_df, accounts_df = _read_requests_and_accounts(spark, data_dir)
    return accounts.with_account_status(
        drop_missing(requests_df, ["username"]).select("username").distinct(),
        accounts_df,
    )


_STATUS_CASE_SQL = """CASE WHEN hashed_password IS NULL THEN 'unknown' WHEN disabled IS NULL THEN 'invalid'
    WHEN disabled THEN 'inactive' ELSE 'active' END"""
_CONTACT_COLUMNS_SQL = "if(status = 'active', full_name, NULL) AS full_name, if(status = 'active', email, NULL) AS email"

ACCOUNT_STATUS_SQL = f"""
SELECT username, {_STATUS_CASE_SQL} AS status, {_CONTACT_COLUMNS_SQL}
FROM (SELECT DISTINCT username FROM api_requests WHERE username IS NOT NULL) LEFT JOIN api_users USING (username)"""


def authorize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests and mark each as allowed or denied, with the reason for any denial."""
    requests_df, accounts_df = _read_requests_and_accounts(spark, data_dir)
    return accounts.authorize(requests_df.drop("payload").distinct(), accounts_df).drop(
        "received_at", "token_expires_at"
    )


REQUEST_STATUS_SQL = f"""
SELECT DISTINCT request_id, endpoint, username,
    CASE WHEN username IS NULL OR token_expires_at IS NULL THEN 'no_token'
        WHEN token_expires_at < received_at THEN 'expired' ELSE {_STATUS_CASE_SQL} END AS status,
    status = 'active' AS allowed, {_CONTACT_COLUMNS_SQL}
FROM api_requests LEFT JOIN api_users USING (username)"""


ACCOUNT_OUTCOMES_SQL = """
WITH checked AS (
    SELECT entry_id, username, CASE WHEN username IS NULL THEN 'missing_username'
        WHEN hashed_password IS NULL THEN 'missing_hash'
        WHEN greatest(length(username), length(full_name), length(email)) > 50 OR length(hashed_password) > 100
            THEN 'too_long' END AS fault
    FROM new_accounts)
SELECT entry_id, username, CASE WHEN fault IS NOT NULL THEN fault
    WHEN username IN (SELECT username FROM api_users) THEN 'taken'
    WHEN row_number() OVER (PARTITION BY username, fault ORDER BY entry_id) > 1 THEN 'taken'
    ELSE 'inserted' END AS outcome
FROM checked"""


def validate_stock_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split posted records into accepted and rejected outputs, and return each record's validation result."""
    output_dir = create_temp_folder(spark, "records")
    requests_df = read_table(spark, data_dir, REQUESTS)
    return stock_posts.split_records(
        requests_df, f"{output_dir}/accepted", f"{output_dir}/rejected"
    )


RECORD_VERDICTS_SQL = f"""
WITH judged AS (
    SELECT *, CASE WHEN is_object IS NOT TRUE THEN 'not_an_object' WHEN stock_code IS NULL THEN 'bad_stock_code'
        WHEN description IS NULL THEN 'bad_description' WHEN unit_price IS NULL THEN 'bad_unit_price'
        ELSE 'accepted' END AS verdict
    FROM {sql.STOCK_POSTS})
SELECT request_id, verdict, stock_code, description, unit_price FROM judged WHERE verdict = 'accepted'
UNION ALL SELECT request_id, verdict, NULL, NULL, NULL FROM judged WHERE verdict <> 'accepted'"""


APPENDED_STOCK_SQL = f"""
SELECT * FROM stock_table UNION ALL SELECT stock_code, description, unit_price FROM {sql.ACCEPTED_ITEMS}"""


RESPONSES_SQL = f"""
WITH items AS (
    SELECT request_id, stock_code NOT IN (SELECT stock_code FROM stock_table)
        AND row_number() OVER (PARTITION BY stock_code ORDER BY received_at, request_id) = 1 AS is_new_code
    FROM {sql.ACCEPTED_ITEMS}),
answered AS (
    SELECT request_id, endpoint, CASE WHEN endpoint NOT IN ('additem', 'pulllist') THEN 404
            WHEN token_expires_at IS NULL OR token_expires_at < received_at OR hashed_password IS NULL THEN 401
            WHEN disabled IS NULL THEN 500 WHEN disabled THEN 400
            WHEN endpoint = 'additem' AND is_new_code IS NULL THEN 422 ELSE 200 END AS status_code,
        (SELECT count(*) FROM stock_table) + count(is_new_code) OVER so_far AS held_rows,
        (SELECT count(DISTINCT stock_code) FROM stock_table) + count(*) FILTER (is_new_code) OVER so_far AS held_codes
    FROM (SELECT DISTINCT * FROM api_requests) LEFT JOIN api_users USING (username) LEFT JOIN items USING (request_id)
    WINDOW so_far AS (ORDER BY received_at, request_id))
SELECT request_id, endpoint, status_code,
    if(endpoint = 'pulllist' AND status_code = 200, held_rows, NULL) AS exported_rows,
    if(endpoint = 'pulllist' AND status_code = 200, held_codes, NULL) AS exported_codes
FROM answered"""


UPSERTED_STOCK_SQL = f"""
WITH posted AS (
    SELECT stock_code, description, unit_price FROM {sql.ACCEPTED_ITEMS}
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY received_at DESC, request_id DESC) = 1)
SELECT p.*, CASE WHEN s.stock_code IS NULL THEN 'inserted'
    WHEN p.description = s.description AND p.unit_price = s.unit_price THEN 'unchanged'
    ELSE 'updated' END AS action
FROM posted p LEFT JOIN {sql.DEDUPLICATED_STOCK} s ON p.stock_code = s.stock_code
UNION ALL SELECT *, 'unchanged' FROM {sql.DEDUPLICATED_STOCK} WHERE stock_code NOT IN (SELECT stock_code FROM posted)"""


def posted_price_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean line with its product's latest posted price as of the time of sale."""
    accepted_items_df = stock_posts.get_accepted_items(
        *_read_requests_and_accounts(spark, data_dir)
    )
    return stock_posts.posted_price_at_sale(
        read_clean_lines(spark, data_dir), accepted_items_df
    )


POSTED_PRICES_SQL = f"""
SELECT invoice_no, l.stock_code, quantity, invoice_date, customer_id, l.unit_price,
    p.unit_price AS posted_price, p.received_at AS posted_at
FROM {sql.CLEAN_LINES} l
LEFT JOIN {sql.ACCEPTED_ITEMS} p ON l.stock_code = p.stock_code AND p.received_at <= l.invoice_date
QUALIFY row_number() OVER (
    PARTITION BY invoice_no, l.stock_code, quantity, invoice_date, customer_id
    ORDER BY p.received_at DESC, p.request_id DESC) = 1"""
