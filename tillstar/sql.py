"""Building blocks of the DuckDB statements that stand beside the queries.

Each `queries` module states what its queries return a second time, in plain SQL with no thought for scale.
The tests run both and compare. Nothing in the library executes this SQL.
"""

KEY_COLUMNS = "invoice_no, stock_code, quantity, invoice_date, customer_id"
LINE_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"

IS_COMPLETE = """(invoice_no IS NOT NULL AND stock_code IS NOT NULL AND quantity IS NOT NULL
    AND invoice_date IS NOT NULL AND customer_id IS NOT NULL)"""

PARSED_DATE = r"""(CASE WHEN regexp_full_match(invoice_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
    THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END)"""

IS_FIRST_PER_KEY = f"""row_number() OVER (
    PARTITION BY {KEY_COLUMNS} ORDER BY description NULLS LAST, unit_price NULLS LAST, country NULLS LAST) = 1"""

AMOUNT_CENTS = """(CASE WHEN isfinite(unit_price)
    THEN (round(unit_price::VARCHAR::DECIMAL(38, 20), 2) * 100)::BIGINT * quantity ELSE 0 END)"""

DISTINCT_LINES = f"(SELECT {LINE_COLUMNS} FROM invoice_lines WHERE {IS_COMPLETE} QUALIFY {IS_FIRST_PER_KEY})"
STAGING_LINES = (
    f"(SELECT * REPLACE ({PARSED_DATE} AS invoice_date) FROM {DISTINCT_LINES})"
)
PARSED_LINES = f"(SELECT * REPLACE ({PARSED_DATE} AS invoice_date) FROM invoice_lines)"
VALID_LINES = f"(SELECT * FROM {PARSED_LINES} WHERE {IS_COMPLETE})"
CLEAN_LINES = f"(SELECT {LINE_COLUMNS} FROM {VALID_LINES} QUALIFY {IS_FIRST_PER_KEY})"
LINE_KEYS = f"(SELECT DISTINCT {KEY_COLUMNS} FROM {VALID_LINES})"
PURCHASES = "(SELECT * FROM orders_table WHERE quantity > 0)"

DEDUPLICATED_STOCK = """(SELECT * FROM stock_table QUALIFY row_number() OVER (
    PARTITION BY stock_code ORDER BY description NULLS LAST, unit_price NULLS LAST) = 1)"""


def split_csv_record(record: str) -> str:
    """The list of a CSV record's unquoted cells, with null for an empty one."""
    return f"""list_transform(regexp_extract_all(',' || {record}, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda cell:
        nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, ''))"""


def parse_integer(text: str, kind: str) -> str:
    return rf"(CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN try_cast({text} AS {kind}) END)"


def parse_double(text: str) -> str:
    return rf"""(CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast({text} AS DOUBLE) END)"""


def union_star_tables(lines: str) -> str:
    """All rows of the three tables that `lines` split into, labelled by table."""
    return f"""
    WITH star_lines AS (SELECT * FROM {lines})
    SELECT table_name, {LINE_COLUMNS} FROM (
        SELECT 'orders_table' AS table_name, {KEY_COLUMNS} FROM star_lines
        UNION ALL BY NAME
        SELECT DISTINCT 'stock_table' AS table_name, stock_code, description, unit_price FROM star_lines
        UNION ALL BY NAME
        SELECT DISTINCT 'customers_table' AS table_name, customer_id, country FROM star_lines)"""


STAGED_LINES = rf"""(
    SELECT line_id, cells, cells[1] AS invoice_no, cells[2] AS stock_code, cells[3] AS description,
        {parse_integer("cells[4]", "INTEGER")} AS quantity,
        CASE WHEN regexp_full_match(cells[5], '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{3}}Z')
            THEN try_strptime(cells[5], '%Y-%m-%dT%H:%M:%S.%gZ') END AS invoice_date,
        {parse_double("cells[6]")} AS unit_price,
        {parse_integer("cells[7]", "BIGINT")} AS customer_id,
        cells[8] AS country
    FROM (SELECT line_id, {split_csv_record("csv_text")} AS cells FROM staged_lines WHERE csv_text <> ''))"""

STOCK_POSTS = f"""(
    SELECT * EXCLUDE (body), json_type(body) = 'OBJECT' AS is_object,
        CASE WHEN json_type(body, '$.StockCode') = 'VARCHAR' THEN body ->> '$.StockCode' END AS stock_code,
        CASE WHEN json_type(body, '$.Description') = 'VARCHAR' THEN body ->> '$.Description' END AS description,
        {parse_double("(body ->> '$.UnitPrice')")} AS unit_price
    FROM (
        SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body
        FROM (SELECT DISTINCT * FROM api_requests WHERE endpoint = 'additem')))"""

ACCEPTED_ITEMS = f"""(
    SELECT request_id, received_at, stock_code, description, unit_price FROM {STOCK_POSTS}
    WHERE token_expires_at >= received_at
        AND username IN (SELECT username FROM api_users WHERE NOT disabled)
        AND stock_code IS NOT NULL AND description IS NOT NULL AND unit_price IS NOT NULL)"""
