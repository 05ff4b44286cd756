"""Data quality checks, profiles and audits, exposed as queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import sql
from tillstar.lines import prepare_staging_lines, filter_valid_lines
from tillstar.operators import checks
from tillstar.operators.rows import first_rows, union_by_name
from tillstar.quality import audits, deliveries, estimates, gate, profiles
from tillstar.sources.staged import parse_staged_cells, staged_lines
from tillstar.sources.tables import (
    inspect_table,
    read_with_inferred_schema,
    read_clean_lines,
    read_star_schema,
    read_table,
)
from tillstar.specs import (
    CLEAN_LINES,
    CUSTOMERS,
    INVOICE_LINES,
    NEW_ACCOUNTS,
    ORDERS,
    RAW_LINES,
    STAGED_RECORDS,
    STOCK,
    STRING,
)
from tillstar.storage import create_temp_folder

# Primary keys as declared in a relational warehouse. The fact table's actual grain is the full line key.
DECLARED_KEYS = (
    (ORDERS, "invoice_no"),
    (STOCK, "stock_code"),
    (CUSTOMERS, "customer_id"),
    (NEW_ACCOUNTS, "username"),
)

# Source tables that are loaded into length-limited columns.
INCOMING = (INVOICE_LINES, NEW_ACCOUNTS)


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INVOICE_LINES)


def _build_gate_sql(lines: str, malformed: str) -> str:
    null_checks = " UNION ALL ".join(
        f"SELECT {check_no}, 'null_{name}', count(*) - count({name}), NULL FROM checked"
        for check_no, name in enumerate(RAW_LINES.required, start=1)
    )
    return f"""
    WITH checked AS {lines},
    results (check_no, check_name, violations, excess_rows) AS (
        {null_checks}
        UNION ALL SELECT 6, 'duplicates', count(*), coalesce(sum(copies - 1), 0)::BIGINT
        FROM (SELECT count(*) AS copies FROM checked GROUP BY {sql.KEY_COLUMNS} HAVING count(*) > 1)
        UNION ALL SELECT 7, 'schema', count(*) FILTER ({malformed}), NULL FROM checked)
    SELECT *, violations = 0 AS passed,
        check_no IS NOT DISTINCT FROM (SELECT min(check_no) FROM results WHERE violations > 0) AS first_failure
    FROM results"""


_TYPED_CELL_POSITIONS = {
    "quantity": 4,
    "invoice_date": 5,
    "unit_price": 6,
    "customer_id": 7,
}
_TYPE_MISMATCH_PREDICATES = {
    name: f"cells[{position}] IS NOT NULL AND {name} IS NULL"
    for name, position in _TYPED_CELL_POSITIONS.items()
}


def validate_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven quality gate checks on the staged lines."""
    return gate.gate_report(staged_lines(read_table(spark, data_dir, STAGED_RECORDS)))


STAGED_GATE_SQL = _build_gate_sql(
    sql.STAGED_LINES,
    " OR ".join(["len(cells) <> 8", *_TYPE_MISMATCH_PREDICATES.values()]),
)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a refresh by cleaning the raw lines for staging and running the seven quality gate checks."""
    raw_df, differences = inspect_table(spark, data_dir, INVOICE_LINES)
    return gate.gate_report(prepare_staging_lines(raw_df), differences)


CLEANED_GATE_SQL = _build_gate_sql(sql.STAGING_LINES, "false")


def check_staged_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged cells that a typed read would turn into null, and records with the wrong cell count."""
    return gate.find_cell_errors(
        parse_staged_cells(read_table(spark, data_dir, STAGED_RECORDS))
    )


CELL_ERRORS_SQL = f"""
WITH staged AS (SELECT *, len(cells)::INTEGER AS cell_count FROM {sql.STAGED_LINES})
SELECT line_id, 'cell_count' AS fault, NULL::VARCHAR AS cell_text, cell_count FROM staged WHERE cell_count <> 8
""" + "\n".join(
    f"UNION ALL SELECT line_id, '{name}', cells[{position}], cell_count FROM staged WHERE {_TYPE_MISMATCH_PREDICATES[name]}"
    for name, position in _TYPED_CELL_POSITIONS.items()
)


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each column of the staged and raw lines against the declared schema, and count type mismatches."""
    staged_report_df = gate.type_report(
        parse_staged_cells(read_table(spark, data_dir, STAGED_RECORDS))
    )
    raw_report_df = gate.stored_schema_report(
        read_with_inferred_schema(spark, data_dir, INVOICE_LINES), INVOICE_LINES
    )
    reports = {STAGED_RECORDS.name: staged_report_df, INVOICE_LINES.name: raw_report_df}
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in reports.items()
    )


_STAGED_TYPES_SQL = " UNION ALL ".join(
    f"""SELECT 'staged_lines' AS table_name, {position} AS column_no, '{name}' AS column_name,
        '{data_type.simpleString()}' AS declared_type, count(cells[{position}]) AS value_count,
        count(cells[{position}]) - count({name}) AS unfitting, count(cells[{position}]) = count({name}) AS passed,
        NULL::VARCHAR AS stored_name, NULL::VARCHAR AS stored_type
    FROM staged"""
    for position, (name, data_type) in enumerate(CLEAN_LINES.columns.items(), start=1)
)
_VALID_RAW_TYPES_SQL = " UNION ALL ".join(
    f"""SELECT 'invoice_lines', {position}, '{name}', '{data_type.simpleString()}', count({name}), 0, true,
        '{name}', '{data_type.simpleString()}'
    FROM invoice_lines"""
    for position, (name, data_type) in enumerate(INVOICE_LINES.columns.items(), start=1)
)
TYPE_REPORT_SQL = f"WITH staged AS {sql.STAGED_LINES} {_STAGED_TYPES_SQL} UNION ALL {_VALID_RAW_TYPES_SQL}"


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of the raw lines."""
    return checks.null_counts(_read_raw_lines(spark, data_dir), RAW_LINES.required)


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count, count(*) = count({name}) AS passed
    FROM invoice_lines"""
    for name in RAW_LINES.required
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in the raw lines and their excess rows."""
    return checks.uniqueness_report(_read_raw_lines(spark, data_dir), RAW_LINES.key)


UNIQUENESS_SQL = f"""
SELECT count(*) AS duplicate_groups, coalesce(sum(copies - 1), 0)::BIGINT AS excess_rows, count(*) = 0 AS passed
FROM (SELECT count(*) AS copies FROM invoice_lines GROUP BY {sql.KEY_COLUMNS} HAVING count(*) > 1)"""


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate values in each declared primary key."""
    return union_by_name(
        checks.primary_key_violations(read_table(spark, data_dir, spec), key).select(
            F.lit(spec.name).alias("table_name"), "*"
        )
        for spec, key in DECLARED_KEYS
    )


KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, {key}::VARCHAR AS key_value,
        if({key} IS NULL, 'null', 'repeated') AS problem, count(*) AS row_count
    FROM {spec.name} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for spec, key in DECLARED_KEYS
)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published fact rows whose product or customer is missing from its dimension table."""
    return audits.find_orphan_facts(*read_star_schema(spark, data_dir))


ORPHAN_FACTS_SQL = """
SELECT * FROM (
    SELECT *, stock_code NOT IN (SELECT stock_code FROM stock_table) AS missing_stock,
        customer_id NOT IN (SELECT customer_id FROM customers_table) AS missing_customer
    FROM orders_table)
WHERE missing_stock OR missing_customer"""


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming values that exceed the maximum length of each length-limited column."""
    return union_by_name(
        checks.length_report(
            read_table(spark, data_dir, spec), spec.max_lengths
        ).select(F.lit(spec.name).alias("table_name"), "*")
        for spec in INCOMING
    )


LENGTH_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{name}' AS column_name, {limit} AS max_allowed,
        count({name}) AS value_count, count(*) FILTER (length({name}) > {limit}) AS too_long,
        max(length({name}))::INTEGER AS longest
    FROM {spec.name}"""
    for spec in INCOMING
    for name, limit in spec.max_lengths.items()
)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw lines, ordered by all columns."""
    return first_rows(_read_raw_lines(spark, data_dir), 5)


PREVIEW_SQL = "SELECT * FROM invoice_lines ORDER BY ALL NULLS LAST LIMIT 5"


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each line column before and after incomplete rows are dropped."""
    return profiles.null_profile(
        _read_raw_lines(spark, data_dir).select(*RAW_LINES.names), RAW_LINES.required
    )


_NULL_AGGREGATES_SQL = ", ".join(
    f"count(*) - count({name}) AS {name}_nulls" for name in RAW_LINES.names
)

NULL_PROFILE_SQL = f"""
SELECT 'before' AS stage, count(*) AS row_count, {_NULL_AGGREGATES_SQL} FROM invoice_lines
UNION ALL SELECT 'after', count(*), {_NULL_AGGREGATES_SQL} FROM invoice_lines WHERE {sql.IS_COMPLETE}"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each line column."""
    return profiles.column_profile(
        _read_raw_lines(spark, data_dir).select(*RAW_LINES.names)
    )


_PROFILE_TEMPLATE = """
SELECT '{name}' AS column_name, count(v) AS value_count, count(DISTINCT v) AS distinct_count,
    coalesce(max(copies), 0) AS top_count, min(m) AS minimum, max(m) AS maximum, avg(m) AS mean
FROM (
    SELECT {name} AS v, count({name}) OVER (PARTITION BY {name}) AS copies,
        if(isfinite({measure}::DOUBLE), {measure}::DOUBLE, NULL) AS m
    FROM invoice_lines)"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _PROFILE_TEMPLATE.format(
        name=name, measure=f"length({name})" if data_type == STRING else name
    )
    for name, data_type in RAW_LINES.columns.items()
)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate line keys and how their rows differ."""
    return profiles.duplicate_groups(_read_raw_lines(spark, data_dir))


DUPLICATE_GROUPS_SQL = f"""
SELECT {sql.KEY_COLUMNS}, count(*) AS row_count, count(DISTINCT (description, unit_price, country)) AS variants,
    count(DISTINCT date_text) AS date_spellings,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM (SELECT invoice_date AS date_text, * REPLACE ({sql.PARSED_DATE} AS invoice_date) FROM invoice_lines)
WHERE {sql.IS_COMPLETE} GROUP BY {sql.KEY_COLUMNS} HAVING count(*) > 1"""


def parse_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct invoice date string with its matching format, if any."""
    return profiles.date_layouts(_read_raw_lines(spark, data_dir))


DATE_LAYOUTS_SQL = rf"""
WITH readings AS (
    SELECT invoice_date AS date_text, count(*) AS row_count, {sql.PARSED_DATE} AS standard,
        CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d:\d\d')
            THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M:%S') END AS with_seconds,
        CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d\d \d\d?:\d\d')
            THEN try_strptime(regexp_replace(invoice_date, '(\d\d) ', '20\1 '), '%m/%d/%Y %H:%M') END AS short_year,
        CASE WHEN regexp_full_match(invoice_date, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS year_first
    FROM invoice_lines WHERE invoice_date IS NOT NULL GROUP BY invoice_date)
SELECT date_text,
    CASE WHEN standard IS NOT NULL THEN 'standard' WHEN with_seconds IS NOT NULL THEN 'seconds'
        WHEN short_year IS NOT NULL THEN 'short_year' WHEN year_first IS NOT NULL THEN 'year_first'
        ELSE 'unreadable' END AS layout,
    date_trunc('minute', coalesce(standard, with_seconds, short_year, year_first)) AS parsed_at, row_count
FROM readings"""


def gate_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate on each daily delivery, staging those that pass and quarantining the rest."""
    output_dir = create_temp_folder(spark, "deliveries")
    return deliveries.validate_deliveries(
        _read_raw_lines(spark, data_dir), f"{output_dir}/staged", f"{output_dir}/held"
    )


DELIVERY_VERDICTS_SQL = f"""
WITH delivered AS (SELECT *, received_at::DATE AS delivery_date FROM invoice_lines),
cleaned AS (
    SELECT * REPLACE ({sql.PARSED_DATE} AS invoice_date)
    FROM (SELECT DISTINCT delivery_date, {sql.KEY_COLUMNS} FROM delivered WHERE {sql.IS_COMPLETE})),
checked AS (
    SELECT delivery_date, sum(copies) AS cleaned, sum(copies) FILTER (invoice_date IS NULL) AS undated,
        count(*) FILTER (copies > 1) AS repeated
    FROM (SELECT *, count(*) AS copies FROM cleaned GROUP BY ALL) GROUP BY delivery_date)
SELECT delivery_date, raw_rows, complete_rows, coalesce(cleaned, 0)::BIGINT AS cleaned_rows,
    coalesce(undated, 0)::BIGINT AS null_dates, coalesce(repeated, 0) AS duplicate_groups,
    CASE WHEN undated > 0 THEN 'failed_nulls' WHEN repeated > 0 THEN 'failed_duplicates' ELSE 'passed' END
        AS verdict
FROM (
    SELECT delivery_date, count(*) AS raw_rows, count(*) FILTER ({sql.IS_COMPLETE}) AS complete_rows
    FROM delivered GROUP BY delivery_date)
LEFT JOIN checked USING (delivery_date)"""


def delivery_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of each trading day's lines."""
    return deliveries.lag_report(_read_raw_lines(spark, data_dir))


LAG_REPORT_SQL = f"""
WITH days AS (
    SELECT invoice_date::DATE AS invoice_day, count(*) AS row_count,
        count(*) FILTER (received_at < invoice_date) AS early_rows,
        count(*) FILTER (received_at::DATE > invoice_date::DATE) AS missed_rows,
        list_sort(list(date_diff('minute', invoice_date, date_trunc('minute', received_at)))) AS lags
    FROM {sql.PARSED_LINES} WHERE invoice_date IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (lags), lags[(row_count + 1) // 2] AS median_lag, lags[(row_count * 95 + 99) // 100] AS p95_lag,
    lags[-1] AS max_lag
FROM days"""


def delivery_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery's per-column null rate with the previous four weeks."""
    return deliveries.drift_alerts(_read_raw_lines(spark, data_dir))


_DAILY_NULLS_SQL = " UNION ALL ".join(
    f"""SELECT received_at::DATE AS delivery_date, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS missing
    FROM invoice_lines GROUP BY received_at::DATE"""
    for name in RAW_LINES.names
)

DRIFT_ALERTS_SQL = f"""
WITH daily AS ({_DAILY_NULLS_SQL})
SELECT d.delivery_date, d.column_name, d.row_count, d.missing / d.row_count AS null_share,
    sum(p.missing) / sum(p.row_count) AS baseline_share,
    coalesce(5 * (d.missing * sum(p.row_count) - sum(p.missing) * d.row_count) > d.row_count * sum(p.row_count),
        false) AS alert
FROM daily d LEFT JOIN daily p
    ON d.column_name = p.column_name AND p.delivery_date BETWEEN d.delivery_date - 28 AND d.delivery_date - 1
GROUP BY d.delivery_date, d.column_name, d.row_count, d.missing"""


def reconcile_published_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that differ between the published fact table and the raw lines."""
    return audits.reconcile_invoices(
        filter_valid_lines(_read_raw_lines(spark, data_dir)),
        read_table(spark, data_dir, ORDERS),
    )


RECONCILIATION_SQL = f"""
WITH incoming AS (SELECT *, true AS in_raw FROM {sql.LINE_KEYS}),
published AS (SELECT DISTINCT *, true AS in_orders FROM orders_table)
SELECT invoice_no,
    CASE WHEN count(in_orders) = 0 THEN 'not_published' WHEN count(in_raw) = 0 THEN 'not_in_raw'
        ELSE 'differs' END AS status,
    count(in_raw AND in_orders) AS matched_lines, count(*) - count(in_orders) AS raw_only_lines,
    count(*) - count(in_raw) AS published_only_lines
FROM incoming FULL JOIN published USING ({sql.KEY_COLUMNS})
WHERE invoice_date BETWEEN (SELECT min(invoice_date) FROM incoming) AND (SELECT max(invoice_date) FROM incoming)
    AND invoice_date BETWEEN (SELECT min(invoice_date) FROM published) AND (SELECT max(invoice_date) FROM published)
GROUP BY ALL HAVING count(in_raw AND in_orders) < count(*)"""


def inconsistent_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose raw lines have conflicting customers, countries or timestamps."""
    return audits.inconsistent_invoices(_read_raw_lines(spark, data_dir))


INCONSISTENT_INVOICES_SQL = f"""
SELECT invoice_no, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT country) AS country_count, count(DISTINCT invoice_date) AS time_count,
    min(invoice_date) AS first_at, max(invoice_date) AS last_at
FROM {sql.PARSED_LINES} WHERE invoice_no IS NOT NULL GROUP BY invoice_no
HAVING greatest(customer_count, country_count, time_count) > 1"""


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the invoice number sequence."""
    return audits.invoice_number_gaps(_read_raw_lines(spark, data_dir))


NUMBER_GAPS_SQL = r"""
SELECT previous + 1 AS gap_start, number - 1 AS gap_end, number - previous - 1 AS missing_count
FROM (
    SELECT number, lag(number) OVER (ORDER BY number) AS previous
    FROM (SELECT try_cast(regexp_extract(invoice_no, '^C?(\d{1,18})$', 1) AS BIGINT) AS number FROM invoice_lines))
WHERE number - previous > 1"""


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fan-out that duplicate dimension keys would cause in a plain join with the published facts."""
    return audits.join_fanout(*read_star_schema(spark, data_dir))


JOIN_FANOUT_SQL = """
WITH facts AS (
    SELECT stock_code, count(*) AS fact_rows, sum(quantity)::BIGINT AS true_quantity FROM orders_table GROUP BY ALL),
joined AS (
    SELECT stock_code, count(*) AS joined_rows, sum(quantity)::BIGINT AS joined_quantity
    FROM orders_table LEFT JOIN stock_table USING (stock_code) LEFT JOIN customers_table USING (customer_id)
    GROUP BY ALL)
SELECT stock_code, (SELECT count(*) FROM stock_table s WHERE s.stock_code = facts.stock_code) AS stock_rows,
    fact_rows, joined_rows, true_quantity, joined_quantity
FROM facts JOIN joined USING (stock_code)"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean lines whose price is an outlier relative to the product's median."""
    return audits.price_outliers(read_clean_lines(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
WITH priced AS (SELECT * FROM {sql.CLEAN_LINES} WHERE isfinite(unit_price)),
medians AS (
    SELECT stock_code, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM priced WHERE unit_price > 0 GROUP BY stock_code HAVING count(*) >= 5)
SELECT {sql.KEY_COLUMNS}, unit_price, median_price, if(unit_price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (stock_code)
WHERE unit_price > 4 * median_price OR unit_price < median_price / 4"""


def sample_invoices_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 10% sample of each country's invoices and write their raw lines."""
    return audits.sample_invoices(
        _read_raw_lines(spark, data_dir), f"{create_temp_folder(spark, 'sample')}/lines"
    )


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of invoices, products, customers and line keys per delivery month."""
    return estimates.key_cardinality(_read_raw_lines(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price and quantity quantiles per country."""
    return estimates.value_quantiles(
        _read_raw_lines(spark, data_dir), "country", ["unit_price", "quantity"]
    )


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices, products and customers that account for at least 0.5% of the raw lines."""
    return estimates.heavy_hitters(
        _read_raw_lines(spark, data_dir), ["invoice_no", "stock_code", "customer_id"]
    )
