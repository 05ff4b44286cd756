"""Analytics queries that run against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillstar import sql
from tillstar.analytics import baskets, catalog, customers, returns, sales
from tillstar.sources.tables import read_clean_lines, read_star_schema, read_table
from tillstar.specs import ORDERS, STOCK
from tillstar.storage import create_temp_folder


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, returns, invoices and customers by month and country, with all subtotals."""
    return sales.compute_revenue_rollup(read_clean_lines(spark, data_dir))


REVENUE_ROLLUP_SQL = f"""
SELECT ['month_country', 'month', 'country', 'total'][grouping(invoice_month, country) + 1] AS grain,
    invoice_month, country,
    coalesce(sum(cents) FILTER (quantity > 0), 0)::BIGINT AS sales_cents,
    coalesce(sum(cents) FILTER (quantity < 0), 0)::BIGINT AS returns_cents,
    sum(cents)::BIGINT AS net_cents, count(*) AS line_count,
    count(DISTINCT invoice_no) AS invoice_count, count(DISTINCT customer_id) AS customer_count
FROM (
    SELECT *, date_trunc('month', invoice_date)::DATE AS invoice_month, {sql.AMOUNT_CENTS} AS cents
    FROM {sql.CLEAN_LINES})
GROUP BY CUBE (invoice_month, country) HAVING count(*) > 0"""


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each country."""
    return sales.get_top_products_by_country(*read_star_schema(spark, data_dir))


TOP_PRODUCTS_SQL = """
WITH sellers AS (
    SELECT country, stock_code, sum(quantity)::BIGINT AS net_quantity, count(DISTINCT customer_id) AS customer_count
    FROM orders_table
    LEFT JOIN (SELECT customer_id, min(country) AS country FROM customers_table GROUP BY ALL) USING (customer_id)
    GROUP BY ALL HAVING sum(quantity) > 0)
SELECT country,
    (row_number() OVER (PARTITION BY country ORDER BY net_quantity DESC, stock_code))::INTEGER AS rank_no,
    stock_code, description, net_quantity, customer_count
FROM sellers
LEFT JOIN (SELECT stock_code, min(description) AS description FROM stock_table GROUP BY ALL) USING (stock_code)
QUALIFY rank_no <= 10"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes covering the first 80, next 15 and last 5 percent of net revenue."""
    return sales.assign_abc_classes(read_clean_lines(spark, data_dir))


ABC_CLASSES_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER w AS rank_no, (sum(net_cents) OVER w)::BIGINT AS cumulative_cents,
        sum(net_cents) OVER () AS total
    FROM (SELECT stock_code, sum({sql.AMOUNT_CENTS})::BIGINT AS net_cents FROM {sql.CLEAN_LINES} GROUP BY stock_code)
    WHERE net_cents > 0 WINDOW w AS (ORDER BY net_cents DESC, stock_code))
SELECT * EXCLUDE (total), CASE WHEN (cumulative_cents - net_cents) * 100 < total * 80 THEN 'A'
    WHEN (cumulative_cents - net_cents) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""


def weekly_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled weekly demand series for each product."""
    return sales.compute_weekly_demand(read_table(spark, data_dir, ORDERS))


WEEKLY_DEMAND_SQL = f"""
WITH sold AS (
    SELECT stock_code, date_trunc('week', invoice_date)::DATE AS week_start, sum(quantity) AS units
    FROM {sql.PURCHASES} GROUP BY ALL),
weeks AS (
    SELECT stock_code,
        unnest(generate_series(min(week_start), (SELECT max(week_start) FROM sold), INTERVAL 7 DAY))::DATE
            AS week_start
    FROM sold GROUP BY stock_code),
series AS (
    SELECT stock_code, week_start, coalesce(units, 0)::BIGINT AS units
    FROM weeks LEFT JOIN sold USING (stock_code, week_start))
SELECT *, avg(units) OVER (w ROWS 3 PRECEDING) AS moving_average, units - lag(units) OVER w AS units_change
FROM series WINDOW w AS (PARTITION BY stock_code ORDER BY week_start)"""


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(read_clean_lines(spark, data_dir))


RFM_SCORES_SQL = f"""
WITH buyers AS (
    SELECT customer_id, max(invoice_date::DATE) FILTER (quantity > 0) AS bought_on,
        count(DISTINCT invoice_no) FILTER (quantity > 0) AS frequency, sum({sql.AMOUNT_CENTS})::BIGINT AS monetary_cents
    FROM {sql.CLEAN_LINES} GROUP BY customer_id HAVING max(quantity) > 0)
SELECT customer_id, (max(bought_on) OVER () - bought_on)::INTEGER AS recency_days, frequency, monetary_cents,
    (1 + 5 * (rank() OVER (ORDER BY bought_on) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary_cents) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly cohort in each subsequent month."""
    return customers.compute_cohort_retention(read_table(spark, data_dir, ORDERS))


COHORT_RETENTION_SQL = f"""
WITH visits AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS visited FROM {sql.PURCHASES}),
members AS (
    SELECT customer_id, min(visited) AS cohort_month,
        unnest(generate_series(0, date_diff('month', min(visited), (SELECT max(visited) FROM visits))))::INTEGER
            AS months_since
    FROM visits GROUP BY customer_id)
SELECT cohort_month, months_since, count(*) AS cohort_size, count(visited) AS active_customers,
    count(visited) / count(*) AS retention
FROM members m
LEFT JOIN visits v ON m.customer_id = v.customer_id AND date_diff('month', cohort_month, visited) = months_since
GROUP BY cohort_month, months_since"""


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new customers and rolling 1, 7 and 28 day distinct buyers for every calendar day."""
    return customers.compute_rolling_active_customers(
        read_table(spark, data_dir, ORDERS)
    )


ACTIVE_CUSTOMERS_SQL = f"""
WITH visits AS (
    SELECT DISTINCT customer_id, invoice_date::DATE AS visited,
        min(invoice_date::DATE) OVER (PARTITION BY customer_id) AS joined
    FROM {sql.PURCHASES}),
calendar AS (
    SELECT unnest(generate_series(min(visited), max(visited), INTERVAL 1 DAY))::DATE AS calendar_day FROM visits)
SELECT calendar_day, count(DISTINCT customer_id) FILTER (joined = calendar_day) AS new_customers,
    count(DISTINCT customer_id) FILTER (visited = calendar_day) AS active_1d,
    count(DISTINCT customer_id) FILTER (visited > calendar_day - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_28d
FROM calendar LEFT JOIN visits ON visited BETWEEN calendar_day - 27 AND calendar_day
GROUP BY calendar_day"""


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly summaries per product and use them to estimate distinct buyers by quarter and overall."""
    location = f"{create_temp_folder(spark, 'summary')}/monthly_reach"
    return customers.estimate_customer_reach(
        customers.write_reach_summaries(read_table(spark, data_dir, ORDERS), location)
    )


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold, units returned and return rate per product, including products with no sales."""
    return returns.compute_return_rates(
        read_table(spark, data_dir, ORDERS), read_table(spark, data_dir, STOCK)
    )


RETURN_RATES_SQL = """
SELECT stock_code, stock_code IN (SELECT stock_code FROM stock_table) AS listed,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
    coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
    count(DISTINCT customer_id) FILTER (quantity < 0) AS returning_customers,
    units_returned / nullif(units_sold, 0) AS return_rate,
    max(invoice_date) FILTER (quantity > 0) AS last_sold_at
FROM (SELECT stock_code FROM orders_table UNION SELECT stock_code FROM stock_table)
LEFT JOIN orders_table USING (stock_code)
GROUP BY stock_code"""


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each published return to prior purchases in FIFO order."""
    return returns.match_returns(read_table(spark, data_dir, ORDERS))


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product association rules with support, confidence and lift."""
    return baskets.mine_association_rules(read_table(spark, data_dir, ORDERS))


ASSOCIATION_RULES_SQL = f"""
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS holders, count(DISTINCT invoice_no) OVER () AS baskets
    FROM (SELECT DISTINCT invoice_no, stock_code FROM {sql.PURCHASES}))
SELECT a.stock_code AS antecedent, b.stock_code AS consequent, count(*) AS basket_count,
    count(*) / a.baskets AS support, count(*) / a.holders AS confidence,
    count(*) / a.holders / (b.holders / a.baskets) AS lift
FROM entries a JOIN entries b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
GROUP BY a.stock_code, b.stock_code, a.holders, b.holders, a.baskets
HAVING count(*) >= 5 AND count(*) * 5 >= a.holders"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sets of products that are frequently purchased together."""
    return baskets.mine_frequent_itemsets(read_table(spark, data_dir, ORDERS))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return baskets.compute_product_pagerank(read_table(spark, data_dir, ORDERS))


def similar_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate descriptions in the stock table."""
    return catalog.find_similar_descriptions(read_table(spark, data_dir, STOCK))


SIMILAR_DESCRIPTIONS_SQL = r"""
WITH words AS (
    SELECT description, len(all_words) AS size, unnest(all_words) AS word
    FROM (
        SELECT description, list_distinct(regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+')) AS all_words
        FROM (SELECT DISTINCT description FROM stock_table)))
SELECT a.description AS description_a, b.description AS description_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM words a JOIN words b ON a.word = b.word AND a.description < b.description
GROUP BY a.description, b.description, a.size, b.size
HAVING count(*) * 10 >= (a.size + b.size - count(*)) * 7"""


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that are duplicate listings of the same product."""
    return catalog.resolve_product_identities(read_table(spark, data_dir, STOCK))


IDENTITY_GROUPS_SQL = """
WITH RECURSIVE titled AS (SELECT DISTINCT stock_code, lower(trim(description, ' ')) AS title FROM stock_table),
links AS (
    SELECT DISTINCT a.stock_code AS source, b.stock_code AS target
    FROM titled a JOIN titled b ON a.title = b.title WHERE a.title <> ''),
reach (stock_code, reached) AS (
    SELECT stock_code, stock_code FROM stock_table
    UNION SELECT stock_code, target FROM reach JOIN links ON reached = source)
SELECT stock_code, min(reached) AS group_code, count(*) AS group_size FROM reach GROUP BY stock_code"""
