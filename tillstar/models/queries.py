"""Query entry points that run the models on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillstar import sql
from tillstar.models import anomalies, categories, demand, repeat_purchase, segments
from tillstar.sources.tables import read_clean_lines, read_table
from tillstar.specs import INVOICE_LINES, ORDERS, STOCK


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchase recency, frequency and volume."""
    return segments.segment_customers(read_table(spark, data_dir, ORDERS))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted purchase probability and actual outcome for a 90-day holdout period."""
    return repeat_purchase.repeat_purchase_chances(read_table(spark, data_dir, ORDERS))


def forecast_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per product for the last four complete weeks."""
    return demand.forecast_demand(read_table(spark, data_dir, ORDERS))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from invoice line quantities and prices."""
    return demand.price_elasticity(read_clean_lines(spark, data_dir))


PRICE_ELASTICITY_SQL = f"""
WITH fitted AS (
    SELECT stock_code, count(*) AS line_count, regr_slope(ln(quantity), ln(unit_price)) AS slope,
        regr_intercept(ln(quantity), ln(unit_price)) AS height, corr(ln(quantity), ln(unit_price)) ** 2 AS fit
    FROM {sql.CLEAN_LINES} WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
    GROUP BY stock_code HAVING count(*) >= 20 AND count(DISTINCT unit_price) > 1 AND count(DISTINCT quantity) > 1)
SELECT stock_code, line_count, if(abs(slope) < 1e-6, 0, slope) AS elasticity,
    if(abs(height) < 1e-6, 0, height) AS intercept, if(fit < 1e-6, 0, fit) AS r_squared
FROM fitted"""


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all invoices by how anomalous they are for their products and customer."""
    return anomalies.score_invoices(read_table(spark, data_dir, INVOICE_LINES))


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product a department and category, learned from descriptions and shared buyers."""
    return categories.categorize_products(
        read_table(spark, data_dir, STOCK), read_table(spark, data_dir, ORDERS)
    )
