"""Sales reports by product, country and time period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_of, week_of
from tillstar.functions.numbers import sum_if, to_wide_decimal
from tillstar.functions.text import first_matching_label
from tillstar.lines import is_return, is_sale, line_cents
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import top_n_per_key
from tillstar.operators.scans import Ordered, position, total

# Grain labels for the month and country cube, indexed by grouping ID.
GRAINS = ["month_country", "month", "country", "total"]


def compute_revenue_rollup(lines: DataFrame) -> DataFrame:
    """Aggregate sales, returns, lines, invoices and customers by month and country, with all subtotals."""
    # Pre-aggregate lines to invoice level, because the cube and its distinct counts replicate every input row.
    invoice_totals = (
        lines.withColumn("cents", line_cents())
        .groupBy(
            month_of("invoice_date").alias("invoice_month"),
            "country",
            "invoice_no",
            "customer_id",
        )
        .agg(
            sum_if(is_sale(), "cents").alias("sales_cents"),
            sum_if(is_return(), "cents").alias("returns_cents"),
            F.count("*").alias("line_count"),
        )
    )
    cube = invoice_totals.cube("invoice_month", "country").agg(
        F.get(F.lit(GRAINS), F.grouping_id().cast("int")).alias("grain"),
        F.sum("sales_cents").alias("sales_cents"),
        F.sum("returns_cents").alias("returns_cents"),
        (F.sum("sales_cents") + F.sum("returns_cents")).alias("net_cents"),
        F.sum("line_count").alias("line_count"),
        F.count_distinct("invoice_no").alias("invoice_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    return cube.select("grain", *[name for name in cube.columns if name != "grain"])


def get_top_products_by_country(
    orders: DataFrame, stock: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each country's `top_n` products by net units, assigning customers their alphabetically first country."""
    countries = customers.groupBy("customer_id").agg(F.min("country").alias("country"))
    descriptions = stock.groupBy("stock_code").agg(
        F.min("description").alias("description")
    )
    customer_quantities = orders.groupBy("customer_id", "stock_code").agg(
        F.sum("quantity").alias("quantity")
    )
    product_sales = (
        lookup_join(customer_quantities, countries, ["customer_id"])
        .groupBy("country", "stock_code")
        .agg(
            F.sum("quantity").alias("net_quantity"),
            F.count("*").alias("customer_count"),
        )
        .filter(F.col("net_quantity") > 0)
    )
    top_products = top_n_per_key(
        product_sales, ["country"], [F.desc("net_quantity"), "stock_code"], top_n
    )
    return lookup_join(top_products, descriptions, ["stock_code"]).select(
        "country",
        "rank_no",
        "stock_code",
        "description",
        "net_quantity",
        "customer_count",
    )


def assign_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive net revenue and classify each by the revenue share of higher-ranked products."""
    revenue = lines.groupBy("stock_code").agg(F.sum(line_cents()).alias("net_cents"))
    ordered = Ordered.of(
        revenue.filter(F.col("net_cents") > 0), [], [F.desc("net_cents"), "stock_code"]
    )
    grand_total = to_wide_decimal(ordered.rows.agg(F.sum("net_cents")).scalar())
    scaled_prior_total = (
        to_wide_decimal(F.col("cumulative_cents") - F.col("net_cents")) * 100
    )
    conditions = {
        "A": scaled_prior_total < grand_total * a_percent,
        "B": scaled_prior_total < grand_total * b_percent,
    }
    ranked = ordered.running(
        rank_no=position(), cumulative_cents=total("net_cents")
    ).rows
    return ranked.withColumn("abc_class", first_matching_label(conditions, "C"))


def aggregate_weekly_units(orders: DataFrame) -> DataFrame:
    """Sum units sold per product and week_start, omitting weeks with no sales."""
    by_week = orders.filter(is_sale()).groupBy(
        "stock_code", week_of("invoice_date").alias("week_start")
    )
    return by_week.agg(F.sum("quantity").alias("units"))


def compute_weekly_demand(
    orders: DataFrame, moving_average_weeks: int = 4
) -> DataFrame:
    """Compute gap-filled weekly units and trend columns, from each product's first sale to the dataset's last."""
    last_week = orders.filter(is_sale()).agg(F.max(week_of("invoice_date"))).scalar()
    # Each window partition has at most one row per calendar week, and both windows share one shuffle.
    window = Window.partitionBy("stock_code").orderBy("week_start")
    weekly_demand = (
        aggregate_weekly_units(orders)
        .withColumn("next_sale", F.lead("week_start").over(window))
        .withColumn("until", F.coalesce(F.date_sub("next_sale", 7), last_week))
        .withColumn(
            "days_on",
            F.explode(
                F.sequence(F.lit(0), F.datediff("until", "week_start"), F.lit(7))
            ),
        )
        .select(
            "stock_code",
            F.date_add("week_start", "days_on").alias("week_start"),
            F.when(F.col("days_on") == 0, F.col("units")).otherwise(0).alias("units"),
        )
    )
    return weekly_demand.withColumns(
        {
            "moving_average": F.avg("units").over(
                window.rowsBetween(1 - moving_average_weeks, 0)
            ),
            "units_change": F.col("units") - F.lag("units").over(window),
        }
    )
