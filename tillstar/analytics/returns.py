"""Product return rates and FIFO matching of returns to purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.numbers import sum_if
from tillstar.lines import is_return, is_sale
from tillstar.operators.joins import lookup_join
from tillstar.operators.scans import Ordered, asof_join, min_aggregate, total
from tillstar.specs import LINE_KEY
from tillstar.storage import materialize

HOLDING = ["customer_id", "stock_code"]


def compute_return_rates(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute units sold, units returned and return rate for every product in `orders` or `stock`."""
    return_customer_id = F.when(is_return(), F.col("customer_id")).alias("returner")
    # `returner` is null for sales, so partial aggregation reduces them to one row per product before the first shuffle.
    product_totals = (
        orders.groupBy("stock_code", return_customer_id)
        .agg(
            F.sum("quantity").alias("quantity"),
            F.max(F.when(is_sale(), F.col("invoice_date"))).alias("sold_at"),
        )
        .groupBy("stock_code")
        .agg(
            sum_if(is_sale(), "quantity").alias("units_sold"),
            (-sum_if(is_return(), "quantity")).alias("units_returned"),
            F.count("returner").alias("returning_customers"),
            F.max("sold_at").alias("last_sold_at"),
        )
    )
    listed_products = (
        stock.select("stock_code").distinct().withColumn("listed", F.lit(True))
    )
    products = (
        product_totals.join(listed_products, "stock_code", "full")
        .fillna(0)
        .fillna(False)
    )
    return products.select(
        "stock_code",
        "listed",
        "units_sold",
        "units_returned",
        "returning_customers",
        F.try_divide("units_returned", "units_sold").alias("return_rate"),
        "last_sold_at",
    )


def match_returns(orders: DataFrame) -> DataFrame:
    """Allocate each return, in FIFO order, to the customer's purchases of the product at or before the return time.

    The allocation needs no iteration. Purchased units are numbered from 1 per customer and product. The cumulative
    unmatched quantity equals the largest deficit in the running balance so far, so a running sum and a running
    minimum give the range of unit numbers allocated to each return. An as-of join then finds the purchases at
    both bounds of the range.
    """
    running_totals = materialize(_compute_running_unit_totals(orders), "ledger")
    purchases = running_totals.filter(is_sale()).select(
        *HOLDING,
        (F.col("bought") + 1).alias("first_unit"),
        F.struct(F.col("purchases").alias("place"), "invoice_no").alias("purchase"),
    )
    returned_units = -F.col("quantity").cast("bigint")
    previously_matched = F.col("returned") + F.least("lowest_balance", F.lit(0))
    matched_units = F.least(returned_units, F.col("bought") - previously_matched)
    unit_bounds = F.when(
        matched_units > 0,
        F.array(previously_matched + 1, previously_matched + matched_units),
    )
    return_bounds = running_totals.filter(is_return()).select(
        *LINE_KEY,
        "returned",
        matched_units.alias("matched_units"),
        F.explode_outer(unit_bounds).alias("unit"),
    )
    first_purchase = F.min("purchase")
    last_purchase = F.max("purchase")
    return (
        asof_join(return_bounds, purchases, HOLDING, "unit", "first_unit")
        .groupBy(
            *LINE_KEY,
            "returned",
            "matched_units",
            (returned_units - F.col("matched_units")).alias("unmatched_units"),
        )
        .agg(
            F.coalesce(
                last_purchase["place"] - first_purchase["place"] + 1, F.lit(0)
            ).alias("purchase_lines"),
            first_purchase["invoice_no"].alias("first_purchase_no"),
            last_purchase["invoice_no"].alias("last_purchase_no"),
        )
        .drop("returned")
    )


def _compute_running_unit_totals(orders: DataFrame) -> DataFrame:
    """Select lines of customer-product pairs with a return and add running totals that exclude the current line."""
    keys_with_returns = orders.filter(is_return()).select(*HOLDING).distinct()
    lines = lookup_join(
        orders.filter(F.col("quantity") != 0), keys_with_returns, HOLDING, "left_semi"
    )
    quantity = F.col("quantity").cast("bigint")
    running_totals = Ordered.of(
        lines, HOLDING, ["invoice_date", is_return(), "invoice_no", "quantity"]
    ).preceding(
        bought=total(F.when(is_sale(), quantity)),
        returned=total(F.when(is_return(), -quantity)),
        purchases=total(F.when(is_sale(), 1)),
    )
    return running_totals.preceding(
        lowest_balance=min_aggregate(F.col("bought") - F.col("returned") + quantity)
    ).rows
