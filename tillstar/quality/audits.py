"""Cross-row and cross-table audits for inconsistencies, sequence gaps, orphan records and price outliers."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.numbers import is_finite
from tillstar.functions.text import first_matching_label
from tillstar.lines import has_valid_price, parse_dates
from tillstar.operators.checks import key_counts
from tillstar.operators.joins import flag_orphans, lookup_join
from tillstar.operators.rows import drop_missing, union_by_name
from tillstar.operators.scans import Ordered, exact_quantiles, max_aggregate, position
from tillstar.specs import LINE_KEY, TIMESTAMP_NTZ
from tillstar.storage import materialize, write_table


def find_orphan_facts(
    orders_df: DataFrame, stock_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Return facts with no matching stock or customer dimension row, flagging which is missing."""
    flagged_df = flag_orphans(orders_df, stock_df, "stock_code", "missing_stock")
    flagged_df = flag_orphans(
        flagged_df, customers_df, "customer_id", "missing_customer"
    )
    return flagged_df.filter(F.col("missing_stock") | F.col("missing_customer"))


def join_fanout(
    orders_df: DataFrame, stock_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Measure how duplicate dimension keys would inflate rows and quantity per product, without fanning out rows."""
    customer_counts_df = key_counts(customers_df, ["customer_id"]).withColumnRenamed(
        "row_count", "customer_rows"
    )
    stock_counts_df = key_counts(stock_df, ["stock_code"]).withColumnRenamed(
        "row_count", "stock_rows"
    )
    customer_fanout = F.coalesce("customer_rows", F.lit(1))
    stock_fanout = F.coalesce("stock_rows", F.lit(1))
    product_totals_df = (
        lookup_join(orders_df, customer_counts_df, ["customer_id"])
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum(customer_fanout).alias("joined_rows"),
            F.sum("quantity").alias("true_quantity"),
            F.sum(customer_fanout * F.col("quantity")).alias("joined_quantity"),
        )
    )
    return product_totals_df.join(stock_counts_df, "stock_code", "left").select(
        "stock_code",
        F.coalesce("stock_rows", F.lit(0)).alias("stock_rows"),
        "fact_rows",
        (stock_fanout * F.col("joined_rows")).alias("joined_rows"),
        "true_quantity",
        (stock_fanout * F.col("joined_quantity")).alias("joined_quantity"),
    )


def inconsistent_invoices(raw_df: DataFrame) -> DataFrame:
    """Return invoices with conflicting customers, countries or timestamps, ignoring nulls and unparseable dates."""
    # Lines mostly repeat their invoice's header, so dates are parsed and counted once per distinct header.
    header_columns = ["invoice_no", "customer_id", "country", "invoice_date"]
    return (
        parse_dates(key_counts(drop_missing(raw_df, ["invoice_no"]), header_columns))
        .groupBy("invoice_no")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.count_distinct("country").alias("country_count"),
            F.count_distinct("invoice_date").alias("time_count"),
            F.min("invoice_date").alias("first_at"),
            F.max("invoice_date").alias("last_at"),
        )
        .filter(F.greatest("customer_count", "country_count", "time_count") > 1)
    )


def invoice_number_gaps(raw_df: DataFrame) -> DataFrame:
    """Find gaps in the invoice number sequence. Return invoices (prefixed with C) share the sequence with sales."""
    invoices_df = (
        raw_df.select("invoice_no")
        .distinct()
        .filter(F.col("invoice_no").rlike(r"\AC?\d{1,18}\z"))
    )
    numbers_df = invoices_df.select(
        F.ltrim("invoice_no", F.lit("C")).cast("bigint").alias("number")
    )
    lagged_df = (
        Ordered.of(numbers_df, [], ["number"])
        .preceding(previous=max_aggregate("number"))
        .rows
    )
    number = F.col("number")
    previous = F.col("previous")
    return lagged_df.filter(number - previous > 1).select(
        (previous + 1).alias("gap_start"),
        (number - 1).alias("gap_end"),
        (number - previous - 1).alias("missing_count"),
    )


def reconcile_invoices(lines_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return invoices whose valid source lines and published facts differ within the overlapping date range."""
    tagged_dfs = [
        lines_df.select(*LINE_KEY, F.lit(True).alias("is_raw")),
        orders_df.select(*LINE_KEY, F.lit(False).alias("is_raw")),
    ]
    date_ranges_df = (
        union_by_name(tagged_dfs)
        .groupBy("is_raw")
        .agg(F.min("invoice_date").alias("a"), F.max("invoice_date").alias("z"))
    )
    # Collect the bounds first and filter on literals so predicate pushdown can skip row groups in the fact table.
    start, end, source_count = date_ranges_df.agg(
        F.max("a").cast("string"), F.min("z").cast("string"), F.count("*")
    ).first()
    in_overlap = F.col("invoice_date").between(
        F.lit(start).cast(TIMESTAMP_NTZ), F.lit(end).cast(TIMESTAMP_NTZ)
    )
    in_raw = F.col("in_raw")
    in_orders = F.col("in_orders")
    invoices_df = (
        union_by_name(tagged_dfs)
        .filter(in_overlap & F.lit(source_count == len(tagged_dfs)))
        .groupBy(*LINE_KEY)
        .agg(
            F.bool_or("is_raw").alias("in_raw"),
            F.bool_or(~F.col("is_raw")).alias("in_orders"),
        )
        .groupBy("invoice_no")
        .agg(
            first_matching_label(
                {
                    "not_published": ~F.bool_or(in_orders),
                    "not_in_raw": ~F.bool_or(in_raw),
                },
                "differs",
            ).alias("status"),
            F.count_if(in_raw & in_orders).alias("matched_lines"),
            F.count_if(~in_orders).alias("raw_only_lines"),
            F.count_if(~in_raw).alias("published_only_lines"),
        )
    )
    return invoices_df.filter(
        F.col("raw_only_lines") + F.col("published_only_lines") > 0
    )


def price_outliers(
    lines_df: DataFrame, factor: int = 4, min_lines: int = 5
) -> DataFrame:
    """Return clean lines priced more than `factor` times above or below their product's exact median price."""
    prices_df = materialize(
        lines_df.select(*LINE_KEY, "unit_price").filter(is_finite("unit_price")),
        "priced",
    )
    histogram_df = key_counts(
        prices_df.filter(has_valid_price()), ["stock_code", "unit_price"]
    )
    medians_df = (
        exact_quantiles(
            histogram_df,
            ["stock_code"],
            "unit_price",
            "row_count",
            {"median_price": Fraction(1, 2)},
        )
        .filter(F.col("row_count") >= min_lines)
        .drop("row_count")
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    direction = first_matching_label(
        {"high": price > median * factor, "low": price < median / factor}
    )
    flagged_df = lookup_join(prices_df, medians_df, ["stock_code"], "inner").withColumn(
        "direction", direction
    )
    return drop_missing(flagged_df, ["direction"])


def sample_invoices(
    raw_df: DataFrame, path: str, fraction: Fraction = Fraction(1, 10), seed: int = 0
) -> DataFrame:
    """Sample exactly `fraction` of each country's invoices, rounded up, and write all their raw rows to `path`.

    Invoices are ranked by a seeded hash of their number, so the sample is independent of input row order.
    Returns each sampled invoice with its country (the minimum across its rows) and row_count.
    """
    invoices_df = (
        key_counts(drop_missing(raw_df, ["invoice_no"]), ["invoice_no", "country"])
        .groupBy("invoice_no")
        .agg(F.min("country").alias("country"), F.sum("row_count").alias("row_count"))
    )
    hash_ordered = Ordered.of(
        invoices_df, ["country"], [F.xxhash64(F.lit(seed), "invoice_no"), "invoice_no"]
    )
    country_counts_df = hash_ordered.rows.groupBy("country").agg(
        F.count("*").alias("invoices")
    )
    sample_df = (
        lookup_join(
            hash_ordered.preceding(drawn_before=position()).rows,
            country_counts_df,
            ["country"],
        )
        .filter(
            F.col("drawn_before") * fraction.denominator
            < F.col("invoices") * fraction.numerator
        )
        .select("invoice_no", "country", "row_count")
    )
    sample_df = materialize(sample_df, "sample")
    write_table(
        lookup_join(
            raw_df, sample_df.select("invoice_no"), ["invoice_no"], "left_semi"
        ),
        path,
    )
    return sample_df
