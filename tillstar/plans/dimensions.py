"""Dimension builders: SCD Type 2 history, product master records, reload diffs and missing value imputation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import day_of, month_of
from tillstar.functions.text import ascii_upper, first_matching_label, trim_to_null
from tillstar.lines import filter_valid_dates, has_valid_price, is_sale
from tillstar.operators.checks import key_counts
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import drop_missing, first_per_key, is_complete
from tillstar.specs import RAW_LINES, STOCK


def _differs_from_previous(
    value_col: str, partition_cols: Sequence[Column | str], time_col: str
) -> Column:
    return ~F.col(value_col).eqNullSafe(
        F.lag(value_col).over(Window.partitionBy(*partition_cols).orderBy(time_col))
    )


def build_country_history(raw: DataFrame) -> DataFrame:
    """Build a gap-free SCD Type 2 history of each customer's country, ignoring case and padding."""
    # Lines repeat their invoice's header, so deduplicate first to parse and lowercase each header only once.
    header_cols = ["customer_id", "invoice_date", "country"]
    headers = filter_valid_dates(
        drop_missing(raw, header_cols).select(*header_cols).distinct()
    )
    headers = drop_missing(
        headers.withColumn("country", F.lower(trim_to_null("country"))), ["country"]
    )
    changes = headers.groupBy("customer_id", "invoice_date").agg(
        F.min("country").alias("country")
    )
    # Drop unchanged rows within each month first, so high-volume customers do not skew the per-customer window.
    for partition_cols in (["customer_id", month_of("invoice_date")], ["customer_id"]):
        country_changed = _differs_from_previous(
            "country", partition_cols, "invoice_date"
        )
        changes = changes.withColumn("moved", country_changed).filter("moved")
    window = Window.partitionBy("customer_id").orderBy("invoice_date")
    versions = changes.select(
        "customer_id",
        F.row_number().over(window).alias("version_no"),
        "country",
        F.col("invoice_date").alias("valid_from"),
        F.lead("invoice_date").over(window).alias("valid_to"),
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def build_price_history(lines: DataFrame) -> DataFrame:
    """Build a history of each product's most frequent daily price. Days without sales do not close a version."""
    sales = lines.filter(is_sale() & has_valid_price()).withColumn(
        "day", day_of("invoice_date")
    )
    price_counts = key_counts(sales, ["stock_code", "day", "unit_price"])
    daily_prices = first_per_key(
        price_counts, ["stock_code", "day"], [F.desc("row_count"), "unit_price"]
    )
    # From here on a product has at most one row per calendar day, and all windows share one shuffle.
    window = Window.partitionBy("stock_code").orderBy("day")
    version_starts = daily_prices.withColumns(
        {
            "starts_version": _differs_from_previous(
                "unit_price", ["stock_code"], "day"
            ),
            "day_no": F.row_number().over(window),
            "day_count": F.count("*").over(Window.partitionBy("stock_code")),
        }
    ).filter("starts_version")
    next_start = F.coalesce(F.lead("day_no").over(window), F.col("day_count") + 1)
    return version_starts.select(
        "stock_code",
        F.col("day").alias("valid_from"),
        F.lead("day").over(window).alias("valid_to"),
        "unit_price",
        (next_start - F.col("day_no")).alias("selling_days"),
    )


def build_master_records(lines: DataFrame) -> DataFrame:
    """Build one row per trimmed, uppercased stock code, with its most frequent description and latest price."""
    normalized_code = ascii_upper(trim_to_null("stock_code")).alias("code")
    sold_at = F.when(is_sale() & has_valid_price(), F.col("invoice_date"))
    variants = (
        lines.groupBy(*STOCK.names)
        .agg(F.count("*").alias("lines"), F.max(sold_at).alias("sold_at"))
        .select(
            normalized_code,
            "stock_code",
            trim_to_null("description").alias("name"),
            "unit_price",
            "lines",
            "sold_at",
        )
    )
    sale_sort_key = F.when(
        F.col("sold_at").isNotNull(),
        F.struct("sold_at", (-F.col("unit_price")).alias("negated")),
    )
    # Count lines per code spelling and per name in one pass; stock_code is null in the name grouping set.
    line_counts = (
        drop_missing(variants, ["code"])
        .groupingSets(
            [["code", "stock_code"], ["code", "name"]], "code", "stock_code", "name"
        )
        .agg(F.sum("lines").alias("lines"), F.max(sale_sort_key).alias("sale"))
    )
    is_code_group = F.col("stock_code").isNotNull()
    name_sort_key = F.when(
        F.col("name").isNotNull(), F.struct((-F.col("lines")).alias("negated"), "name")
    )
    records = line_counts.groupBy("code").agg(
        F.min(name_sort_key)["name"].alias("description"),
        (-F.max("sale")["negated"]).alias("unit_price"),
        F.sum(F.when(is_code_group, F.col("lines"))).alias("line_count"),
        F.count_if(is_code_group).alias("code_spellings"),
    )
    return records.withColumnRenamed("code", "stock_code")


def stock_reload_diff(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Count the variants added, removed and kept for each product that a full reload from `lines` would change."""
    combined = lines.select(*STOCK.names, F.lit(True).alias("incoming")).union(
        stock.select(*STOCK.names, F.lit(False))
    )
    variants = combined.groupBy(*STOCK.names).agg(
        F.bool_or("incoming").alias("new"), F.bool_or(~F.col("incoming")).alias("old")
    )
    in_source, in_target = F.col("new"), F.col("old")
    changes = variants.groupBy("stock_code").agg(
        first_matching_label(
            {"added": ~F.bool_or(in_target), "removed": ~F.bool_or(in_source)},
            "changed",
        ).alias("change_type"),
        F.count_if(~in_target).alias("variants_added"),
        F.count_if(~in_source).alias("variants_removed"),
        F.count_if(in_target & in_source).alias("variants_kept"),
    )
    return changes.filter(F.col("variants_added") + F.col("variants_removed") > 0)


def repair_missing_values(raw: DataFrame) -> DataFrame:
    """Return all raw rows, imputing missing customer IDs by invoice and missing descriptions by product.

    A customer ID is filled only if the invoice has exactly one distinct customer. Descriptions use the
    product's most frequent value. Rows that already have both values bypass the joins.
    """
    lines = raw.select(*RAW_LINES.names)
    customer_lookup = (
        drop_missing(lines, ["invoice_no", "customer_id"])
        .groupBy("invoice_no")
        .agg(
            F.min("customer_id").alias("sole_customer"),
            F.max("customer_id").alias("last_customer"),
        )
        .filter(F.col("sole_customer") == F.col("last_customer"))
    )
    name_counts = key_counts(
        drop_missing(lines, ["stock_code", "description"]),
        ["stock_code", "description"],
    )
    name_lookup = first_per_key(
        name_counts, ["stock_code"], [F.desc("row_count"), "description"]
    ).select("stock_code", F.col("description").alias("usual_name"))
    has_values = is_complete(["customer_id", "description"])
    joined = lookup_join(
        lookup_join(lines.filter(~has_values), customer_lookup, ["invoice_no"]),
        name_lookup,
        ["stock_code"],
    )
    fill_exprs = {
        "customer_id": F.coalesce("customer_id", "sole_customer"),
        "description": F.coalesce("description", "usual_name"),
        "customer_filled": F.col("customer_id").isNull()
        & F.col("sole_customer").isNotNull(),
        "description_filled": F.col("description").isNull()
        & F.col("usual_name").isNotNull(),
    }
    filled = joined.unionByName(
        lines.filter(has_values), allowMissingColumns=True
    ).withColumns(fill_exprs)
    return filled.select(*RAW_LINES.names, "customer_filled", "description_filled")
