"""Single-pass estimates from mergeable sketches, for sizing a load. Only the sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_of
from tillstar.functions.numbers import is_finite
from tillstar.operators.rows import is_complete
from tillstar.specs import LINE_KEY

# Relative standard error of an approximate distinct count.
DISTINCT_ERROR = 0.0125

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 10_000

# With this many counters, the error in a frequent value's count is less than 0.04% of the total row count.
TRACKED_VALUES = 10_000


def _estimate_distinct_count(*columns: str) -> Column:
    """Estimate the distinct count from the sketch registers alone, so row order and duplicates have no effect."""
    return F.approx_count_distinct(
        F.when(is_complete(columns), F.xxhash64(*columns)), DISTINCT_ERROR
    )


def key_cardinality(raw_df: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct invoices, products, customers and line keys per delivery month."""
    return raw_df.groupBy(month_of("received_at").alias("received_month")).agg(
        F.count("*").alias("row_count"),
        _estimate_distinct_count("invoice_no").alias("invoices"),
        _estimate_distinct_count("stock_code").alias("products"),
        _estimate_distinct_count("customer_id").alias("customers"),
        _estimate_distinct_count(*LINE_KEY).alias("line_keys"),
    )


def value_quantiles(
    df: DataFrame,
    group_by: str,
    measures: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate quantiles of each measure's finite values, grouped by the `group_by` column."""
    probabilities = [percentile / 100 for percentile in percentiles]

    def summarize_measure(measure: str) -> Column:
        value = F.col(measure).cast("double")
        finite_value = F.when(is_finite(value), value)
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(finite_value).alias("value_count"),
            F.percentile_approx(finite_value, probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )

    estimates_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        df.groupBy(group_by)
        .agg(F.array(*map(summarize_measure, measures)).alias("measures"))
        .select(group_by, F.inline("measures"))
        .select(
            group_by,
            "measure",
            "value_count",
            F.explode(estimates_by_percentile).alias("percent", "estimate"),
        )
        .select(group_by, "measure", "percent", "value_count", "estimate")
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Return all non-null values with relative frequency of at least `min_support`, and possibly some just below."""
    error_bound = 4 / TRACKED_VALUES
    if min_support < 2 * error_bound:
        raise ValueError(
            f"The sketch cannot tell shares below {2 * error_bound} from noise."
        )
    cutoff = min_support - error_bound
    # Upper bound on the number of values, including null, that can reach the cutoff.
    max_items = int(1 / (cutoff - error_bound / 2)) + 1

    def estimate_frequent_items(column_name: str) -> Column:
        top_k = F.call_function(
            "approx_top_k", F.col(column_name), F.lit(max_items), F.lit(TRACKED_VALUES)
        )
        entries = top_k.cast("array<struct<key_value: string, estimated_rows: bigint>>")
        return F.struct(
            F.lit(column_name).alias("column_name"), entries.alias("entries")
        )

    return (
        df.agg(
            F.array(*map(estimate_frequent_items, columns)).alias("columns"),
            F.count("*").alias("total_rows"),
        )
        .select(F.inline("columns"), "total_rows")
        .select("column_name", F.inline("entries"), "total_rows")
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("estimated_rows") >= F.col("total_rows") * cutoff)
        )
    )
