"""Customer acquisition, retention and spend metrics. A purchase is a line with a positive quantity."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import day_of, month_of
from tillstar.functions.numbers import sum_if
from tillstar.lines import is_sale, line_cents
from tillstar.operators.scans import exact_quantiles
from tillstar.storage import materialize, write_table

ACTIVITY_WINDOWS = (1, 7, 28)

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB; low-cardinality sketches use a few bytes.
REACH_SKETCH_LG_K = 14


def compute_rfm_metrics(lines: DataFrame, volume: Column) -> DataFrame:
    """Compute recency_days, frequency and the sum of `volume` over all lines for each customer with a purchase.

    Recency is relative to the latest purchase in the dataset, and frequency counts invoices with a purchase.
    """
    invoices = lines.groupBy("customer_id", "invoice_no").agg(
        F.max(F.when(is_sale(), day_of("invoice_date"))).alias("bought_on"),
        F.sum(volume).alias("volume"),
    )
    buyers = invoices.groupBy("customer_id").agg(
        F.max("bought_on").alias("bought_on"),
        F.count("bought_on").alias("frequency"),
        F.sum("volume").alias("volume"),
    )
    buyers = materialize(buyers.filter(F.col("frequency") > 0), "buyers")
    recency = F.datediff(buyers.agg(F.max("bought_on")).scalar(), "bought_on")
    return buyers.select(
        "customer_id", recency.alias("recency_days"), "frequency", "volume"
    )


def compute_rfm_scores(lines: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each buyer from 1 (worst) to `num_buckets` by quantile of recency, frequency and monetary value.

    No global ranking of customers is needed. A score depends only on how many exact quantiles a value exceeds,
    and there are just `num_buckets - 1` of those per metric.
    """
    buyers = compute_rfm_metrics(lines, line_cents()).withColumnRenamed(
        "volume", "monetary_cents"
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary_cents"),
    }
    histogram = (
        buyers.select(
            *[
                metric.cast("bigint").alias(score_name)
                for score_name, metric in metrics.items()
            ]
        )
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    probabilities = {
        f"cut_{i}": Fraction(i, num_buckets) for i in range(1, num_buckets)
    }
    quantiles = exact_quantiles(
        histogram, ["score"], "merit", "count", probabilities
    ).collect()

    def compute_score(score_name: str) -> Column:
        thresholds = [
            row[name]
            for row in quantiles
            if row.score == score_name
            for name in probabilities
        ]
        return sum(
            ((metrics[score_name] > threshold).cast("int") for threshold in thresholds),
            F.lit(1),
        )

    return buyers.withColumns(
        {score_name: compute_score(score_name) for score_name in metrics}
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention rates for customer cohorts defined by month of first purchase."""
    customer_months = (
        orders.filter(is_sale())
        .select("customer_id", month_of("invoice_date").alias("month"))
        .distinct()
    )
    # The window holds at most one row per customer and calendar month, and the counts one per pair of months.
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    counts = materialize(
        customer_months.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", "month")
        .count(),
        "cohorts",
    )
    cohorts = (
        counts.groupBy("cohort_month")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias(
                "by_month"
            )
        )
        .withColumn(
            "age",
            F.months_between(counts.agg(F.max("month")).scalar(), "cohort_month").cast(
                "int"
            ),
        )
    )

    def get_active_count(month: Column) -> Column:
        return F.coalesce(F.try_element_at("by_month", month), F.lit(0))

    cohort_activity = cohorts.withColumn(
        "months_since", F.explode(F.sequence(F.lit(0), "age"))
    ).select(
        "cohort_month",
        "months_since",
        get_active_count(F.col("cohort_month")).alias("cohort_size"),
        get_active_count(F.add_months("cohort_month", "months_since")).alias(
            "active_customers"
        ),
    )
    return cohort_activity.withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size")
    )


def compute_rolling_active_customers(orders: DataFrame) -> DataFrame:
    """Compute daily new customers and exact distinct buyer counts over rolling 1, 7 and 28 day windows.

    Each purchase day counts only until the customer's next one, which avoids double counting and turns distinct
    counts into sums. Purchase days are pre-aggregated by day and gap before being exploded into the days they cover.
    """
    customer_days = (
        orders.filter(is_sale())
        .select("customer_id", day_of("invoice_date").alias("day"))
        .distinct()
    )
    window = Window.partitionBy("customer_id").orderBy("day")
    intervals = customer_days.select(
        "day",
        F.least(
            F.datediff(F.lead("day").over(window), "day"), F.lit(max(ACTIVITY_WINDOWS))
        ).alias("lasts"),
        F.lag("day").over(window).isNull().alias("is_first"),
    )
    intervals = materialize(
        intervals.groupBy("day", "lasts", "is_first").count(), "visits"
    )
    days_since_purchase = F.col("age")
    daily_counts = (
        intervals.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .groupBy(F.date_add("day", days_since_purchase).alias("calendar_day"))
        .agg(
            sum_if(F.col("is_first") & (days_since_purchase == 0), "count").alias(
                "new_customers"
            ),
            *[
                sum_if(days_since_purchase < days, "count").alias(f"active_{days}d")
                for days in ACTIVITY_WINDOWS
            ],
        )
    )
    calendar = intervals.select(
        F.explode(F.sequence(F.min("day"), F.max("day"))).alias("calendar_day")
    )
    return calendar.join(daily_counts, "calendar_day", "left").fillna(0)


def write_reach_summaries(orders: DataFrame, location: str) -> DataFrame:
    """Write units sold and a HyperLogLog sketch of buyers per product and month, mergeable across any months."""
    by_month = orders.filter(is_sale()).groupBy(
        "stock_code", month_of("invoice_date").alias("month")
    )
    summaries = by_month.agg(
        F.sum("quantity").alias("units"),
        F.hll_sketch_agg("customer_id", REACH_SKETCH_LG_K).alias("buyers"),
    )
    return write_table(summaries, location)


def estimate_customer_reach(summaries: DataFrame) -> DataFrame:
    """Return exact units and approximate distinct buyers per product, by quarter and overall (period `all`)."""
    quarter = F.concat(
        F.year("month").cast("string"), F.lit("-Q"), F.quarter("month").cast("string")
    )
    return (
        summaries.withColumn("period", F.explode(F.array(quarter, F.lit("all"))))
        .groupBy("stock_code", "period")
        .agg(
            F.sum("units").alias("units"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"),
        )
    )
