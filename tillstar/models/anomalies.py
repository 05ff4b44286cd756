"""Rank invoices for review by how far they deviate from product and customer baselines."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.numbers import is_finite
from tillstar.functions.text import first_matching_label, trim_to_null
from tillstar.lines import deduplicate_lines, line_cents, parse_dates
from tillstar.operators.checks import key_counts
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import drop_missing
from tillstar.operators.scans import Ordered, position
from tillstar.specs import RAW_LINES
from tillstar.storage import materialize

SIGNALS = ("price", "quantity", "value", "size", "country")

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# Each key's spread is shrunk toward the average spread, which acts as a prior worth this many rows.
PRIOR_ROWS = 10

# Lower bound on the log-scale spread, so even a constant price can vary by about 10% within one deviation.
MIN_SPREAD = 0.1

# Above this deviation a line contributes the median to its invoice total, so one anomaly is not counted twice.
OUTLIER_THRESHOLD = 4

# Replaces non-positive values, whose logarithm is undefined.
EPSILON = 0.001

# Deviations are compared in bins that each span about 8%, up to roughly 200 standard deviations.
BINS = 64
BINS_PER_LOG = 12


def score_invoices(raw_lines: DataFrame) -> DataFrame:
    """Return every invoice with its five deviations, combined anomaly `score`, `main_reason` and `rank_no`.

    Deviations are in robust standard deviations. `price` and `quantity` come from the invoice's most anomalous
    line, relative to that product's lines; `value`, `size` and `country` are relative to the customer's invoices.
    Guests are treated as one customer. Raw rows are scored, including invalid ones, since review precedes the load.
    """
    measures = {"value": F.col("plausible_total"), "size": F.col("line_count")}
    totals = _aggregate_line_deviations(raw_lines)
    invoices = _with_deviations(totals, "customer_id", measures)
    invoices = lookup_join(
        invoices, _country_deviations(totals), ["customer_id", "country"]
    ).fillna({_deviation_column_name("country"): 0})
    deviations = [
        F.round(_deviation_column_name(signal), 4).alias(_deviation_column_name(signal))
        for signal in SIGNALS
    ]
    invoices = invoices.select(
        "invoice_no", "customer_id", "line_count", "value_cents", *deviations
    )
    invoices = materialize(invoices, "invoices")

    # A signal scores high when it is both large and rare, and one strong signal outweighs several weak ones.
    signal_scores = {
        signal: surprisal * F.log1p(_deviation_column_name(signal))
        for signal, surprisal in _surprisal_scores(invoices).items()
    }
    max_score = F.greatest(*signal_scores.values())
    reasons = {
        signal: (signal_score == max_score) & (signal_score > 0)
        for signal, signal_score in signal_scores.items()
    }
    score = F.round(
        F.sqrt(sum(signal_score**2 for signal_score in signal_scores.values())), 4
    )
    scored = invoices.withColumns(
        {"score": score, "main_reason": first_matching_label(reasons)}
    )
    return (
        Ordered.of(scored, [], [F.desc("score"), "invoice_no"])
        .running(rank_no=position())
        .rows
    )


def _aggregate_line_deviations(raw_lines: DataFrame) -> DataFrame:
    """Return a materialized table of invoices with their totals and maximum line deviations."""
    lines = deduplicate_lines(
        parse_dates(drop_missing(raw_lines.select(*RAW_LINES.names), ["invoice_no"]))
    )
    measures = {
        "price": F.when(is_finite("unit_price"), F.col("unit_price")),
        "quantity": F.abs(F.col("quantity").cast("double")),
    }
    lines = _with_deviations(
        materialize(lines.drop("description", "invoice_date"), "lines"),
        "stock_code",
        measures,
    )
    # The maximum of n normal deviations is about sqrt(2 ln n). Subtract it to avoid penalizing long invoices.
    expected_max = F.sqrt(2 * F.log(F.count("*")))
    invoices = lines.groupBy("invoice_no").agg(
        F.min("customer_id").alias("customer_id"),
        F.lower(F.min(trim_to_null("country"))).alias("country"),
        F.count("*").alias("line_count"),
        F.coalesce(F.sum(line_cents()), F.lit(0)).alias("value_cents"),
        F.sum(F.col("plausible_price") * F.col("plausible_quantity")).alias(
            "plausible_total"
        ),
        *[
            F.greatest(F.max(name) - expected_max, F.lit(0.0)).alias(name)
            for name in map(_deviation_column_name, measures)
        ],
    )
    return materialize(invoices, "invoices")


def _surprisal_scores(invoices: DataFrame) -> dict[str, Column]:
    """Return each signal's surprisal: the negative log of the fraction of invoices that deviate at least as much.

    This puts all signals on one scale, on which common anomalies score lower than rare ones. The fractions are
    estimated from a histogram with a fixed number of bins.
    """
    bins = {
        signal: F.least(
            F.floor(F.log1p(_deviation_column_name(signal)) * BINS_PER_LOG),
            F.lit(BINS - 1),
        ).cast("int")
        for signal in SIGNALS
    }
    binned = invoices.withColumns(bins).unpivot([], list(SIGNALS), "signal", "bin")
    counts = {
        (signal, bin_index): count
        for signal, bin_index, count in key_counts(binned, binned.columns).collect()
    }

    def compute_surprisal(signal: str) -> Column:
        tail_counts = list(
            accumulate(
                counts.get((signal, bin_index), 0)
                for bin_index in reversed(range(BINS))
            )
        )[::-1]
        return F.get(
            F.lit(
                [
                    math.log(max(tail_counts[0], 1) / max(count, 1))
                    for count in tail_counts
                ]
            ),
            bins[signal],
        )

    return {signal: compute_surprisal(signal) for signal in SIGNALS}


def _deviation_column_name(signal: str) -> str:
    return f"{signal}_deviation"


def _with_deviations(
    df: DataFrame, key: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Add each measure's absolute robust z-score within its key, on the log scale, and a `plausible_` value.

    The `plausible_` value replaces outliers with the key's median. Medians and quartiles are used because the
    outliers being detected would skew a mean. `df` is read twice.
    """
    with_logs = df.withColumns(
        {
            f"log_{name}": F.log(F.when(value <= 0, EPSILON).otherwise(value))
            for name, value in measures.items()
        }
    )
    quartiles = [
        F.percentile_approx(f"log_{name}", [0.25, 0.5, 0.75]).alias(f"usual_{name}")
        for name in measures
    ]
    baselines = materialize(
        with_logs.groupBy(key).agg(F.count("*").alias("seen"), *quartiles), "norms"
    )
    row_count = F.col("seen")
    spreads = {
        name: (F.col(f"usual_{name}")[2] - F.col(f"usual_{name}")[0]) / NORMAL_IQR
        for name in measures
    }
    prior_spreads = baselines.agg(
        *[
            (F.sum(spreads[name] * row_count) / F.sum(row_count)).alias(name)
            for name in measures
        ]
    ).first()

    def build_deviation_columns(name: str) -> dict[str, Column]:
        smoothed_spread = (
            spreads[name] * row_count + (prior_spreads[name] or 0) * PRIOR_ROWS
        ) / (row_count + PRIOR_ROWS)
        value = F.col(f"log_{name}")
        median = F.col(f"usual_{name}")[1]
        deviation = F.coalesce(
            F.abs(value - median) / F.greatest(smoothed_spread, F.lit(MIN_SPREAD)),
            F.lit(0.0),
        )
        plausible = F.exp(
            F.when(deviation > OUTLIER_THRESHOLD, median).otherwise(value)
        )
        return {_deviation_column_name(name): deviation, f"plausible_{name}": plausible}

    new_columns = {
        column: value
        for name in measures
        for column, value in build_deviation_columns(name).items()
    }
    return (
        lookup_join(with_logs, baselines, [key])
        .withColumns(new_columns)
        .select(*df.columns, *new_columns)
    )


def _country_deviations(invoices: DataFrame) -> DataFrame:
    """Return, per customer and country, the z-score equivalent of its rarity relative to the customer's top country.

    A country's support is the number of the customer's other invoices from it, plus its share of all invoices.
    """
    invoice_counts = key_counts(
        drop_missing(invoices, ["customer_id", "country"]), ["customer_id", "country"]
    )
    share = F.sum("row_count") / max(invoices.count(), 1)
    country_support = lookup_join(
        invoice_counts,
        invoice_counts.groupBy("country").agg(share.alias("share")),
        ["country"],
    ).select(
        "customer_id",
        "country",
        (F.col("row_count") - 1 + F.col("share")).alias("support"),
    )
    max_support = country_support.groupBy("customer_id").agg(
        F.max("support").alias("usual_support")
    )
    deviation = F.sqrt(2 * F.log(F.col("usual_support") / F.col("support"))).alias(
        _deviation_column_name("country")
    )
    return lookup_join(country_support, max_support, ["customer_id"]).select(
        "customer_id", "country", deviation
    )
