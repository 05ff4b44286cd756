"""Repeat purchase prediction: logistic regression on recency and frequency features, for any length of history.

The prior is a heuristic: purchase odds equal the visits expected at the customer's historical rate, divided by one
plus the visits missed since their last purchase. Training examples from several earlier cutoffs update this prior
as far as the available history allows.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import day_of
from tillstar.lines import is_sale
from tillstar.models.training import training_cutoff
from tillstar.storage import materialize, release

# Half-life of the exponential decay applied to visits.
HALF_LIFE_DAYS = 45

# Lags of the training cutoffs, in sixths of the horizon. Short lags truncate the label window to avoid leakage.
LAG_SIXTHS = (1, 2, 3, 4, 5, 6, 8, 10)

# The heuristic prior as weights for `_build_features`. Its precision equals one p=0.5 example per customer, because
# more customers do not compensate for a short history: they are all observed in the same season.
PRIOR_WEIGHTS = (0.0, 0.0, 1.0, 0.0, -1.0, 1.0)
PRIOR_PRECISION = 0.25

NEWTON_STEPS = 4


def repeat_purchase_chances(
    orders: DataFrame, horizon_days: int = 90, held_out_days: int = 90
) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the `horizon_days` after the cutoff.

    The cutoff is `held_out_days` before the latest purchase; pass 0 to predict beyond the available data. No data
    after the cutoff is used for training or features.
    """
    cutoff = training_cutoff(orders, held_out_days)
    features = _build_features(horizon_days)
    visits = orders.filter(is_sale()).groupBy(
        "customer_id", "invoice_no", day_of("invoice_date").alias("day")
    )
    visits = materialize(visits.agg(F.max("invoice_date").alias("bought_at")), "visits")
    customers = materialize(
        _build_customer_snapshots(visits, cutoff, [(0, horizon_days)]), "customers"
    )
    lags = {max(horizon_days * sixths // 6, 1) for sixths in LAG_SIXTHS}
    examples = _build_customer_snapshots(
        visits, cutoff, [(lag, min(lag, horizon_days)) for lag in lags]
    )
    weights = _fit_logistic_regression(
        examples, features, PRIOR_PRECISION * max(customers.count(), 1)
    )
    release(visits)
    probability = _predict_probability(features, weights).alias("probability")
    return customers.select(
        "customer_id", "last_purchase_at", "frequency", "bought_again", probability
    )


def _build_customer_snapshots(
    visits: DataFrame, cutoff: date, windows: list[tuple[int, int]]
) -> DataFrame:
    """For each (lag, horizon), compute customer metrics as of `lag` days before `cutoff`, plus the purchase label."""
    window_structs = [
        F.struct(F.lit(lag).alias("lag"), F.lit(horizon).alias("horizon"))
        for lag, horizon in windows
    ]
    age = F.datediff(F.lit(cutoff), "day") - F.col("lag")
    snapshot_keys = ["customer_id", "lag", "horizon"]
    invoices = (
        visits.select("*", F.inline(F.array(*window_structs)))
        .groupBy(*snapshot_keys, "invoice_no")
        .agg(
            F.max(F.when(age >= 0, F.col("bought_at"))).alias("bought_at"),
            F.min(F.when(age >= 0, age)).alias("age"),
            F.bool_or(age.between(-F.col("horizon"), -1)).alias("bought_again"),
        )
    )
    customers = invoices.groupBy(*snapshot_keys).agg(
        F.max("bought_at").alias("last_purchase_at"),
        F.count("bought_at").alias("frequency"),
        F.min("age").alias("recency"),
        F.max("age").alias("tenure"),
        F.sum(F.pow(0.5, F.col("age") / HALF_LIFE_DAYS)).alias("momentum"),
        F.bool_or("bought_again").alias("bought_again"),
    )
    return customers.filter(F.col("frequency") > 0)


def _build_features(horizon_days: int) -> list[Column]:
    # Rates and decayed counts are comparable across cutoffs, whereas raw totals grow with the history.
    rate = F.col("frequency") / (F.col("tenure") + HALF_LIFE_DAYS)
    expected = rate * horizon_days
    missed = rate * F.col("recency")
    exposure = F.col("horizon") / horizon_days
    return [
        F.lit(1.0),
        F.log1p("recency"),
        F.log(expected),
        F.log1p("momentum"),
        F.log1p(missed),
        F.log(exposure),
    ]


def _predict_probability(features: list[Column], weights: np.ndarray) -> Column:
    return 1 / (
        1
        + F.exp(
            -sum(float(weight) * feature for weight, feature in zip(weights, features))
        )
    )


def _fit_logistic_regression(
    examples: DataFrame, features: list[Column], precision: float
) -> np.ndarray:
    """Estimate MAP weights under a Gaussian prior using Newton's method. Each step runs one aggregation."""
    names = [f"feature_{index}" for index in range(len(features))]
    train_df = materialize(
        examples.select(*features, F.col("bought_again").cast("int")).toDF(
            *names, "label"
        ),
        "examples",
    )
    feature_cols = [F.col(name) for name in names]
    probability = F.col("chance")
    gradient_terms = [(probability - F.col("label")) * x for x in feature_cols]
    hessian_terms = [
        probability * (1 - probability) * x_i * x_j
        for x_i in feature_cols
        for x_j in feature_cols
    ]
    agg_exprs = [F.zeroifnull(F.sum(term)) for term in gradient_terms + hessian_terms]

    weights = np.array(PRIOR_WEIGHTS)
    for _ in range(NEWTON_STEPS):
        totals = (
            train_df.withColumn("chance", _predict_probability(feature_cols, weights))
            .agg(*agg_exprs)
            .first()
        )
        gradient, *hessian = np.reshape(totals, (-1, len(weights)))
        gradient += precision * (weights - PRIOR_WEIGHTS)
        weights -= np.linalg.solve(hessian + precision * np.eye(len(weights)), gradient)
    release(train_df)
    return weights
