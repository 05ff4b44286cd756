"""Per-product demand models: weekly forecasting and price elasticity."""

from datetime import timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.analytics.sales import aggregate_weekly_units
from tillstar.functions.numbers import sum_if
from tillstar.lines import has_valid_price, is_sale
from tillstar.models.training import last_purchase_day
from tillstar.storage import materialize

# Candidate half-lives for exponential smoothing, in weeks. A backtest selects the best one.
HALF_LIVES = (2, 4, 8, 16)

# Moving-average windows, in weeks. The total demand level blends them to damp peaks toward the long-term mean.
LEVEL_WEEKS = (4, 13, 52)
YEAR_WEEKS = 52

# Year-over-year growth is smoothed by adding this many pseudo-weeks with no growth.
STEADY_WEEKS = 4


def forecast_demand(
    orders: DataFrame, weeks: int = 4, held_out_weeks: int = 4
) -> DataFrame:
    """Return forecast and actual units per product for `weeks` weeks, training only on earlier sales.

    The week of the latest sale is incomplete. The forecast starts `held_out_weeks` before it; pass 0 to
    forecast from that week on. Most products are too sparse to estimate seasonality, so the forecast is top-down:
    total demand is forecast first, then allocated by each product's exponentially smoothed sales.
    """
    last_day = last_purchase_day(orders)
    origin = last_day - timedelta(days=last_day.weekday(), weeks=held_out_weeks)
    week_no = (F.datediff("week_start", F.lit(origin)) / 7).cast("int").alias("week_no")
    sales = materialize(
        aggregate_weekly_units(orders).select("stock_code", week_no, "units"), "weeks"
    )
    history = sales.filter(F.col("week_no") < 0)

    weights = history.groupBy("stock_code").agg(
        _demand_weight(_select_half_life(history, weeks), 0).alias("pull")
    )
    share = F.coalesce(
        F.try_divide("pull", weights.agg(F.sum("pull")).scalar()), F.lit(0.0)
    )
    forecasts = weights.select(
        "stock_code",
        (share * _forecast_total_demand(history, weeks)).alias("forecast_units"),
        F.explode(F.lit(list(range(weeks)))).alias("week_no"),
    )
    actuals = sales.filter(F.col("week_no") >= 0)
    return forecasts.join(actuals, ["stock_code", "week_no"], "left").select(
        "stock_code",
        F.date_add(F.lit(origin), F.col("week_no") * 7).alias("week_start"),
        F.coalesce("units", F.lit(0)).alias("actual_units"),
        "forecast_units",
    )


def _demand_weight(half_life: int, origin_week: int) -> Column:
    """Return an aggregate expression for a product's allocation weight, using the weeks before `origin_week`.

    The weight is the exponentially smoothed units. It is discounted for products that sell in fewer than half
    of the weeks, since their most likely demand next week is zero.
    """
    decay = 0.5 ** (1 / half_life)
    age = origin_week - 1 - F.col("week_no")
    weight = (1 - decay) * F.pow(decay, age)
    regularity = F.least(2 * sum_if(age >= 0, weight), F.lit(1.0))
    return sum_if(age >= 0, weight * F.col("units")) * regularity


def _select_half_life(history: DataFrame, weeks: int) -> int:
    """Return the half-life with the lowest absolute error in product shares over the last `weeks` of `history`."""
    weight_cols = {half_life: f"pull_{half_life}" for half_life in HALF_LIVES}
    products = history.groupBy("stock_code").agg(
        sum_if(F.col("week_no") >= -weeks, "units").alias("sold"),
        *[
            _demand_weight(half_life, -weeks).alias(name)
            for half_life, name in weight_cols.items()
        ],
    )
    totals = products.agg(
        *[F.sum(name).alias(name) for name in ("sold", *weight_cols.values())]
    ).first()
    shares = {
        name: F.col(name) / (total or 1) for name, total in totals.asDict().items()
    }
    error_exprs = [
        F.zeroifnull(F.sum(F.abs(shares[name] - shares["sold"])))
        for name in weight_cols.values()
    ]
    errors = products.agg(*error_exprs).first()
    return min(zip((round(error, 9) for error in errors), weight_cols))[1]


def _forecast_total_demand(history: DataFrame, weeks: int) -> float:
    """Forecast mean weekly units across all products. Only one total per week is collected to the driver.

    The level blends moving averages, weighted by inverse squared error in a rolling-origin backtest. Where
    prior-year sales exist for a forecast week, they are adjusted for growth and weighted as one week of that level.
    """
    totals = dict(history.groupBy("week_no").agg(F.sum("units")).collect())
    # Skip the first week unless it is the only one: history rarely starts on a Monday, so it is usually partial.
    sales = [
        totals.get(week, 0) for week in range(min(min(totals, default=-1) + 1, -1), 0)
    ]

    def moving_average(window: int, end: int) -> float:
        return fmean(sales[max(end - window, 0) : end])

    def backtest_weight(window: int) -> float:
        errors = (
            moving_average(window, end) - fmean(sales[end : end + weeks])
            for end in range(1, len(sales))
        )
        return 1 / (1 + sum(error**2 for error in errors))

    level = fmean(
        [moving_average(window, len(sales)) for window in LEVEL_WEEKS],
        list(map(backtest_weight, LEVEL_WEEKS)),
    )
    prior_year = sales[:-YEAR_WEEKS][-YEAR_WEEKS:]
    smoothing = 1 + STEADY_WEEKS * fmean(sales)
    growth = (sum(sales[len(sales) - len(prior_year) :]) + smoothing) / (
        sum(prior_year) + smoothing
    )
    seasonal_sales = [
        sales[week]
        for week in range(-YEAR_WEEKS, min(weeks - YEAR_WEEKS, 0))
        if week >= -len(sales)
    ]
    return (weeks * level + growth * sum(seasonal_sales)) / (
        weeks + len(seasonal_sales)
    )


def price_elasticity(lines: DataFrame, min_lines: int = 20) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price per product. The slope is the elasticity."""
    log_quantity = F.log("quantity")
    log_price = F.log("unit_price")
    estimators = {
        "elasticity": F.regr_slope,
        "intercept": F.regr_intercept,
        "r_squared": F.regr_r2,
    }
    has_variance = (F.min("unit_price") < F.max("unit_price")) & (
        F.min("quantity") < F.max("quantity")
    )
    fitted = (
        lines.filter(is_sale() & has_valid_price())
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("line_count"),
            has_variance.alias("varies"),
            *[
                estimator(log_quantity, log_price).alias(name)
                for name, estimator in estimators.items()
            ],
        )
        .filter(F.col("varies") & (F.col("line_count") >= min_lines))
    )
    thresholded = [
        F.when(F.abs(name) < 1e-6, 0.0).otherwise(F.col(name)).alias(name)
        for name in estimators
    ]
    return fitted.select("stock_code", "line_count", *thresholded)
