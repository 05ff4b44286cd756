"""Tests for model accuracy on held-out data, recovery of synthetic patterns and absence of temporal leakage."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    ts,
    create_df,
    make_raw_line,
    collect_rows,
    fetch_sql_rows,
    read_table_rows,
)
from tillstar import sql
from tillstar.models import (
    anomalies,
    categories,
    demand,
    queries,
    repeat_purchase,
    segments,
)
from tillstar.sources.tables import read_table
from tillstar.specs import INVOICE_LINES, ORDERS, STOCK

START = ts("2022-01-03 10:00")


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def days_before_last_purchase(purchases: pd.DataFrame):
    return F.datediff(F.lit(purchases.invoice_date.max().date()), "invoice_date")


@pytest.fixture(scope="module")
def purchases(large_dir):
    purchases_pdf = pd.read_parquet(f"{large_dir}/orders_table.parquet").query(
        "quantity > 0"
    )
    return purchases_pdf.assign(
        held_out=purchases_pdf.invoice_date
        >= purchases_pdf.invoice_date.max().normalize() - timedelta(days=89)
    )


def test_segments_are_compact_and_deterministic(spark, medium_dir):
    result = to_pandas(queries.customer_segments(spark, medium_dir))
    rfm_query = f"""SELECT customer_id, (max(max(invoice_date::DATE)) OVER () - max(invoice_date::DATE))::INTEGER,
        count(DISTINCT invoice_no), sum(quantity)::BIGINT FROM {sql.PURCHASES} GROUP BY customer_id"""
    rows = list(result.itertuples(index=False, name=None))
    assert_same_rows([row[:4] for row in rows], fetch_sql_rows(medium_dir, rfm_query))

    features = np.log1p(result[list(segments.RFM_COLUMNS)].to_numpy(float))
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[result.segment == segment].mean(0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == result.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(result)), result.segment].sum()
        <= (features**2).sum() / 2
    )
    assert_same_rows(
        segments.segment_customers(
            create_df(spark, ORDERS, read_table_rows(medium_dir, ORDERS)[::-1])
        ),
        rows,
    )


@pytest.mark.parametrize("units", [[3], [3] * 7, [3, 50], [3, 3, 50, 50, 900]])
def test_customers_with_identical_rfm_share_segment_on_small_inputs(spark, units):
    orders_df = create_df(
        spark,
        ORDERS,
        [
            (str(customer_id), "A1", quantity, START, customer_id)
            for customer_id, quantity in enumerate(units)
        ],
    )
    result = {row[3:] for row in collect_rows(segments.segment_customers(orders_df))}
    assert result == {
        (quantity, segment) for segment, quantity in enumerate(sorted(set(units)))
    }


def test_repeat_purchase_model_beats_auc_and_brier_baselines_on_holdout(
    spark, large_dir, purchases
):
    result = (
        to_pandas(queries.repeat_purchase_model(spark, large_dir))
        .set_index("customer_id")
        .sort_index()
    )
    history_by_customer = purchases[~purchases.held_out].groupby("customer_id")
    labels = result.bought_again
    assert result.frequency.equals(history_by_customer.invoice_no.nunique())
    assert result.last_purchase_at.equals(history_by_customer.invoice_date.max())
    assert (
        labels == result.index.isin(purchases[purchases.held_out].customer_id)
    ).all()
    assert roc_auc(result.probability, labels) > roc_auc(
        result.last_purchase_at, labels
    )
    assert ((result.probability - labels) ** 2).mean() < 0.8 * labels.var(ddof=0)


@pytest.mark.parametrize("days", [175, 185, 210])
def test_repeat_purchase_model_beats_baselines_with_short_history(
    spark, large_dir, purchases, days
):
    orders_df = read_table(spark, large_dir, ORDERS).where(
        days_before_last_purchase(purchases) < days
    )
    result = to_pandas(repeat_purchase.repeat_purchase_chances(orders_df))
    labels = result.bought_again
    assert roc_auc(result.probability, labels) > roc_auc(
        result.last_purchase_at, labels
    )
    assert ((result.probability - labels) ** 2).mean() < labels.var(ddof=0)


@pytest.mark.parametrize(
    ("days_cut", "tolerance"), [(0, 0.2), (21, 0.35), (28, 0.35), (56, 0.35)]
)
def test_forecast_beats_naive_last_week_baseline(
    spark, large_dir, purchases, days_cut, tolerance
):
    orders_df = read_table(spark, large_dir, ORDERS).where(
        days_before_last_purchase(purchases) >= days_cut
    )
    result = to_pandas(demand.forecast_demand(orders_df))
    purchases = purchases[
        purchases.invoice_date
        < purchases.invoice_date.max().normalize() - timedelta(days_cut - 1)
    ]
    week_start = purchases.invoice_date.dt.to_period("W").dt.start_time.dt.date
    weekly_units = purchases.pivot_table(
        "quantity", "stock_code", week_start, "sum", fill_value=0
    )
    weekly_units = weekly_units[weekly_units.iloc[:, :-5].sum(axis=1) > 0]
    actual = weekly_units.iloc[:, -5:-1]
    assert (
        result.pivot(index="stock_code", columns="week_start", values="actual_units")
        == actual
    ).all(axis=None)
    naive_error = actual.sub(weekly_units.iloc[:, -6], axis=0).abs().to_numpy().sum()
    assert (result.forecast_units - result.actual_units).abs().sum() < naive_error
    assert result.forecast_units.min() >= 0
    assert result.forecast_units.sum() == pytest.approx(
        result.actual_units.sum(), rel=tolerance
    )


@pytest.mark.parametrize(
    ("model", "outcome", "first_hidden_day"),
    [
        (repeat_purchase.repeat_purchase_chances, "bought_again", 420 - 89),
        (demand.forecast_demand, "actual_units", 420 - 28),
    ],
)
def test_holdout_purchases_do_not_leak_into_predictions(
    spark, model, outcome, first_hidden_day
):
    rng = random.Random(8)

    def make_purchase(day):
        invoice_no = str(rng.randrange(200))
        customer_id = rng.randrange(90)
        return (
            invoice_no,
            rng.choice("ABCDE"),
            rng.randint(1, 9),
            START + timedelta(day),
            customer_id,
        )

    base_rows = [make_purchase(rng.randrange(first_hidden_day)) for _ in range(300)] + [
        make_purchase(420)
    ]
    holdout_rows = [make_purchase(day) for day in range(first_hidden_day, 420)]
    without_holdout_df, with_holdout_df = (
        model(create_df(spark, ORDERS, rows)).drop(outcome)
        for rows in (base_rows, base_rows + holdout_rows)
    )
    assert_same_rows(with_holdout_df, collect_rows(without_holdout_df))


def test_injected_anomalies_rank_highest(spark):
    rng = random.Random(4)

    def make_invoice(invoice_no, customer_id, **overrides):
        defaults = {"invoice_no": invoice_no, "customer_id": customer_id}
        return [
            make_raw_line(
                **defaults
                | {
                    "stock_code": f"P{i}",
                    "unit_price": 1.0 + i,
                    "quantity": rng.randint(4, 8),
                }
                | overrides
            )
            for i in rng.sample(range(12), 4)
        ]

    raw_lines = [
        line for index in range(300) for line in make_invoice(str(index), index % 10)
    ]
    raw_lines += make_invoice("pricey", 1, unit_price=900.0) + make_invoice(
        "bulk", 2, quantity=6000
    )
    raw_lines += make_invoice("moved", 3, country="Peru")
    result = to_pandas(
        anomalies.score_invoices(create_df(spark, INVOICE_LINES, raw_lines))
    ).set_index("invoice_no")
    assert sorted(result.rank_no) == list(range(1, 304))
    assert set(result.nsmallest(2, "rank_no").index) == {"pricey", "bulk"}
    assert result.main_reason[["pricey", "bulk", "moved"]].tolist() == [
        "price",
        "quantity",
        "country",
    ]


def test_categories_recover_synthetic_families_with_missing_sales_or_descriptions(
    spark,
):
    rng = random.Random(6)
    families = {
        "garden": "spade seed pot hose",
        "kitchen": "pan whisk bowl jar",
        "bath": "towel soap robe mat",
    }
    stock, orders = [("LONER", None, None)], set()
    for family_index, (family, words) in enumerate(families.items()):
        codes = [f"{family}-{index}" for index in range(30)]
        for code in codes[3:]:
            stock.append(
                (
                    code,
                    f"{rng.choice(['red', 'blue'])} {family} {rng.choice(words.split())}",
                    1.0,
                )
            )
        for customer_id in range(100 * family_index, 100 * family_index + 25):
            orders |= {
                (str(customer_id), code, 1, START, customer_id)
                for code in rng.sample(codes[:-3], 8)
            }
    result = to_pandas(
        categories.categorize_products(
            create_df(spark, STOCK, stock), create_df(spark, ORDERS, orders), 20, 3
        )
    )
    assert result[result.category.isna()].stock_code.tolist() == ["LONER"]
    categorized = result.dropna(subset="category").assign(
        family=lambda pdf: pdf.stock_code.str.partition("-")[0]
    )
    assert len(categorized) == 90 and (
        categorized.category.nunique(),
        categorized.department.nunique(),
    ) == (20, 3)
    assert all(
        family in label
        for family, label in zip(categorized.family, categorized.department_label)
    )


def test_category_and_department_counts_are_capped_only_by_distinct_points(spark):
    stock = [
        (f"{name}-{index}", name, 1.0)
        for name in ("mug", "plate", "spoon")
        for index in range(2)
    ]
    result = to_pandas(
        categories.categorize_products(
            create_df(spark, STOCK, stock), create_df(spark, ORDERS, []), departments=10
        )
    )
    assert result.category.nunique() == result.department.nunique() == 3
