"""Test sketch estimates and sampling against exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import ceil, isfinite

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    fetch_sql_rows,
    read_table_rows,
)
from tillstar import sql
from tillstar.analytics.queries import approx_customer_reach
from tillstar.quality import audits, estimates, queries
from tillstar.sources.tables import read_table
from tillstar.specs import INVOICE_LINES


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_key_cardinality_is_within_five_percent(spark, folder):
    exact_rows = fetch_sql_rows(
        folder,
        f"""SELECT date_trunc('month', received_at)::DATE, count(*), count(DISTINCT invoice_no),
            count(DISTINCT stock_code), count(DISTINCT customer_id),
            count(DISTINCT ({sql.KEY_COLUMNS})) FILTER ({sql.IS_COMPLETE})
        FROM invoice_lines GROUP BY 1""",
    )
    for actual, expected in zip(
        sorted(collect_rows(queries.approx_key_cardinality(spark, folder))),
        sorted(exact_rows),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_duplicate_rows_do_not_change_cardinality_estimates(spark, large_dir):
    raw_df = read_table(spark, large_dir, INVOICE_LINES)
    expected_df, actual_df = (
        estimates.key_cardinality(df).drop("row_count")
        for df in (raw_df, raw_df.union(raw_df).repartition(5))
    )
    assert_same_rows(actual_df, collect_rows(expected_df))


def test_customer_reach_has_exact_units_and_approximate_customer_counts(spark, folder):
    exact_rows = fetch_sql_rows(
        folder,
        f"""SELECT stock_code, span, sum(quantity)::BIGINT, count(DISTINCT customer_id)
        FROM (SELECT *, unnest([year(invoice_date) || '-Q' || quarter(invoice_date), 'all']) AS span
            FROM {sql.PURCHASES})
        GROUP BY ALL""",
    )
    for actual, expected in zip(
        sorted(collect_rows(approx_customer_reach(spark, folder))),
        sorted(exact_rows),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05)


def test_quantiles_are_within_rank_error_tolerance(spark, folder):
    values = defaultdict(list)
    for row in read_table_rows(folder, INVOICE_LINES):
        for measure, value in (("quantity", row[3]), ("unit_price", row[5])):
            if value is not None and isfinite(value):
                values[row[7], measure].append(value)
    actual = collect_rows(queries.approx_value_quantiles(spark, folder))
    assert len(actual) == 5 * len(values)
    for country, measure, percentile, count, estimate in actual:
        sorted_values = sorted(values[country, measure])
        target_rank = count * percentile / 100
        tolerance = 1 + count / 500
        assert count == len(sorted_values) and estimate in sorted_values
        assert (
            bisect_left(sorted_values, estimate) + 1 - tolerance
            <= target_rank
            <= bisect_right(sorted_values, estimate) + tolerance
        )


def test_heavy_hitters_are_all_found_with_bounded_count_error(spark, folder):
    raw_rows = read_table_rows(folder, INVOICE_LINES)
    column_indices = {"invoice_no": 0, "stock_code": 1, "customer_id": 6}
    exact_counts = Counter(
        (name, str(row[i]))
        for row in raw_rows
        for name, i in column_indices.items()
        if row[i] is not None
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(queries.heavy_hitter_keys(spark, folder))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(raw_rows)
    } <= set(actual)
    for key, (estimate, total) in actual.items():
        assert (
            total == len(raw_rows)
            and exact_counts[key] >= 0.004 * total
            and abs(estimate - exact_counts[key]) <= 0.001 * total
        )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id % 200 == 0, -1)
        .when(row_id % 260 == 1, -2)
        .otherwise(row_id)
        .alias("key")
    )
    ((_, value, estimate, _),) = collect_rows(
        estimates.heavy_hitters(spark.range(400_000).select(key), ["key"])
    )
    assert value == "-1" and abs(estimate - 2000) <= 400


def test_stratified_sample_keeps_whole_invoices_and_ignores_row_order(
    spark, folder, tmp_path
):
    raw_rows = read_table_rows(folder, INVOICE_LINES)
    invoices = fetch_sql_rows(
        folder,
        "SELECT invoice_no, min(country), count(*) FROM invoice_lines WHERE invoice_no IS NOT NULL GROUP BY 1",
    )
    sample = collect_rows(queries.sample_invoices_by_country(spark, folder))
    assert set(sample) <= set(invoices)
    expected_counts = {
        country: ceil(count / 10)
        for country, count in Counter(row[1] for row in invoices).items()
    }
    assert Counter(row[1] for row in sample) == expected_counts

    assert_same_rows(
        audits.sample_invoices(
            create_df(spark, INVOICE_LINES, raw_rows[::-1]), str(tmp_path)
        ),
        sample,
    )
    sampled_invoice_nos = {row[0] for row in sample}
    assert_same_rows(
        spark.read.parquet(str(tmp_path)),
        [row for row in raw_rows if row[0] in sampled_invoice_nos],
    )
