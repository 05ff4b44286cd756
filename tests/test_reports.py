"""Tests comparing reports that cannot be expressed in SQL with Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests import plain
from tests.support import (
    assert_same_rows,
    ts,
    create_df,
    collect_rows,
    fetch_sql_rows,
    read_table_rows,
)
from tillstar import sql
from tillstar.analytics import queries, returns
from tillstar.specs import ORDERS


@pytest.fixture(params=["small_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_returns_are_matched_in_fifo_order(spark, folder):
    assert_same_rows(
        queries.match_returns(spark, folder),
        plain.match_returns_fifo(read_table_rows(folder, ORDERS)),
    )


def test_match_returns_handles_hot_key_with_returns_exceeding_purchases(spark):
    rng = random.Random(5)
    quantities = [-(2**31), *[-7, -4, -2, -1, 0, 1, 2, 3, 9] * 20]
    orders = {
        (
            str(rng.randrange(40)),
            "A1",
            rng.choice(quantities),
            ts("2023-01-01") + timedelta(days=rng.randrange(90)),
            10,
        )
        for _ in range(600)
    }
    expected = plain.match_returns_fifo(list(orders))
    assert {(row[5] > 0, row[6] > 0) for row in expected} == {
        (True, False),
        (True, True),
        (False, True),
    }
    assert_same_rows(returns.match_returns(create_df(spark, ORDERS, orders)), expected)


def test_frequent_itemsets_returns_all_sets_meeting_min_support(spark, folder):
    invoices_by_product = defaultdict(set)
    for invoice_no, code, quantity, *_ in read_table_rows(folder, ORDERS):
        if quantity > 0:
            invoices_by_product[code].add(invoice_no)
    all_invoices = set().union(*invoices_by_product.values())

    def extend_itemset(itemset, itemset_invoices):
        for code, product_invoices in invoices_by_product.items():
            common_invoices = itemset_invoices & product_invoices
            if (not itemset or code > itemset[-1]) and len(common_invoices) >= max(
                10, len(all_invoices) / 500
            ):
                yield "|".join([*itemset, code]), len(itemset) + 1, len(common_invoices)
                yield from extend_itemset([*itemset, code], common_invoices)

    assert_same_rows(
        queries.frequent_itemsets(spark, folder), extend_itemset([], all_invoices)
    )


def test_centrality_covers_connected_products_and_sums_to_one(spark, small_dir):
    neighbours = fetch_sql_rows(
        small_dir,
        f"""SELECT a.stock_code FROM {sql.PURCHASES} a JOIN {sql.PURCHASES} b USING (invoice_no)
        WHERE a.stock_code <> b.stock_code GROUP BY a.stock_code, b.stock_code HAVING count(DISTINCT invoice_no) > 1""",
    )
    scores = collect_rows(queries.product_centrality(spark, small_dir))
    assert {code: degree for code, degree, _ in scores} == Counter(
        code for (code,) in neighbours
    )
    assert sum(score for *_, score in scores) == pytest.approx(1)
