"""Test table specs against embedded databases, which need no server. Accounts and hashes are dummy values."""

import logging
from itertools import pairwise

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, ts, create_df, collect_rows, read_table_rows
from tillstar.plans import queries
from tillstar.service.accounts import load_accounts
from tillstar.sinks import sqlite
from tillstar.sinks.sqlite import SqliteWarehouse
from tillstar.sources.tables import read_table
from tillstar.specs import (
    ACCOUNTS,
    SERVED_CUSTOMERS,
    SERVED_ORDERS,
    SERVED_STOCK,
    STAR_TABLES,
)

NOON = ts("2023-01-02 12:00")
TABLES = {
    "orders_table": [
        ("1", "A1", 2, NOON, 7),
        ("2", "GONE", 1, NOON, 7),
        ("3", "A1", 1, NOON, 8),
    ],
    "stock_table": [
        ("A1", "MUG", 2.0),
        ("A1", "A" * 256, 1.0),
        ("A1", None, 1.0),
        ("B2", None, None),
    ],
    "customers_table": [(7, None), (8, "x" * 256)],
    "api_users": [("ada", None, "ada@example.com", "made-up-hash", False)],
}


def test_sqlite_round_trips_values_and_distinguishes_padded_keys(
    spark, awkward_dir, tmp_path
):
    warehouse = SqliteWarehouse(spark, str(tmp_path / "shop.db"))
    for spec in (*STAR_TABLES, ACCOUNTS):
        warehouse.overwrite(spec, read_table(spark, awkward_dir, spec))
        assert_same_rows(warehouse.read(spec), read_table_rows(awkward_dir, spec))
    stock = [
        ("007", "🎁" * 255, float("inf")),
        ("007 ", "", 5e-324),
        ("7", None, float("nan")),
    ]
    warehouse.recreate([(SERVED_STOCK, create_df(spark, SERVED_STOCK, stock))])
    assert_same_rows(warehouse.read(SERVED_STOCK), stock)


def test_sqlite_writes_unsorted_rows_in_sorted_key_ranges(spark, tmp_path):
    warehouse = SqliteWarehouse(spark, str(tmp_path / "shop.db"))
    unsorted_rows = [(i * 7919 % 3000, "Peru") for i in range(3000)]
    warehouse.recreate(
        [(SERVED_CUSTOMERS, create_df(spark, SERVED_CUSTOMERS, unsorted_rows))]
    )
    stored_keys = [key for key, _ in collect_rows(warehouse.read(SERVED_CUSTOMERS))]
    assert sorted(stored_keys) == list(range(3000))
    num_range_breaks = sum(
        next_key != key + 1 for key, next_key in pairwise(stored_keys)
    )
    assert num_range_breaks < int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("customer, code", [(8, "A1"), (7, "A1 ")])
def test_sqlite_foreign_key_rejects_orphan_among_valid_orders(
    spark, tmp_path, customer, code
):
    warehouse = SqliteWarehouse(spark, str(tmp_path / "shop.db"))
    tables = [
        (SERVED_STOCK, [("A1", "MUG", 2.0)]),
        (SERVED_CUSTOMERS, [(7, "Peru")]),
        (SERVED_ORDERS, []),
    ]
    warehouse.recreate([(spec, create_df(spark, spec, rows)) for spec, rows in tables])
    valid_orders = [(str(i), NOON, 7, "A1", 1) for i in range(100)]
    orphan_order = ("50", NOON, customer, code, 1)
    with pytest.raises(PySparkException, match="FOREIGN KEY constraint failed"):
        warehouse.append(
            SERVED_ORDERS,
            create_df(spark, SERVED_ORDERS, [*valid_orders, orphan_order]),
        )
    assert orphan_order not in collect_rows(warehouse.read(SERVED_ORDERS))


@pytest.mark.parametrize("count", [3000, 3001, 3499])
def test_sqlite_stores_each_order_once_and_reads_in_chunks(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr(sqlite, "ROWS_A_READ", 500)
    warehouse = SqliteWarehouse(spark, str(tmp_path / "shop.db"))
    code = "A" * 200
    orders = [(str(i % 4), NOON, 7, code, i - 100) for i in range(count)]
    tables = [
        (SERVED_STOCK, [(code, "MUG", 2.0)]),
        (SERVED_CUSTOMERS, [(7, "Peru")]),
        (SERVED_ORDERS, orders),
    ]
    warehouse.recreate([(spec, create_df(spark, spec, rows)) for spec, rows in tables])
    assert (tmp_path / "shop.db").stat().st_size < 2 * len(code) * count
    assert_same_rows(warehouse.read(SERVED_ORDERS), orders)
    with pytest.raises(PySparkException, match="UNIQUE constraint failed"):
        warehouse.append(SERVED_ORDERS, create_df(spark, SERVED_ORDERS, orders[:1]))
