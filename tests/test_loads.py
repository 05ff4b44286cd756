"""Tests for incremental loads, star schema constraints and keys, exports and stock service writes."""

import json

import pyarrow.parquet as pq
import pytest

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
from tillstar.lines import clean_lines, line_cents
from tillstar.operators.checks import repeated_keys
from tillstar.plans import dimensions, exports, incremental, queries
from tillstar.quality.audits import find_orphan_facts
from tillstar.service import accounts, stock_posts
from tillstar.specs import ACCOUNTS, INVOICE_LINES, ORDERS, REQUESTS, STOCK

EXISTING_FACTS = [
    ("1", "A1", 1, ts("2023-01-31 23:59"), 10),
    ("2", "A1", 1, ts("2023-03-01 00:00"), 10),
]

# These accounts and their hashes are made up for the tests.
USERS = [("ada", None, None, "hash", False), ("bo", None, None, "hash", True)]


def make_add_item_request(request_id, day, price, username="ada"):
    payload = json.dumps({"StockCode": "A1", "Description": "MUG", "UnitPrice": price})
    return request_id, ts(day), "additem", username, ts(day), payload


@pytest.fixture
def facts(spark, tmp_path):
    table = incremental.monthly_fact_table(spark, str(tmp_path / "the facts"))
    table.append(create_df(spark, ORDERS, EXISTING_FACTS))
    return table


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, facts):
    raw_lines = read_table_rows(awkward_dir, INVOICE_LINES)
    original_files = set(facts.read().inputFiles())
    first_inserts, second_inserts, replay_inserts = (
        collect_rows(
            incremental.merge_new_orders(create_df(spark, INVOICE_LINES, batch), facts)
        )
        for batch in (raw_lines[700:], raw_lines[:700], raw_lines)
    )
    assert_same_rows(
        facts.read(),
        EXISTING_FACTS + fetch_sql_rows(awkward_dir, f"FROM {sql.LINE_KEYS}"),
    )
    assert_same_rows(facts.read(), EXISTING_FACTS + first_inserts + second_inserts)
    assert replay_inserts == []
    assert original_files <= set(facts.read().inputFiles())


def test_backfill_rewrites_covered_months_only(spark, facts):
    january_files = facts.read({"2023-01-01"}).inputFiles()
    for changed in (1, 0):
        report = incremental.backfill_months(
            create_df(spark, INVOICE_LINES, [make_raw_line()]), facts
        )
        assert_same_rows(
            report.drop("invoice_month"),
            [(False, 1, 1, 0, 0), (True, 1, 1, changed, changed)],
        )
    assert_same_rows(
        facts.read(), [EXISTING_FACTS[0], ("1001", "A1", 6, ts("2023-03-04 09:15"), 10)]
    )
    assert facts.read({"2023-01-01"}).inputFiles() == january_files


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_loaded_line_filter_has_no_false_negatives(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    flagged_rows = collect_rows(queries.approx_loaded_line_filter(spark, data_dir))
    loaded_rows = set(read_table_rows(data_dir, ORDERS))
    assert_same_rows(
        [row[:5] for row in flagged_rows],
        fetch_sql_rows(data_dir, f"FROM {sql.LINE_KEYS}"),
    )
    assert {row[5] for row in flagged_rows if row[:5] in loaded_rows} == {True}
    new_line_flags = [row[5] for row in flagged_rows if row[:5] not in loaded_rows]
    assert sum(new_line_flags) <= 0.02 * len(new_line_flags) + 5


def test_repair_missing_values_is_idempotent(spark, awkward_dir):
    second_pass_df = dimensions.repair_missing_values(
        queries.repair_missing_values(spark, awkward_dir)
    )
    assert second_pass_df.filter("customer_filled OR description_filled").isEmpty()


def test_sorted_export_is_ordered_across_files_and_splits_large_invoice(
    spark, tmp_path
):
    invoice_numbers = ["C1", "999999", None, *["1000000"] * 60, "🎁", "￮"]
    raw_lines = [
        make_raw_line(invoice_no=invoice_no, quantity=index)
        for index, invoice_no in enumerate(invoice_numbers)
    ]
    exports.write_in_invoice_order(
        create_df(spark, INVOICE_LINES, raw_lines), str(tmp_path), min_file_rows=10
    )
    parts = [
        pq.read_table(part)["invoice_no"].to_pylist()
        for part in sorted(tmp_path.glob("part-*"))
    ]
    assert sum(parts, []) == [None, *sorted(filter(None, invoice_numbers))]
    assert sum("1000000" in part for part in parts) > 1


def test_invoice_export_writes_json_lines_with_all_line_columns(spark, tmp_path):
    raw_lines = [
        make_raw_line(stock_code="B2", description=None, quantity=-1),
        make_raw_line(description='a "b"\n'),
    ]
    exports.export_invoices(
        clean_lines(create_df(spark, INVOICE_LINES, raw_lines)), str(tmp_path)
    )
    (document,) = [
        json.loads(line)
        for part in tmp_path.glob("part-*")
        for line in part.read_text().splitlines()
    ]
    common_fields = {
        "invoice_date": "2023-03-04T09:15:00.000",
        "customer_id": 10,
        "unit_price": 2.5,
        "country": "France",
    }
    assert (document["invoice_no"], document["total_cents"]) == ("1001", 1250)
    assert document["lines"] == [
        {"stock_code": "A1", "quantity": 6, "description": 'a "b"\n', **common_fields},
        {"stock_code": "B2", "quantity": -1, "description": None, **common_fields},
    ]


def test_line_cents_handles_large_price_without_overflow(spark):
    lines_df = create_df(
        spark, INVOICE_LINES, [make_raw_line(unit_price=2e16, quantity=1)]
    )
    assert collect_rows(lines_df.select(line_cents())) == [(2 * 10**18,)]


def test_records_are_split_into_typed_rows_and_quarantined_payloads(spark, tmp_path):
    requests = [
        make_add_item_request(1, "2023-01-01", "1.5", None),
        make_add_item_request(2, "2023-01-01", None),
    ]
    stock_posts.split_records(
        create_df(spark, REQUESTS, requests), f"{tmp_path}/yes", f"{tmp_path}/no"
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/yes")) == [
        (1, "A1", "MUG", 1.5)
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/no")) == [
        (2, requests[1][5], "bad_unit_price")
    ]


def test_upsert_ignores_stale_and_duplicate_requests(spark, tmp_path):
    table = stock_posts.current_stock_table(spark, str(tmp_path / "stock"))
    seed_rows = [("A1", "OLD", 9.0), ("B2", None, 1.0), ("B2", "X", 2.0)]
    stock_posts.seed_current_stock(create_df(spark, STOCK, seed_rows), table)
    for request in (
        make_add_item_request(1, "2023-02-01", 2),
        make_add_item_request(2, "2023-01-01", 1),
        make_add_item_request(1, "2023-02-01", 2),
    ):
        items_df = stock_posts.get_accepted_items(
            create_df(spark, REQUESTS, [request]), create_df(spark, ACCOUNTS, USERS)
        )
        stock_posts.upsert_items(items_df, table)
        assert_same_rows(
            STOCK.conform(table.read()), [("A1", "MUG", 2.0), ("B2", "X", 2.0)]
        )


def test_bucket_count_persists_and_upsert_rewrites_only_affected_bucket(
    spark, tmp_path
):
    seed_df = create_df(
        spark, STOCK, [(f"A{index}", "OLD", 9.0) for index in range(400)]
    )
    stock_posts.seed_current_stock(
        seed_df,
        stock_posts.current_stock_table(spark, str(tmp_path / "stock"), buckets=40),
    )
    with pytest.raises(ValueError, match="cannot have 16 buckets"):
        stock_posts.current_stock_table(spark, str(tmp_path / "stock"), buckets=16)
    table = stock_posts.current_stock_table(spark, str(tmp_path / "stock"))
    original_files = set(table.read().inputFiles())
    requests_df = create_df(
        spark, REQUESTS, [make_add_item_request(1, "2023-02-01", 2)]
    )
    users_df = create_df(spark, ACCOUNTS, USERS)
    stock_posts.upsert_items(
        stock_posts.get_accepted_items(requests_df, users_df), table
    )
    assert (
        len(original_files),
        len(original_files - set(table.read().inputFiles())),
    ) == (40, 1)
    assert_same_rows(
        table.read().groupBy("description").count(), [("OLD", 399), ("MUG", 1)]
    )
