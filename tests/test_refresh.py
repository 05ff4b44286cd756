"""Tests for the data quality gate and the refresh jobs that depend on it."""

import logging

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.support import (
    create_arrow_table,
    ts,
    create_df,
    make_raw_line,
    collect_rows,
)
from tillstar import sql
from tillstar.lines import prepare_staging_lines
from tillstar.plans import queries, refresh
from tillstar.quality import queries as quality
from tillstar.quality.gate import (
    GateFailure,
    enforce_gate,
    gate_report,
    validate_staging_folder,
)
from tillstar.specs import INVOICE_LINES, STAGED_RECORDS, STAR_TABLES

VALID_LINES = [
    make_raw_line(),
    make_raw_line(),
    make_raw_line(unit_price=3.0),
    make_raw_line(stock_code="B2", description=None, quantity=1, unit_price=4.0),
    make_raw_line(invoice_no="1002", unit_price=2.75, country="Spain"),
    make_raw_line(invoice_no="C1003", quantity=-1, customer_id=11, country="Spain"),
    make_raw_line(invoice_no="1004", customer_id=None),
    make_raw_line(invoice_no=None),
    make_raw_line(
        invoice_no="1005",
        stock_code="C3",
        description="FRAME, OAK",
        unit_price=0.0,
        customer_id=12,
    ),
]
EXPECTED_ROW_COUNTS = {"orders_table": 5, "stock_table": 4, "customers_table": 4}
INVALID_DATE_LINE = make_raw_line(invoice_date="2/30/2023 8:26")
ZERO_PADDED_DATE_LINE = make_raw_line(invoice_date="03/04/2023 09:15")


@pytest.mark.parametrize(
    "distort",
    [
        lambda df: df.withColumn("quantity", F.col("quantity").cast("bigint")),
        lambda df: df.select(*reversed(df.columns)),
        lambda df: df.drop("stock_code"),
    ],
)
def test_gate_validates_column_names_order_and_types(spark, distort):
    invalid_df = distort(
        prepare_staging_lines(create_df(spark, INVOICE_LINES, VALID_LINES))
    )
    with pytest.raises(GateFailure, match="schema failed.*column") as exc_info:
        enforce_gate(invalid_df)
    failed_checks_df = (
        gate_report(invalid_df)
        .filter("NOT passed")
        .select("check_no", "violations", "first_failure")
    )
    assert collect_rows(failed_checks_df) == [(7, exc_info.value.violations, True)]


SCHEMA_DRIFTS = {
    "renamed": lambda table: [table.rename_columns({"unit_price": "price"})],
    "missing": lambda table: [table.drop_columns("unit_price")],
    "retyped": lambda table: [table.set_column(5, "unit_price", table["country"])],
    "renamed in one file": lambda table: [table, *SCHEMA_DRIFTS["renamed"](table)],
    "retyped in one file": lambda table: [table, *SCHEMA_DRIFTS["retyped"](table)],
}


def write_drifted_tables(data_dir, drift):
    (data_dir / "invoice_lines.parquet").mkdir()
    for index, table in enumerate(
        SCHEMA_DRIFTS[drift](create_arrow_table(INVOICE_LINES.schema, VALID_LINES))
    ):
        pq.write_table(table, data_dir / "invoice_lines.parquet" / f"{index}.parquet")
    for spec in (*STAR_TABLES, STAGED_RECORDS):
        pq.write_table(
            create_arrow_table(spec.schema, []), data_dir / f"{spec.name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("drift", "found"),
    [
        ("renamed", ("price", "double", 0)),
        ("retyped", ("unit_price", "string", len(VALID_LINES))),
    ],
)
def test_schema_report_shows_stored_column_name_and_type(spark, tmp_path, drift, found):
    failed_checks_df = quality.check_schema(
        spark, write_drifted_tables(tmp_path, drift)
    ).filter("NOT passed")
    assert collect_rows(
        failed_checks_df.select(
            "column_name", "stored_name", "stored_type", "unfitting"
        )
    ) == [("unit_price", *found)]


def test_staging_validation_rejects_missing_fields_and_logs_duplicate_keys(
    spark, tmp_path, caplog
):
    record = "1,A1,MUG,6,2023-03-04T09:15:00.000Z,2.5,10"
    (tmp_path / "part.csv").write_text(f"{record}\n")
    with pytest.raises(GateFailure, match="schema failed with 1"):
        validate_staging_folder(spark, str(tmp_path))
    (tmp_path / "part.csv").write_text(f"{record},France\n" * 3)
    with caplog.at_level(logging.INFO, "tillstar"), pytest.raises(
        GateFailure, match="duplicates failed with 1"
    ):
        validate_staging_folder(spark, str(tmp_path))
    assert (
        "Repeated key: {'copies': 3, 'invoice_no': '1', 'stock_code': 'A1'"
        in caplog.text
    )
