"""Tests for warehouse, CSV and partitioned table sinks, and for intermediate storage."""

import csv
import io
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward import NAMES
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    ts,
    create_df,
    collect_rows,
)
from tillstar import storage
from tillstar.plans.exports import export_stock
from tillstar.sinks.csv_files import write_csv
from tillstar.sinks.partitioned import PartitionedTable, partition_by_period
from tillstar.sources.tables import read_table
from tillstar.specs import BIGINT, STOCK, TIMESTAMP_NTZ, TableSpec

TOTALS = TableSpec("totals", {"day": TIMESTAMP_NTZ, "units": BIGINT}, key=("day",))
JANUARY = ts("2023-01-05")
FEBRUARY = ts("2023-02-05")
MARCH = ts("2023-03-05")


@pytest.fixture
def totals(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "totals"), TOTALS, partition_by_period("day", "month")
    )
    table.append(create_df(spark, TOTALS, [(JANUARY, 1), (FEBRUARY, 2)]))
    return table


def summed(rows):
    return rows.groupBy("day").agg(F.sum("units").alias("units"))


def cluster_session():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "local-cluster[2,1,1024]"
    return session


def test_stock_export_matches_stdlib_csv_writer(spark, tmp_path):
    stock = [(f"00{index}", name, 0.1 + 0.2) for index, name in enumerate(NAMES)]
    export_stock(create_df(spark, STOCK, stock), str(tmp_path))
    exported_rows = []
    for part in tmp_path.glob("part-*"):
        text = part.read_bytes().decode()
        header, *records = csv.reader(io.StringIO(text, newline=""))
        expected_csv = io.StringIO()
        csv.writer(expected_csv).writerows([header, *records])
        assert header == ["StockCode", "Description", "UnitPrice"]
        assert text == expected_csv.getvalue()
        exported_rows += records
    assert sorted(exported_rows) == sorted(
        [code, name or "", repr(price)] for code, name, price in stock
    )


@pytest.mark.parametrize("stock", [[], [("A1", None, None)], [("B2", None, None)]])
def test_every_export_file_has_header_despite_empty_partitions(spark, tmp_path, stock):
    export_stock(create_df(spark, STOCK, stock).repartition(5), str(tmp_path))
    parts = [part.read_bytes() for part in tmp_path.glob("part-*")]
    assert parts and all(
        part.startswith(b"StockCode,Description,UnitPrice\r\n") for part in parts
    )


def test_write_csv_supports_single_file_output(spark, tmp_path):
    write_csv(spark.range(0, 8, 1, 4), str(tmp_path), files=1)
    assert len(list(tmp_path.glob("part-*"))) == 1


def test_insert_missing_is_idempotent(spark, totals):
    for _ in range(2):
        totals.insert_missing(create_df(spark, TOTALS, [(FEBRUARY, 9), (MARCH, 3)]))
    assert_same_rows(totals.read(), [(JANUARY, 1), (FEBRUARY, 2), (MARCH, 3)])


def test_append_ignores_committed_task_output_from_killed_job(spark, totals):
    march_rows = [(MARCH, 3)]
    stale_task_dir = Path(
        totals.location,
        "_temporary",
        "0",
        "task_20230101_0001_m_000000",
        "month=2023-03-01",
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(
        create_arrow_table(TOTALS.schema, march_rows),
        stale_task_dir / "part-00000.parquet",
    )
    totals.insert_missing(create_df(spark, TOTALS, march_rows))
    assert collect_rows(totals.read({"2023-03-01"})) == march_rows


def test_merge_is_idempotent_per_step_and_preserves_other_partitions(spark, totals):
    january_files = totals.read({"2023-01-01"}).inputFiles()
    for step in ("1", "1", "2"):
        totals.merge(step, create_df(spark, TOTALS, [(FEBRUARY, 10)]), summed)
    assert_same_rows(totals.read(), [(JANUARY, 1), (FEBRUARY, 22)])
    assert totals.read({"2023-01-01"}).inputFiles() == january_files


def test_interrupted_merge_recovers_missing_partition_from_journal(
    spark, totals, monkeypatch
):
    def move_then_fail(*args):
        storage.move(*args)
        assert totals.partitions() == {"2023-01-01"}
        raise InterruptedError

    changes_df = create_df(spark, TOTALS, [(FEBRUARY, 10)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("tillstar.sinks.partitioned.move", move_then_fail)
        totals.merge("1", changes_df, summed)
    totals.merge("1", changes_df, summed)
    assert_same_rows(totals.read(), [(JANUARY, 1), (FEBRUARY, 12)])


def test_rewrite_can_empty_a_partition(totals):
    totals.rewrite("1", totals.partitions(), lambda rows: rows.filter("units > 1"))
    assert collect_rows(totals.read()) == [(FEBRUARY, 2)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_release_deletes_only_intermediate_tables(spark, tmp_path):
    intermediate_df = storage.materialize(spark.range(3), "numbers")
    permanent_df = storage.write_table(spark.range(3), str(tmp_path))
    storage.release(intermediate_df, permanent_df)
    assert [
        storage.exists(spark, df.inputFiles()[0])
        for df in (intermediate_df, permanent_df)
    ] == [False, True]
