"""Tests for streaming jobs. Each job receives shuffled rows in three batches and is interrupted during one."""

import hashlib
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import plain
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    ts,
    create_df,
    make_raw_line,
    collect_rows,
    fetch_sql_rows,
    read_table_rows,
)
from tillstar import sql
from tillstar.cli import STREAMS
from tillstar.sources.tables import read_table, stream_files
from tillstar.specs import ARCHIVES, INVOICE_LINES, REQUESTS
from tillstar.streaming import queries
from tillstar.streaming.job import TableLayout
from tillstar.streaming.lines import UnmatchedReturns
from tillstar.streaming.requests import ApiSessions

STATEMENTS = {
    "star": queries.CURRENT_STAR_SQL,
    "hourly-sales": queries.HOURLY_SALES_SQL,
    "quality": queries.WINDOWED_QUALITY_SQL,
    "unmatched-returns": queries.UNMATCHED_RETURNS_SQL,
    "stock-items": queries.LATEST_ITEMS_SQL,
    "sessions": queries.API_SESSIONS_SQL,
}


def run_with_a_stop(spark, name, data_dir, folder):
    job_class, spec, static_specs = STREAMS[name]
    rows = read_table_rows(data_dir, spec)
    random.Random(2).shuffle(rows)
    (folder / "inbox").mkdir()

    class FailBeforeCommitJob(job_class):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            raise InterruptedError("stopped on purpose")

    def run_job(job_type):
        job = job_type(
            spark,
            str(folder / "target"),
            *[read_table(spark, data_dir, table) for table in static_specs],
        )
        job.catch_up(stream_files(spark, str(folder / "inbox"), spec))
        return job

    for batch_index in range(3):
        pq.write_table(
            create_arrow_table(spec.schema, rows[batch_index::3]),
            folder / "inbox" / f"{batch_index}.parquet",
        )
        if batch_index == 0:
            run_job(job_class)
        elif batch_index == 1:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                run_job(FailBeforeCommitJob)
    return run_job(job_class)


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        futures = {
            n: pool.submit(
                run_with_a_stop, spark, n, awkward_dir, tmp_path_factory.mktemp(n)
            )
            for n in STREAMS
        }
        yield lambda name: futures[name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_result_is_independent_of_row_order_batching_and_restarts(
    finished, awkward_dir, name
):
    assert_same_rows(
        finished(name).result(), fetch_sql_rows(awkward_dir, STATEMENTS[name])
    )


def test_staged_lines_are_deduplicated_and_invalid_rows_are_quarantined(
    finished, awkward_dir
):
    job = finished("clean-lines")
    staged = collect_rows(job.result())
    valid = fetch_sql_rows(
        awkward_dir, f"SELECT {sql.LINE_COLUMNS} FROM {sql.VALID_LINES}"
    )
    assert_same_rows(
        [(*row[:2], *row[3:5], row[6]) for row in staged],
        fetch_sql_rows(awkward_dir, f"FROM {sql.LINE_KEYS}"),
    )
    assert set(map(repr, staged)) <= set(map(repr, valid))
    invalid_rows_sql = (
        f"FROM invoice_lines WHERE NOT {sql.IS_COMPLETE} OR {sql.PARSED_DATE} IS NULL"
    )
    assert_same_rows(
        INVOICE_LINES.conform(job.quarantine.read()),
        fetch_sql_rows(awkward_dir, invalid_rows_sql),
    )


def test_late_rows_are_routed_to_late_table(finished, awkward_dir):
    late_rows_sql = (
        f"FROM {sql.VALID_LINES} WHERE received_at > invoice_date + INTERVAL 72 HOUR"
    )
    assert_same_rows(
        finished("hourly-sales").late.read().drop("batch_id"),
        fetch_sql_rows(awkward_dir, late_rows_sql),
    )


def test_each_distinct_archive_is_ingested_once(finished, awkward_dir):
    job = finished("archives")
    content_counts = Counter(row[3] for row in read_table_rows(awkward_dir, ARCHIVES))
    expected_report, expected_lines = [], []
    for content, delivery_count in content_counts.items():
        digest, lines = hashlib.sha256(content).hexdigest(), plain.read_archive_lines(
            content
        )
        is_readable = plain.read_zip_members(content) is not None
        expected_report.append(
            (
                digest,
                delivery_count,
                is_readable,
                len(lines),
                sum(line[3] or 0 for line in lines),
            )
        )
        expected_lines += [(digest, *line) for line in lines]
    assert_same_rows(job.result(), expected_report)
    assert_same_rows(job.lines.read().drop("batch_id"), expected_lines)
    expected_unreadable = [
        (content,)
        for content in content_counts
        if plain.read_zip_members(content) is None
    ]
    assert_same_rows(job.unreadable.read().select("content"), expected_unreadable)


def test_late_purchase_retracts_unmatched_returns_within_720_hours_inclusive(
    spark, tmp_path
):
    job = UnmatchedReturns(spark, str(tmp_path))
    dates = ["3/4/2023 9:14", "3/4/2023 9:15", "4/3/2023 9:15", "4/3/2023 9:16"]
    job.process(
        create_df(
            spark,
            INVOICE_LINES,
            [make_raw_line(quantity=-1, invoice_date=date) for date in dates],
        ),
        0,
    )
    assert job.result().count() == 4
    job.process(
        create_df(spark, INVOICE_LINES, [make_raw_line(invoice_date="3/4/2023 9:15")]),
        1,
    )
    assert_same_rows(
        job.result().select("invoice_date"),
        [(ts("2023-03-04 09:14"),), (ts("2023-04-03 09:16"),)],
    )


def test_late_request_merges_sessions_across_partitions(spark, tmp_path):
    job = ApiSessions(spark, str(tmp_path), layout=TableLayout(period="day"))
    times = [ts("2023-04-30 23:40"), ts("2023-05-01 00:40"), ts("2023-05-01 00:10")]
    for batch_id, time in enumerate(times):
        job.process(
            create_df(
                spark, REQUESTS, [(batch_id, time, "pulllist", "ada", None, None)]
            ),
            batch_id,
        )
        assert job.result().count() == [1, 2, 1][batch_id]
    assert collect_rows(job.result()) == [("ada", times[0], times[1], 3, 0, 3, 0)]


def test_late_request_rewrites_only_affected_session_partitions(spark, tmp_path):
    def create_requests_df(times):
        return create_df(
            spark,
            REQUESTS,
            [
                (int(time.timestamp()), time, "pulllist", "ada", None, None)
                for time in times
            ],
        )

    job = ApiSessions(spark, str(tmp_path), layout=TableLayout(period="day"))
    start = ts("2023-05-01 12:00")
    long_session_times = [start + timedelta(minutes=30 * step) for step in range(97)]
    job.process(
        create_requests_df(
            [*long_session_times, *[start + timedelta(days) for days in (-1, 4, 5, 6)]]
        ),
        0,
    )
    files_before = set(job.result().inputFiles())
    job.process(create_requests_df([start - timedelta(minutes=10)]), 1)
    assert [
        path.split("/")[-2] for path in files_before - set(job.result().inputFiles())
    ] == ["day=2023-05-03"]
    assert sorted(collect_rows(job.result().select("request_count"))) == [
        (1,),
        (1,),
        (1,),
        (1,),
        (98,),
    ]
