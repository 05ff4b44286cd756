"""End-to-end tests for the CLI commands."""

import pytest

from tests.support import CSV_HEADER, assert_same_rows, fetch_sql_rows, create_zip
from tillstar import cli, sql
from tillstar.plans.exports import read_stock_export
from tillstar.specs import ORDERS


def run_cli(command, **options):
    return cli.main(
        [
            command,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


@pytest.fixture
def downloads(tmp_path):
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    csv_content = f'{CSV_HEADER}\r\n1,A1,"MUG, RED",6,3/4/2023 9:15,2.5,10,France\r\n2,B2,PLATE,1,3/5/2023 9:15,4,,Spain\r\n'
    (download_dir / "march.zip").write_bytes(
        create_zip(("in/LINES.CSV", csv_content), ("notes.txt", "a,b\n1,2,3,4,5,6,7,8"))
    )
    edge_case_names = enumerate(
        ["_late.csv", "_2023/b.csv", ".hidden.csv", "old.csv.bak"], start=11
    )
    members = [
        (
            name,
            f'{CSV_HEADER}\n{invoice_no},A1,"MUG, RED",6,3/4/2023 9:15,2.5,10,France',
        )
        for invoice_no, name in edge_case_names
    ]
    (download_dir / "_odd.zip").write_bytes(create_zip(*members))
    (download_dir / "empty.zip").touch()
    return download_dir


def test_refresh_fails_quality_gate_until_date_format_is_allowed(
    spark, downloads, tmp_path
):
    (downloads / "april.zip").write_bytes(
        create_zip(
            ("a.csv", f"{CSV_HEADER}\n3,A1,MUG,6,4/4/2023 9:15:30,2.5,10,France")
        )
    )
    paths = {
        "source": downloads,
        "staging": tmp_path / "staging",
        "target": tmp_path / "star",
    }
    assert run_cli("refresh", **paths) == 1
    assert not (tmp_path / "star").exists()
    assert run_cli("refresh", **paths, dates="standard,seconds") == 0


@pytest.mark.parametrize("command", ["merge", "backfill"])
def test_incremental_commands_start_from_an_empty_table(
    spark, small_dir, tmp_path, command
):
    run_cli(command, data=small_dir, facts=tmp_path / "facts")
    actual_df = ORDERS.conform(spark.read.parquet(str(tmp_path / "facts")))
    assert_same_rows(actual_df, fetch_sql_rows(small_dir, f"FROM {sql.LINE_KEYS}"))


def test_database_credentials_come_from_the_environment(spark, monkeypatch):
    # The URL and credentials are dummy test values.
    monkeypatch.setenv("TILLSTAR_DB_USER", "loader")
    monkeypatch.setenv("TILLSTAR_DB_PASSWORD", "made-up")
    warehouse = cli.open_warehouse(spark, "jdbc:postgresql://db.example.com/shop")
    assert warehouse.properties == {"user": "loader", "password": "made-up"}


def test_cleaning_reports_malformed_records(spark, tmp_path, caplog):
    records = [
        CSV_HEADER,
        "1,A1,MUG,6.0,3/4/2023 9:15,2.5,10,France",
        "2,A1,MUG,6,3/4/2023 9:15,2,10",
    ]
    (tmp_path / "raw.txt").write_text("\n".join(records))
    run_cli("clean", source=tmp_path / "raw.txt", staging=tmp_path / "staged")
    assert "2 records had an unfitting cell or a wrong number of cells" in caplog.text
