"""Helpers for building small test inputs and comparing rows."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar import storage
from tillstar.specs import EXTERNAL_NAMES, SOURCE_TABLES, TableSpec

CSV_HEADER = ",".join(EXTERNAL_NAMES.values())

ts = datetime.fromisoformat


def make_raw_line(**changes) -> tuple:
    """Return a valid invoice_lines row with `changes` applied."""
    defaults = {
        "invoice_no": "1001",
        "stock_code": "A1",
        "description": "RED MUG",
        "quantity": 6,
        "invoice_date": "3/4/2023 9:15",
        "unit_price": 2.5,
        "customer_id": 10,
        "country": "France",
        "received_at": ts("2023-03-04 10:00"),
    }
    return tuple((defaults | changes).values())


def create_zip(*members: tuple[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members:
            archive.writestr(zipfile.ZipInfo(name), data, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def create_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, spec_or_ddl: TableSpec | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = (
        StructType.fromDDL(spec_or_ddl)
        if isinstance(spec_or_ddl, str)
        else spec_or_ddl.schema
    )
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all source tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for spec in SOURCE_TABLES:
        pq.write_table(
            create_arrow_table(spec.schema, tables.pop(spec.name, [])),
            data_dir / f"{spec.name}.parquet",
        )
    assert not tables
    return str(data_dir)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_rows(df: DataFrame) -> list[tuple]:
    return _to_tuples(df.toArrow())


def read_table_rows(data_dir: str, spec: TableSpec) -> list[tuple]:
    return _to_tuples(pq.read_table(f"{data_dir}/{spec.name}.parquet"))


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the source tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for spec in SOURCE_TABLES:
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM '{data_dir}/{spec.name}.parquet'"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(data_dir, statement)[1]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, allowing for rounding error in floating-point sums."""

    def sort_key(row: tuple) -> tuple:
        return [repr(value) for value in row if not isinstance(value, float)], [
            (math.isnan(value), 0 if math.isnan(value) else value)
            for value in row
            if isinstance(value, float)
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return (
                math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
                or math.isnan(left)
                and math.isnan(right)
            )
        return type(left) is type(right) and left == right

    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected_rows = sorted(expected, key=sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_shuffles(job: Callable[[], DataFrame]) -> list[tuple[list[str], int]]:
    """Run `job` and return each shuffle's columns and row count, including those for intermediate tables and caches."""
    shuffles = []
    visited_cache_ids = []
    write_table = storage.write_table

    def visit(node) -> None:
        if node.nodeName() == "Exchange":
            shuffles.append(
                (
                    list(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
        elif node.nodeName() == "AdaptiveSparkPlan":
            visit(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            visit(node.plan())
        elif (
            node.nodeName() == "InMemoryTableScan"
            and (plan := node.relation().cachedPlan()).id() not in visited_cache_ids
        ):
            visited_cache_ids.append(plan.id())
            visit(plan)
        for i in range(node.children().size()):
            visit(node.children().apply(i))

    def run_and_record(df: DataFrame) -> DataFrame:
        df.collect()
        visit(df._jdf.queryExecution().executedPlan())
        return df

    with patch.object(
        storage,
        "write_table",
        lambda df, *args, **kwargs: write_table(run_and_record(df), *args, **kwargs),
    ):
        run_and_record(job())
    return shuffles
