"""A warehouse backed by SQLite, an embedded database that, unlike Derby, compares strings exactly.

Tasks open the file directly and write one at a time, so it must be on a disk shared by all executors. It suits a
star schema that fits on one machine. Any other writer must enable foreign keys on its own connection.
"""

import math
import re
import sqlite3
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sinks.database import ColumnDefinition, Database
from tillstar.specs import TIMESTAMP_NTZ, TableSpec
from tillstar.storage import to_uri

ROWS_A_READ = 20_000
_LOCK_TIMEOUT_SECONDS = 3600

# Page cache for foreign key lookups. Only the task holding the write lock fills it.
_WRITER_CACHE_KIB = 128 << 10

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class SqliteWarehouse(Database):
    spark: SparkSession
    location: str

    @property
    def path(self) -> str:
        uri = urlparse(to_uri(self.spark, self.location))
        if uri.scheme != "file":
            raise ValueError(
                f"SQLite cannot open {self.location}; give a shared disk or the address of a database."
            )
        return unquote(uri.path)

    def read(self, spec: TableSpec) -> DataFrame:
        sort_cols, spans = self._spans(spec.name)
        query = f"SELECT {', '.join(f'{spec.name}.{self.quote(name)}' for name in spec.names)} FROM {spec.name}"
        query += f" WHERE {_build_comparison_sql(sort_cols, '>=')} AND {_build_comparison_sql(sort_cols, '<=')}"
        string_schema = ", ".join(f"`{name}` string" for name in spec.names)
        select = partial(_select_batches, self.path, query, spans, spec.names)
        return spec.conform(
            self.spark.range(len(spans)).mapInArrow(select, string_schema)
        )

    def append(self, spec: TableSpec, rows: DataFrame) -> None:
        """Append `rows`, one sorted key range per task. Unsorted inserts would rewrite an index page for every row."""
        rows = spec.conform(rows)
        if spec.key:
            rows = rows.repartitionByRange(*spec.key).sortWithinPartitions(*spec.key)
        timestamps = {
            name: F.col(name).cast("string")
            for name, kind in spec.columns.items()
            if kind == TIMESTAMP_NTZ
        }
        insert = partial(
            _insert_batches,
            self.path,
            spec.name,
            list(map(self.quote, spec.names)),
            self._known_parents(spec),
        )
        rows.withColumns(timestamps).mapInArrow(insert, "nothing int").collect()

    def prepare(self, spec: TableSpec, rows: DataFrame) -> Callable[[], None]:
        return partial(self.recreate, [(TableSpec(spec.name, spec.columns), rows)])

    def execute(self, statements: Sequence[str]) -> None:
        with _transaction(self.path) as connection:
            connection.execute("BEGIN IMMEDIATE")
            for statement in statements:
                connection.execute(statement)

    def first_row(self, query: str) -> tuple:
        with _transaction(self.path) as connection:
            return connection.execute(query).fetchone()

    def describe(self, table: str) -> list[ColumnDefinition]:
        with _transaction(self.path) as connection:
            parents = dict(
                connection.execute(
                    'SELECT "from", "table" FROM pragma_foreign_key_list(?)', [table]
                )
            )
            columns = connection.execute(
                'SELECT name, type, "notnull", pk FROM pragma_table_info(?)', [table]
            )
            return [
                ColumnDefinition(
                    name,
                    _parse_max_length(sql_type),
                    bool(not_null),
                    bool(pk_index),
                    parents.get(name),
                )
                for name, sql_type, not_null, pk_index in columns
            ]

    def column_type(self, spec: TableSpec, name: str) -> str:
        """Return the SQL type, with a CHECK constraint for any VARCHAR length, which SQLite otherwise ignores."""
        limit = spec.max_lengths.get(name)
        return super().column_type(spec, name) + (
            f" CHECK (length({self.quote(name)}) <= {limit})" if limit else ""
        )

    def definition(self, spec: TableSpec) -> str:
        """Return the table DDL. Key-only tables use WITHOUT ROWID to avoid storing every row twice."""
        return super().definition(spec) + ("" if spec.attributes else " WITHOUT ROWID")

    def _spans(self, table: str) -> tuple[list[str], list[tuple]]:
        """Return the table's clustering columns and the inclusive key range of each read batch."""
        with _transaction(self.path) as connection:
            index_info = connection.execute(
                "SELECT name FROM pragma_index_info(?) ORDER BY seqno", [table]
            )
            sort_cols = [self.quote(name) for (name,) in index_info] or ["rowid"]
            names, spans = ", ".join(sort_cols), []
            key_query = f"SELECT {names} FROM {table}"
            boundary_query = f"{key_query} WHERE {_build_comparison_sql(sort_cols, '>=')} ORDER BY {names} LIMIT 2 OFFSET {ROWS_A_READ - 1}"
            start_key = connection.execute(
                f"{key_query} ORDER BY {names} LIMIT 1"
            ).fetchone()
            max_key = connection.execute(
                f"{key_query} ORDER BY {' DESC, '.join(sort_cols)} DESC LIMIT 1"
            ).fetchone()
            while start_key:
                boundary_keys = connection.execute(boundary_query, start_key).fetchall()
                end_key, next_key = (
                    boundary_keys if len(boundary_keys) == 2 else (max_key, None)
                )
                spans.append(start_key + end_key)
                start_key = next_key
        return sort_cols, spans

    def _known_parents(self, spec: TableSpec) -> dict[str, str]:
        """Map each quoted foreign key column to its parent table. Empty unless the stored DDL exactly matches `spec`."""
        with _transaction(self.path) as connection:
            ddl = connection.execute(
                "SELECT sql FROM sqlite_master WHERE tbl_name = ? AND sql NOTNULL",
                [spec.name],
            )
            references = (
                spec.references if ddl.fetchall() == [(self.definition(spec),)] else {}
            )
        return {self.quote(name): parent for name, parent in references.items()}


def _build_comparison_sql(columns: Sequence[str], operator: str) -> str:
    return f"({', '.join(columns)}) {operator} ({', '.join('?' * len(columns))})"


def _parse_max_length(kind: str) -> int | None:
    match = re.fullmatch(r"VARCHAR\((\d+)\)", kind, re.IGNORECASE)
    return match and int(match[1])


@contextmanager
def _transaction(path: str) -> Iterator[sqlite3.Connection]:
    with closing(
        sqlite3.connect(
            path, timeout=_LOCK_TIMEOUT_SECONDS, isolation_level="IMMEDIATE"
        )
    ) as connection:
        connection.execute("PRAGMA foreign_keys = ON")
        with connection:
            yield connection


def _insert_batches(
    path: str,
    table: str,
    columns: list[str],
    parents: Mapping[str, str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stage rows in a temporary database so tasks can run in parallel, locking the target only for the final copy."""

    def to_sqlite_values(column: pa.Array) -> list:
        # Converting via NumPy is several times faster, but would turn numeric nulls into NaN.
        values = (
            column.to_pylist()
            if column.null_count
            else column.to_numpy(zero_copy_only=False).tolist()
        )
        if column.type != pa.float64():
            return values
        # SQLite would store NaN as null.
        return [
            "NaN" if value is not None and math.isnan(value) else value
            for value in values
        ]

    names = ", ".join(columns)
    placeholders = ", ".join("?" * len(columns))
    with _transaction("") as connection:
        connection.execute(f"CREATE TABLE gathered ({names})")
        for batch in batches:
            connection.executemany(
                f"INSERT INTO gathered VALUES ({placeholders})",
                zip(*map(to_sqlite_values, batch.columns)),
            )
        connection.commit()
        if not connection.total_changes:
            return iter(())
        orphan_queries = [
            _prepare_orphan_query(connection, number, *reference)
            for number, reference in enumerate(parents.items())
        ]
        connection.execute("ATTACH ? AS target", [path])
        connection.execute(f"PRAGMA target.cache_size = -{_WRITER_CACHE_KIB}")
        if orphan_queries:
            _precheck_foreign_keys(connection, orphan_queries)
        # Rolling back the whole transaction on a constraint violation lets SQLite skip the statement journal.
        connection.execute(
            f"INSERT OR ROLLBACK INTO target.{table} ({names}) SELECT {names} FROM main.gathered"
        )
    return iter(())


def _prepare_orphan_query(
    connection: sqlite3.Connection, number: int, column: str, parent: str
) -> str:
    """Store the sorted, distinct staged values of `column` and return a query that finds one missing from `parent`."""
    distinct_query = f"SELECT {column} AS value FROM gathered WHERE {column} NOTNULL GROUP BY 1 ORDER BY 1"
    connection.execute(f"CREATE TABLE wanted_{number} AS {distinct_query}")
    parent_query = (
        f"SELECT 1 FROM target.{parent} AS parent WHERE parent.{column} = wanted.value"
    )
    return f"SELECT 1 FROM main.wanted_{number} AS wanted WHERE NOT EXISTS ({parent_query}) LIMIT 1"


def _precheck_foreign_keys(
    connection: sqlite3.Connection, orphan_queries: Sequence[str]
) -> None:
    """Check each distinct foreign key value once, which is much faster than SQLite's per-row check.

    If all parent keys exist, hold the write lock so they cannot change before the rows are inserted with enforcement
    disabled. Otherwise, re-enable enforcement so SQLite rejects the rows.
    """
    connection.execute("PRAGMA foreign_keys = OFF")
    connection.execute("BEGIN IMMEDIATE")
    if any(connection.execute(query).fetchall() for query in orphan_queries):
        connection.rollback()
        connection.execute("PRAGMA foreign_keys = ON")


def _select_batches(
    path: str,
    query: str,
    spans: list[tuple],
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with _transaction(path) as connection:
        for span_id in (
            span_id for batch in batches for span_id in batch["id"].to_pylist()
        ):
            rows = list(connection.execute(query, spans[span_id]))
            string_columns = [
                [None if row[i] is None else str(row[i]) for row in rows]
                for i in range(len(names))
            ]
            yield pa.record_batch(
                [pa.array(column, pa.string()) for column in string_columns], names
            )
