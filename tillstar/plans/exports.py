"""Exports for consumers outside the warehouse: the stock list, invoice documents and the sorted feed."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillstar.lines import line_cents
from tillstar.operators.checks import key_counts
from tillstar.operators.joins import lookup_join, get_shuffle_partitions
from tillstar.operators.scans import Ordered, total
from tillstar.sinks.csv_files import export_csv, read_back
from tillstar.sinks.json_files import write_nested_json
from tillstar.specs import (
    BIGINT,
    CLEAN_LINES,
    EXTERNAL_NAMES,
    LINE_KEY,
    RAW_LINES,
    STOCK,
    STRING,
    TIMESTAMP_NTZ,
    TableSpec,
)
from tillstar.storage import write_table

# The key columns come first because they determine the sort order of the lines in a document.
DOCUMENT_LINE = TableSpec(
    "document_line",
    {
        name: CLEAN_LINES.columns[name]
        for name in (*LINE_KEY[1:], *CLEAN_LINES.attributes)
    },
)
DOCUMENT = TableSpec(
    "invoice_document",
    {
        "invoice_no": STRING,
        "first_at": TIMESTAMP_NTZ,
        "total_cents": BIGINT,
        "lines": ArrayType(DOCUMENT_LINE.schema),
    },
)


def export_stock(stock: DataFrame, path: str) -> None:
    """Overwrite `path` with all stock rows as CSV files, each with a header."""
    export_csv(stock, path, {name: EXTERNAL_NAMES[name] for name in STOCK.names})


def read_stock_export(spark: SparkSession, path: str) -> DataFrame:
    return read_back(spark, path, STOCK, exported=True)


def export_invoices(lines: DataFrame, path: str) -> None:
    """Overwrite `path` with JSON Lines: one document per invoice, with its total and all its lines."""
    aggregates = {"first_at": F.min("invoice_date"), "total_cents": F.sum(line_cents())}
    write_nested_json(
        lines, path, "invoice_no", aggregates, "lines", DOCUMENT_LINE.names
    )


def read_invoice_documents(
    spark: SparkSession, path: str, line_columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the exported documents, one per row. Pass `line_columns` to prune nested fields and reduce row size."""
    line_schema = StructType(
        [DOCUMENT_LINE.schema[name] for name in line_columns or DOCUMENT_LINE.names]
    )
    return (
        spark.read.schema(DOCUMENT.extended(lines=ArrayType(line_schema)).schema)
        .option("mode", "FAILFAST")
        .json(path)
    )


def write_in_invoice_order(
    raw: DataFrame, path: str, min_file_rows: int = 50_000
) -> DataFrame:
    """Write all lines so that, in filename order, they are sorted lexicographically by invoice number, nulls first.

    Each line gets the start_position of its invoice. Only the invoices are sorted globally: a line's output
    file is derived from its position, without sampling. Positions within an invoice are salted with a hash of
    all columns of `raw`, so a very large invoice spans several files. If `raw` includes a row ID, duplicate
    lines are distributed as well.
    """
    invoice_sizes = Ordered.of(key_counts(raw, ["invoice_no"]), [], ["invoice_no"])
    line_count = invoice_sizes.rows.agg(F.sum("row_count")).first()[0] or 1
    file_count = min(get_shuffle_partitions(raw), line_count // min_file_rows + 1)
    lines = raw.select(*RAW_LINES.names, F.xxhash64(*raw.columns).alias("spread"))
    with_offsets = lookup_join(
        lines, invoice_sizes.preceding(before=total("row_count")).rows, ["invoice_no"]
    )
    partition_id = (
        (F.col("before") + F.pmod("spread", "row_count"))
        / math.ceil(line_count / file_count)
    ).cast("int")
    ordered = with_offsets.repartitionById(
        file_count, partition_id
    ).sortWithinPartitions("before")
    return write_table(
        ordered.select((F.col("before") + 1).alias("start_position"), *RAW_LINES.names),
        path,
    )
