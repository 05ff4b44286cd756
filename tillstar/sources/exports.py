"""Parse standalone CSV exports, stored one file per row, with per-file encodings and headers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.csv_text import (
    cell_value,
    decode_utf8,
    extract_single_record,
    strip_byte_order_mark,
    split_cells,
    split_records,
    cast_cell,
)
from tillstar.functions.text import ascii_upper
from tillstar.operators.rows import with_column_evaluated_once
from tillstar.sources.cells import cast_cells
from tillstar.specs import BIGINT, DOUBLE, EXTERNAL_NAMES, INT, RAW_LINES, STRING

# Candidate types for schema inference, from narrowest to widest.
_TYPE_WIDENING_ORDER = (INT, BIGINT, DOUBLE, STRING)


def _decode_file_content() -> Column:
    latin_1 = F.when(
        F.col("charset_name") == "ISO-8859-1", F.decode("content", "ISO-8859-1")
    )
    return latin_1.otherwise(strip_byte_order_mark(decode_utf8(F.col("content"))))


def _parse_header_names(header: Column) -> Column:
    return F.transform(
        split_cells(header), lambda cell: F.coalesce(cell_value(cell), F.lit(""))
    )


def parse_export_lines(files_df: DataFrame) -> DataFrame:
    """Parse exports into one typed row per record: file_id, record_no, the line columns and `malformed`.

    Each column maps to the first header cell with its standard name, ignoring ASCII case. The mapping is
    resolved once per file. Records are then rebalanced so that a large file is parsed in parallel.
    """
    normalized_header = F.transform(
        _parse_header_names(F.get("records", 0)), ascii_upper
    )
    column_indexes = [
        F.array_position("header", name.upper()).cast("int") - 1
        for name in EXTERNAL_NAMES.values()
    ]
    records_df = (
        with_column_evaluated_once(
            files_df, "records", split_records(_decode_file_content())
        )
        .withColumn("header", normalized_header)
        .select(
            "file_id",
            "records",
            F.array(*column_indexes).alias("places"),
            F.size("header").alias("width"),
        )
        .select(
            "file_id",
            "places",
            "width",
            F.posexplode("records").alias("record_no", "record"),
        )
        .filter(F.col("record_no") > 0)
        .hint("rebalance")
    )
    cells_df = with_column_evaluated_once(
        records_df, "cells", split_cells(F.col("record"))
    ).select(
        "file_id",
        F.col("record_no").cast("bigint").alias("record_no"),
        *[
            cell_value(F.get("cells", F.get("places", index))).alias(name)
            for index, name in enumerate(EXTERNAL_NAMES)
        ],
        (F.size("cells") != F.col("width")).alias("wrong_cell_count"),
    )
    return cast_cells(cells_df, RAW_LINES)


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type (int, bigint, double or string) that fits every value, per file and header column."""
    cells_df = (
        files_df.select(
            "file_id",
            F.posexplode(split_records(_decode_file_content())).alias(
                "record_no", "record"
            ),
        )
        .hint("rebalance")
        .select(
            "file_id",
            "record_no",
            F.posexplode(split_cells(F.col("record"))).alias("place", "cell"),
        )
        .select(
            "file_id",
            (F.col("place") + 1).alias("column_no"),
            (F.col("record_no") == 0).alias("in_header"),
            cell_value(F.col("cell")).alias("value"),
        )
    )
    value = F.col("value")
    in_header = F.col("in_header")
    castable_ranks = [
        F.when(cast_cell(value, dtype).isNotNull(), rank)
        for rank, dtype in enumerate(_TYPE_WIDENING_ORDER)
    ]
    type_rank = F.when(~in_header, F.coalesce(*castable_ranks))
    type_names = F.lit([dtype.simpleString() for dtype in _TYPE_WIDENING_ORDER])
    # Use the header name as a grouping key in the first aggregation, so the pass over all cells stays a hash aggregate.
    return (
        cells_df.groupBy(
            "file_id",
            "column_no",
            F.when(in_header, F.coalesce(value, F.lit(""))).alias("name"),
        )
        .agg(F.count(type_rank).alias("value_count"), F.max(type_rank).alias("rung"))
        .groupBy("file_id", "column_no")
        .agg(
            F.max("name").alias("column_name"),
            F.sum("value_count").alias("value_count"),
            F.coalesce(F.get(type_names, F.max("rung")), F.lit("string")).alias(
                "inferred_type"
            ),
        )
        .filter(F.col("column_name").isNotNull())
    )


def build_header_report(files_df: DataFrame) -> DataFrame:
    """Report how each file's header differs from the standard header, using exact name matching."""
    expected = F.lit(list(EXTERNAL_NAMES.values()))
    actual = F.col("names")
    matched_in_file_order = F.filter(
        actual, lambda name: F.array_contains(expected, name)
    )
    unexpected = F.filter(actual, lambda name: ~F.array_contains(expected, name))
    matched_in_expected_order = F.filter(
        expected, lambda name: F.array_contains(actual, name)
    )
    missing = F.filter(expected, lambda name: ~F.array_contains(actual, name))
    header = F.col("header")
    return (
        with_column_evaluated_once(files_df, "text", _decode_file_content())
        .select("file_id", extract_single_record(F.col("text")).alias("header"))
        .withColumn(
            "names",
            F.when(header != "", _parse_header_names(header)).otherwise(F.array()),
        )
        .select(
            "file_id",
            F.size(actual).alias("column_count"),
            F.array_join(missing, ",").alias("missing_names"),
            F.array_join(unexpected, ",").alias("unexpected_names"),
            (matched_in_file_order == matched_in_expected_order).alias("in_order"),
            (actual == expected).alias("conforms"),
        )
    )
