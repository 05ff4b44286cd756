"""Parse CSV records into typed rows. Splitting and casting are separate steps so checks can inspect raw values.

A *cells* DataFrame has one string column for each column of a spec, plus `wrong_cell_count`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.csv_text import cell_value, split_cells, cast_cell
from tillstar.operators.rows import any_of, with_column_evaluated_once
from tillstar.specs import DOUBLE, STRING, TableSpec

NON_FINITE = ("NaN", "Infinity", "-Infinity")


def split_record_cells(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Split `record` into the columns of `spec` by position, and add `cell_count` and `wrong_cell_count`."""
    passthrough_cols = [name for name in records.columns if name != "record"]
    return with_column_evaluated_once(
        records, "_cells", split_cells(F.col("record"))
    ).select(
        *passthrough_cols,
        *[
            cell_value(F.get("_cells", index)).alias(name)
            for index, name in enumerate(spec.names)
        ],
        F.size("_cells").alias("cell_count"),
        (F.size("_cells") != len(spec.names)).alias("wrong_cell_count"),
    )


def is_type_mismatch(name: str, spec: TableSpec) -> Column:
    """Return whether a cell is non-null and cannot be cast to its declared type."""
    return F.col(name).isNotNull() & cast_cell(F.col(name), spec.columns[name]).isNull()


def typed_column_names(spec: TableSpec) -> list[str]:
    """Return the names of the non-string columns, whose casts can fail."""
    return [name for name, data_type in spec.columns.items() if data_type != STRING]


def cast_cells(
    cells: DataFrame, spec: TableSpec, non_finite: bool = False
) -> DataFrame:
    """Cast cells to their declared types. Failed casts become null, and their rows are flagged as `malformed`.

    NaN and infinite values are not decimal numbers, so their rows are always flagged. Set `non_finite` to preserve
    these values for a lossless round trip.
    """

    def cast_column(name: str) -> Column:
        cell, data_type = F.col(name), spec.columns[name]
        if non_finite and data_type == DOUBLE:
            return F.when(cell.isin(*NON_FINITE), cell.cast(data_type)).otherwise(
                cast_cell(cell, data_type)
            )
        return cast_cell(cell, data_type)

    malformed = F.col("wrong_cell_count") | any_of(
        is_type_mismatch(name, spec) for name in typed_column_names(spec)
    )
    columns = {name: cast_column(name) for name in typed_column_names(spec)}
    return cells.withColumns({**columns, "malformed": malformed}).drop(
        "wrong_cell_count", "cell_count"
    )
