"""Column expressions for CSV text: split it into records and cells, cast cells, and serialize records.

Spark's `from_csv` parses a single record, does not report its cell count, and casts leniently. Source files
are validated on exactly those details, so these expressions expose them.

Dialect: cells are comma-delimited and records end with LF or CRLF. A quoted cell can contain commas, line breaks
and doubled quotes. Backslash is not an escape character, whitespace is not trimmed, and an empty cell is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tillstar.functions import dates
from tillstar.functions.numbers import parse_decimal, parse_integer

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers prevent backtracking, so matching is linear and long cells cannot overflow the stack.
_QUOTED_PART = r'"[^"]*+(?:""[^"]*+)*+"?+'
_UNQUOTED_PART = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_CELL = f"(?:{_QUOTED_PART})?+{_UNQUOTED_PART}"
RECORD_PATTERN = f"{_CELL}(?:,{_CELL})*+"
_NEXT_RECORD = rf"\G(?:\r?\n)*+(?!\z)({RECORD_PATTERN})"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def strip_byte_order_mark(text: Column) -> Column:
    return F.ltrim(text, F.lit(BYTE_ORDER_MARK))


def split_records(text: Column) -> Column:
    """Split `text` into an array of records, dropping line endings and empty lines."""
    return F.regexp_extract_all(text, F.lit(_NEXT_RECORD), 1)


def extract_single_record(text: Column) -> Column:
    """Extract the record, without its line ending, from text with at most one. An empty line gives an empty string."""
    return F.when(
        text.contains("\n"), F.regexp_extract(text, _NEXT_RECORD, 1)
    ).otherwise(text)


def split_cells(record: Column) -> Column:
    """Split a record into an array of raw cells. Use `cell_value` to unquote them."""
    quote_aware_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1
    )
    return F.when(record.contains('"'), quote_aware_cells).otherwise(
        F.split(record, ",")
    )


def cell_value(cell: Column) -> Column:
    """Unquote and unescape a raw cell, returning null if it is empty or missing."""
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def cast_cell(value: Column, data_type: DataType) -> Column:
    """Cast a cell value to `data_type`, returning null if it is not valid for that type."""
    match data_type:
        case StringType():
            return value
        case IntegerType() | LongType():
            return parse_integer(value, data_type)
        case DoubleType():
            return parse_decimal(value)
        case TimestampNTZType():
            return dates.STAGED.parse(value)
    raise TypeError(f"CSV cells cannot be read as {data_type.simpleString()}")


def render_record(values: Sequence[Column]) -> Column:
    """Serialize values as a CSV record with minimal quoting and no line ending. Nulls become empty cells."""

    def render_cell(value: Column) -> Column:
        text = F.coalesce(value.cast("string"), F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)

    return F.concat_ws(",", *map(render_cell, values))
