"""Invoice line cleaning rules shared by all loads and reports.

There are two cleaning paths. `prepare_staging_lines` deduplicates before parsing dates and keeps rows with
unparseable dates, so the quality gate can report problems in the source data. `clean_lines` parses first
and drops unparseable dates, so its output always passes the gate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import STANDARD_ONLY, DateFormats
from tillstar.functions.numbers import is_finite, to_cents
from tillstar.functions.text import first_matching_label
from tillstar.operators.rows import (
    drop_missing,
    first_per_key,
    with_column_evaluated_once,
)
from tillstar.specs import CLEAN_LINES, LINE_KEY, RAW_LINES


def drop_incomplete_lines(df: DataFrame) -> DataFrame:
    """Drop rows with an incomplete line key. Returns, zero prices and missing descriptions are kept."""
    return drop_missing(df, RAW_LINES.required)


def deduplicate_lines(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on the line key plus `within`, keeping the first row ordered by description, price and country."""
    return first_per_key(df, [*LINE_KEY, *within], CLEAN_LINES.attributes)


def parse_dates(df: DataFrame, formats: DateFormats = STANDARD_ONLY) -> DataFrame:
    """Parse `invoice_date` as a timestamp, setting it to null if none of `formats` can parse it."""
    parsed_date = F.coalesce(*[fmt.parse("invoice_date") for fmt in formats])
    return with_column_evaluated_once(df, "invoice_date", parsed_date)


def prepare_staging_lines(
    df: DataFrame, formats: DateFormats = STANDARD_ONLY, within: Sequence[str] = ()
) -> DataFrame:
    """Drop incomplete rows, deduplicate on the raw values, then parse the dates."""
    return parse_dates(
        deduplicate_lines(
            drop_incomplete_lines(df.select(*RAW_LINES.names, *within)), within
        ),
        formats,
    )


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Parse `invoice_date` and drop rows where it is missing or invalid."""
    return drop_missing(
        parse_dates(drop_missing(df, ["invoice_date"])), ["invoice_date"]
    )


def filter_valid_lines(df: DataFrame) -> DataFrame:
    """Return complete rows with a valid, parsed date. Duplicates and extra columns are kept."""
    return filter_valid_dates(drop_incomplete_lines(df))


def clean_lines(df: DataFrame) -> DataFrame:
    """Return one valid row per line key. Dates are parsed first, so equivalent date strings count as duplicates."""
    return deduplicate_lines(filter_valid_lines(df.select(*RAW_LINES.names)))


def get_distinct_line_keys(df: DataFrame) -> DataFrame:
    """Return the distinct keys of the valid raw lines. Cheaper than `clean_lines`, as it needs no tie-breaking."""
    return filter_valid_lines(df.select(*LINE_KEY)).distinct()


def rejection_reason(parsed_date: Column) -> Column:
    """Return a raw row's rejection reason (`missing_<column>` or `bad_date`), or null if the row is valid."""
    rules = {f"missing_{name}": F.col(name).isNull() for name in LINE_KEY}
    return first_matching_label({**rules, "bad_date": parsed_date.isNull()})


def is_sale() -> Column:
    return F.col("quantity") > 0


def is_return() -> Column:
    """Identify returns by negative quantity, regardless of the invoice number."""
    return F.col("quantity") < 0


def has_valid_price() -> Column:
    return (F.col("unit_price") > 0) & is_finite("unit_price")


def line_cents() -> Column:
    """Return the line amount in integer cents, so sums are exact regardless of aggregation order."""
    return to_cents("unit_price") * F.col("quantity")
