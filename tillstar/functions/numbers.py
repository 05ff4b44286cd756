"""Strict number parsing and currency arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Spark's casts also accept whitespace, "NaN" and suffixes such as "1d"; these patterns match plain numbers only.
INTEGER_PATTERN = r"\A[+-]?\d++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse optionally signed ASCII digits as `data_type`. Return null on overflow or other input, including 17.0."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent as a double; otherwise return null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite, propagating nulls. Relies on Spark sorting NaN above infinity."""
    return F.abs(value) < float("inf")


def to_cents(price_col: str) -> Column:
    """Convert a price to integer cents, rounding half away from zero. Null and non-finite prices become 0."""
    cents = (F.col(price_col).cast("decimal(19, 2)") * 100).cast("bigint")
    return F.when(is_finite(price_col), cents).otherwise(0)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to decimal(38, 0) so that products of counts stay exact and do not overflow."""
    count = F.col(count) if isinstance(count, str) else count
    return count.cast("decimal(38, 0)")
