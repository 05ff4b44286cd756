"""Text helpers."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase, leaving other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def word_set(text: Column | str) -> Column:
    """Return a sorted array of the distinct lowercase alphanumeric tokens in `text`."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]++"), 0)
    return F.sort_array(F.array_distinct(words))


def first_matching_label(
    rules: Mapping[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the label of the first matching rule, or `otherwise` if none match."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)
