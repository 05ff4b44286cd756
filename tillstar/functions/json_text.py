"""Strict parsing of JSON bodies. Unlike `from_json`, it distinguishes 56 from "56" and [{...}] from {...}."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.numbers import parse_decimal


def parse_object(text: Column) -> Column:
    """Parse `text` as a variant, returning null unless it is exactly one valid JSON object.

    Spark's parser ignores anything after the first value. To reject trailing content, the text is wrapped in
    an array with its own MD5 digest as a sentinel second element. The parser only finds the sentinel there if
    nothing follows the object, and the input cannot forge its own digest.
    """
    sentinel = F.md5(text)
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_single_value = F.try_variant_get(parsed_array, "$[1]", "string") == sentinel
    return F.when(
        is_single_value & text.rlike(r"\A\s*+\{"),
        F.try_variant_get(parsed_array, "$[0]", "variant"),
    )


def string_field(document: Column, name: str) -> Column:
    """Extract a JSON string field, returning null if it is missing or has another type."""
    field = F.try_variant_get(document, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", field.try_cast("string"))


def number_field(document: Column, name: str) -> Column:
    """Extract a JSON number or decimal string field as a double, returning null for anything else."""
    field = F.try_variant_get(document, f"$.{name}", "variant")
    field_type = F.substring_index(F.schema_of_variant(field), "(", 1)
    numeric_value = F.when(
        field_type.isin("BIGINT", "DECIMAL", "DOUBLE"), field.try_cast("double")
    )
    return numeric_value.when(
        field_type == "STRING", parse_decimal(field.try_cast("string"))
    )
