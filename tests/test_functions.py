"""Test column expressions. The malformed dates, numbers and JSON are synthetic test data."""

import csv
import io
import math

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import ts, create_df, collect_rows
from tillstar.functions import csv_text, dates, json_text, numbers, text
from tillstar.specs import BIGINT, INT


@pytest.fixture
def assert_maps(spark):
    def check(expression, cases: dict, data_type: str = "string"):
        input_df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
        results = [result for (result,) in collect_rows(input_df.select(expression))]
        assert dict(zip(cases, results)) == cases

    return check


def test_standard_date_format_parses_strictly_with_optional_zero_padding(assert_maps):
    cases = {
        "12/1/2010 8:26": ts("2010-12-01 08:26"),
        "12/01/2010 08:26": ts("2010-12-01 08:26"),
        "2/29/2024 0:00": ts("2024-02-29 00:00"),
        "3/12/2023 2:30": ts("2023-03-12 02:30"),
        "10/10/1582 1:00": ts("1582-10-10 01:00"),
    }
    invalid = [
        "2/30/2011 8:26",
        "13/1/2010 8:26",
        "12/1/10 8:26",
        "12/1/2010 8:26:00",
        "12/1/2010 24:00",
    ]
    invalid += [
        "012/1/2010 8:26",
        "12/1/2010  8:26",
        "12/1/2010 8:26\n",
        "2010-12-01 08:26",
        "2010",
        "",
        None,
    ]
    assert_maps(dates.STANDARD.parse("value"), cases | dict.fromkeys(invalid))


def test_minutes_between_floors_positive_and_negative_intervals(assert_maps):
    start = F.lit("2023-03-12 01:59:00").cast("timestamp_ntz")
    cases = {
        ts("2023-03-12 03:00:59.999"): 61,
        ts("2023-03-12 01:58:59.999"): -1,
        ts("2023-03-12 01:59"): 0,
    }
    assert_maps(dates.minutes_between(start, F.col("value")), cases, "timestamp_ntz")


def test_start_of_hour_ignores_daylight_saving(assert_maps):
    assert_maps(
        dates.start_of_hour("value"),
        {ts("2023-03-12 02:30"): ts("2023-03-12 02:00")},
        "timestamp_ntz",
    )


def test_parse_integer_rejects_malformed_and_out_of_range_values(assert_maps):
    cases = {
        "+7": 7,
        "-007": -7,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "17.0": None,
        " 7": None,
        "٧": None,
    }
    assert_maps(numbers.parse_integer(F.col("value"), INT), cases)
    assert_maps(
        numbers.parse_integer(F.col("value"), BIGINT),
        {"2147483648": 2**31, "9" * 19: None},
    )


def test_parse_decimal_rejects_java_specific_syntax(assert_maps):
    cases = {"2.": 2.0, ".5": 0.5, "-1E+2": -100.0}
    cases |= dict.fromkeys([".", "1e", "1d", "NaN", "Infinity", "0x1p3", "1\n"])
    assert_maps(numbers.parse_decimal(F.col("value")), cases)


def test_to_cents_rounds_half_away_from_zero(assert_maps):
    cases = {
        0.125: 13,
        -0.125: -13,
        1.005: 101,
        0.002: 0,
        19.99: 1999,
        None: 0,
        math.inf: 0,
        math.nan: 0,
    }
    assert_maps(numbers.to_cents("value"), cases, "double")


def test_word_set_extracts_alphanumeric_tokens(assert_maps):
    cases = {
        'Crème MUG, mug 14"': ["14", "crème", "mug"],
        "a_b²": ["a", "b"],
        "?! 🎁": [],
    }
    assert_maps(text.word_set("value"), cases)


def test_parse_object_requires_exactly_one_valid_json_object(assert_maps):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n']
    invalid = [
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1}]',
        '{"a":1},"x"',
        '[{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
    ]
    invalid += ['{"a":1,}', '{"a":"\t"}', '{"a":"', '{"a":1}//', '"{}"', "", None]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(json_text.parse_object(F.col("value")).isNotNull(), cases)


def test_json_field_extraction_checks_value_types(assert_maps):
    document = json_text.parse_object(F.col("value"))
    string_cases = {
        '{"a":"56"}': "56",
        '{"a":""}': "",
        '{"\\u0061":"\\n"}': "\n",
        '{"a":56}': None,
        '{"A":"x"}': None,
    }
    assert_maps(json_text.string_field(document, "a"), string_cases)
    numeric_cases = {
        '{"a":2.5}': 2.5,
        '{"a":3}': 3.0,
        '{"a":1e-3}': 0.001,
        '{"a":"2.50"}': 2.5,
    }
    non_numeric_cases = dict.fromkeys(
        ['{"a":true}', '{"a":null}', '{"a":"NaN"}', '{"a":[1]}', "{}"]
    )
    assert_maps(
        json_text.number_field(document, "a"), numeric_cases | non_numeric_cases
    )


cells = st.text(alphabet='ab ,"\\\r\né🎁', max_size=6)
tables = st.lists(st.lists(cells, min_size=1, max_size=4), max_size=4)


@hypothesis_settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(tables, min_size=30, max_size=30))
def test_csv_splitting_round_trips_csv_writer_output(spark, samples):
    def serialize_table(table):
        output = io.StringIO()
        csv.writer(output).writerows(table)
        return ("\n" + output.getvalue() + "\r\n",)

    def parse_record(record):
        return F.transform(csv_text.split_cells(record), csv_text.cell_value)

    csv_df = create_df(spark, "value string", map(serialize_table, samples))
    parsed = collect_rows(
        csv_df.select(F.transform(csv_text.split_records(F.col("value")), parse_record))
    )
    assert parsed == [
        ([[field or None for field in row] for row in table],) for table in samples
    ]


def test_csv_splitting_avoids_stack_overflow_on_large_records(assert_maps):
    record = '"' + 'a""\n' * 200_000 + '"' + ",b\r" * 100_000
    field_count = F.size(
        csv_text.split_cells(F.get(csv_text.split_records(F.col("value")), 0))
    )
    assert_maps(field_count, {record: 100_001})
