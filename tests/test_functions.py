"""Tests for column expressions, checked against Python on synthetic edge case values."""

import json
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinolake import Scope
from kinolake.functions import dates
from kinolake.functions.json import parse_object, parse_string_array
from kinolake.sources.schemas import BIGINT, DOUBLE, STRING, schema
from tests.support import utc


def evaluate(spark, expression, values, dtype="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [result for (result,) in df.select(expression).collect()]


def assert_maps(spark, expression, cases, dtype="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, dtype))) == cases


def test_parse_strict_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2021-02-29",
        "0000-01-01",
        "2021-2-3",
        "2021",
        "2021-02-03 ",
        "2021-02-03\n",
        "",
    ]
    cases = {
        "2020-02-29": date(2020, 2, 29),
        "0001-01-01": date.min,
        **dict.fromkeys(invalid),
    }
    assert_maps(spark, dates.parse_strict_date("value"), cases)


def test_day_and_week_boundaries_are_at_midnight_utc(spark):
    sunday = utc("2022-05-08 23:59:59.999999")
    monday = utc("2022-05-09 00:00")
    before_epoch = utc("1969-12-31 23:59:59.999999")
    days = {timestamp: timestamp.date() for timestamp in (sunday, monday, before_epoch)}
    weeks = {sunday: date(2022, 5, 2), monday: date(2022, 5, 9)}
    assert_maps(spark, dates.to_utc_date("value"), days, "timestamp")
    assert_maps(spark, dates.week_start("value"), weeks, "timestamp")


def test_parse_object_requires_exactly_one_complete_object(spark):
    document = '{"id": 7, "nested": {"id": [1, "}"]}, "text": "a\\"b"}'
    truncated = [document[:length] for length in range(len(document))]
    invalid = [
        document + "x",
        document * 2,
        f"{document},{document}",
        f"[{document}]",
        "{'id': 7}",
    ]
    injections = ['{"id":2}],"x":[1', '{"id":2}]}', '{"id":2}],"x":[{}']
    cases = {
        f"\n {document} \n": 7,
        "null": None,
        **dict.fromkeys(truncated + invalid + injections),
    }
    assert_maps(spark, parse_object(F.col("value"), schema(id=BIGINT))["id"], cases)


def test_parse_object_nulls_invalid_numbers_and_preserves_other_fields(spark):
    def parse_as(dtype):
        json_col = F.concat(
            F.lit('{"a": 1, "number": '), "value", F.lit(', "z": "ok"}')
        )
        return parse_object(json_col, schema(a=BIGINT, number=dtype, z=STRING))

    invalid = dict.fromkeys(
        ['"12"', '""', '"NaN"', "true", "null", "[1]", "1e999", '{"a":1,"a":2}']
    )
    integers = {
        "12": 12,
        "12.0": 12,
        "1e3": 1000,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    for dtype, cases in [
        (BIGINT, {**integers, "1.5": None, "1e-30": None, **invalid}),
        (DOUBLE, {"12": 12.0, "6.9": 6.9, "1e-7": 1e-7, **invalid}),
    ]:
        assert_maps(
            spark, parse_as(dtype), {text: (1, n, "ok") for text, n in cases.items()}
        )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.text() | st.integers() | st.none(), max_size=3),
            st.integers(0, 2),
        ),
        min_size=40,
        max_size=60,
    )
)
def test_parse_string_array_matches_python(spark, samples):
    json_strings = [
        json.dumps(items)[: -trim_chars or None] for items, trim_chars in samples
    ]
    expected = [
        (
            items
            if not trim_chars and all(isinstance(item, str) for item in items)
            else None
        )
        for items, trim_chars in samples
    ]
    assert evaluate(spark, parse_string_array("value"), json_strings) == expected


def test_parse_string_array_handles_very_long_arrays(spark):
    items = ['a"b' * 2000] * 3 + ["x"] * 20_000
    assert evaluate(spark, parse_string_array("value"), [json.dumps(items)]) == [items]


def test_blank_scope_settings_are_unset():
    assert Scope(year=" ", region="") == Scope()
    assert Scope(year="2021", region="NA") == Scope(2021, "NA")
