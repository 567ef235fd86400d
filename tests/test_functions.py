"""Test column expressions against hand-picked values and Python reference implementations."""

import ast
import csv
import io
import math
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from blotter.functions.clock import from_seconds, to_epoch_seconds
from blotter.functions.csv_lines import field_value, split_fields
from blotter.functions.geo import haversine_m
from blotter.functions.numeric import bucketize, round_to_cents
from blotter.functions.parsing import (
    parse_currency,
    parse_date,
    parse_integer,
    parse_number,
    parse_time,
)
from blotter.functions.text import (
    canonical,
    contains_any_keyword,
    python_literal,
    tokens,
)
from blotter.session import temporary_settings
from tests.support import great_circle_m, format_raw_time, to_tuples

hypothesis_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)
printable_text = st.text(st.sampled_from(list("ab ,\"'\\é\t")), max_size=8)

TIME_CASES = {
    "01/02/2020 03:04:05 AM": datetime(2020, 1, 2, 3, 4, 5),
    "1/2/2020 3:4:5 pm": datetime(2020, 1, 2, 15, 4, 5),
    "12/12/2012 12:12:12 AM": datetime(2012, 12, 12, 0, 12, 12),
    "12/12/2012 12:00:00 PM": datetime(2012, 12, 12, 12),
    "12/12/2012 11:12:00 PM": datetime(2012, 12, 12, 23, 12),
    "03/14/2021 02:30:00 AM": datetime(2021, 3, 14, 2, 30),
    "02/29/2000 01:00:00 AM": datetime(2000, 2, 29, 1),
    "02/29/1900 01:00:00 AM": None,
    "04/31/2020 01:00:00 AM": None,
    "00/10/2020 01:00:00 AM": None,
    "01/01/0000 01:00:00 AM": None,
    "01/01/20 01:00:00 AM": None,
    "01/01/2020 00:00:00 AM": None,
    "01/01/2020 01:60:00 AM": None,
    "01/01/2020 01:00:00": None,
    "01/01/2020 01:00:00 AM\n": None,
}
INTEGER_CASES = {
    "7": 7,
    " -07\t": -7,
    "+2147483647": 2**31 - 1,
    "2147483648": None,
    "34.0": None,
    "1_0": None,
    "٣": None,
}
NUMBER_CASES = {
    "2.5": 2.5,
    " -.5 ": -0.5,
    "3.": 3.0,
    "+1E2": 100.0,
    "1e-999": 0.0,
    "1e999": None,
    "9" * 309: None,
}
NUMBER_CASES |= dict.fromkeys(
    ["NaN", "Infinity", "inf", "2,5", "1d", "0x1p3", ".", "1e", "1 2"]
)
CURRENCY_CASES = {
    "$52,310": 52310.0,
    " $1,000.50 ": 1000.5,
    "-$5": -5.0,
    "700": 700.0,
    "$250,000+": None,
    "$": None,
}


def evaluate(spark, expression, values, data_type=pa.string()) -> list:
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), data_type)}))
    return [result for (result,) in to_tuples(df.select(expression("value")))]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (parse_time, TIME_CASES),
        (parse_date, {text: time and time.date() for text, time in TIME_CASES.items()}),
        (parse_integer, INTEGER_CASES),
        (parse_number, NUMBER_CASES),
        (parse_currency, CURRENCY_CASES),
    ],
)
def test_parsers_accept_valid_input_and_return_null_otherwise(
    spark, ansi, parse, cases
):
    cases = {**cases, "": None, "junk": None, None: None}
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(cases, evaluate(spark, parse, cases))) == cases


@hypothesis_settings
@given(
    st.lists(
        st.datetimes(datetime(1000, 1, 1)).map(
            lambda time: time.replace(microsecond=0)
        ),
        min_size=50,
    )
)
def test_timestamps_round_trip_through_text_and_epoch_seconds(spark, times):
    texts = [format_raw_time(time) for time in times]
    seconds = [(time - datetime(1970, 1, 1)) // timedelta(seconds=1) for time in times]
    assert (
        evaluate(spark, lambda text: to_epoch_seconds(parse_time(text)), texts)
        == seconds
    )
    assert evaluate(spark, from_seconds, seconds, pa.int64()) == times


@hypothesis_settings
@given(
    st.lists(
        st.floats(-1e16, 1e16) | st.integers(-(10**12), 10**12).map(lambda n: n / 200),
        min_size=100,
    )
)
def test_round_to_cents_matches_python_round(spark, amounts):
    amounts = [
        0.125,
        0.375,
        2.675,
        1.005,
        0.005,
        50000 / 3,
        1e300,
        *amounts,
        *(n / 200 for n in range(2_000)),
    ]
    assert evaluate(spark, round_to_cents, amounts, pa.float64()) == [
        round(amount, 2) for amount in amounts
    ]


def compute_distances(spark, pairs) -> list:
    def build_distance_expr(pair_col: str):
        return haversine_m(*[col(pair_col)[i] for i in range(4)])

    return evaluate(spark, build_distance_expr, pairs, pa.list_(pa.float64()))


def test_haversine_matches_known_distances(spark):
    pairs = [
        (34, -118, 35, -118),
        (10, 20, -10, -160),
        (5, 5, 5, 5),
        (100, 0, 80, 180),
        (None, 5, 5, 5),
    ]
    assert compute_distances(spark, pairs) == pytest.approx(
        [111_194.927, math.pi * 6_371_000, 0, 0, None], abs=0.5
    )


@hypothesis_settings
@given(
    st.lists(st.tuples(*[st.floats(-90, 90), st.floats(-180, 180)] * 2), min_size=50)
)
def test_haversine_matches_reference_formula(spark, pairs):
    assert compute_distances(spark, pairs) == pytest.approx(
        [great_circle_m(*pair) for pair in pairs], abs=0.5
    )


def test_bucketize_uses_inclusive_lower_bounds(spark):
    buckets = evaluate(
        spark,
        lambda age: bucketize(age, [18, 25], "abc"),
        [-1, 17, 18, 24, 25, None],
        pa.int32(),
    )
    assert buckets == ["a", "a", "b", "b", "c", None]
    with pytest.raises(ValueError, match="ascending edges"):
        bucketize("value", [25, 18], "abc")


def test_text_helpers(spark):
    texts = [" 01  2\t3 01 ", "A CAFÉ.", "", None]
    assert evaluate(spark, tokens, texts) == [
        ["01", "2\t3", "01"],
        ["A", "CAFÉ."],
        [],
        [],
    ]
    assert evaluate(spark, canonical, texts) == ["01 2\t3 01", "A CAFÉ.", "", None]
    assert evaluate(
        spark, lambda text: contains_any_keyword(text, ["Café", "0."]), texts
    ) == [False, True, False, False]


@hypothesis_settings
@given(st.lists(st.none() | printable_text, min_size=60))
def test_python_literal_matches_repr(spark, names):
    literals = evaluate(spark, python_literal, names)
    assert literals == [repr(name) for name in names]
    assert [ast.literal_eval(text) for text in literals] == names


@hypothesis_settings
@given(
    st.lists(st.lists(printable_text, min_size=1, max_size=4), min_size=40),
    st.sampled_from([0, 1]),
)
def test_csv_fields_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    fields = evaluate(
        spark,
        lambda line: transform(split_fields(line), field_value),
        buffer.getvalue().splitlines(),
    )
    assert fields == [[field or None for field in record] for record in records]


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # Deliberately malformed; the last two are long enough to overflow the stack of a backtracking regex.
    lines = [
        '"open',
        'a"b',
        '"a"b',
        ' "a"',
        '"a""',
        '"' + 'x""' * 100_000,
        '"a",' * 100_000 + '"',
    ]
    assert evaluate(spark, split_fields, lines) == [None] * len(lines)
