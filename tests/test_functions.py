import math
from calendar import MONDAY
from datetime import date, datetime

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldcast.functions.dates import local_date, week_start, weekday_name, weeks_between
from foldcast.functions.numbers import round_half_even
from foldcast.functions.sql_text import array_of, literal_expr, quoted
from foldcast.functions.text import extract_json_field
from foldcast.operators.bounded import create_small_df


def evaluate_expression(spark, expression, dtype, values):
    df = create_small_df(spark, ([value] for value in values), f"x {dtype}")
    return [row[0] for row in df.select(expression).collect()]


def test_weeks_between_counts_boundaries_not_elapsed_time(spark):
    saturday = F.lit(date(2018, 1, 6))
    dates = [
        date(2018, 1, 7),
        date(2018, 1, 13),
        date(2017, 12, 30),
        date(1969, 12, 28),
        None,
    ]
    assert evaluate_expression(spark, weeks_between(saturday, "x"), "date", dates) == [
        1,
        1,
        -1,
        -2505,
        None,
    ]
    assert evaluate_expression(
        spark, weeks_between(saturday, "x", MONDAY), "date", dates[:2]
    ) == [0, 1]


def test_week_start_and_weekday_name(spark):
    dates = [date(2018, 1, 7), date(2018, 1, 10), date(2018, 1, 13)]
    assert set(evaluate_expression(spark, week_start(F.col("x")), "date", dates)) == {
        date(2018, 1, 7)
    }
    assert evaluate_expression(spark, weekday_name("x"), "date", dates[:2]) == [
        "Sunday   ",
        "Wednesday",
    ]


def test_local_date_handles_daylight_saving(spark):
    timestamps = [datetime(2018, 1, 7, 4, 30), datetime(2017, 7, 7, 4, 30)]
    actual = evaluate_expression(
        spark, local_date("x", "America/New_York"), "timestamp_ntz", timestamps
    )
    assert actual == [date(2018, 1, 6), date(2017, 7, 7)]


def test_round_half_even_matches_numpy(spark):
    values = [step / 1000 for step in range(-1000, 1001, 5)]
    actual = evaluate_expression(
        spark, round_half_even(F.col("x"), 2), "double", [*values, math.nan, None]
    )
    assert actual == [*np.round(values, 2), None, None]


def test_extract_json_field_parses_strictly_and_returns_compact_json(spark):
    # The malformed JSON documents are synthetic.
    cases = {
        '{"a": [ "beef" , "fish" ]}': '["beef","fish"]',
        '{"a":["jalape\\u00f1o","🌶"]}': '["jalapeño","🌶"]',
        '{"a":[]}': "[]",
        '{"a":"beef"}': "beef",
        '{"a":null}': None,
        '{"b":{"a":[1]}}': None,
        '{"a":["beef"],"b":["fi': None,
        '{"a":["beef"]} and more': None,
        "{'a':['beef']}": None,
        '[{"a":["beef"]}]': None,
        "": None,
        None: None,
    }
    assert evaluate_expression(
        spark, extract_json_field("x", "a"), "string", cases
    ) == list(cases.values())


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=20))
@example(
    [
        "it's",
        "back\\slash",
        "\\u0041",
        "${env:HOME}",
        "\\%",
        "a\nb",
        "--",
        "/*",
        "{x}",
        ":x",
    ]
)
def test_arbitrary_strings_round_trip_as_sql_literals(spark, texts):
    row = (
        spark.range(1)
        .selectExpr(array_of(texts), literal_expr(texts, "array<string>"))
        .first()
    )
    assert list(row) == [texts, texts]


def test_quoted_escapes_special_characters_in_identifiers(spark):
    name = "a.b `c`"
    assert spark.range(1).toDF(name).selectExpr(quoted(name)).columns == [name]
