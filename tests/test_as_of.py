"""Test point-in-time aggregation against a brute-force loop over dates, keys and events."""

import random
from datetime import date, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from foldcast import Calendar
from foldcast.operators.as_of import aggregate_as_of
from foldcast.operators.bounded import create_small_df
from foldcast.operators.measures import Measure
from tests.support import assert_same_rows, collect_sorted_rows

START_DATE = date(2018, 1, 1)
SCHEMA = "key int, day date, value int"
REFERENCE_AGGREGATORS = {
    "count": len,
    "sum": lambda values: sum(values) if values else None,
    "avg": lambda values: fmean(values) if values else None,
    "min": lambda values: min(values, default=None),
    "max": lambda values: max(values, default=None),
    "distinct": lambda values: len(set(values)),
    "approx_distinct": lambda values: len(set(values)),
}


def make_random_events(seed):
    rng = random.Random(seed)
    days = [None, *(START_DATE + timedelta(offset) for offset in range(-40, 110))]
    keys = [None, 1, 1, 1, 1, *range(25)]
    values = [None, *range(6)]
    return [
        (rng.choice(keys), rng.choice(days), rng.choice(values)) for _ in range(400)
    ]


def brute_force_as_of_aggregates(events, calendar, measures):
    for as_of in calendar:
        for key in {event[0] for event in events}:
            key_events = [
                ((as_of - day).days, value)
                for event_key, day, value in events
                if event_key == key and day
            ]
            window_values = [
                [
                    value
                    for age, value in key_events
                    if 0 <= age and (m.window is None or age <= m.window)
                ]
                for m in measures
            ]
            if any(window_values):
                non_null_values = (
                    [value for value in values if value is not None]
                    for values in window_values
                )
                yield as_of, key, *(
                    REFERENCE_AGGREGATORS[m.kind](values)
                    for m, values in zip(measures, non_null_values)
                )


@pytest.mark.parametrize(
    ("offsets", "windows"),
    [
        (range(0, 70, 7), [None, 7, 28]),
        (range(0, 70, 7), [None]),
        ([0, 1, 5, 40, 41], [0, 3]),
        (range(80), [None, 10]),
        ([20], [None, 2]),
    ],
)
def test_all_measure_kinds_match_brute_force(spark, offsets, windows):
    events = make_random_events(len(offsets))
    calendar = Calendar(START_DATE + timedelta(offset) for offset in offsets)
    measures = [
        Measure(f"{kind}_{days}", kind, "value", window=days)
        for kind in REFERENCE_AGGREGATORS
        for days in windows
    ]
    events_df = create_small_df(spark, events, SCHEMA)
    result_df = aggregate_as_of(events_df, ["key"], F.col("day"), calendar, measures)
    assert_same_rows(
        collect_sorted_rows(result_df),
        brute_force_as_of_aggregates(events, calendar, measures),
    )


def test_events_are_attributed_to_every_owner_of_their_key(spark):
    events_df = create_small_df(
        spark, [(1, START_DATE, 5), (2, START_DATE, 7), (3, START_DATE, 9)], SCHEMA
    )
    owners_df = create_small_df(
        spark, [(1, "a"), (1, "b"), (2, "b"), (None, "c")], "key int, id string"
    )
    measures = [Measure("total", "sum", "value")]
    result_df = aggregate_as_of(
        events_df,
        ["key"],
        F.col("day"),
        Calendar([START_DATE]),
        measures,
        owners=owners_df,
    )
    assert collect_sorted_rows(result_df) == [
        (START_DATE, "a", 5),
        (START_DATE, "b", 12),
    ]


def test_default_replaces_only_null_results(spark):
    events_df = create_small_df(
        spark, [(1, START_DATE, 5), (2, START_DATE, -5)], SCHEMA
    )
    measures = [Measure("gains", "sum", "value", where="value > 0", default=0)]
    result_df = aggregate_as_of(
        events_df, ["key"], F.col("day"), Calendar([START_DATE]), measures
    )
    assert collect_sorted_rows(result_df) == [(START_DATE, 1, 5), (START_DATE, 2, 0)]


def test_rejects_invalid_measure_definitions(spark):
    with pytest.raises(ValueError, match="median"):
        Measure("middle", "median")
    with pytest.raises(ValueError, match="repeat"):
        duplicate_measures = [Measure("n", "count")] * 2
        aggregate_as_of(
            create_small_df(spark, [], SCHEMA),
            [],
            F.col("day"),
            Calendar([START_DATE]),
            duplicate_measures,
        )


def test_distinct_count_supports_more_than_64_periods(spark):
    events_df = spark.range(150).selectExpr(
        "DATE'2018-01-01' + int(id) AS day", "id % 70 AS n"
    )
    calendar = Calendar.ending("2018-05-30", 150, step=1)
    measures = [
        Measure("ever", "distinct", "n"),
        Measure("lately", "distinct", "n", window=9),
    ]
    rows = sorted(
        aggregate_as_of(events_df, [], F.col("day"), calendar, measures).collect()
    )
    assert [row[1:] for row in rows] == [
        (min(n, 70), min(n, 10)) for n in range(1, 151)
    ]
