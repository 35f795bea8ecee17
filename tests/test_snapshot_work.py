"""Tests for snapshot computations that run once rather than per date or period."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from foldcast import Calendar
from foldcast.features.accounts import referral_features, with_invite_dates
from foldcast.operators.as_of import aggregate_as_of
from foldcast.operators.bounded import create_small_df
from foldcast.operators.measures import Measure
from tests.support import get_physical_plan, collect_sorted_rows, make_source_df

CALENDAR = Calendar.ending("2018-01-28", 2)


def test_all_time_distinct_count_avoids_higher_order_functions(spark):
    events_df = spark.range(6).selectExpr(
        "id % 4 AS dish", "date_add(DATE'2018-01-20', int(id)) AS day"
    )
    counts_df = aggregate_as_of(
        events_df, [], F.col("day"), CALENDAR, [Measure("n", "distinct", "dish")]
    )
    assert collect_sorted_rows(counts_df) == [
        (date(2018, 1, 21), 2),
        (date(2018, 1, 28), 4),
    ]
    assert "lambdafunction" not in get_physical_plan(counts_df)


def test_referral_features_match_for_invite_dates_and_timestamps(spark):
    end_of_day = datetime(2018, 1, 21, 23, 59)
    invite = {
        "referral_issued_at": end_of_day,
        "sent_at": datetime(2018, 1, 22),
        "converted_at": None,
    }
    invites_by_user = enumerate([[invite, None], [], None])
    rows = [
        {"internal_user_id": user_id, "referral_invites": invites}
        for user_id, invites in invites_by_user
    ]
    accounts_df = make_source_df(spark, "user_accounts", rows)
    actual = collect_sorted_rows(
        referral_features(with_invite_dates(accounts_df), CALENDAR)
    )
    assert len(actual) == 2 and actual == collect_sorted_rows(
        referral_features(accounts_df, CALENDAR)
    )


def test_trailing_window_distinct_count_avoids_higher_order_functions(spark):
    events_df = spark.range(9).selectExpr(
        "id % 4 AS dish", "date_add(DATE'2018-01-20', int(id)) AS day"
    )
    trailing_measures = [Measure("n", "distinct", "dish", window=2)]
    counts_df = aggregate_as_of(
        events_df, [], F.col("day"), CALENDAR, trailing_measures
    )
    assert collect_sorted_rows(counts_df) == [(CALENDAR.first, 2), (CALENDAR.last, 3)]
    assert "lambdafunction" not in get_physical_plan(counts_df)


def test_money_aggregates_are_exact_without_decimal_sum(spark):
    raw_amounts = [
        ["0.10", "0.20", "-59.94"],
        ["9999999999999999.99"] * 30,
        ["-9999999999999999.99", "10000000.00", "9999999.99", "-10000000.01"],
        [],
    ]
    amounts_by_key = {
        key: list(map(Decimal, values)) for key, values in enumerate(raw_amounts)
    }
    rows = [
        (key, CALENDAR.last, amount)
        for key in amounts_by_key
        for amount in [*amounts_by_key[key], None]
    ]
    payments_df = create_small_df(
        spark, rows, "key int, day date, amount decimal(18,2)"
    )
    measures = [
        Measure("total", "money_sum", "amount"),
        Measure("mean", "money_avg", "amount"),
    ]
    result_df = aggregate_as_of(payments_df, ["key"], F.col("day"), CALENDAR, measures)
    assert {row.key: (row.total, row.mean) for row in result_df.collect()} == {
        key: (
            (sum(amounts), float(sum(amounts)) / len(amounts))
            if amounts
            else (None, None)
        )
        for key, amounts in amounts_by_key.items()
    }
    # Only the aggregation buffer of a decimal sum has an isEmpty field.
    assert "isEmpty" not in get_physical_plan(result_df)
