from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldcast import Calendar, Tables
from foldcast.features.snapshot import FEATURES, OPTIONAL_FEATURES, build_snapshots
from foldcast.modeling.columns import profile_columns
from foldcast.plans.dates import WEEKLY_CALENDAR
from foldcast.plans.sql import load_cross_check_sql
from foldcast.sources.scratch import checkpoint_df
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows

SNAPSHOT_DATE = date(2017, 12, 17)


@pytest.fixture(scope="module")
def weekly(spark, damaged):
    tables = Tables.in_folder(spark, damaged)
    return checkpoint_df(build_snapshots(tables, WEEKLY_CALENDAR, with_optional=True))


def test_snapshot_has_declared_columns_and_unique_key(weekly):
    assert len(FEATURES) == 172
    assert weekly.columns == [
        "as_of_date",
        "internal_user_id",
        *FEATURES,
        *OPTIONAL_FEATURES,
    ]
    assert (
        weekly.select("as_of_date", "internal_user_id").distinct().count()
        == weekly.count()
        > 0
    )


def test_snapshot_is_independent_of_other_dates_and_future_events(
    spark, damaged, weekly
):
    tables = Tables.in_folder(spark, damaged)
    event_time_exprs = {
        "subscription_events": "subscription_changed_at",
        "menu_order_boxes": "least(delivery_date, date(locked_at))",
        "tracking_events": "client_timestamp",
        "reviews": "created_at",
        "credit_events": "created_at",
        "service_logs": "logged_at",
    }
    past_events = {
        name: tables[name].where(f"date({expr}) <= '{SNAPSHOT_DATE}'")
        for name, expr in event_time_exprs.items()
    }
    single_date_df = build_snapshots(
        tables.replacing(past_events), Calendar([SNAPSHOT_DATE]), with_optional=True
    )
    assert_same_rows(
        collect_sorted_rows(single_date_df),
        collect_sorted_rows(weekly.where(F.col("as_of_date") == SNAPSHOT_DATE)),
    )


def test_optional_features_match_feature_group_sql(weekly, damaged):
    expected_sql = f"""
        SELECT as_of_date, internal_user_id,
            coalesce(num_days_using_website, 0) AS num_days_using_website,
            num_days_since_last_web_visit,
            coalesce(num_skips_on_website, 0) AS num_skips_on_website
        FROM ({load_cross_check_sql("snapshot_population")})
        LEFT JOIN ({load_cross_check_sql("web_visits")}) USING (as_of_date, internal_user_id)
        LEFT JOIN ({load_cross_check_sql("web_actions")}) USING (as_of_date, internal_user_id)
    """
    actual_df = weekly.select("as_of_date", "internal_user_id", *OPTIONAL_FEATURES[:3])
    assert_matches_sql(actual_df, expected_sql, damaged)


def test_profile_matches_column_statistics(weekly):
    columns = weekly.toArrow().to_pydict()
    profile = profile_columns(weekly, FEATURES).collect()
    assert sorted(row.feature for row in profile) == sorted(FEATURES)
    for row in profile:
        values = [value for value in columns[row.feature] if value is not None]
        assert row.n_rows == len(columns[row.feature]) == row.n_nulls + len(values)
        if isinstance(values[0], str | bool):
            assert (row.approx_levels, row.q50) == (len(set(values)), None)
            continue
        assert row.approx_levels is None
        sorted_values = np.sort(np.array(values, dtype=float))
        for quantile, estimate in {0.25: row.q25, 0.5: row.q50, 0.75: row.q75}.items():
            ranks = (
                np.flatnonzero(
                    np.isclose(sorted_values, estimate, 0, 0, equal_nan=True)
                )
                + 1
            )
            assert min(abs(ranks - quantile * len(values))) <= 0.01 * len(values) + 1
