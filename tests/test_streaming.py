"""Streaming tests. Queries run to completion after each input batch, which exercises restarts."""

import re
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from foldcast import Calendar
from foldcast.features.activity import WEB, platform_activity
from foldcast.jobs.models import predictions
from foldcast.operators.bounded import create_small_df
from foldcast.plans.applicants import Screening
from foldcast.sources.tables import SCHEMAS
from foldcast.streaming import features
from foldcast.streaming.inbox import read_parquet_stream, start
from foldcast.streaming.keyed_table import KeyedTable
from foldcast.streaming.scoring import start_scoring_stream
from tests.support import get_physical_plan, collect_sorted_rows, make_source_df


def make_timestamp(day, hour=12):
    return datetime(2018, 1, day, hour)


def run_stream_with_restarts(spark, base_dir, source_name, build_updates, *batches):
    """Stream each batch and return the output table. Restarts simulate a crash just before commit."""
    input_dir = base_dir / "inbox"
    table_dir = base_dir / "table"
    input_dir.mkdir(exist_ok=True)
    updates = build_updates(
        read_parquet_stream(spark, str(input_dir), SCHEMAS[source_name])
    )
    for rows in batches:
        delete_last_commit(table_dir / "checkpoint")
        make_source_df(spark, source_name, rows).write.mode("append").parquet(
            str(input_dir)
        )
        updates.maintain(str(table_dir)).awaitTermination()
    return KeyedTable.open(spark, str(table_dir)).read()


def delete_last_commit(checkpoint_dir):
    batch_ids = [
        int(path.name)
        for path in checkpoint_dir.glob("commits/[0-9]*")
        if path.name.isdigit()
    ]
    for path in checkpoint_dir.glob(f"commits/*{max(batch_ids, default=0)}*"):
        path.unlink()


def test_subscription_state_ignores_stale_events_and_resolves_ties_across_batches(
    spark, tmp_path
):
    def make_changes(*rows):
        columns = (
            "internal_user_id",
            "subscription_changed_at",
            "subscription_status_change_event",
        )
        return [dict(zip(columns, row)) for row in rows]

    first_batch = make_changes(
        (1, make_timestamp(9), "cancelation"),
        (2, make_timestamp(5), "cancelation"),
        (3, None, "activation"),
    )
    second_batch = make_changes(
        (1, make_timestamp(2), "activation"),
        (2, make_timestamp(5), "plan_change"),
        (4, make_timestamp(1), None),
    )
    result_df = run_stream_with_restarts(
        spark,
        tmp_path,
        "subscription_events",
        features.subscription_state,
        first_batch,
        second_batch,
    )
    assert collect_sorted_rows(result_df) == [
        (1, make_timestamp(9), False),
        (2, make_timestamp(5), True),
        (4, make_timestamp(1), False),
    ]


def test_visits_count_distinct_days_and_future_timestamps_cause_no_data_loss(
    spark, tmp_path
):
    def make_views(*timestamps, feed="web_page_visits"):
        ids = {"user_id": 7, "external_user_id": "7"}
        return [{**ids, "feed": feed, "client_timestamp": ts} for ts in timestamps]

    result_df = run_stream_with_restarts(
        spark,
        tmp_path,
        "tracking_events",
        features.visit_days,
        make_views(make_timestamp(20), datetime(2019, 5, 1))
        + make_views(make_timestamp(28, 23), feed="android_views"),
        make_views(
            make_timestamp(20, 1),
            datetime(2017, 1, 1),
            datetime(2017, 3, 5),
            datetime(2017, 3, 6),
            None,
        ),
    )
    assert collect_sorted_rows(
        features.visit_features(result_df, date(2018, 1, 28))
    ) == [
        ("android", "7", 1, date(2018, 1, 28), 0),
        ("web", "7", 4, date(2018, 1, 20), 8),
    ]


def test_restart_with_later_end_date_matches_batch_result(spark, tmp_path):
    def make_views(*days):
        defaults = {"user_id": 7, "feed": "web_page_visits"}
        return [
            {**defaults, "client_timestamp": make_timestamp(1) + timedelta(day - 1)}
            for day in days
        ]

    all_rows = []
    for batch, end_day in (
        (make_views(20, 23), 21),
        (make_views(-70), 28),
        (make_views(*range(30, 170)), 100),
    ):
        visit_days_df = run_stream_with_restarts(
            spark, tmp_path, "tracking_events", features.visit_days, batch
        )
        all_rows = all_rows + batch
        end_date = date(2017, 12, 31) + timedelta(end_day)
        events_df = make_source_df(spark, "tracking_events", all_rows)
        expected = platform_activity(
            events_df, Calendar([end_date]), visits=[WEB]
        ).first()
        (actual,) = features.visit_features(visit_days_df, end_date).collect()
        assert (actual.num_days, actual.days_since_last_visit) == expected[2:]


def test_weekly_actions_deduplicates_events_across_batches(spark, tmp_path):
    def make_actions(event_name, *timestamps):
        defaults = {"user_id": 1, "feed": "web_track_events", "event_name": event_name}
        return [{**defaults, "client_timestamp": ts} for ts in timestamps]

    first_batch = make_actions(
        "Skipped Box", make_timestamp(6), make_timestamp(6), make_timestamp(27)
    )
    second_batch = make_actions(
        "Skipped Box", make_timestamp(6), make_timestamp(5)
    ) + make_actions("Unskipped Box", make_timestamp(6))
    result_df = run_stream_with_restarts(
        spark,
        tmp_path,
        "tracking_events",
        features.weekly_actions,
        first_batch,
        second_batch,
    )
    assert collect_sorted_rows(result_df) == [
        (date(2017, 12, 31), 1, 2, 1, 0),
        (date(2018, 1, 21), 1, 1, 0, 0),
    ]


def test_late_tickets_update_all_matching_windows(spark, tmp_path):
    def make_tickets(*days):
        return [
            {
                "internal_user_id": 1,
                "reported_issue": "Late",
                "logged_at": make_timestamp(d),
            }
            for d in days
        ]

    lookup_df = make_source_df(
        spark, "issue_groups", [{"reported_issue": "late", "issue_feature": "Delay"}]
    )
    calendar = Calendar.ending("2018-01-28", 2)
    result_df = run_stream_with_restarts(
        spark,
        tmp_path,
        "service_logs",
        lambda df: features.daily_issues(df, lookup_df),
        make_tickets(28, 29),
        make_tickets(14, 14),
    )
    assert collect_sorted_rows(features.support_issues(result_df, calendar)) == [
        (date(2018, 1, 21), 1, "Delay", 2, 2),
        (date(2018, 1, 28), 1, "Delay", 1, 3),
    ]
    next_week_df = features.support_issues(result_df, Calendar(["2018-02-04"]))
    assert collect_sorted_rows(next_week_df) == [(date(2018, 2, 4), 1, "Delay", 2, 4)]


def test_existing_scores_are_filtered_to_batch_keys_before_shuffle(
    spark, workspace, without_broadcasts
):
    workspace.current_scores.append(spark.range(100), 1)
    batch_df = spark.range(98, 102)
    unscored_df = workspace.current_scores.unscored(batch_df, ["id"], 1, among=batch_df)
    plan_nodes = re.findall(
        "Exchange|BroadcastHashJoin LeftSemi|Scan parquet",
        get_physical_plan(unscored_df),
    )
    assert (
        plan_nodes[plan_nodes.index("Scan parquet") - 1] == "BroadcastHashJoin LeftSemi"
    )
    assert collect_sorted_rows(unscored_df) == [(100,), (101,)]


def test_read_merges_only_recent_batches_and_skips_incomplete_batch(spark, tmp_path):
    schema = StructType.fromDDL("id int, n int")
    table = KeyedTable(spark, str(tmp_path), ["id"], schema, merge_every=2)
    table.declare()
    assert table.read().isEmpty()
    with pytest.raises(ValueError, match="another table"):
        replace(table, additive=True).declare()
    for batch_id, row in enumerate([(1, 1), (2, 2), (1, None), (3, 3), (2, 5), (4, 4)]):
        table.upsert(create_small_df(spark, [row], "id int, n int"), batch_id)
    create_small_df(spark, [(1, 99)], "id int, n int").write.parquet(
        str(tmp_path / "rows" / "batch=6")
    )
    assert collect_sorted_rows(table.read()) == [(1, None), (2, 5), (3, 3), (4, 4)]
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "batch=4",
        "batch=5",
    }


def test_additive_upsert_is_idempotent_across_replays_and_compaction(spark, tmp_path):
    increments_df = create_small_df(spark, [(1, 1), (1, 1), (2, 5)], "id int, n bigint")
    table = KeyedTable(
        spark, str(tmp_path), ["id"], increments_df.schema, True, merge_every=2
    )
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert(increments_df, batch_id)
    assert collect_sorted_rows(table.read()) == [(1, 8), (2, 20)]


def test_running_stream_preserves_state_across_compaction(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    spark.range(0, 9, numPartitions=3).selectExpr("id DIV 4 AS key").write.parquet(
        input_dir
    )
    counts_df = (
        read_parquet_stream(spark, input_dir, "key bigint", files_per_batch=1)
        .groupBy("key")
        .count()
    )
    table = KeyedTable(
        spark, str(tmp_path / "table"), ["key"], counts_df.schema, merge_every=1
    )
    start(counts_df, table.upsert, str(tmp_path / "checkpoint")).awaitTermination()
    assert collect_sorted_rows(table.read()) == [(0, 4), (1, 4), (2, 1)]


def test_streaming_scores_match_batch_scores_with_duplicate_input(
    spark, damaged, workspace, tmp_path
):
    screening = Screening(spark, damaged)
    applicants_df = screening.tables["applicants"]
    workspace.models.save(screening.forest, 3, screening.spec.algorithm_name)
    stream_df = read_parquet_stream(spark, str(tmp_path), applicants_df.schema)
    for batch_df in (
        applicants_df.where("age < 24"),
        applicants_df.union(applicants_df),
    ):
        delete_last_commit(Path(workspace.stream("scoring_3")))
        batch_df.write.mode("append").parquet(str(tmp_path))
        start_scoring_stream(
            stream_df, screening.spec, screening.tables, workspace, 3
        ).awaitTermination()
    expected_df = predictions(screening.spec, screening.forest, screening.scoring)
    assert (
        collect_sorted_rows(workspace.current_scores.read(3).drop("algorithm_id"))
        == collect_sorted_rows(expected_df)
        != []
    )
