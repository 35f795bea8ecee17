"""Tests for the date-partitioned store and the snapshot and label jobs that write to it."""

import re
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from foldcast import BusinessRules, Calendar
from foldcast.jobs.labels import read_labels, read_panel, store_labels
from foldcast.jobs.snapshots import FeatureSet, backfill, summarise_partitions, refresh
from foldcast.operators.bounded import create_small_df
from foldcast.operators.changes import diff_rows
from foldcast.sources.dated import DatedStore
from foldcast.sources.scratch import new_scratch_path, get_scratch_root
from tests.support import (
    fail_first_task_attempt,
    get_physical_plan,
    collect_sorted_rows,
)

DAYS = FIRST, SECOND, THIRD = [date(2018, 1, day) for day in (14, 21, 28)]
FULL_CALENDAR = Calendar(DAYS)
SCHEMA = "internal_user_id bigint, total_gov decimal(28,2), total_rating_count bigint"


def make_extract(spark, user_ids_by_date, ratings=1):
    """Return an extract function that produces constant features for each date's users."""

    def extract(calendar):
        rows = [
            (day, id_, Decimal(5), ratings)
            for day in calendar
            for id_ in user_ids_by_date.get(day, [])
        ]
        return create_small_df(spark, rows, f"as_of_date date, {SCHEMA}")

    return extract


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_write_overwrites_only_target_partitions_even_with_no_rows(
    spark, tmp_path, file_format
):
    store = DatedStore(spark, str(tmp_path), file_format=file_format)
    store.write(
        make_extract(spark, dict.fromkeys(DAYS, [1, 2]))(FULL_CALENDAR), FULL_CALENDAR
    )
    overwrite_calendar = Calendar([FIRST, SECOND])
    store.write(
        make_extract(spark, {SECOND: [3]})(overwrite_calendar), overwrite_calendar
    )
    stored_df = store.read(FULL_CALENDAR, SCHEMA).select(
        "as_of_date", "internal_user_id"
    )
    assert collect_sorted_rows(stored_df) == [(SECOND, 3), (THIRD, 1), (THIRD, 2)]
    assert store.read(Calendar([FIRST]), SCHEMA).isEmpty()
    assert store.complete_dates() == {FIRST: 2, SECOND: 2, THIRD: 1}


def test_failed_write_preserves_existing_partitions(spark, workspace):
    df = make_extract(spark, dict.fromkeys(DAYS, [1, 2]))(FULL_CALENDAR)
    workspace.snapshots.write(df, FULL_CALENDAR)
    failing_df = df.repartition(2).where(
        F.assert_true(F.col("internal_user_id") < 2).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        workspace.snapshots.write(failing_df, FULL_CALENDAR)
    assert collect_sorted_rows(
        workspace.snapshots.read(FULL_CALENDAR)
    ) == collect_sorted_rows(df)


def test_failed_task_attempts_leave_no_partial_output(spark, workspace):
    df = make_extract(spark, dict.fromkeys(DAYS, range(20)))(FULL_CALENDAR)
    workspace.snapshots.write(fail_first_task_attempt(df), FULL_CALENDAR)
    assert collect_sorted_rows(
        workspace.snapshots.read(FULL_CALENDAR)
    ) == collect_sorted_rows(df)


def test_backfill_rewrites_incomplete_partitions_and_skips_complete_ones(
    spark, workspace
):
    store = workspace.snapshots
    extract = make_extract(spark, {SECOND: [1, 2], THIRD: [1]})
    backfill(store, Calendar([THIRD]), extract)
    extract(Calendar([SECOND])).limit(1).drop("as_of_date").write.parquet(
        store.location(SECOND)
    )
    with pytest.raises(FileNotFoundError, match=str(SECOND)):
        store.read(Calendar([SECOND]))

    partition_mtimes = get_file_mtimes(store.location(THIRD))
    assert backfill(store, FULL_CALENDAR, extract) == [FIRST, SECOND]
    assert get_file_mtimes(store.location(THIRD)) == partition_mtimes
    assert collect_sorted_rows(summarise_partitions(store, FULL_CALENDAR)) == [
        (FIRST, 0, 0, 0, 0, 2),
        (SECOND, 2, 2, 10, 2, 2),
        (THIRD, 1, 1, 5, 1, 1),
    ]
    store_mtimes = get_file_mtimes(store.folder)
    assert backfill(store, FULL_CALENDAR, extract) == []
    assert get_file_mtimes(store.folder) == store_mtimes


def test_failed_backfill_preserves_output_of_completed_jobs(spark, workspace):
    store = workspace.snapshots
    extract = make_extract(spark, dict.fromkeys(DAYS, [1]))

    def failing_extract(calendar):
        if FIRST in calendar:
            raise OSError("a failure made up for the test")
        return extract(calendar)

    with pytest.raises(OSError):
        backfill(store, FULL_CALENDAR, failing_extract, dates_per_job=1)
    assert backfill(store, FULL_CALENDAR, extract) == [FIRST]
    assert store.complete_dates() == {FIRST: 2, SECOND: 1, THIRD: 1}


def test_refresh_reports_and_writes_changes_idempotently(spark, workspace):
    store = workspace.snapshots
    backfill(store, FULL_CALENDAR, make_extract(spark, {FIRST: [1], SECOND: [1]}))
    updated_extract = make_extract(spark, {SECOND: [1, 2]}, ratings=2)
    partition_mtimes = get_file_mtimes(store.location(THIRD))
    assert collect_sorted_rows(refresh(store, FULL_CALENDAR, updated_extract)) == [
        (FIRST, 1, "removed", None),
        (SECOND, 1, "changed", 1),
        (SECOND, 2, "added", None),
    ]
    assert collect_sorted_rows(store.read(FULL_CALENDAR)) == collect_sorted_rows(
        updated_extract(FULL_CALENDAR)
    )
    assert get_file_mtimes(store.location(THIRD)) == partition_mtimes
    store_mtimes = get_file_mtimes(store.folder)
    assert refresh(store, FULL_CALENDAR, updated_extract, dates_per_job=2).isEmpty()
    assert get_file_mtimes(store.folder) == store_mtimes


def test_diff_shuffles_full_rows_only_for_changed_keys(spark, without_broadcasts):
    old_df = create_small_df(
        spark, [(1, None, 5), (2, 1, 1), (3, 1, 1)], "id int, a int, b int"
    )
    new_df = create_small_df(
        spark, [(1, 5, None), (2, 1, 1), (3, 1, 2)], "id int, a int, b int"
    )
    changes_df = diff_rows(old_df, new_df, ["id"])
    plan_tree = get_physical_plan(changes_df).split("\n\n")[0]
    assert (
        len(re.findall(r"BroadcastHashJoin LeftSemi.*\n.*LocalTableScan", plan_tree))
        == 2
    )
    assert collect_sorted_rows(changes_df) == [(1, "changed", 2), (3, "changed", 1)]


def test_partitions_with_different_definitions_are_not_reused_or_mixed(
    spark, workspace
):
    extract = make_extract(spark, dict.fromkeys(DAYS, [1]))
    old_store, new_store = (
        workspace.snapshots.defined_by(FeatureSet.built_in(None, rules).definition)
        for rules in (BusinessRules(), BusinessRules(company_domain="other.example"))
    )
    backfill(old_store, FULL_CALENDAR, extract)
    assert backfill(new_store, Calendar([THIRD]), extract) == [THIRD]
    with pytest.raises(ValueError, match="different definitions"):
        workspace.snapshots.read(FULL_CALENDAR)
    with pytest.raises(FileNotFoundError, match=str(FIRST)):
        new_store.read(FULL_CALENDAR)
    assert (
        backfill(new_store, FULL_CALENDAR, extract) == [FIRST, SECOND]
        and new_store.read(FULL_CALENDAR).count() == 3
    )

    new_store.write(extract(Calendar([FIRST])).drop("total_gov"), Calendar([FIRST]))
    with pytest.raises(ValueError, match="different definitions"):
        new_store.read(FULL_CALENDAR)


def test_store_labels_requires_all_snapshots_and_is_idempotent(spark, workspace):
    store = workspace.snapshots
    label_calendar = Calendar([FIRST, SECOND])
    extract = make_extract(spark, {FIRST: [1, 2], SECOND: [2], THIRD: [2]})
    backfill(store, label_calendar, extract)
    with pytest.raises(FileNotFoundError, match=str(THIRD)):
        store_labels(store, workspace, FULL_CALENDAR)

    backfill(store, FULL_CALENDAR, extract)
    store_labels(store, workspace, FULL_CALENDAR)
    store_labels(store, workspace, FULL_CALENDAR)
    expected = [(FIRST, 1, True), (FIRST, 2, False), (SECOND, 2, False)]
    assert collect_sorted_rows(read_labels(workspace, label_calendar)) == expected
    panel_df = read_panel(workspace, label_calendar)
    assert (
        collect_sorted_rows(panel_df.drop("total_gov", "total_rating_count"))
        == expected
    )
    part_file = next(
        Path(workspace.root, "canceled_within_7_days", f"input_date={FIRST}").glob(
            "*.csv"
        )
    )
    assert part_file.read_text().startswith("internal_user_id,canceled\n")


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "run").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
