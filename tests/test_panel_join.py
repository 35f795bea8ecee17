"""Tests for joining stored labels to wide snapshots."""

from foldcast import Calendar
from foldcast.jobs.labels import read_panel, store_labels
from foldcast.operators import joins
from tests.support import get_physical_plan, collect_sorted_rows


def test_large_label_join_uses_many_partitions_without_sorting(
    spark, workspace, without_broadcasts, monkeypatch
):
    calendar = Calendar.ending("2018-01-28", 2)
    users_df = (
        spark.range(400).toDF("internal_user_id").select(calendar.each_date(), "*")
    )
    active_df = users_df.where(
        f"as_of_date = '{calendar.first}' OR internal_user_id >= 100"
    )
    workspace.snapshots.write(active_df, calendar)
    store_labels(workspace.snapshots, workspace, calendar)
    monkeypatch.setattr(joins, "_HASHED_BYTES", 100)
    panel_df = read_panel(workspace, Calendar([calendar.first]))
    assert collect_sorted_rows(panel_df) == sorted(
        ((calendar.first, n, n < 100) for n in range(400)), key=repr
    )
    assert (
        "Sort" not in get_physical_plan(panel_df)
        and panel_df.rdd.getNumPartitions() >= 8
    )
