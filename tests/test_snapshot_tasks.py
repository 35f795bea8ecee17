"""Tests for the built-in snapshot when its input needs more tasks than the session default."""

from functools import partial

from foldcast.features.boxes import stored_slots
from foldcast.features.snapshot import build_snapshots
from foldcast.jobs.snapshots import backfill
from foldcast.operators import sizing
from tests.support import collect_sorted_rows, sources
from tests.test_sizing import CALENDAR, make_parquet_event_log, count_write_tasks

TIMESTAMP_LITERAL = "TIMESTAMP_NTZ'2018-01-02 12:00:00'"

# The email address is synthetic test data.
COLUMN_EXPRS_BY_TABLE = {
    "user_accounts": [
        "'someone@mail.example' AS email",
        f"{TIMESTAMP_LITERAL} AS source_created_at",
    ],
    "subscription_events": [
        "1 AS change_type",
        f"{TIMESTAMP_LITERAL} AS subscription_changed_at",
    ],
    "menu_order_boxes": [
        "'shipped' AS status",
        "'normal' AS delivery_schedule_type",
        "'week 1' AS delivery_schedule_name",
        f"date({TIMESTAMP_LITERAL}) AS delivery_date",
    ],
}


def test_feature_group_join_scales_task_count_with_input_size(
    spark, workspace, tmp_path, monkeypatch, request
):
    min_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(min_size_key, 1)
    request.addfinalizer(partial(spark.conf.unset, min_size_key))
    monkeypatch.setattr(sizing, "TASK_BYTES", 4096)
    empty_tables = sources(spark)
    event_logs = {
        name: make_parquet_event_log(
            spark, tmp_path / name, 1000, *COLUMN_EXPRS_BY_TABLE[name]
        )
        for name in COLUMN_EXPRS_BY_TABLE
    }
    tables = empty_tables.replacing(
        {
            name: empty_tables[name].unionByName(event_logs[name], True)
            for name in event_logs
        }
    )
    backfill(workspace.snapshots, CALENDAR, partial(build_snapshots, tables))
    counts_df = (
        workspace.snapshots.read(CALENDAR)
        .groupBy("as_of_date", "num_deliveries")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [(day, 1, 1000) for day in CALENDAR]
    assert count_write_tasks(workspace.snapshots) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_stored_slots_scales_partition_count_with_input_size(
    spark, tmp_path, monkeypatch, request
):
    min_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    captured_dfs = []
    spark.conf.set(min_size_key, 1)
    request.addfinalizer(partial(spark.conf.unset, min_size_key))

    def stored_slots_spy(*args):
        captured_dfs.append(stored_slots(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(sizing, "TASK_BYTES", 4096)
    monkeypatch.setattr("foldcast.features.boxes.stored_slots", stored_slots_spy)
    empty_tables = sources(spark)
    name = "menu_order_boxes"
    boxes_df = empty_tables[name].unionByName(
        make_parquet_event_log(
            spark, tmp_path / name, 4000, *COLUMN_EXPRS_BY_TABLE[name]
        ),
        True,
    )
    build_snapshots(empty_tables.replacing({name: boxes_df}), CALENDAR)
    (slots_df,) = captured_dfs
    assert slots_df.count() == 4000 and 4000 / slots_df.rdd.getNumPartitions() < 700
