"""Tests that multi-date jobs use more tasks, rather than larger ones, as their input grows."""

import re
from functools import partial

import pytest

from foldcast import Calendar
from foldcast.jobs import snapshots
from foldcast.operators import sizing

CALENDAR = Calendar.ending("2018-01-28", 2)
SHUFFLE_CONFIG_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    """Lower the target task size so that a few kilobytes behave like a large input."""
    monkeypatch.setattr(sizing, "TASK_BYTES", 4096)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")


def make_parquet_event_log(spark, path, n_customers, *column_exprs):
    df = spark.range(0, n_customers, 1, 1).selectExpr(
        "id AS internal_user_id", *column_exprs
    )
    df.write.parquet(str(path))
    return spark.read.parquet(str(path))


def visit_counts(log, calendar):
    return log.groupBy("internal_user_id").count().select(calendar.each_date(), "*")


def count_write_tasks(store):
    return len(
        {re.search(r"part-\d+", path)[0] for path in store.read(CALENDAR).inputFiles()}
    )


@pytest.mark.parametrize("n_customers", [4000, 12_000])
def test_backfill_keeps_task_size_bounded(spark, workspace, tmp_path, n_customers):
    events_df = make_parquet_event_log(spark, tmp_path / "log", n_customers)
    snapshots.backfill(workspace.snapshots, CALENDAR, partial(visit_counts, events_df))
    assert workspace.snapshots.read(CALENDAR).count() == 2 * n_customers
    assert n_customers / count_write_tasks(workspace.snapshots) < 700


def test_shuffle_config_is_restored_after_failure(spark, tmp_path):
    original_conf = [spark.conf.get(name, None) for name in SHUFFLE_CONFIG_KEYS]
    events_df = make_parquet_event_log(spark, tmp_path / "log", 4000)
    with pytest.raises(OSError), sizing.bounded_tasks(events_df, CALENDAR):
        assert [
            spark.conf.get(name, None) for name in SHUFFLE_CONFIG_KEYS
        ] != original_conf
        raise OSError("a failure made up for the test")
    assert [spark.conf.get(name, None) for name in SHUFFLE_CONFIG_KEYS] == original_conf


def test_refresh_keeps_task_size_bounded(spark, workspace, tmp_path):
    events_df = make_parquet_event_log(spark, tmp_path / "log", 4000)
    store = workspace.snapshots
    snapshots.backfill(
        store, CALENDAR, partial(visit_counts, events_df.where("internal_user_id > 0"))
    )
    changes_df = snapshots.refresh(store, CALENDAR, partial(visit_counts, events_df))
    assert sorted(changes_df.collect()) == [(day, 0, "added", None) for day in CALENDAR]
    assert 4000 / count_write_tasks(store) < 700


def test_checkpoint_by_date_keeps_task_size_bounded(spark, tmp_path):
    events_df = make_parquet_event_log(spark, tmp_path / "log", 4000)
    checkpointed_df = sizing.checkpoint_by_date(
        visit_counts(events_df, CALENDAR), CALENDAR
    )
    assert (
        checkpointed_df.count() == 8000
        and 4000 / checkpointed_df.rdd.getNumPartitions() < 700
    )
