"""Queries that build, backfill, refresh and profile the full feature snapshot."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldcast.features.snapshot import FEATURES, build_snapshots
from foldcast.jobs.snapshots import backfill, refresh
from foldcast.modeling.columns import profile_columns
from foldcast.plans.dates import LATEST_CALENDAR, WEEKLY_CALENDAR
from foldcast.sources.tables import Tables
from foldcast.workspace import Workspace


def feature_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all 172 features for each customer as of the latest date."""
    return build_snapshots(Tables.in_folder(spark, folder), LATEST_CALENDAR)


def weekly_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the snapshot for each weekly date and return the stored rows."""
    store = Workspace.scratch(spark).snapshots
    backfill(
        store,
        WEEKLY_CALENDAR,
        partial(build_snapshots, Tables.in_folder(spark, folder)),
    )
    return store.read(WEEKLY_CALENDAR)


def late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the snapshot changes caused by late-arriving data.

    Each snapshot is backfilled from the rows loaded by its date, then refreshed.
    """
    store = Workspace.scratch(spark).snapshots
    build_fn = partial(build_snapshots, Tables.in_folder(spark, folder))
    backfill(store, WEEKLY_CALENDAR, partial(build_fn, as_loaded=True))
    return refresh(store, WEEKLY_CALENDAR, build_fn)


def snapshot_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the latest snapshot's features: nulls, and approximate cardinality and quartiles."""
    return profile_columns(feature_snapshot(spark, folder), FEATURES)
