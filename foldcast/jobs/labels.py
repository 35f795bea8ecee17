"""Write churn labels partitioned by date, and join them to their feature snapshots."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.concurrency import map_concurrently
from foldcast.folds import AS_OF, INPUT_DATE, Calendar
from foldcast.operators.joins import join_narrow
from foldcast.operators.labels import CANCELED, HORIZON, label_churn
from foldcast.population import snapshot_members
from foldcast.rules import CUSTOMER_ID, DEFAULT_RULES, WEEK, BusinessRules
from foldcast.sources.dated import DatedStore
from foldcast.sources.scratch import checkpoint_df
from foldcast.sources.tables import Tables
from foldcast.workspace import Workspace


def store_members(
    tables: Tables,
    workspace: Workspace,
    calendar: Calendar,
    rules: BusinessRules = DEFAULT_RULES,
) -> DatedStore:
    """Write the customer IDs in each date's snapshot, without computing features."""
    members_df = snapshot_members(tables, calendar, rules).select(AS_OF, CUSTOMER_ID)
    workspace.members.write(members_df, calendar)
    return workspace.members


def store_labels(
    snapshots: DatedStore,
    workspace: Workspace,
    calendar: Calendar,
    horizons: Sequence[int] = (WEEK,),
) -> None:
    """Overwrite the labels of each date in `calendar` whose outcome date is also in `calendar`.

    Raises:
        FileNotFoundError: A snapshot is missing. Treating it as empty would label every customer
            as churned.
    """
    members_df = snapshots.read(calendar, f"{CUSTOMER_ID} bigint")
    labels_df = label_churn(members_df, [CUSTOMER_ID], calendar, horizons)
    if len(horizons) > 1:
        labels_df = checkpoint_df(labels_df)

    def write_horizon(horizon: int) -> None:
        horizon_df = labels_df.where(f"{HORIZON} = {horizon}")
        workspace.labels(horizon).write(
            horizon_df.selectExpr(f"{AS_OF} AS {INPUT_DATE}", CUSTOMER_ID, CANCELED),
            labelled_dates(calendar, horizon),
        )

    map_concurrently(workspace.spark, write_horizon, set(horizons))


def labelled_dates(calendar: Calendar, horizon: int) -> Calendar:
    """Return the dates whose outcome date, `horizon` days later, is also in `calendar`."""
    dates = [day for day in calendar if day + timedelta(horizon) in calendar]
    if not dates:
        raise ValueError(f"no two dates of {calendar} lie {horizon} days apart")
    return Calendar(dates)


def read_labels(
    workspace: Workspace, input_dates: Calendar, horizon: int = WEEK
) -> DataFrame:
    return workspace.labels(horizon).read(
        input_dates, f"{CUSTOMER_ID} bigint, {CANCELED} boolean"
    )


def read_labels_by_horizon(
    workspace: Workspace, calendar: Calendar, horizons: Sequence[int]
) -> DataFrame:
    """Read all labels that `store_labels` wrote for these arguments, adding a horizon column."""
    horizon_dfs = (
        read_labels(workspace, labelled_dates(calendar, horizon), horizon).select(
            F.lit(horizon).alias(HORIZON), "*"
        )
        for horizon in horizons
    )
    return reduce(DataFrame.union, horizon_dfs)


def read_panel(
    workspace: Workspace, input_dates: Calendar, horizon: int = WEEK
) -> DataFrame:
    """Read the snapshots for `input_dates` as one DataFrame, joined to their stored labels."""
    return with_labels(
        read_panel_features(workspace, input_dates), workspace, input_dates, horizon
    )


def read_panel_features(workspace: Workspace, input_dates: Calendar) -> DataFrame:
    """Read the same rows as `read_panel`, without labels."""
    return workspace.snapshots.read(input_dates).withColumnRenamed(AS_OF, INPUT_DATE)


def with_labels(
    df: DataFrame, workspace: Workspace, input_dates: Calendar, horizon: int = WEEK
) -> DataFrame:
    """Join the stored labels to `df` on `input_date` and customer ID."""
    return join_narrow(
        df, read_labels(workspace, input_dates, horizon), [INPUT_DATE, CUSTOMER_ID]
    )
