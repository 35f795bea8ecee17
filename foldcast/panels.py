"""Labelled panel datasets: one row per customer and date, with features and a churn label."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldcast.features.boxes import early_retention_features
from foldcast.folds import AS_OF, INPUT_DATE, Calendar
from foldcast.functions.dates import utc_date
from foldcast.functions.sql_text import literal, in_list_expr, quoted
from foldcast.operators.as_of import aggregate_as_of
from foldcast.operators.joins import attach_features_by_date
from foldcast.operators.labels import CANCELED, HORIZON, label_churn
from foldcast.operators.latest import IS_ACTIVE, state_measures
from foldcast.operators.measures import category_count_measures, expand_over_windows
from foldcast.population import snapshot_members
from foldcast.rules import CUSTOMER_ID, DEFAULT_RULES, WEEK, BusinessRules
from foldcast.sources.tables import Tables


@dataclass(frozen=True)
class EventLogSpec:
    """Column names of an activity and cancellation log, and the event type for a cancellation."""

    user: str
    time: str
    kind: str
    cancellation: str


def labelled(
    snapshots: DataFrame, input_dates: Calendar, horizon: int = WEEK
) -> DataFrame:
    """Return the snapshot rows for `input_dates` with the `canceled` label added.

    `snapshots` must also include the date `horizon` days after each input date.
    """
    labelled_df = label_churn(
        snapshots, [CUSTOMER_ID], input_dates.with_successors(horizon), [horizon]
    )
    return (
        labelled_df.where(in_list_expr(AS_OF, input_dates))
        .drop(HORIZON)
        .withColumnRenamed(AS_OF, INPUT_DATE)
    )


def build_event_log_panel(
    events: DataFrame,
    log_spec: EventLogSpec,
    calendar: Calendar,
    kinds: Sequence[str],
    windows: Mapping[str, int | None],
    horizon: int = WEEK,
) -> DataFrame:
    """Build a panel of active users with event counts by type and window, and the `canceled` label.

    A user is active while their latest event is not a cancellation.
    """
    snapshot_dates = calendar.with_successors(horizon)
    count_measures = expand_over_windows(
        category_count_measures(log_spec.kind, kinds), windows
    )
    status_measures = state_measures(
        log_spec.time, f"{quoted(log_spec.kind)} <> {literal(log_spec.cancellation)}"
    )
    valid_events = events.where(F.col(log_spec.user).isNotNull())
    users = aggregate_as_of(
        valid_events,
        [log_spec.user],
        utc_date(log_spec.time),
        snapshot_dates,
        [*status_measures, *count_measures],
    )
    labelled_df = label_churn(
        users.where(IS_ACTIVE), [log_spec.user], snapshot_dates, [horizon]
    )
    count_cols = [measure.name for measure in count_measures]
    return labelled_df.where(in_list_expr(AS_OF, calendar)).select(
        AS_OF, log_spec.user, *count_cols, CANCELED
    )


def build_acquisition_panel(
    tables: Tables,
    input_dates: Calendar,
    horizon: int = WEEK,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Build a lightweight panel of account columns, early retention features and `canceled`.

    The event logs are not needed.
    """
    members = snapshot_members(tables, input_dates.with_successors(horizon), rules)
    retention = early_retention_features(tables["menu_order_boxes"], input_dates, rules)
    joined_df = attach_features_by_date(members, retention, CUSTOMER_ID, "retention")
    return labelled(
        joined_df.selectExpr("* EXCEPT (retention)", "retention.*"),
        input_dates,
        horizon,
    )


def churn_by_segment(panel: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    """Compute each segment's size, churn rate and share of cancellations per date."""
    total_canceled = F.sum("n_canceled").over(Window.partitionBy(INPUT_DATE))
    return (
        panel.groupBy(INPUT_DATE, *segment_cols)
        .agg(
            F.count("*").alias("n_customers"), F.count_if(CANCELED).alias("n_canceled")
        )
        .withColumn("churn_rate", F.expr("n_canceled / n_customers"))
        .withColumn(
            "share_of_cancellations", F.try_divide("n_canceled", total_canceled)
        )
    )
