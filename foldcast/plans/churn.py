"""Churn queries: labels, panels, model training, validation and the risk list."""

from pyspark.sql import DataFrame, SparkSession

from foldcast import panels, presets
from foldcast.features.snapshot import build_snapshots
from foldcast.folds import AS_OF, INPUT_DATE, Calendar
from foldcast.jobs import labels
from foldcast.jobs.churn import (
    RISK_SCORE,
    build_churn_task,
    evaluate_score_log,
    log_held_out_scores,
    prepare_panel,
    publish_risk_list,
    train_and_score,
)
from foldcast.jobs.propensity import PREDICTED, TARGET, PropensitySpec, run_propensity
from foldcast.jobs.snapshots import FeatureSet
from foldcast.modeling.forest import OUTCOME, Forest
from foldcast.modeling.registry import MODEL_ID
from foldcast.modeling.split import SPLIT
from foldcast.modeling.temporal import walk_forward_validate
from foldcast.operators.joins import join_lookup
from foldcast.operators.sizing import checkpoint_by_date
from foldcast.plans.dates import FOLDS, TRAINING_FOLDS, VALIDATION_FOLDS
from foldcast.rules import CUSTOMER_ID, MONTH, WEEK
from foldcast.sources.tables import Tables
from foldcast.workspace import Workspace

_SNAPSHOT_DATES = TRAINING_FOLDS.input_ends.with_successors(WEEK)
_HORIZONS = (7, 14, 28)
_TOP_FEATURES = 15


def churn_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Write each snapshot's customer IDs, label those absent a week later, and read the labels."""
    workspace = Workspace.scratch(spark)
    members = labels.store_members(
        Tables.in_folder(spark, folder), workspace, _SNAPSHOT_DATES
    )
    labels.store_labels(members, workspace, _SNAPSHOT_DATES)
    return labels.read_labels(workspace, TRAINING_FOLDS.input_ends)


def churn_labels_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return one-, two- and four-week churn labels where the later snapshot exists."""
    workspace = Workspace.scratch(spark)
    members = labels.store_members(
        Tables.in_folder(spark, folder), workspace, _SNAPSHOT_DATES
    )
    labels.store_labels(members, workspace, _SNAPSHOT_DATES, _HORIZONS)
    return labels.read_labels_by_horizon(workspace, _SNAPSHOT_DATES, _HORIZONS)


def churn_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly churn by acquisition medium and box count in the first four weeks."""
    panel = panels.build_acquisition_panel(
        Tables.in_folder(spark, folder), TRAINING_FOLDS.input_ends
    )
    return panels.churn_by_segment(
        panel, ["first_hit_utm_medium", "num_boxes_first_4_weeks"]
    )


def event_log_churn_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build a panel of active users, trailing activity and next-week churn from `events` alone."""
    return panels.build_event_log_panel(
        Tables.in_folder(spark, folder)["events"],
        panels.EventLogSpec(
            user="user_id", time="ts", kind="event_type", cancellation="error"
        ),
        Calendar.ending("2024-01-21", 3),
        kinds=["view", "click", "purchase"],
        windows={"week": WEEK, "month": MONTH},
    )


def labelled_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Write the snapshots and labels for five Sundays and read them back as one panel."""
    return prepare_panel(
        _built_in_feature_set(spark, folder), Workspace.scratch(spark), VALIDATION_FOLDS
    )


def weekly_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute walk-forward ROC AUC for the last four Sundays, training only on earlier dates."""
    panel = _build_recent_panel(spark, folder)
    validation_dates = Calendar(VALIDATION_FOLDS.input_ends.dates[1:])
    return walk_forward_validate(
        panel, build_churn_task(panel), INPUT_DATE, validation_dates, WEEK
    )


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the churn model's top 15 preprocessed features by importance."""
    panel = _build_recent_panel(spark, folder)
    importances = Forest.fit(panel, build_churn_task(panel)).importances(spark)
    top_df = importances.where(f"feature_rank <= {_TOP_FEATURES}")
    return top_df.selectExpr("feature_rank", "* EXCEPT (feature_rank)")


def churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each current customer's one-week churn probability, end to end from raw tables."""
    feature_set = _built_in_feature_set(spark, folder)
    return train_and_score(feature_set, Workspace.scratch(spark), TRAINING_FOLDS).scores


def churn_risk_list(spark: SparkSession, folder: str) -> DataFrame:
    """Score current customers, flag and explain the top decile, and publish the risk list."""
    workspace = Workspace.scratch(spark)
    run = train_and_score(
        _built_in_feature_set(spark, folder), workspace, TRAINING_FOLDS
    )
    return publish_risk_list(run, workspace)


def logged_churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log the train and test scores for five Sundays and return them with their split's AUC."""
    workspace = Workspace.scratch(spark)
    log_held_out_scores(
        _built_in_feature_set(spark, folder), workspace, VALIDATION_FOLDS
    )
    scores_with_metrics = join_lookup(
        workspace.churn_log.read(), evaluate_score_log(workspace), [MODEL_ID, SPLIT]
    )
    columns = [CUSTOMER_ID, INPUT_DATE, MODEL_ID, SPLIT, OUTCOME, RISK_SCORE]
    return scores_with_metrics.selectExpr(*columns, "auc AS split_auc")


def propensities(spark: SparkSession, folder: str) -> DataFrame:
    """Score eligible customers' cancel and order propensity on twelve Sundays, using SQL files."""
    spec = PropensitySpec.from_file(presets.PROPENSITY)
    tables = Tables.in_folder(spark, folder)
    run = run_propensity(spec, tables, Workspace.scratch(spark), FOLDS)
    scored_df = run.scores.join(run.features, [AS_OF, CUSTOMER_ID])
    return scored_df.select(TARGET, *run.features.columns, SPLIT, OUTCOME, PREDICTED)


def _built_in_feature_set(spark: SparkSession, folder: str) -> FeatureSet:
    return FeatureSet.built_in(Tables.in_folder(spark, folder))


def _build_recent_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the same rows as `labelled_panel` for a single run, skipping the intermediate store."""
    input_dates = VALIDATION_FOLDS.input_ends
    snapshot_dates = input_dates.with_successors(WEEK)
    snapshots = build_snapshots(Tables.in_folder(spark, folder), snapshot_dates)
    return checkpoint_by_date(panels.labelled(snapshots, input_dates), snapshot_dates)
