"""Churn pipeline: turn raw subscription tables into per-customer probabilities and explanations."""

import logging
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.concurrency import run_concurrently
from foldcast.evaluation.metrics import flag_top_k, rank_scores, roc_auc
from foldcast.explain.background import Background
from foldcast.explain.surrogate import compute_local_weights, top_reason
from foldcast.folds import AS_OF, INPUT_DATE, Calendar, FoldPlan
from foldcast.jobs.labels import (
    read_panel_features,
    read_panel,
    store_labels,
    with_labels,
)
from foldcast.jobs.models import load_or_fit_model
from foldcast.jobs.publish import publish_list
from foldcast.jobs.reports import write_evaluation
from foldcast.jobs.snapshots import FeatureSet, backfill
from foldcast.modeling.classes import score_column
from foldcast.modeling.forest import OUTCOME, Forest, TaskSpec
from foldcast.modeling.registry import MODEL_ID
from foldcast.modeling.split import SPLIT, TEST, TRAIN
from foldcast.modeling.trees import DEFAULT_HYPERPARAMETERS, Hyperparameters
from foldcast.operators.labels import CANCELED
from foldcast.rules import CUSTOMER_ID
from foldcast.sources.scratch import checkpoint_df
from foldcast.workspace import Workspace

log = logging.getLogger(__name__)

MODEL_NAME = "churn"
RISK_SCORE = "predicted_canceled"
RISK_TABLE = "churn_risk"


@dataclass(frozen=True)
class ChurnRun:
    """A trained model, its training snapshots, and the snapshot and scores for `day`."""

    model_id: int
    forest: Forest
    training: DataFrame
    day: date
    snapshot: DataFrame
    scores: DataFrame


def build_churn_task(panel_df: DataFrame) -> TaskSpec:
    """Build the task of predicting `canceled` from non-key columns. Strings are one-hot encoded."""
    return TaskSpec.over(panel_df, [INPUT_DATE, CUSTOMER_ID], CANCELED)


def prepare_panel(
    features: FeatureSet, workspace: Workspace, folds: FoldPlan
) -> DataFrame:
    """Write the snapshots and labels required by the folds, and return them as one panel.

    Snapshots stored under a different feature definition are recomputed.
    """
    dates = folds.input_ends.with_successors(folds.offset)
    store = workspace.snapshots.defined_by(features.definition)
    backfill(store, dates, features.extract)
    store_labels(store, workspace, dates, [folds.offset])
    return read_panel(workspace, folds.input_ends, folds.offset)


def train_and_score(
    features: FeatureSet,
    workspace: Workspace,
    folds: FoldPlan,
    hyperparams: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> ChurnRun:
    """Train on all folds and score the customers as of the latest outcome date.

    No data after that date is used. A rerun with the same arguments reuses the registered model
    and scores only the customers that an interrupted run missed.
    """
    panel_df = prepare_panel(features, workspace, folds)
    lineage = {"folds": asdict(folds), **features.definition}
    model_id, forest = load_or_fit_model(
        workspace,
        MODEL_NAME,
        lineage,
        panel_df,
        build_churn_task(panel_df),
        hyperparams,
    )

    keys = [AS_OF, CUSTOMER_ID]
    snapshot_df = workspace.snapshots.read(Calendar([folds.outcome_date]))
    unscored_df = workspace.churn_scores.unscored(snapshot_df, keys, model_id)
    new_scores_df = forest.score(unscored_df, keys, {RISK_SCORE: True})
    workspace.churn_scores.append(new_scores_df, model_id)
    scores_df = (workspace.churn_scores.read(model_id) or new_scores_df).select(
        *keys, RISK_SCORE
    )
    train_df = workspace.snapshots.read(folds.input_ends)
    return ChurnRun(
        model_id, forest, train_df, folds.outcome_date, snapshot_df, scores_df
    )


def log_held_out_scores(
    features: FeatureSet,
    workspace: Workspace,
    folds: FoldPlan,
    hyperparams: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> int:
    """Fit a model with the latest fold held out, and log each row's score, outcome and split.

    Reruns do not log duplicate rows. Returns the model ID.
    """
    panel_df = prepare_panel(features, workspace, folds)
    task = build_churn_task(panel_df)
    is_test = F.col(INPUT_DATE) == F.lit(folds.input_ends.last)
    lineage = {
        "folds": asdict(folds),
        "held_out": folds.input_ends.last,
        **features.definition,
    }
    model = load_or_fit_model(
        workspace, MODEL_NAME, lineage, panel_df.where(~is_test), task, hyperparams
    )
    eval_cols = {
        SPLIT: F.when(is_test, TEST).otherwise(TRAIN),
        OUTCOME: F.col(CANCELED),
    }
    # Score before joining the labels, so the join shuffles only scores and not features.
    features_df = read_panel_features(workspace, folds.input_ends)
    unscored_df = workspace.churn_log.unscored(features_df, task.keys, model.model_id)
    scores_df = model.forest.score(unscored_df, task.keys, {RISK_SCORE: True})
    labelled_df = with_labels(
        scores_df, workspace, folds.input_ends, folds.offset
    ).withColumns(eval_cols)
    workspace.churn_log.append(
        labelled_df.select(*task.keys, *eval_cols, RISK_SCORE), model.model_id
    )
    return model.model_id


def evaluate_score_log(workspace: Workspace, k: float = 10) -> DataFrame:
    """Write the metric tables for the churn score log, and return the `auc` per model and split."""
    scores_df = workspace.churn_log.read()
    if scores_df is None:
        raise LookupError(f"{workspace.churn_log.folder} holds no scores")
    class_scores_df = scores_df.withColumnRenamed(RISK_SCORE, score_column(True))
    write_evaluation(
        class_scores_df, workspace, OUTCOME, [False, True], True, k, prefix="churn_"
    )
    group_keys = [MODEL_ID, SPLIT]
    auc_df = roc_auc(
        rank_scores(scores_df, group_keys, RISK_SCORE, OUTCOME), group_keys
    )
    return workspace.write_report("churn_auc", auc_df)


def publish_risk_list(run: ChurnRun, workspace: Workspace, k: float = 10) -> DataFrame:
    """Publish the top `k` percent of customers by risk, with the feature that raises it most.

    Returns:
        All scored customers with `cutoff`, `flagged` and, if flagged, `top_reason`.
    """
    ranked_df, background = run_concurrently(
        workspace.spark,
        lambda: checkpoint_df(
            flag_top_k(run.scores, [AS_OF], RISK_SCORE, k).drop(AS_OF)
        ),
        lambda: Background.fit(run.training, run.forest.preparation),
    )
    at_risk_df = run.snapshot.join(ranked_df.where("flagged"), CUSTOMER_ID, "left_semi")
    weights_df = compute_local_weights(
        at_risk_df, [CUSTOMER_ID], run.forest, background, target=True
    )
    explained_df = checkpoint_df(
        ranked_df.join(top_reason(weights_df, [CUSTOMER_ID]), CUSTOMER_ID, "left")
    )

    risk_list_df = explained_df.where("flagged").select(
        CUSTOMER_ID, RISK_SCORE, "top_reason"
    )
    result = publish_list(
        risk_list_df, workspace, f"{RISK_TABLE}_{run.day}", RISK_TABLE
    )
    log.info(
        "%d customers are at risk; see %s and %s",
        result.n_rows,
        result.location,
        result.table,
    )
    return explained_df
