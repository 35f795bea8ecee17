"""Train models from specs and score new rows incrementally."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.concurrency import map_concurrently
from foldcast.functions.sql_text import in_list_expr
from foldcast.modeling.classes import net_score
from foldcast.modeling.columns import infer_categoricals
from foldcast.modeling.forest import Forest, TaskSpec
from foldcast.modeling.matrix import (
    resolve_feature_columns,
    build_scoring_matrix,
    training_matrix,
)
from foldcast.modeling.registry import MODEL_ID, ScoreTable
from foldcast.modeling.search import Scorer, mean_auc, run_grid_search
from foldcast.modeling.spec import ModelSpec
from foldcast.modeling.split import SPLIT, TRAIN, stratified_split
from foldcast.modeling.trees import DEFAULT_HYPERPARAMETERS, Hyperparameters
from foldcast.sources.scratch import checkpoint_df
from foldcast.sources.tables import Tables
from foldcast.workspace import Workspace

log = logging.getLogger(__name__)


class TrainedModel(NamedTuple):
    model_id: int
    forest: Forest


def build_task(spec: ModelSpec, tables: Tables, train_df: DataFrame) -> TaskSpec:
    """Build a `TaskSpec` from a model spec, inferring categorical features if unspecified."""
    features = list(resolve_feature_columns(spec, tables))
    categorical = spec.categorical
    if categorical is None:
        categorical = infer_categoricals(train_df, features)
    return TaskSpec(spec.keys, spec.label, features, categorical)


def register_spec(spec: ModelSpec, tables: Tables, workspace: Workspace) -> int:
    """Register a spec with its resolved feature columns, and return the new model ID."""
    features = resolve_feature_columns(spec, tables)
    return workspace.registry.register(spec.algorithm_name, spec.to_json(), features)


def load_or_fit_model(
    workspace: Workspace,
    name: str,
    lineage: Mapping[str, object],
    train_df: DataFrame,
    task: TaskSpec,
    hyperparams: Hyperparameters,
) -> TrainedModel:
    """Load the model with this name, lineage and hyperparameters, or register, fit and save one.

    `lineage` must capture everything that determines `train_df`, such as its dates and definition.
    """
    model_config = {"algorithm_name": name, **lineage, "settings": asdict(hyperparams)}
    config_json = json.dumps(model_config, default=str)
    model_id = workspace.registry.latest_id(config_json)
    if model_id is not None and model_id in workspace.models:
        return TrainedModel(model_id, workspace.models.load(model_id))
    model_id = workspace.registry.register(name, config_json, task.features)
    forest = Forest.fit(train_df, task, hyperparams)
    workspace.models.save(forest, model_id, name)
    return TrainedModel(model_id, forest)


def train_models(
    specs: Sequence[ModelSpec],
    tables: Tables,
    workspace: Workspace,
    param_grid: Sequence[Hyperparameters] = (DEFAULT_HYPERPARAMETERS,),
    test_share: float = 0.2,
    scorer: Scorer = mean_auc,
) -> list[TrainedModel]:
    """Register each spec, fit and save its forest, and log its train and test scores.

    Args:
        specs: The rows and features of each model. Model IDs are assigned in this order.
        tables: The source tables referenced by the specs.
        workspace: Holds the registry, the models and the score log.
        param_grid: Candidate hyperparameters, selected by cross-validation on the training set.
        test_share: The fraction of rows held out from all fitting. If 0, each model trains on
            all rows and no scores are logged, as there is no holdout set.
        scorer: The metric that the grid search maximises.
    """

    def train_model(job: tuple[ModelSpec, int]) -> TrainedModel:
        spec, model_id = job
        matrix_df = training_matrix(spec, tables)
        if test_share:
            matrix_df = checkpoint_df(
                stratified_split(matrix_df, spec.keys, spec.label, test_share)
            )
            train_df = matrix_df.where(in_list_expr(SPLIT, [TRAIN]))
        else:
            train_df = checkpoint_df(matrix_df)

        task = build_task(spec, tables, train_df)
        if len(param_grid) > 1:
            forest = run_grid_search(train_df, task, param_grid, scorer=scorer).forest
        else:
            forest = Forest.fit(train_df, task, param_grid[0])
        workspace.models.save(forest, model_id, spec.algorithm_name)

        if test_share:
            passthrough_cols = [*spec.keys, SPLIT, spec.label]
            score_cols = forest.score_columns(spec.classes)
            workspace.score_log.append(
                forest.score(matrix_df, passthrough_cols, score_cols), model_id
            )
        return TrainedModel(model_id, forest)

    jobs = [(spec, register_spec(spec, tables, workspace)) for spec in specs]
    return map_concurrently(workspace.spark, train_model, jobs)


def predictions(spec: ModelSpec, forest: Forest, df: DataFrame) -> DataFrame:
    """Return each row's keys and class probabilities, plus `score` if `spec.net_score` is set."""
    output_cols = forest.score_columns(spec.classes)
    if spec.net_score is None:
        return forest.score(df, spec.keys, output_cols)
    net_score_cols = forest.score_columns(spec.net_score)
    scores_df = forest.score(df, spec.keys, output_cols | net_score_cols)
    return scores_df.withColumn("score", net_score(*spec.net_score)).drop(
        *net_score_cols.keys() - output_cols
    )


def score_new_rows(
    spec: ModelSpec,
    tables: Tables,
    model: TrainedModel,
    score_table: ScoreTable,
    among: DataFrame | None = None,
) -> DataFrame:
    """Score the eligible rows that the model has not scored yet, then append and return them.

    New rows are identified against the score table itself, so a rerun resumes an interrupted run
    without appending duplicate keys. See `ScoreTable.unscored` for `among`.
    """
    unscored_df = score_table.unscored(
        build_scoring_matrix(spec, tables), spec.keys, model.model_id, among
    )
    new_scores_df = checkpoint_df(predictions(spec, model.forest, unscored_df))
    if new_scores_df.isEmpty():
        log.info("model %d has nothing new to score", model.model_id)
    else:
        score_table.append(new_scores_df, model.model_id)
    return new_scores_df.withColumn(MODEL_ID, F.lit(model.model_id).cast("bigint"))


def score_with_saved_models(
    specs: Sequence[ModelSpec],
    model_ids: Sequence[int],
    tables: Tables,
    workspace: Workspace,
) -> list[DataFrame]:
    """Run `score_new_rows` for each saved model, paired with `specs` by position.

    All models are loaded first, so an unknown ID fails the job before anything is written.
    """
    if len(specs) != len(model_ids):
        raise ValueError(
            f"{len(specs)} specs cannot be paired with {len(model_ids)} models"
        )
    forests = map_concurrently(workspace.spark, workspace.models.load, model_ids)
    return [
        score_new_rows(
            spec, tables, TrainedModel(model_id, forest), workspace.current_scores
        )
        for spec, model_id, forest in zip(specs, model_ids, forests)
    ]
