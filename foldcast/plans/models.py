"""Queries that register, tune, fit and apply screening models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast import presets
from foldcast.functions.sql_text import in_list_expr
from foldcast.jobs.models import (
    predictions,
    register_spec,
    score_with_saved_models,
    train_models,
)
from foldcast.modeling.classes import score_column
from foldcast.modeling.forest import Forest
from foldcast.modeling.registry import MODEL_ID
from foldcast.modeling.search import read_grid, run_grid_search
from foldcast.modeling.spec import ModelSpec
from foldcast.modeling.split import CURRENT, SPLIT
from foldcast.operators.bounded import create_small_df
from foldcast.plans.applicants import CLASSES, INVITE, LABEL, Screening
from foldcast.sources.scratch import checkpoint_df
from foldcast.sources.tables import Tables
from foldcast.workspace import Workspace

_PROBABILITIES = [score_column(name) for name in CLASSES]
_FIRST_HELD_OUT_YEAR = 2017


def registered_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Register both specs, re-register the first, and return the registry entries."""
    tables = Tables.in_folder(spark, folder)
    workspace = Workspace.scratch(spark)
    for path in (
        presets.SCREENING_FULL,
        presets.SCREENING_ACADEMIC,
        presets.SCREENING_FULL,
    ):
        register_spec(ModelSpec.from_file(path), tables, workspace)
    return workspace.registry.entries()


def grid_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five-fold ROC AUC per imputation strategy and tree depth, refitting the best."""
    screening = Screening(spark, folder)
    search_result = run_grid_search(
        screening.training, screening.task, read_grid(presets.FILL_AND_DEPTH_GRID)
    )
    rows = [
        (
            trial.settings.impute_strategy,
            trial.settings.max_depth,
            search_result.n_rows,
            trial.fold_scores,
            trial.mean_score,
            trial.settings == search_result.forest.settings,
        )
        for trial in search_result.trials
    ]
    return create_small_df(
        spark,
        rows,
        "impute_strategy string, max_depth int, n_rows bigint, fold_aucs array<double>,"
        " mean_auc double, is_best boolean",
    )


def tuned_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Register, tune, fit and save the full model, and return its logged train and test scores."""
    screening = Screening(spark, folder)
    workspace = Workspace.scratch(spark)
    grid = read_grid(presets.DEPTH_GRID)
    (model,) = train_models([screening.spec], screening.tables, workspace, grid)
    logged_scores = workspace.score_log.read(model.model_id)
    return logged_scores.select(
        *screening.keys, MODEL_ID, SPLIT, LABEL, *_PROBABILITIES
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each preprocessed feature's importance in the forest and its spread across trees."""
    return Screening(spark, folder).forest.importances(spark)


def class_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the class probabilities and net score for each current applicant."""
    screening = Screening(spark, folder)
    return predictions(screening.spec, screening.forest, screening.scoring)


def invite_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a binary classifier on earlier years and score held-out and current applications."""
    screening = Screening(spark, folder)
    binary_label = F.expr(f"IF({in_list_expr(LABEL, [INVITE])}, {LABEL}, 'decline')")
    labelled_df = checkpoint_df(screening.training.withColumn(LABEL, binary_label))
    is_training_year = F.col("application_year") < _FIRST_HELD_OUT_YEAR
    forest = Forest.fit(labelled_df.where(is_training_year), screening.task)
    scoring_df = labelled_df.where(~is_training_year).unionByName(
        screening.scoring, allowMissingColumns=True
    )
    return forest.score(
        scoring_df, [*screening.keys, LABEL], forest.score_columns([INVITE])
    )


def newly_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Import the logged current scores, then run incremental scoring twice with the latest model.

    Returns the rows appended by both runs. Scoring is idempotent, so the second run adds none.
    """
    screening = Screening(spark, folder)
    workspace = Workspace.scratch(spark)
    logged_scores = screening.tables["past_predictions"]
    workspace.current_scores.take_over(
        logged_scores.where(in_list_expr(SPLIT, [CURRENT])).drop(SPLIT, LABEL)
    )
    model_id = logged_scores.selectExpr(f"coalesce(max({MODEL_ID}), 1)").first()[0]
    workspace.models.save(screening.forest, model_id, screening.spec.algorithm_name)
    (first_run_df,) = score_with_saved_models(
        [screening.spec], [model_id], screening.tables, workspace
    )
    (second_run_df,) = score_with_saved_models(
        [screening.spec], [model_id], screening.tables, workspace
    )
    return first_run_df.union(second_run_df).select(
        *screening.keys, MODEL_ID, *_PROBABILITIES, "score"
    )


def saved_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a model per spec, score with the reloaded models, and return the score table."""
    tables = Tables.in_folder(spark, folder)
    workspace = Workspace.scratch(spark)
    specs = list(
        map(ModelSpec.from_file, (presets.SCREENING_FULL, presets.SCREENING_ACADEMIC))
    )
    trained_models = train_models(specs, tables, workspace, test_share=0)
    appended_scores = score_with_saved_models(
        specs, [model.model_id for model in trained_models], tables, workspace
    )
    algorithm_names = workspace.registry.entries().selectExpr(
        f"id AS {MODEL_ID}", "algorithm_name"
    )
    scores = (workspace.current_scores.read() or appended_scores[0]).join(
        algorithm_names, MODEL_ID
    )
    return scores.select(
        MODEL_ID, *specs[0].keys, "algorithm_name", *_PROBABILITIES, "score"
    )
