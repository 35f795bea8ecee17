"""Queries for each step of explaining the screening model's invite score."""

from pyspark.sql import DataFrame, SparkSession

from foldcast.concurrency import run_concurrently
from foldcast.explain.background import Background, Quartiles, to_numeric_features
from foldcast.explain.neighbours import (
    feature_values,
    score_feature_values,
    with_neighbours,
)
from foldcast.explain.surrogate import compute_local_weights, select_top_features
from foldcast.modeling.forest import Forest, TrainingSet
from foldcast.modeling.imputer import Imputer
from foldcast.modeling.preparation import Preprocessor
from foldcast.modeling.trees import DEFAULT_HYPERPARAMETERS
from foldcast.modeling.vocabulary import build_level_table
from foldcast.plans.applicants import INVITE, Screening

_NEIGHBOURS_SHOWN = 100


def training_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the levels, codes and training frequencies of each categorical feature."""
    screening = Screening(spark, folder)
    return build_level_table(screening.training, screening.task.categorical)


def numeric_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Convert training and current rows to numeric features by mean imputation and encoding."""
    screening = Screening(spark, folder)
    task = screening.task
    preprocessor = Preprocessor.fit(screening.training, task.features, task.categorical)
    return to_numeric_features(screening.training_and_scoring, preprocessor)


def quartile_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training distribution of each numeric feature, binned by exact quartiles."""
    screening = Screening(spark, folder)
    imputer = Imputer.fit(screening.training, screening.task.numeric)
    return Quartiles.fit(screening.training, imputer).bins().drop("lowest", "highest")


def scored_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Generate 100 neighbours for each current application and score them with the forest."""
    screening = Screening(spark, folder)
    forest, background = _fit_forest_and_background(screening)
    features_df = feature_values(screening.scoring, screening.keys, forest)
    neighbours = with_neighbours(
        features_df, screening.keys, background, _NEIGHBOURS_SHOWN
    )
    return score_feature_values(neighbours, forest, forest.score_columns([INVITE]))


def invite_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five features that contribute most to each current applicant's invite score."""
    screening = Screening(spark, folder)
    forest, background = _fit_forest_and_background(screening)
    weights = compute_local_weights(
        screening.scoring, screening.keys, forest, background, INVITE
    )
    return select_top_features(weights, screening.keys)


def _fit_forest_and_background(screening: Screening) -> tuple[Forest, Background]:
    training_df = screening.kept_training
    training_set = TrainingSet.prepare(
        training_df, screening.task, DEFAULT_HYPERPARAMETERS
    )
    return run_concurrently(
        training_df.sparkSession,
        lambda: training_set.grow(DEFAULT_HYPERPARAMETERS),
        lambda: Background.fit(training_df, training_set.preparation),
    )
