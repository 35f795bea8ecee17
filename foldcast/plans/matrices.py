"""Queries for the screening model's feature matrix and each preprocessing step."""

import logging

from pyspark.sql import DataFrame, SparkSession

from foldcast.modeling import matrix, split
from foldcast.modeling.classes import class_counts, decode_label_expr, encode_label
from foldcast.modeling.columns import infer_column_roles
from foldcast.modeling.imputer import Imputer
from foldcast.modeling.preparation import column_variances
from foldcast.modeling.vocabulary import Vocabulary
from foldcast.plans.applicants import LABEL, Screening
from foldcast.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


def cohort_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the application keys in the spec's cohorts, marked for training or prediction."""
    screening = Screening(spark, folder)
    return matrix.cohort_keys(screening.spec, screening.tables)


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort's labels joined to every feature table."""
    screening = Screening(spark, folder)
    n_rows = matrix.labelled_keys(screening.spec, screening.tables).count()
    log.info(
        "the matrix has %d rows and %d features", n_rows, len(screening.task.features)
    )
    return screening.training


def unscored_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Return eligible current applicants not yet scored by each logged model, with features."""
    screening = Screening(spark, folder)
    logged_scores = screening.tables["past_predictions"]
    return matrix.find_unscored_by_model(
        screening.scoring, logged_scores, screening.keys, split.CURRENT
    )


def restored_split(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct each logged model's train/test split, with features, labels and scores."""
    screening = Screening(spark, folder)
    logged_scores = screening.tables["past_predictions"]
    return matrix.restore_split(
        screening.training, logged_scores, screening.keys, LABEL
    )


def categorical_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Infer which features are categorical from their data types and values."""
    screening = Screening(spark, folder)
    return infer_column_roles(screening.training, screening.task.features)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly split the labelled cohort into train and test sets, stratified by class."""
    screening = Screening(spark, folder)
    labelled_df = matrix.labelled_keys(screening.spec, screening.tables)
    return split.stratified_split(labelled_df, screening.keys, LABEL)


def encoded_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each label as a class index and one-hot indicators, then decode the indicators."""
    screening = Screening(spark, folder)
    labelled_df = matrix.labelled_keys(screening.spec, screening.tables)
    classes = list(class_counts(labelled_df, LABEL))
    decoded_expr = f"string({decode_label_expr('indicators', classes)}) AS decoded"
    return encode_label(labelled_df, LABEL, classes).selectExpr("*", decoded_expr)


def hot_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload a vocabulary, then use it to one-hot encode the current applicants."""
    screening = Screening(spark, folder)
    vocabulary_path = new_scratch_path(spark, "layout")
    Vocabulary.fit(screening.training, screening.task.categorical).save(vocabulary_path)
    return Vocabulary.load(spark, vocabulary_path).hot_indicators(
        screening.scoring, screening.keys
    )


def filled_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return numeric features of training and current rows, imputed with the training means."""
    screening = Screening(spark, folder)
    imputer = Imputer.fit(screening.training, screening.task.numeric)
    return imputer.filled_cells(screening.training_and_scoring, screening.keys)


def variances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the variance of each encoded and imputed column, and whether it is retained."""
    screening = Screening(spark, folder)
    return column_variances(
        screening.training, screening.task.features, screening.task.categorical
    )
