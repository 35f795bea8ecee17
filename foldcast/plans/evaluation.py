"""Queries that evaluate the models in the score log."""

from pyspark.sql import DataFrame, SparkSession

from foldcast.evaluation import metrics, sketches
from foldcast.functions.sql_text import in_list_expr
from foldcast.jobs.reports import write_evaluation
from foldcast.modeling.classes import net_score, score_column
from foldcast.modeling.registry import MODEL_ID
from foldcast.modeling.split import CURRENT, SPLIT, TEST, TRAIN
from foldcast.plans.applicants import CLASSES, INVITE, LABEL
from foldcast.sources.tables import Tables
from foldcast.workspace import Workspace

_KEYS = [MODEL_ID, "applicant_id", "application_year"]
_SCORE = score_column(INVITE)
_IS_INVITED = in_list_expr(LABEL, [INVITE])


def net_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rounded net scores for current rows: invite minus reject, and minus all others."""
    return _read_logged_scores(spark, folder, CURRENT).select(
        *_KEYS,
        net_score(INVITE, "reject").alias("score"),
        net_score(INVITE).alias("binary_score")
    )


def top_tenth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's current scores, flagging those above its exact top-decile cutoff."""
    current_scores = _read_logged_scores(spark, folder, CURRENT).select(*_KEYS, _SCORE)
    flagged_df = metrics.flag_top_k(current_scores, [MODEL_ID], _SCORE, k=10)
    return flagged_df.selectExpr("* EXCEPT (flagged)", "int(flagged) AS flagged")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix for each model and split."""
    scores = _read_logged_scores(spark, folder, TRAIN, TEST)
    return metrics.confusion_matrix(scores, [MODEL_ID, SPLIT], LABEL, CLASSES)


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and population share at each model's distinct test scores."""
    return metrics.precision_recall_curve(_rank_test_scores(spark, folder), [MODEL_ID])


def precision_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's precision and recall in the top k percent of test scores."""
    ranked_scores = _rank_test_scores(spark, folder)
    metrics_at_k = metrics.precision_at(
        ranked_scores, [MODEL_ID], [1, 5, 10, 20, 50, 100]
    )
    return metrics_at_k.withColumnRenamed("k", "k_percent")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact test ROC AUC per model, application year and class."""
    test_scores = _read_logged_scores(spark, folder, TEST)
    return metrics.class_aucs(
        test_scores, [MODEL_ID, "application_year"], LABEL, CLASSES
    )


def evaluation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the metric tables for each model and split, and return their summary."""
    logged_scores = Tables.in_folder(spark, folder)["past_predictions"]
    return write_evaluation(
        logged_scores, Workspace.scratch(spark), LABEL, CLASSES, INVITE
    )


def estimated_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate score cutoffs for the top k percent of current applicants per model."""
    current_scores = _read_logged_scores(spark, folder, CURRENT)
    cutoffs = sketches.approx_cutoffs(
        current_scores, [MODEL_ID], _SCORE, [1, 5, 10, 20, 50]
    )
    return cutoffs.withColumnRenamed("k", "k_percent")


def estimated_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate ROC AUC for each model and split."""
    labelled_scores = metrics.filter_labelled_scores(
        _read_logged_scores(spark, folder, TRAIN, TEST), LABEL, [_SCORE]
    )
    return sketches.approx_roc_auc(
        labelled_scores, [MODEL_ID, SPLIT], _SCORE, _IS_INVITED
    )


def _read_logged_scores(spark: SparkSession, folder: str, *splits: str) -> DataFrame:
    return Tables.in_folder(spark, folder)["past_predictions"].where(
        in_list_expr(SPLIT, splits)
    )


def _rank_test_scores(spark: SparkSession, folder: str) -> DataFrame:
    labelled_scores = metrics.filter_labelled_scores(
        _read_logged_scores(spark, folder, TEST), LABEL, [_SCORE]
    )
    return metrics.rank_scores(labelled_scores, [MODEL_ID], _SCORE, _IS_INVITED)
