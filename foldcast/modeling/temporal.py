"""Walk-forward validation. Randomly splitting panel data would leak customers across the split."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.concurrency import map_concurrently
from foldcast.evaluation.metrics import rank_scores, roc_auc
from foldcast.folds import Calendar
from foldcast.functions.sql_text import literal
from foldcast.modeling.forest import (
    OUTCOME,
    TaskSpec,
    TrainingSet,
    repartition_deterministically,
    training_partition_count,
)
from foldcast.modeling.trees import DEFAULT_HYPERPARAMETERS, Hyperparameters
from foldcast.operators.bounded import create_small_df


def walk_forward_validate(
    panel: DataFrame,
    task: TaskSpec,
    date_column: str,
    calendar: Calendar,
    horizon_days: int,
    params: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """For each date, fit on the rows whose label was known by then and score that date's rows.

    Args:
        panel: Materialized or checkpointed panel data with a boolean label.
        task: The task spec describing the panel's columns.
        date_column: The column holding the as-of date of each row's features.
        calendar: The validation dates.
        horizon_days: The number of days until a row's label is known.
        params: The hyperparameters for every fit. Preprocessing is also fitted on training rows only.

    Returns:
        One row per `validation_date` with the row and positive counts of the training and
        validation sets, and `auc`, which is null if either set is missing a class.
    """
    spark = panel.sparkSession
    train_filters = {
        day: f"{date_column} <= {literal(day - timedelta(horizon_days))}"
        for day in calendar
    }
    validation_filters = {day: f"{date_column} = {literal(day)}" for day in calendar}
    count_exprs = (
        f"array(count_if({filters[day]}), count_if({filters[day]} AND {task.label}))"
        for day in calendar
        for filters in (train_filters, validation_filters)
    )
    counts_iter = iter(panel.selectExpr(*count_exprs).first())
    counts = {day: (next(counts_iter), next(counts_iter)) for day in calendar}
    usable_dates = [
        day
        for day in calendar
        if all(0 < n_positive < n_rows for n_rows, n_positive in counts[day])
    ]
    panel = repartition_deterministically(
        panel, task, training_partition_count(panel, task)
    )

    def fit_and_score(day: date) -> DataFrame:
        fold_df = panel.where(f"{train_filters[day]} OR {validation_filters[day]}")
        training_set = TrainingSet.prepare(
            fold_df, task, params, validation_filters[day]
        )
        return training_set.held_out_scores(params, {"score": True}).withColumn(
            "day", F.lit(day)
        )

    aucs = {}
    if usable_dates:
        scored_df = reduce(
            DataFrame.union, map_concurrently(spark, fit_and_score, usable_dates)
        )
        auc_df = roc_auc(rank_scores(scored_df, ["day"], "score", OUTCOME), ["day"])
        aucs = dict(auc_df.select("day", "auc").collect())
    return create_small_df(
        spark,
        [(day, *counts[day][0], *counts[day][1], aucs.get(day)) for day in calendar],
        f"validation_date date, n_train bigint, n_train_{task.label} bigint,"
        f" n_valid bigint, n_valid_{task.label} bigint, auc double",
    )
