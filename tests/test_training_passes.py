"""Tests that training data preparation avoids redundant computation and shuffles."""

import re
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import functions as F

from foldcast import FoldPlan
from foldcast.jobs.churn import log_held_out_scores
from foldcast.jobs.snapshots import FeatureSet
from foldcast.modeling.forest import TrainingSet
from foldcast.modeling.registry import ScoreTable
from foldcast.modeling.trees import grow_trees
from foldcast.modeling.vocabulary import Vocabulary
from tests.support import get_physical_plan, collect_sorted_rows
from tests.test_forest import SMALL_FOREST_SETTINGS, TASK, make_synthetic_df


def test_fit_assembles_each_vector_once(spark):
    assembled_count = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row():
        assembled_count.add(1)
        return True

    training_set = TrainingSet.prepare(
        make_synthetic_df(spark, 0, 300), TASK, SMALL_FOREST_SETTINGS
    )
    replace(
        training_set,
        vectors=training_set.vectors.where(count_row.asNondeterministic()()),
    ).grow(SMALL_FOREST_SETTINGS)
    assert assembled_count.value == 300


def test_score_logging_persists_vectors_only_during_training(
    spark, workspace, monkeypatch
):
    fit_calls = []

    def spy_grow_trees(vectors_df, *args):
        fit_calls.append((vectors_df, vectors_df.storageLevel))
        return grow_trees(vectors_df, *args)

    def extract(calendar):
        df = spark.range(60).selectExpr("id AS internal_user_id", "id % 7 AS n_boxes")
        return df.select(calendar.each_date(), "*").where(
            "internal_user_id > day(as_of_date)"
        )

    monkeypatch.setattr("foldcast.modeling.forest.grow_trees", spy_grow_trees)
    folds = FoldPlan("2018-01-28", n_folds=1)
    log_held_out_scores(
        FeatureSet(extract, {}), workspace, folds, SMALL_FOREST_SETTINGS
    )
    ((vectors_df, training_storage_level),) = fit_calls
    assert (training_storage_level, vectors_df.storageLevel) == (
        StorageLevel.DISK_ONLY,
        StorageLevel.NONE,
    )


def test_score_logging_joins_labels_without_shuffling_features(
    spark, workspace, without_broadcasts, monkeypatch
):
    plans, original_append = [], ScoreTable.append

    def spy_append(table, scores, model_id):
        plans.append(get_physical_plan(scores))
        original_append(table, scores, model_id)

    def extract(calendar):
        df = spark.range(60).selectExpr("id AS internal_user_id", "id % 7 AS n_boxes")
        return df.select(calendar.each_date(), "*").where(
            "internal_user_id > day(as_of_date)"
        )

    monkeypatch.setattr(ScoreTable, "append", spy_append)
    folds = FoldPlan("2018-01-28", n_folds=1)
    log_held_out_scores(
        FeatureSet(extract, {}), workspace, folds, SMALL_FOREST_SETTINGS
    )
    outcome_counts_df = (
        workspace.churn_log.read().groupBy("split_name").pivot("outcome").count()
    )
    assert collect_sorted_rows(outcome_counts_df) == [("test", 31, 7), ("train", 38, 7)]
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", *plans)
    assert shuffle_inputs and not any(
        "n_boxes" in columns for columns in shuffle_inputs
    )


def test_vocabulary_encodes_categories_without_higher_order_functions(spark):
    df = spark.range(4).selectExpr(
        "id", "get(array('b', 'a', 'unseen'), int(id)) AS city"
    )
    encoded_df = Vocabulary.fit(df.where("id < 2"), ["city"]).encode(df)
    assert collect_sorted_rows(encoded_df) == [(0, 1), (1, 0), (2, None), (3, 2)]
    assert "lambdafunction" not in get_physical_plan(encoded_df)
