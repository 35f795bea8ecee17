"""Tests for forest training, grid search and explanations on synthetic data with a known signal."""

import re
from collections import Counter
from dataclasses import replace
from datetime import date
from itertools import batched

import numpy as np
import pytest
from pyspark import SparkContext

from foldcast import Calendar
from foldcast.explain.background import Background
from foldcast.explain.neighbours import (
    feature_values,
    score_feature_values,
    with_neighbours,
)
from foldcast.explain.surrogate import (
    compute_local_weights,
    select_top_features,
    top_reason,
)
from foldcast.modeling import vocabulary
from foldcast.modeling.forest import Forest, TaskSpec, TrainingSet
from foldcast.modeling.search import SCORERS, expand_grid, run_grid_search
from foldcast.modeling.temporal import walk_forward_validate
from foldcast.modeling.trees import Hyperparameters
from tests.support import (
    column_names,
    fail_first_task_attempt,
    pairwise_auc,
    get_physical_plan,
    collect_sorted_rows,
)

TASK = TaskSpec(["id"], "label", ["noise", "signal", "colour", "unknown"], ["colour"])
SMALL_FOREST_SETTINGS = Hyperparameters(n_trees=8, max_depth=3, feature_subset="all")


def make_synthetic_df(spark, start, end):
    """Generate rows whose label is true when `signal` is at least 75 and `colour` is not red."""
    return spark.range(start, end).selectExpr(
        "id",
        "nullif(pmod(hash(id, 1), 10), 0) AS noise",
        "pmod(hash(id, 2), 100) AS signal",
        "get(array('red', 'green', 'blue', 'blue', 'blue'), pmod(hash(id, 3), 6)) AS colour",
        "double(NULL) AS unknown",
        "signal >= 75 AND NOT colour <=> 'red' AS label",
    )


@pytest.fixture(scope="module")
def training(spark):
    return make_synthetic_df(spark, 0, 600)


@pytest.fixture(scope="module")
def unseen(spark):
    return make_synthetic_df(spark, 600, 800)


@pytest.fixture(scope="module")
def forest(training):
    return Forest.fit(training, TASK, SMALL_FOREST_SETTINGS)


@pytest.fixture(scope="module")
def background(training, forest):
    return Background.fit(training, forest.preparation)


def test_forest_learns_signal(spark, forest, unseen):
    scores_df = forest.score(unseen, ["label"])
    assert scores_df.columns == ["label", "predicted_True"]
    assert pairwise_auc(row[::-1] for row in scores_df.collect()) > 0.97
    importances = forest.importances(spark).collect()
    assert [row.column_name for row in importances[:2]] == ["signal", "colour_red"]
    assert sum(row.importance for row in importances) == pytest.approx(1)


def test_reloaded_forest_scores_identically(spark, forest, unseen, tmp_path):
    location = str(tmp_path / "model")
    assert not Forest.is_saved(spark, location)
    forest.save(spark, location)
    reloaded = Forest.load(spark, location)
    assert (reloaded.classes, reloaded.settings) == (
        [False, True],
        SMALL_FOREST_SETTINGS,
    )
    assert collect_sorted_rows(reloaded.score(unseen, ["id"])) == collect_sorted_rows(
        forest.score(unseen, ["id"])
    )


def test_fit_is_deterministic_across_partitioning_and_task_retries(
    forest, training, unseen
):
    refitted = Forest.fit(
        fail_first_task_attempt(training.repartition(3)), TASK, SMALL_FOREST_SETTINGS
    )
    assert collect_sorted_rows(refitted.score(unseen, ["id"])) == collect_sorted_rows(
        forest.score(unseen, ["id"])
    )


@pytest.mark.parametrize("feature", ["unknown", "colour"])
def test_single_class_and_single_feature_produce_scores_and_weights(training, feature):
    task = TaskSpec(
        ["id"],
        "label",
        [feature],
        [name for name in TASK.categorical if name == feature],
    )
    model = Forest.fit(training.where("label"), task, SMALL_FOREST_SETTINGS)
    scores_df = model.score(training, [], {"no": False, "yes": True})
    assert collect_sorted_rows(scores_df.distinct()) == [(0.0, 1.0)]
    background = Background.fit(training, model.preparation)
    weights_df = compute_local_weights(training, ["id"], model, background, True)
    assert collect_sorted_rows(top_reason(weights_df, []).distinct()) == [(None,)]


def test_holdout_rows_do_not_leak_into_preprocessing(training):
    shifted_df = training.selectExpr(
        "* EXCEPT (colour, unknown)",
        "IF(id < 50, 'pink', colour) AS colour",
        "IF(id < 50, id, NULL) AS unknown",
    )
    training_set = TrainingSet.prepare(
        shifted_df, TASK, SMALL_FOREST_SETTINGS, held_out="id < 50"
    )
    assert not {"unknown", "colour_pink"} & set(column_names(training_set.preparation))
    assert (
        training_set.held_out_scores(SMALL_FOREST_SETTINGS, {"score": True}).count()
        == 50
    )
    with pytest.raises(ValueError, match="no labelled rows"):
        TrainingSet.prepare(training, TASK, SMALL_FOREST_SETTINGS, held_out="true")


def test_expand_grid_ignores_unknown_steps_and_rejects_unknown_params():
    param_grid = {
        "imputer": {"strategy": ["mean", "median"]},
        "randomforestclassifier": {"max_depth": [4, None]},
        "svc": {"C": [1, 2, 3]},
    }
    assert {
        (params.impute_strategy, params.max_depth) for params in expand_grid(param_grid)
    } == {(strategy, depth) for strategy in ("mean", "median") for depth in (4, 30)}
    assert expand_grid({}) == [Hyperparameters()]
    with pytest.raises(ValueError, match="depth"):
        expand_grid({"randomforestclassifier": {"depth": [4]}})


@pytest.mark.parametrize("scorer", ["roc_auc", "accuracy"])
def test_grid_search_prefers_deeper_trees_over_underfit_stumps(training, scorer):
    grid = [replace(SMALL_FOREST_SETTINGS, max_depth=1), SMALL_FOREST_SETTINGS]
    result = run_grid_search(training, TASK, grid, n_folds=2, scorer=SCORERS[scorer])
    stump_trial, deeper_trial = result.trials
    assert (
        len(deeper_trial.fold_scores) == 2
        and stump_trial.mean_score < deeper_trial.mean_score <= 1
    )
    assert (result.forest.settings, result.n_rows) == (SMALL_FOREST_SETTINGS, 600)


def test_walk_forward_validation_trains_only_on_earlier_dates(training):
    # Labels are inverted on the last date, and the first date has no positive labels.
    panel_df = training.selectExpr(
        "* EXCEPT (label)",
        "date_add(DATE'2018-01-07', int(id DIV 150 * 7)) AS day",
        "id >= 150 AND label <> (id >= 450) AS label",
    )
    dates = Calendar.ending("2018-01-28", 3)
    actual = collect_sorted_rows(
        walk_forward_validate(panel_df, TASK, "day", dates, 7, SMALL_FOREST_SETTINGS)
    )
    assert [(row[0], row[1], row[3]) for row in actual] == [
        (date(2018, 1, 7 + 7 * weeks), 150 * weeks, 150) for weeks in (1, 2, 3)
    ]
    undefined_score, normal_score, inverted_score = (row[-1] for row in actual)
    assert undefined_score is None and normal_score > 0.85 and inverted_score < 0.15


def test_neighbours_follow_training_distributions(forest, background, training, unseen):
    features_df = feature_values(unseen, ["id"], forest)
    neighbours_df = with_neighbours(features_df, ["id"], background, 60)
    scored_rows = score_feature_values(neighbours_df, forest, {"score": True}).collect()
    original_scores = {row.id: row.score for row in scored_rows if row.neighbour == 0}
    assert original_scores == dict(forest.score(unseen, ["id"]).collect())

    samples = np.array([row.feature_values for row in scored_rows if row.neighbour > 0])
    noise, signal, colour, unknown = samples.T
    assert len(np.unique(samples, axis=0)) == len(samples) == 200 * 59
    assert 0 <= signal.min() and signal.max() <= 99 and not unknown.any()
    assert abs(np.corrcoef(noise, signal)[0, 1]) < 0.05
    quartile_frequencies = np.bincount(
        np.searchsorted(background.cuts["signal"], signal)
    ) / len(samples)
    assert quartile_frequencies == pytest.approx([0.25] * 4, abs=0.03)
    colour_counts = Counter(row.colour or "nan" for row in training.collect())
    colour_frequencies = [colour_counts[name] / 600 for name in sorted(colour_counts)]
    assert np.bincount(colour.astype(int)) / len(samples) == pytest.approx(
        colour_frequencies, abs=0.02
    )

    single_id_df = with_neighbours(
        features_df.where("id = 700").coalesce(1), ["id"], background, 60
    )
    assert collect_sorted_rows(single_id_df) == collect_sorted_rows(
        neighbours_df.where("id = 700")
    )


def assert_weights_fit_own_neighbours(df, forest, background):
    weights_by_id = dict(
        compute_local_weights(df, ["id"], forest, background, True).collect()
    )
    neighbours_df = with_neighbours(
        feature_values(df, ["id"], forest), ["id"], background, 501
    )
    scored = score_feature_values(neighbours_df, forest, {"score": True})
    cells_expr = f"{background.cells('feature_values')} AS cells"
    scored = sorted(scored.selectExpr("*", cells_expr).collect())
    assert len(scored) == 501 * len(weights_by_id) == 501 * df.count()
    for neighbourhood in batched(scored, 501):
        # Solve the ridge regression as ordinary least squares with one penalty row per feature.
        same_bin = (
            np.array([row.cells for row in neighbourhood]) == neighbourhood[0].cells
        )
        sqrt_weights = np.sqrt(np.exp(-(~same_bin).sum(axis=1) / 18))
        n_features = same_bin.shape[1]
        design_matrix = (
            np.column_stack([same_bin, np.ones(501)]) * sqrt_weights[:, None]
        )
        target = np.concatenate(
            [[row.score for row in neighbourhood] * sqrt_weights, np.zeros(n_features)]
        )
        expected = np.linalg.lstsq(
            np.vstack([design_matrix, np.eye(n_features, n_features + 1)]), target
        )[0]
        actual = [entry.weight for entry in weights_by_id[neighbourhood[0].id]]
        assert actual == pytest.approx(expected[:-1], abs=1e-10)
    return [tuple(row.feature_values) for row in scored if row.neighbour]


def test_local_weights_match_ridge_regression_on_unique_neighbours(
    forest, background, unseen
):
    samples = assert_weights_fit_own_neighbours(
        unseen.where("id < 700"), forest, background
    )
    assert len(set(samples)) == 100 * 500
    plan = get_physical_plan(
        compute_local_weights(unseen, ["id"], forest, background, True)
    ).split("\n\n")[0]
    assert not re.search("Exchange|Sort", plan[: plan.index("Generate")])


@pytest.mark.parametrize(
    "broadcast_levels", [250_000, 10], ids=["broadcast", "shuffled"]
)
def test_forest_handles_high_cardinality_categorical(
    spark, monkeypatch, tmp_path, broadcast_levels
):
    monkeypatch.setattr(vocabulary, "BROADCAST_LEVELS", broadcast_levels)
    df = spark.range(2600).selectExpr(
        "id", "string(least(id, 2100)) AS town", "id > 2100 AS label"
    )
    Forest.fit(
        df, TaskSpec(["id"], "label", ["town"], ["town"]), SMALL_FOREST_SETTINGS
    ).save(spark, str(tmp_path))
    model = Forest.load(spark, str(tmp_path))
    importances = model.importances(spark).orderBy("feature_rank").collect()
    assert [row.feature_rank for row in importances] == list(range(1, 2102))
    assert importances == sorted(
        importances, key=lambda row: (-row.importance, row.column_name)
    )
    assert importances[0].column_name == "town_2100"
    background = Background.fit(df, model.preparation)
    assert_weights_fit_own_neighbours(df.where("id % 500 = 0"), model, background)


def test_explanations_rank_signal_first_regardless_of_other_rows(
    forest, background, unseen
):
    def explain_rows(condition):
        return compute_local_weights(
            unseen.where(condition), ["id"], forest, background, True
        )

    weights_df = explain_rows("signal > 80 AND label")
    assert collect_sorted_rows(top_reason(weights_df, []).distinct()) == [("signal",)]
    top_features = collect_sorted_rows(select_top_features(weights_df, ["id"], count=4))
    assert {(rank, name) for _, rank, name, _ in top_features if rank in (1, 4)} == {
        (1, "signal"),
        (4, "unknown"),
    }
    single_id_df = select_top_features(
        explain_rows(f"id = {top_features[0][0]}"), ["id"], count=4
    )
    assert collect_sorted_rows(single_id_df) == top_features[:4]


def count_trees(forest):
    return sum(len(ensemble.trees) for ensemble in forest.trees.ensembles)


@pytest.mark.parametrize("rates", [(20, 40), (25, 45), (55, 75)])
def test_binary_scores_are_calibrated_for_either_majority_class(spark, rates):
    df = spark.range(8000).selectExpr(
        "id", "int(id DIV 4000) AS signal", f"id % 100 < array{rates}[signal] AS label"
    )
    model = Forest.fit(df, TaskSpec(["id"], "label", ["signal"], []))
    predicted_rates = [
        100 * risk
        for _, risk in collect_sorted_rows(model.score(df, ["signal"]).distinct())
    ]
    assert predicted_rates == pytest.approx(rates, abs=1) and count_trees(model) == 20


def test_entropy_impurity_is_applied_or_rejected_if_unsupported(training):
    entropy_settings = replace(SMALL_FOREST_SETTINGS, impurity="entropy")
    with pytest.raises(ValueError, match="entropy"):
        Forest.fit(training, TASK, entropy_settings)
    multiclass_df = training.selectExpr(
        "* EXCEPT (label)", "least(id % 20, 2) AS label"
    )
    for df, learner in ((training, "joint"), (multiclass_df, "auto")):
        model = Forest.fit(df, TASK, replace(entropy_settings, learner=learner))
        assert (
            model.trees.model.getImpurity() == "entropy"
            and count_trees(model) == SMALL_FOREST_SETTINGS.n_trees
        )


def test_max_training_rows_limits_tree_training_but_not_preprocessing(
    forest, training, unseen
):
    sampled_forest = Forest.fit(
        training, TASK, replace(SMALL_FOREST_SETTINGS, max_training_rows=40)
    )
    assert sampled_forest.preparation.imputer.fills == forest.preparation.imputer.fills
    assert collect_sorted_rows(
        sampled_forest.score(unseen, ["id"])
    ) != collect_sorted_rows(forest.score(unseen, ["id"]))


def test_fit_is_independent_of_default_parallelism(monkeypatch, training, unseen):
    monkeypatch.setattr("foldcast.modeling.forest._MIN_PARTITION_CELLS", 100)
    scores = []
    for cores in (2, 16):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        scores.append(
            collect_sorted_rows(Forest.fit(training, TASK).score(unseen, ["id"]))
        )
    assert scores[0] == scores[1]


def test_grid_search_checkpoints_matrix_once(monkeypatch, training):
    checkpointed_columns = []
    original_checkpoint = type(training).checkpoint

    def spy_checkpoint(df):
        checkpointed_columns.append(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(type(training), "checkpoint", spy_checkpoint)
    run_grid_search(training, TASK, [SMALL_FOREST_SETTINGS], n_folds=3)
    assert (
        sum(
            not {"signal", "_vector"}.isdisjoint(columns)
            for columns in checkpointed_columns
        )
        == 1
    )


@pytest.mark.parametrize("usual", ["'stays'", "IF(id % 7 = 0, 'pauses', 'stays')"])
def test_minority_class_is_ranked_even_if_never_most_likely(spark, tmp_path, usual):
    df = spark.range(4000).selectExpr(
        "id",
        "id DIV 2000 AS signal",
        f"IF(id % 100 < IF(signal = 1, 20, 2), 'leaves', {usual}) AS label",
    )
    model = Forest.fit(
        df,
        TaskSpec(["id"], "label", ["signal"], []),
        Hyperparameters(learner="by_class"),
    )
    risk_by_signal = dict(
        model.score(df, ["signal"], {"risk": "leaves"}).distinct().collect()
    )
    assert (
        risk_by_signal == pytest.approx({0: 0.02, 1: 0.2}, abs=0.01)
        and count_trees(model) == 20
    )
    assert model.importances(spark).first().importance == 1
    model.save(spark, str(tmp_path))
    reloaded = Forest.load(spark, str(tmp_path))
    assert collect_sorted_rows(reloaded.score(df, ["id"])) == collect_sorted_rows(
        model.score(df, ["id"])
    )


def test_edge_case_column_and_class_names_work_end_to_end(training):
    column_mapping = {
        "noise": "value",
        "signal": "test.score",
        "colour": "eye `colour`",
        "unknown": "fold",
    }
    label_expr = "IF(label, 'on hold', 'no.') AS `the label`"
    df = training.selectExpr("* EXCEPT (label)", label_expr).withColumnsRenamed(
        column_mapping
    )
    task = TaskSpec(
        ["id"], "the label", list(column_mapping.values()), [column_mapping["colour"]]
    )
    model = run_grid_search(df, task, [SMALL_FOREST_SETTINGS], n_folds=2).forest
    assert "fold" not in model.preparation.imputer.fills
    assert model.score(df, ["id"]).columns == ["id", "predicted_on hold"]
    background = Background.fit(df, model.preparation)
    on_hold_df = df.where("`test.score` > 80 AND `the label` = 'on hold'")
    weights_df = compute_local_weights(on_hold_df, ["id"], model, background, "on hold")
    assert collect_sorted_rows(top_reason(weights_df, []).distinct()) == [
        ("test.score",)
    ]


def test_score_rejects_missing_feature_column(forest, unseen):
    with pytest.raises(ValueError, match="signal"):
        forest.score(unseen.drop("signal"), ["id"])


def test_score_passes_through_feature_columns_unchanged(forest, unseen):
    passthrough_df = forest.score(unseen, ["id", "colour", "noise"]).drop(
        "predicted_True"
    )
    assert collect_sorted_rows(passthrough_df) == collect_sorted_rows(
        unseen.select("id", "colour", "noise")
    )
