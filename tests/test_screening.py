"""Tests for the held-out performance and invariants of the applicant screening models."""

import json
import logging
from pathlib import Path
from statistics import correlation, fmean, quantiles

import numpy as np
import pytest

from foldcast.jobs.models import TrainedModel, score_new_rows, score_with_saved_models
from foldcast.plans import explanations, models
from foldcast.plans.applicants import Screening
from foldcast.plans.sql import load_cross_check_sql
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    database,
    pairwise_auc,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def screening(spark, folder):
    return Screening(spark, folder)


@pytest.fixture(scope="module")
def exam(folder):
    """Non-null test scores keyed by (applicant_id, application_year)."""
    query = "SELECT applicant_id, application_year, test_score FROM applicant_academics"
    return {
        row[:2]: row[2]
        for row in database(folder).sql(query).fetchall()
        if row[2] is not None
    }


def key(row):
    return row.applicant_id, row.application_year


def assert_plausible_scores(scores, exam_scores):
    for row in scores:
        assert (
            row.predicted_hold + row.predicted_invite + row.predicted_reject
            == pytest.approx(1)
        )
        assert row.score == np.round(row.predicted_invite - row.predicted_reject, 2)
    pairs = [
        (row.predicted_invite, exam_scores[key(row)])
        for row in scores
        if key(row) in exam_scores
    ]
    assert correlation(*zip(*pairs)) > 0.3


def test_duplicate_spec_is_registered_with_new_id(spark, folder):
    first, second, third = sorted(models.registered_specs(spark, folder).collect())
    assert (first.id, second.id, third.id) == (1, 2, 3) and first[1:] == third[1:]
    assert (
        json.loads(second.algorithm_description)["algorithm_name"]
        == "screening_academic"
    )
    assert second.algorithm_details.startswith(
        '["form_version","gpa_science","gpa_total",'
    )
    assert [len(json.loads(row.algorithm_details)) for row in (first, second)] == [
        19,
        14,
    ]


def test_grid_search_selects_single_best_trial(spark, folder):
    trials = models.grid_trials(spark, folder).collect()
    (best,) = (row for row in trials if row.is_best)
    assert (
        len(trials) == 4 and best.mean_auc == max(row.mean_auc for row in trials) > 0.7
    )
    assert len(best.fold_aucs) == 5 and best.mean_auc == fmean(best.fold_aucs)


def test_tuned_model_meets_auc_threshold_on_test_split(spark, folder, screening):
    scores = models.tuned_model_scores(spark, folder).collect()
    held_out = [row for row in scores if row.split_name == "test"]
    assert sorted(map(key, scores)) == sorted(map(key, screening.training.collect()))
    assert {row.algorithm_id for row in scores} == {1} and len(held_out) == -(
        -len(scores) // 5
    )
    assert (
        pairwise_auc(
            (row.predicted_invite, row.outcome == "invite") for row in held_out
        )
        > 0.72
    )


def test_binary_model_meets_auc_threshold_on_later_years(spark, folder):
    rows = models.invite_probability(spark, folder).collect()
    assert {row.outcome for row in rows} == {"invite", "decline", None}
    assert min(row.application_year for row in rows) == 2017
    labeled_scores = [
        (row.predicted_invite, row.outcome == "invite") for row in rows if row.outcome
    ]
    assert pairwise_auc(labeled_scores) > 0.72


def test_feature_importances_cover_selected_columns(spark, folder):
    importances_df = models.feature_importance(spark, folder)
    expected_sql = f"SELECT column_name, feature FROM ({load_cross_check_sql('variances')}) WHERE kept"
    assert_matches_sql(
        importances_df.select("column_name", "feature"), expected_sql, folder
    )
    assert importances_df.where("column_name = 'test_score'").first().feature_rank <= 4


def test_every_current_applicant_gets_class_probabilities(
    spark, folder, screening, exam
):
    scores = models.class_probabilities(spark, folder).collect()
    assert len(scores) == screening.scoring.count()
    assert_plausible_scores(scores, exam)


def test_incremental_scoring_adds_only_unscored_applicants(spark, folder, exam):
    new_scores_df = models.newly_scored(spark, folder)
    expected_sql = f"""
        SELECT applicant_id, application_year, algorithm_id
        FROM ({load_cross_check_sql("unscored_applicants")})
        WHERE algorithm_id = (SELECT max(algorithm_id) FROM past_predictions)
    """
    assert_matches_sql(
        new_scores_df.select(new_scores_df.columns[:3]), expected_sql, folder
    )
    assert_plausible_scores(new_scores_df.collect(), exam)


def test_each_saved_model_scores_its_own_cohorts(spark, folder, exam):
    scores_df = models.saved_model_scores(spark, folder)
    expected_sql = """
        SELECT algorithm_id, applicant_id, application_year, algorithm_name
        FROM applicants
        JOIN (VALUES (1, 'screening_full', 'early'), (2, 'screening_academic', 'transfer'))
            AS specs(algorithm_id, algorithm_name, other) ON cohort IN ('regular', other)
        WHERE fit_or_predict = 'predict' AND is_eligible
    """
    assert_matches_sql(scores_df.select(scores_df.columns[:4]), expected_sql, folder)
    for model_id in (1, 2):
        assert_plausible_scores(
            scores_df.where(f"algorithm_id = {model_id}").collect(), exam
        )


def test_partial_scoring_run_resumes_without_duplicates(screening, workspace, caplog):
    table = workspace.current_scores
    model = TrainedModel(7, screening.forest)
    applicants_df = screening.tables["applicants"]
    partial_tables = screening.tables.replacing(
        {"applicants": applicants_df.where("age < 23")}
    )
    score_new_rows(screening.spec, partial_tables, model, table)
    score_new_rows(screening.spec, screening.tables, model, table)
    written_paths = sorted(Path(table.folder).rglob("*"))
    with caplog.at_level(logging.INFO, "foldcast"):
        assert score_new_rows(screening.spec, screening.tables, model, table).isEmpty()
    assert (
        "nothing new" in caplog.text
        and sorted(Path(table.folder).rglob("*")) == written_paths
    )
    expected_df = screening.scoring.select(screening.keys)
    assert collect_sorted_rows(
        table.read(7).select(screening.keys)
    ) == collect_sorted_rows(expected_df)


def test_unknown_model_fails_before_writing_scores(screening, workspace):
    workspace.models.save(screening.forest, 1, "first")
    with pytest.raises(FileExistsError):
        workspace.models.save(screening.forest, 1, "second")
    with pytest.raises(LookupError, match="no model 11"):
        score_with_saved_models(
            [screening.spec] * 2, [1, 11], screening.tables, workspace
        )
    with pytest.raises(ValueError, match="paired"):
        score_with_saved_models([screening.spec] * 2, [1], screening.tables, workspace)
    assert workspace.current_scores.read() is None


def test_first_neighbour_is_the_original_application(spark, folder, screening):
    neighbours_df = explanations.scored_neighbours(spark, folder)
    counts_df = (
        neighbours_df.where("predicted_invite BETWEEN 0 AND 1")
        .groupBy(*screening.keys)
        .count()
    )
    assert collect_sorted_rows(counts_df.select("count").distinct()) == [(100,)]
    feature_exprs = (
        f"feature_values[{n}] AS {name}"
        for n, name in enumerate(screening.task.features)
    )
    expected_sql = f"""
        SELECT * FROM ({load_cross_check_sql("numeric_applications")})
        ANTI JOIN ({load_cross_check_sql("training_matrix")}) USING (applicant_id, application_year)
    """
    originals_df = neighbours_df.where("neighbour = 0").selectExpr(
        *screening.keys, *feature_exprs
    )
    assert_matches_sql(originals_df, expected_sql, folder)


def test_high_test_score_has_positive_weight_in_invite_explanations(
    spark, folder, screening, exam
):
    rows = explanations.invite_explanations(spark, folder).collect()
    assert len(rows) == 5 * screening.scoring.count()
    upper_quartile = quantiles(exam.values())[-1]
    high_score_keys = {
        key(row) for row in rows if exam.get(key(row), 0) > upper_quartile
    }
    positive_weight_keys = {
        key(row) for row in rows if row.feature == "test_score" and row.weight > 0
    }
    assert len(high_score_keys & positive_weight_keys) >= 0.8 * len(high_score_keys) > 0
