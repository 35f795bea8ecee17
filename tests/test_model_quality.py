"""Quality thresholds for the customer models, checked on data large enough for reliable metrics."""

from pathlib import Path
from statistics import fmean

import pytest

from foldcast import Calendar, Tables
from foldcast.folds import INPUT_DATE
from foldcast.jobs import churn
from foldcast.jobs.snapshots import FeatureSet
from foldcast.modeling.forest import Forest
from foldcast.modeling.temporal import walk_forward_validate
from foldcast.plans.churn import propensities
from foldcast.plans.dates import TRAINING_FOLDS, VALIDATION_FOLDS
from foldcast.population import snapshot_members
from foldcast.sources.scratch import checkpoint_df
from foldcast.workspace import Workspace
from tests.support import get_data_dir, pairwise_auc, collect_sorted_rows


@pytest.fixture(scope="module")
def tables(spark):
    return Tables.in_folder(spark, get_data_dir("sf0.1"))


@pytest.fixture(scope="module")
def home(spark):
    """Workspace shared by all tests in this module, so each snapshot is computed only once."""
    return Workspace.scratch(spark)


@pytest.fixture(scope="module")
def panel(tables, home):
    return checkpoint_df(
        churn.prepare_panel(FeatureSet.built_in(tables), home, VALIDATION_FOLDS)
    )


def test_churn_model_meets_auc_threshold_on_next_week_churn(tables, home):
    run = churn.train_and_score(FeatureSet.built_in(tables), home, TRAINING_FOLDS)
    scores = run.scores.collect()
    next_week_df = snapshot_members(tables, Calendar(["2018-02-04"])).select(
        "internal_user_id"
    )
    retained_ids = {row[0] for row in next_week_df.collect()}
    assert len(scores) >= 2000
    assert (
        pairwise_auc((risk, user_id not in retained_ids) for _, user_id, risk in scores)
        >= 0.68
    )


def test_churn_model_meets_auc_threshold_in_walk_forward_validation(panel):
    calendar = Calendar(VALIDATION_FOLDS.input_ends.dates[1:])
    folds = walk_forward_validate(
        panel, churn.build_churn_task(panel), INPUT_DATE, calendar, 7
    ).collect()
    assert min(fold.n_valid for fold in folds) >= 2000
    assert fmean(fold.auc for fold in folds) >= 0.66


def test_days_since_last_delivery_is_a_top_feature(spark, panel):
    top_features_df = (
        Forest.fit(panel, churn.build_churn_task(panel))
        .importances(spark)
        .where("feature_rank <= 15")
    )
    assert "days_from_most_recent_delivery" in {
        row.column_name for row in top_features_df.collect()
    }


def test_logged_scores_match_saved_model_and_yield_exact_auc(tables, home, panel):
    model_id = churn.log_held_out_scores(
        FeatureSet.built_in(tables), home, VALIDATION_FOLDS
    )
    logged_df = home.churn_log.read(model_id)
    keys = [INPUT_DATE, "internal_user_id"]
    rescored_df = home.models.load(model_id).score(panel, [*keys, "canceled"])
    assert collect_sorted_rows(
        logged_df.select(*keys, "outcome", churn.RISK_SCORE)
    ) == collect_sorted_rows(rescored_df)

    test_rows = logged_df.where("split_name = 'test'").collect()
    assert {str(row.input_date) for row in test_rows} == {"2018-01-21"} and len(
        test_rows
    ) >= 2000
    auc = churn.evaluate_score_log(home).where("split_name = 'test'").first().auc
    assert auc == pytest.approx(
        pairwise_auc((row[churn.RISK_SCORE], row.outcome) for row in test_rows)
    )
    assert auc >= 0.66
    report_names = {path.name for path in Path(home.root, "reports").iterdir()}
    assert {"churn_confusion_matrix", "churn_precision_recall_curve"} <= report_names


def test_propensity_models_meet_auc_thresholds_on_test_split(spark):
    rows = (
        propensities(spark, get_data_dir("sf0.1"))
        .where("split_name = 'test'")
        .collect()
    )
    for target, min_auc in (("canceled", 0.7), ("ordered", 0.58)):
        labeled_scores = [
            (row.predicted, row.outcome) for row in rows if row.target == target
        ]
        assert len(labeled_scores) >= 2000 and pairwise_auc(labeled_scores) >= min_auc
