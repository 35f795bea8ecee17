"""End-to-end tests for the churn model, starting from the raw tables."""

from pathlib import Path
from statistics import fmean

import pytest

from foldcast import Calendar, Tables
from foldcast.features.snapshot import FEATURES
from foldcast.jobs.churn import RISK_TABLE, publish_risk_list, train_and_score
from foldcast.jobs.snapshots import FeatureSet
from foldcast.plans import churn
from foldcast.plans.dates import TRAINING_FOLDS
from foldcast.plans.sql import load_cross_check_sql
from foldcast.population import snapshot_members
from foldcast.workspace import Workspace
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    pairwise_auc,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def tables(spark, folder):
    return Tables.in_folder(spark, folder)


@pytest.fixture(scope="module")
def home(spark):
    return Workspace.scratch(spark)


@pytest.fixture(scope="module")
def run(tables, home):
    return train_and_score(FeatureSet.built_in(tables), home, TRAINING_FOLDS)


def test_scores_all_current_customers_with_auc_above_chance(run, tables, folder):
    current_members_sql = f"SELECT * FROM ({load_cross_check_sql('snapshot_members')}) WHERE as_of_date = '2018-01-28'"
    assert_matches_sql(
        run.scores.drop("predicted_canceled"), current_members_sql, folder
    )
    next_week_df = snapshot_members(tables, Calendar(["2018-02-04"])).select(
        "internal_user_id"
    )
    retained_ids = {row[0] for row in next_week_df.collect()}
    assert (
        pairwise_auc(
            (risk, user_id not in retained_ids)
            for _, user_id, risk in run.scores.collect()
        )
        > 0.55
    )


def test_rerun_reloads_model_and_does_not_duplicate_scores(run, tables, home):
    rerun = train_and_score(FeatureSet.built_in(tables), home, TRAINING_FOLDS)
    assert rerun.model_id == run.model_id and home.registry.entries().count() == 1
    rescored_df = rerun.forest.score(run.snapshot, ["as_of_date", "internal_user_id"])
    assert (
        collect_sorted_rows(rerun.scores)
        == collect_sorted_rows(run.scores)
        == collect_sorted_rows(rescored_df)
    )


def test_risk_list_contains_top_decile_with_reasons(spark, run, home):
    rows = publish_risk_list(run, home).collect()
    risks = sorted((row.predicted_canceled for row in rows), reverse=True)
    assert len(rows) == run.scores.count()
    for row in rows:
        assert row.cutoff == risks[len(rows) // 10]
        assert row.flagged == (row.predicted_canceled > row.cutoff)
        assert row.top_reason in (FEATURES if row.flagged else [None])
    flagged = sorted((*row[:2], row.top_reason) for row in rows if row.flagged)
    assert sorted(spark.table(home.table(RISK_TABLE)).collect()) == flagged != []
    assert Path(home.export("churn_risk_2018-01-28")).is_dir()


def test_weekly_validation_reports_split_sizes_and_auc_above_chance(spark, folder):
    validation_df = churn.weekly_validation(spark, folder)
    split_sizes_sql = f"""
        SELECT input_date AS validation_date,
            sum(count(*)) OVER earlier AS n_train,
            sum(count(*) FILTER (canceled)) OVER earlier AS n_train_canceled,
            count(*) AS n_valid,
            count(*) FILTER (canceled) AS n_valid_canceled
        FROM ({load_cross_check_sql("churn_labels")})
        WHERE input_date >= '2017-12-24'
        GROUP BY input_date
        WINDOW earlier AS (ORDER BY input_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        QUALIFY n_train > 0
    """
    assert_matches_sql(validation_df.drop("auc"), split_sizes_sql, folder)
    assert fmean(row.auc for row in validation_df.collect()) > 0.57


def test_top_features_use_snapshot_feature_names(spark, folder):
    rows = sorted(churn.top_features(spark, folder).collect())
    importances = [row.importance for row in rows]
    assert [row.feature_rank for row in rows] == list(range(1, 16))
    assert (
        importances == sorted(importances, reverse=True) and 0 < sum(importances) <= 1
    )
    assert all(
        row.feature in FEATURES and row.column_name.startswith(row.feature)
        for row in rows
    )
