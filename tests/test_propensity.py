"""Tests for propensity models built from user-supplied SQL files."""

from dataclasses import replace

import pytest

from foldcast import FoldPlan, Tables, presets
from foldcast.cli import main
from foldcast.jobs.propensity import PropensitySpec, run_propensity
from foldcast.plans import churn
from foldcast.plans.sql import load_cross_check_sql
from tests.support import assert_matches_sql, get_data_dir


def test_features_and_outcomes_match_sql_on_dirty_data(spark, damaged):
    scored_df = churn.propensities(spark, damaged).where("predicted BETWEEN 0 AND 1")
    assert_matches_sql(
        scored_df.drop("predicted"), load_cross_check_sql("propensity_panel"), damaged
    )


def test_rerun_recomputes_only_outputs_affected_by_changed_query(
    spark, workspace, tmp_path
):
    data_dir = get_data_dir("sf0.001")
    spec = PropensitySpec.from_file(presets.PROPENSITY)
    command = (
        f"propensity --spec {presets.PROPENSITY} --outcome-date 2018-01-28 --n-folds 1"
    )
    main(["--tables", data_dir, "--workspace", workspace.root, *command.split()])
    n_scores = workspace.propensity_scores.read(1).count()

    (tmp_path / "everyone.sql").write_text("SELECT internal_user_id FROM user_accounts")
    updated_spec = replace(
        spec, outcomes={**spec.outcomes, "ordered": tmp_path / "everyone.sql"}
    )
    folds = FoldPlan("2018-01-28", n_folds=1)
    run = run_propensity(
        updated_spec, Tables.in_folder(spark, data_dir), workspace, folds
    )
    assert dict(run.scores.groupBy("algorithm_id").count().collect()) == {
        1: n_scores,
        3: n_scores,
    }
    assert run.scores.where("target = 'ordered' AND NOT outcome").isEmpty()
    stores = map(
        workspace.propensity_store, ["features", "outcome_canceled", "outcome_ordered"]
    )
    assert [set(store.complete_dates().values()) for store in stores] == [{1}, {1}, {2}]


def test_spec_rejects_unknown_role():
    with pytest.raises(ValueError, match="median"):
        replace(
            PropensitySpec.from_file(presets.PROPENSITY),
            roles={"median": ["n_shipped"]},
        )
