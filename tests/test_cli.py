"""Test the CLI jobs as they are scheduled, running commands in sequence on a shared workspace."""

from pathlib import Path

import pytest

from foldcast import presets
from foldcast.cli import main
from foldcast.plans.sql import load_cross_check_sql
from foldcast.streaming.keyed_table import KeyedTable
from tests.support import assert_matches_sql, get_data_dir

OUTCOME_DATE_ARGS = ("--outcome-date", "2018-01-28")


@pytest.fixture
def folder():
    return get_data_dir("sf0.001")


@pytest.fixture
def command(workspace, folder):
    common_args = [
        "--tables",
        folder,
        "--workspace",
        workspace.root,
        "--database",
        workspace.database,
    ]
    return lambda *args: main([*common_args, *map(str, args)])


def list_report_names(workspace):
    return {path.name for path in Path(workspace.root, "reports").iterdir()}


@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        (["population", "--outcome-date", "28.01.2018"], "YYYY-MM-DD"),
        (["models", "--predict", "--specs", presets.SCREENING_FULL], "--ids"),
        (["models", "--fit", "--specs", "absent.yaml"], "absent.yaml"),
    ],
)
def test_invalid_arguments_exit_with_error_message(command, capsys, words, complaint):
    with pytest.raises(SystemExit):
        command(*words)
    assert complaint in capsys.readouterr().err


def test_population_command_publishes_eligible_subscribers(
    spark, command, workspace, folder
):
    command(
        "population",
        *OUTCOME_DATE_ARGS,
        "--n-folds",
        1,
        "--sql",
        presets.ELIGIBILITY_RULE,
    )
    command("population", *OUTCOME_DATE_ARGS)
    published_df = spark.table(workspace.table("eligible_subscribers"))
    assert_matches_sql(published_df, load_cross_check_sql("eligible_any_fold"), folder)


def test_custom_features_flow_from_snapshots_to_risk_list(spark, command, workspace):
    custom_sql_args = ("--sql", presets.ELIGIBILITY_RULE)
    command("snapshots", *OUTCOME_DATE_ARGS, "--n-folds", 0, *custom_sql_args)
    command(
        "snapshots", *OUTCOME_DATE_ARGS, "--n-folds", 2, *custom_sql_args, "--refresh"
    )
    command("labels", *OUTCOME_DATE_ARGS, "--n-folds", 2, "--horizons", 7, 14)
    assert spark.read.parquet(
        f"{workspace.root}/reports/snapshot_changes_2018-01-28"
    ).isEmpty()
    assert [len(workspace.labels(days).complete_dates()) for days in (7, 14)] == [2, 1]

    for job in ("validate", "churn", "backtest"):
        command(job, *OUTCOME_DATE_ARGS, "--n-folds", 1, *custom_sql_args)
    assert {
        "churn_validation_2018-01-28",
        "importances_1",
        "churn_summary",
    } <= list_report_names(workspace)
    registered_features = {
        row.algorithm_details for row in workspace.registry.entries().collect()
    }
    assert registered_features == {'["n_boxes_delivered","weeks_since_activation"]'}
    assert spark.catalog.tableExists(workspace.table("churn_risk"))


def test_model_fit_predict_evaluate_and_explain(spark, command, workspace):
    spec = presets.SCREENING_ACADEMIC
    command("models", "--fit", "--specs", spec)
    assert workspace.current_scores.read() is None
    command("models", "--predict", "--ids", 1, "--specs", spec)
    command("evaluate", "--classes", "hold", "invite", "reject", "--positive", "invite")
    command("explain", "--spec", spec, "--id", 1, "--target", "invite", "--count", 2)
    assert {
        "summary",
        "confusion_matrix",
        "precision_recall_curve",
    } <= list_report_names(workspace)
    explanations_df = spark.read.parquet(f"{workspace.root}/reports/explanations_1")
    assert explanations_df.count() == 2 * workspace.current_scores.read(1).count() > 0

    historical_args = ("--labelled", "--where", "application_year = 2016")
    command(
        "explain", "--spec", spec, "--id", 1, "--target", "reject", *historical_args
    )
    explanations_df = spark.read.parquet(f"{workspace.root}/reports/explanations_1")
    assert {row.application_year for row in explanations_df.collect()} == {2016}


def test_stream_report_is_written_for_requested_date(
    spark, command, workspace, folder, tmp_path
):
    spark.read.parquet(f"{folder}/service_logs.parquet").write.parquet(
        str(tmp_path / "today")
    )
    command("stream", "issues", "--inbox", tmp_path)
    command("stream-report", "issues", "--until", "2018-02-04", "--weeks", 1)
    assert not spark.read.parquet(
        f"{workspace.root}/reports/issues_2018-02-04"
    ).isEmpty()


def test_stream_processes_available_data_and_stops(
    spark, command, workspace, folder, tmp_path
):
    events_df = spark.read.parquet(f"{folder}/subscription_events.parquet")
    events_df.write.parquet(str(tmp_path / "today"))
    command("stream", "state", "--inbox", tmp_path)
    customers_df = events_df.where("subscription_changed_at IS NOT NULL").select(
        "internal_user_id"
    )
    state_df = KeyedTable.open(spark, workspace.stream("state")).read()
    assert state_df.count() == customers_df.distinct().count()
