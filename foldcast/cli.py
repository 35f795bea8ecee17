"""Command-line interface: `python -m foldcast --tables ... --workspace ... <job>`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

import yaml
from pyspark.sql import DataFrame

from foldcast.explain.background import Background
from foldcast.explain.surrogate import compute_local_weights, select_top_features
from foldcast.folds import INPUT_DATE, Calendar, FoldPlan, parse_date
from foldcast.jobs import churn, labels, models, propensity, publish, reports, snapshots
from foldcast.modeling.matrix import build_scoring_matrix, training_matrix
from foldcast.modeling.search import SCORERS, read_grid
from foldcast.modeling.spec import ModelSpec
from foldcast.modeling.temporal import walk_forward_validate
from foldcast.modeling.trees import DEFAULT_HYPERPARAMETERS, Hyperparameters
from foldcast.population import eligible_customers
from foldcast.rules import DEFAULT_RULES, BusinessRules
from foldcast.session import build_session
from foldcast.sources.sql_file import run_sql_file_by_date
from foldcast.sources.tables import SCHEMAS, Tables
from foldcast.sources.warehouse import Warehouse
from foldcast.streaming import features as streams
from foldcast.streaming.inbox import read_parquet_stream
from foldcast.streaming.keyed_table import KeyedTable
from foldcast.streaming.scoring import start_scoring_stream
from foldcast.workspace import Workspace

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("foldcast").setLevel(logging.INFO)
    spark = build_session(f"foldcast {args.job}")
    if args.catalog:
        tables = Tables.in_catalog(spark, args.catalog)
    else:
        tables = Tables.in_folder(spark, args.tables)
    args.run(args, tables, Workspace(spark, args.workspace.rstrip("/"), args.database))


def _run_population(args: Arguments, tables: Tables, workspace: Workspace) -> None:
    """Export and publish the customers who are eligible in any fold."""
    folds = _build_fold_plan(args)
    if args.sql:
        eligible_df = run_sql_file_by_date(
            args.sql, tables, folds.input_ends, folds.input_width
        )
    else:
        eligible_df = eligible_customers(tables, folds, args.rules)
    published = publish.publish_population(eligible_df, folds, workspace)
    if args.warehouse:
        properties = yaml.safe_load(args.warehouse.read_text(encoding="utf-8"))
        warehouse = Warehouse(tables.spark, properties.pop("url"), properties)
        warehouse.replace_list(
            tables.spark.table(published.table), publish.SUBSCRIBER_TABLE, args.readers
        )


def _run_snapshots(args: Arguments, tables: Tables, workspace: Workspace) -> None:
    """Backfill feature snapshots for outcome dates that have no complete snapshot yet."""
    folds, (extract, definition) = _build_fold_plan(args), _build_feature_set(
        args, tables
    )
    store = workspace.snapshots.defined_by(definition)
    dates = folds.outcome_dates
    backfilled_dates = snapshots.backfill(store, dates, extract, args.dates_per_job)
    if args.refresh and (existing_dates := set(dates) - set(backfilled_dates)):
        changes_df = snapshots.refresh(
            store, Calendar(existing_dates), extract, args.dates_per_job
        )
        workspace.write_report(f"snapshot_changes_{folds.outcome_date}", changes_df)


def _run_labels(args: Arguments, tables: Tables, workspace: Workspace) -> None:
    """Label the stored snapshot of each outcome date using the subsequent snapshot."""
    folds = _build_fold_plan(args)
    horizons = args.horizons or [folds.offset]
    labels.store_labels(workspace.snapshots, workspace, folds.outcome_dates, horizons)


def _run_validate(args: Arguments, tables: Tables, workspace: Workspace) -> None:
    """Run walk-forward validation of the churn model, always training on earlier folds."""
    folds = _build_fold_plan(args)
    panel_df = churn.prepare_panel(_build_feature_set(args, tables), workspace, folds)
    dates = Calendar(folds.input_ends.dates[1:])
    task = churn.build_churn_task(panel_df)
    metrics_df = walk_forward_validate(
        panel_df, task, INPUT_DATE, dates, folds.offset, _settings(args)
    )
    workspace.write_report(f"churn_validation_{folds.outcome_date}", metrics_df)


def _run_churn(args: Arguments, tables: Tables, workspace: Workspace) -> None:
    """Train the churn model, score the current customers and publish those most at risk."""
    run = churn.train_and_score(
        _build_feature_set(args, tables),
        workspace,
        _build_fold_plan(args),
        _settings(args),
    )
    workspace.write_report(
        f"importances_{run.model_id}", run.forest.importances(tables.spark)
    )
    churn.publish_risk_list(run, workspace, args.top)


def _run_backtest(args: Arguments, tables: Tables, workspace: Workspace) -> None:
    """Log a churn model's scores with the latest fold held out, and evaluate the score log."""
    churn.log_held_out_scores(
        _build_feature_set(args, tables),
        workspace,
        _build_fold_plan(args),
        _settings(args),
    )
    churn.evaluate_score_log(workspace, args.top)


def _run_propensity(args: Arguments, tables: Tables, workspace: Workspace) -> None:
    """Fit, test and apply a model for each outcome defined in custom SQL files."""
    propensity.run_propensity(
        args.spec, tables, workspace, _build_fold_plan(args), _settings(args)
    )


def _run_models(args: Arguments, tables: Tables, workspace: Workspace) -> None:
    """Fit a model for each spec, score new rows with saved models, or do both."""
    if not (args.fit or args.predict):
        raise SystemExit("give --fit, --predict or both")
    model_ids = args.ids
    if args.fit:
        tuning_args = (args.grid, args.test_share, SCORERS[args.scoring])
        trained_models = models.train_models(
            args.specs, tables, workspace, *tuning_args
        )
        model_ids = [model.model_id for model in trained_models]
    if args.predict:
        models.score_with_saved_models(args.specs, model_ids, tables, workspace)


def _run_evaluate(args: Arguments, tables: Tables, workspace: Workspace) -> None:
    """Write the metric tables for every model in the score log."""
    scores_df = workspace.score_log.read()
    if scores_df is None:
        raise SystemExit(f"{workspace.score_log.folder} holds no scores")
    reports.write_evaluation(
        scores_df, workspace, args.label, args.classes, args.positive, args.top
    )


def _run_explain(args: Arguments, tables: Tables, workspace: Workspace) -> None:
    """Write a model's feature importances and the top contributing features for each row."""
    spec = args.spec
    forest = workspace.models.load(args.id)
    classes = {str(name): name for name in forest.classes}
    if args.target not in classes:
        raise SystemExit(f"model {args.id} has the classes {list(classes)}")
    train_df = training_matrix(spec, tables)
    background = Background.fit(train_df, forest.preparation)
    input_df = (
        train_df if args.labelled else build_scoring_matrix(spec, tables)
    ).where(args.where)
    weights_df = compute_local_weights(
        input_df, spec.keys, forest, background, classes[args.target]
    )
    top_features_df = select_top_features(weights_df, spec.keys, args.count)
    workspace.write_report(f"explanations_{args.id}", top_features_df)
    workspace.write_report(f"importances_{args.id}", forest.importances(tables.spark))


def _run_stream(args: Arguments, tables: Tables, workspace: Workspace) -> None:
    """Incrementally update a feature table from Parquet files arriving in a directory."""

    def read_stream(table_name: str) -> DataFrame:
        return read_parquet_stream(tables.spark, args.inbox, SCHEMAS[table_name])

    if args.table == "state":
        updates = streams.subscription_state(read_stream("subscription_events"))
    elif args.table == "visits":
        updates = streams.visit_days(read_stream("tracking_events"), args.rules)
    elif args.table == "actions":
        updates = streams.weekly_actions(read_stream("tracking_events"), args.rules)
    else:
        updates = streams.daily_issues(
            read_stream("service_logs"), tables["issue_groups"]
        )
    updates.maintain(workspace.stream(args.table), args.every).awaitTermination()


def _run_stream_report(args: Arguments, tables: Tables, workspace: Workspace) -> None:
    """Write the visit or issue features for an end date from the data streamed so far."""
    streamed_df = KeyedTable.open(tables.spark, workspace.stream(args.table)).read()
    if args.table == "visits":
        report_df = streams.visit_features(streamed_df, args.until)
    else:
        report_df = streams.support_issues(
            streamed_df, Calendar.ending(args.until, args.weeks)
        )
    workspace.write_report(f"{args.table}_{args.until}", report_df)


def _run_stream_scores(args: Arguments, tables: Tables, workspace: Workspace) -> None:
    """Score the rows of a spec's cohort table with a saved model as new files arrive."""
    stream_df = read_parquet_stream(
        tables.spark, args.inbox, tables[args.spec.cohorts.tbl].schema
    )
    start_scoring_stream(
        stream_df, args.spec, tables, workspace, args.id, args.every
    ).awaitTermination()


def _build_fold_plan(args: Arguments) -> FoldPlan:
    return FoldPlan(args.outcome_date, args.offset, args.input_width, args.n_folds)


def _build_feature_set(args: Arguments, tables: Tables) -> snapshots.FeatureSet:
    if args.sql:
        return snapshots.FeatureSet.from_sql(tables, args.sql, args.input_width)
    return snapshots.FeatureSet.built_in(tables, args.rules)


def _settings(args: Arguments) -> Hyperparameters:
    return Hyperparameters(
        n_trees=args.trees,
        max_depth=args.depth,
        variance_threshold=args.variance_threshold,
        max_training_rows=args.max_training_rows,
    )


def _make_argument_type(parse: Callable[[str], object]) -> Callable[[str], object]:
    """Wrap `parse` as an argparse type that reports why a value is invalid."""

    def parse_argument(text: str) -> object:
        try:
            return parse(text)
        except (ValueError, OSError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse_argument


def _build_parser() -> argparse.ArgumentParser:
    date_type = _make_argument_type(parse_date)
    model_spec_type = _make_argument_type(ModelSpec.from_file)
    parser = argparse.ArgumentParser(prog="foldcast")
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help="folder that holds <table>.parquet")
    source_group.add_argument(
        "--catalog", help="catalog database that holds the tables"
    )
    parser.add_argument(
        "--workspace", required=True, help="folder for all that is written"
    )
    parser.add_argument(
        "--database", default="foldcast", help="database for published tables"
    )
    parser.add_argument(
        "--rules",
        type=_make_argument_type(BusinessRules.from_file),
        default=DEFAULT_RULES,
        help="YAML file of business rules",
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        name: str, handler: Callable, *, with_fold_args: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if with_fold_args:
            add = subparser.add_argument
            add(
                "--outcome-date",
                type=date_type,
                required=True,
                help="the newest, as YYYY-MM-DD",
            )
            add(
                "--offset",
                type=int,
                default=FoldPlan.offset,
                help="days from input to outcome",
            )
            add(
                "--input-width",
                type=int,
                default=FoldPlan.input_width,
                help="days of input",
            )
            add(
                "--n-folds",
                type=int,
                default=FoldPlan.n_folds,
                help="folds before the newest",
            )
        return subparser

    add = add_job("population", _run_population, with_fold_args=True).add_argument
    add("--sql", help="file with an eligibility query of your own")
    add(
        "--warehouse",
        type=Path,
        help="YAML file with the url and properties of a JDBC database",
    )
    add(
        "--readers", nargs="*", default=[], help="accounts that may read the list there"
    )

    add = add_job("snapshots", _run_snapshots, with_fold_args=True).add_argument
    add("--sql", help="file with a feature query of your own")
    add(
        "--refresh",
        action="store_true",
        help="recompute complete dates and report changes",
    )
    add(
        "--dates-per-job",
        type=int,
        default=snapshots.DATES_PER_JOB,
        help="computed together",
    )

    add = add_job("labels", _run_labels, with_fold_args=True).add_argument
    add(
        "--horizons",
        type=int,
        nargs="+",
        help="days to look ahead; by default the offset",
    )

    validate_parser = add_job("validate", _run_validate, with_fold_args=True)
    churn_parser = add_job("churn", _run_churn, with_fold_args=True)
    backtest_parser = add_job("backtest", _run_backtest, with_fold_args=True)
    propensity_parser = add_job("propensity", _run_propensity, with_fold_args=True)
    propensity_spec_type = _make_argument_type(propensity.PropensitySpec.from_file)
    propensity_parser.add_argument(
        "--spec",
        type=propensity_spec_type,
        required=True,
        help="YAML file that names the queries",
    )
    for subparser in (churn_parser, backtest_parser):
        subparser.add_argument(
            "--top", type=float, default=10, help="percent of customers to list"
        )
    for subparser in (validate_parser, churn_parser, backtest_parser):
        subparser.add_argument("--sql", help="file with a feature query of your own")
    for add in (
        subparser.add_argument
        for subparser in (
            validate_parser,
            churn_parser,
            backtest_parser,
            propensity_parser,
        )
    ):
        add(
            "--trees",
            type=int,
            default=Hyperparameters.n_trees,
            help="trees in the forest",
        )
        add(
            "--depth",
            type=int,
            default=Hyperparameters.max_depth,
            help="their greatest depth",
        )
        add(
            "--variance-threshold",
            type=float,
            default=0.0,
            help="drop columns that vary less",
        )
        add(
            "--max-training-rows",
            type=int,
            help="grow the trees on a sample of about so many",
        )

    subparser = add_job("models", _run_models)
    model_source_group = subparser.add_mutually_exclusive_group(required=True)
    model_source_group.add_argument(
        "--fit", action="store_true", help="train and save new models"
    )
    model_source_group.add_argument(
        "--ids", type=int, nargs="+", help="saved models, one for each spec"
    )
    add = subparser.add_argument
    add("--predict", action="store_true", help="score the rows that have no score yet")
    add(
        "--specs",
        type=model_spec_type,
        nargs="+",
        required=True,
        help="model spec files",
    )
    add(
        "--grid",
        type=_make_argument_type(read_grid),
        default=[DEFAULT_HYPERPARAMETERS],
        help="search grid file",
    )
    add(
        "--scoring",
        choices=SCORERS,
        default="roc_auc",
        help="what the search maximises",
    )
    add("--test-share", type=float, default=0.2, help="share of rows held out")

    add = add_job("evaluate", _run_evaluate).add_argument
    add("--classes", nargs="+", required=True, help="the outcomes, in sorted order")
    add("--positive", required=True, help="the outcome that is acted on")
    add("--label", default="outcome", help="the column that holds the outcome")
    add("--top", type=float, default=10, help="percent of rows acted on")

    add = add_job("explain", _run_explain).add_argument
    add("--spec", type=model_spec_type, required=True, help="model spec file")
    add("--id", type=int, required=True, help="saved model")
    add("--target", required=True, help="the class whose probability is explained")
    add("--count", type=int, default=5, help="features per row")
    add(
        "--labelled",
        action="store_true",
        help="explain past rows instead of current ones",
    )
    add("--where", default="true", help="SQL condition on the rows to explain")

    add = add_job("stream", _run_stream).add_argument
    add("table", choices=["state", "visits", "actions", "issues"])
    add("--inbox", required=True, help="folder in which files arrive")
    add(
        "--every",
        help="such as '5 minutes'; without it the stream stops when caught up",
    )

    add = add_job("stream-report", _run_stream_report).add_argument
    add("table", choices=["visits", "issues"])
    add("--until", type=date_type, required=True, help="the last date to cover")
    add("--weeks", type=int, default=11, help="weekly dates that issues cover")

    add = add_job("stream-scores", _run_stream_scores).add_argument
    add("--inbox", required=True, help="folder in which files arrive")
    add("--spec", type=model_spec_type, required=True, help="model spec file")
    add("--id", type=int, required=True, help="saved model")
    add(
        "--every",
        help="such as '5 minutes'; without it the stream stops when caught up",
    )
    return parser
