"""Train one propensity model per outcome, with eligibility, features and labels defined in SQL."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from pathlib import Path
from typing import NamedTuple

import yaml
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.evaluation.metrics import rank_scores, roc_auc
from foldcast.folds import AS_OF, Calendar, FoldPlan
from foldcast.functions.sql_text import quoted
from foldcast.jobs.models import load_or_fit_model
from foldcast.jobs.snapshots import Extract, backfill
from foldcast.modeling.forest import OUTCOME, TaskSpec
from foldcast.modeling.registry import MODEL_ID
from foldcast.modeling.split import CURRENT, SPLIT, TEST, TRAIN
from foldcast.modeling.trees import DEFAULT_HYPERPARAMETERS, Hyperparameters
from foldcast.rules import CUSTOMER_ID
from foldcast.sources.sql_file import run_sql_file_by_date
from foldcast.sources.tables import Tables
from foldcast.workspace import Workspace

log = logging.getLogger(__name__)

TARGET = "target"
PREDICTED = "predicted"

AGGREGATE_FUNCTIONS = {
    "count": F.count,
    "sum": F.sum,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "any": F.bool_or,
    "all": F.bool_and,
}

_KEYS = [AS_OF, CUSTOMER_ID]


@dataclass(frozen=True)
class PropensitySpec:
    """The SQL queries and aggregations that define a propensity job.

    Each query returns `internal_user_id` and may use `:start_date`, `:end_date`, `:outcome_date`.

    Attributes:
        eligibility: Returns one row per customer eligible on the end date. Its columns are
            features.
        features: Returns any number of rows per customer.
        roles: Maps names in `AGGREGATE_FUNCTIONS` to the `features` columns they aggregate. For a
            customer with no rows, counts are 0 and other aggregates are null.
        outcomes: Maps each outcome name to a query returning the customers with a positive label.
            These queries can also read the `eligible` table, which holds the eligibility rows for
            every `as_of_date`.
    """

    eligibility: Path
    features: Path
    roles: Mapping[str, Sequence[str]]
    outcomes: Mapping[str, Path]

    def __post_init__(self):
        if unknown_roles := sorted(set(self.roles) - set(AGGREGATE_FUNCTIONS)):
            raise ValueError(
                f"the roles {unknown_roles} are not among {list(AGGREGATE_FUNCTIONS)}"
            )
        if not any(self.roles.values()) or not self.outcomes:
            raise ValueError("name at least one feature and one outcome")

    @classmethod
    def from_file(cls, path: str | Path) -> PropensitySpec:
        """Load the four attributes from a YAML file. Query paths are relative to its directory."""
        config = yaml.safe_load(_read_text(Path(path))) or {}
        base_dir = Path(path).parent
        if set(config) != set(cls.__annotations__):
            raise ValueError(
                f"{path} must have exactly the entries {list(cls.__annotations__)}"
            )
        outcomes = {
            name: base_dir / query_path
            for name, query_path in config["outcomes"].items()
        }
        query_paths = base_dir / config["eligibility"], base_dir / config["features"]
        return cls(*query_paths, config["roles"], outcomes)


class PropensityRun(NamedTuple):
    """The stored features by date and customer, and the scores and test AUC for each target."""

    features: DataFrame
    scores: DataFrame
    aucs: DataFrame


def run_propensity(
    spec: PropensitySpec,
    tables: Tables,
    workspace: Workspace,
    folds: FoldPlan,
    hyperparams: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> PropensityRun:
    """Train on the earlier folds, test on the latest, and score customers as of the outcome date.

    Each query's results are stored by date under a hash of their full definition. A rerun reuses
    the partitions and models whose definition is unchanged, and does not log duplicate scores.
    """
    dates = folds.input_ends.with_successors(folds.offset)
    run_query = partial(
        run_sql_file_by_date, input_width=folds.input_width, offset=folds.offset
    )
    population_definition = [
        _read_text(spec.eligibility),
        folds.input_width,
        folds.offset,
    ]
    feature_definition = [*population_definition, _read_text(spec.features), spec.roles]

    def materialise(
        name: str, definition: list, calendar: Calendar, extract: Extract
    ) -> DataFrame:
        store = workspace.propensity_store(name).defined_by(definition)
        backfill(store, calendar, extract)
        return store.read(calendar)

    eligible_df = materialise(
        "eligible",
        population_definition,
        dates,
        partial(run_query, spec.eligibility, tables),
    )

    def filter_eligible(calendar: Calendar) -> DataFrame:
        return eligible_df.where(F.col(AS_OF).isin(*calendar))

    def extract_features(calendar: Calendar) -> DataFrame:
        aggregated_df = _aggregate_columns(
            run_query(spec.features, tables, calendar), spec.roles
        )
        count_cols = list(map(quoted, spec.roles.get("count", ())))
        return (
            filter_eligible(calendar)
            .join(aggregated_df, _KEYS, "left")
            .fillna(0, count_cols)
        )

    def extract_labels(query_path: Path, calendar: Calendar) -> DataFrame:
        outcome_df = run_query(
            query_path, tables.replacing({"eligible": eligible_df}), calendar
        )
        positives_df = outcome_df.select(*_KEYS, F.lit(True).alias(OUTCOME)).distinct()
        return (
            filter_eligible(calendar)
            .select(*_KEYS)
            .join(positives_df, _KEYS, "left")
            .fillna(False)
        )

    features_df = materialise("features", feature_definition, dates, extract_features)
    score_dfs = []
    for target, query_path in spec.outcomes.items():
        label_definition = [*population_definition, _read_text(query_path)]
        extract = partial(extract_labels, query_path)
        labels_df = materialise(
            f"outcome_{target}", label_definition, folds.input_ends, extract
        )
        lineage = {
            "folds": asdict(folds),
            "features": feature_definition,
            "outcome": _read_text(query_path),
        }
        panel_df = features_df.join(labels_df, _KEYS, "left")
        score_dfs.append(
            _fit_and_score(panel_df, target, lineage, workspace, folds, hyperparams)
        )

    scores_df = reduce(DataFrame.unionByName, score_dfs)
    group_keys = [TARGET, MODEL_ID]
    ranked_df = rank_scores(
        scores_df.where(F.col(SPLIT) == TEST), group_keys, PREDICTED, OUTCOME
    )
    auc_df = workspace.write_report(
        f"propensity_auc_{folds.outcome_date}", roc_auc(ranked_df, group_keys)
    )
    log.info(
        "ROC AUC on the test rows: %s", dict(auc_df.select(TARGET, "auc").collect())
    )
    return PropensityRun(features_df, scores_df, auc_df)


def _fit_and_score(
    panel_df: DataFrame,
    target: str,
    lineage: Mapping[str, object],
    workspace: Workspace,
    folds: FoldPlan,
    hyperparams: Hyperparameters,
) -> DataFrame:
    task = TaskSpec.over(panel_df, _KEYS, OUTCOME)
    score_table = workspace.propensity_scores
    as_of = F.col(AS_OF)
    test_date = F.lit(folds.input_ends.last)
    train_df = panel_df.where(as_of < test_date)
    model_id, forest = load_or_fit_model(
        workspace, target, lineage, train_df, task, hyperparams
    )
    split = (
        F.when(as_of < test_date, TRAIN)
        .when(as_of == test_date, TEST)
        .otherwise(CURRENT)
    )
    unscored_df = score_table.unscored(
        panel_df.withColumn(SPLIT, split), _KEYS, model_id
    )
    score_table.append(
        forest.score(unscored_df, [*_KEYS, SPLIT, OUTCOME], {PREDICTED: True}), model_id
    )
    return score_table.read(model_id).withColumn(TARGET, F.lit(target))


def _aggregate_columns(
    df: DataFrame, cols_by_agg: Mapping[str, Sequence[str]]
) -> DataFrame:
    agg_exprs = (
        AGGREGATE_FUNCTIONS[agg](quoted(name)).alias(name)
        for agg in cols_by_agg
        for name in cols_by_agg[agg]
    )
    aggregated_df = df.groupBy(*_KEYS).agg(*agg_exprs)
    return aggregated_df.select(
        *(quoted(name) for name in df.columns if name in aggregated_df.columns)
    )


def _read_text(path: Path) -> str:
    return path.read_text(encoding="utf-8")
