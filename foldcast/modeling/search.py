"""Cross-validated grid search over forest hyperparameters."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from pathlib import Path
from statistics import fmean

import yaml
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.concurrency import map_concurrently
from foldcast.evaluation.metrics import accuracy, class_aucs
from foldcast.functions.sql_text import Scalar
from foldcast.modeling.classes import class_counts, score_column
from foldcast.modeling.forest import (
    OUTCOME,
    Forest,
    TaskSpec,
    TrainingSet,
    repartition_deterministically,
    training_partition_count,
)
from foldcast.modeling.split import FOLD, stratified_folds
from foldcast.modeling.trees import Hyperparameters

log = logging.getLogger(__name__)

# Maps grid file steps and options (mostly scikit-learn names) to `Hyperparameters` fields.
GRID_OPTIONS = {
    "imputer": {"strategy": "impute_strategy"},
    "variancethreshold": {"threshold": "variance_threshold"},
    "randomforestclassifier": {
        "n_estimators": "n_trees",
        "max_depth": "max_depth",
        "max_features": "feature_subset",
        "min_samples_leaf": "min_leaf_rows",
        "criterion": "impurity",
        "bootstrap": "bootstrap",
        "random_state": "seed",
        "max_training_rows": "max_training_rows",
        "learner": "learner",
    },
}
# Values substituted for null (no limit) in a grid file. MLlib caps tree depth at 30.
_UNLIMITED = {"max_depth": 30, "feature_subset": "all"}

# Takes scored rows, grouping columns, the label and the classes. Returns one row per group: the
# grouping columns followed by a metric (higher is better), which is null if undefined.
Scorer = Callable[[DataFrame, Sequence[str], str, Sequence[Scalar]], DataFrame]


def mean_auc(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    label: str,
    classes: Sequence[Scalar],
) -> DataFrame:
    """Return ROC AUC macro-averaged over the classes where it is defined, or 0.5 if there are none."""
    class_auc_df = class_aucs(scored_df, group_cols, label, classes)
    return class_auc_df.groupBy(*group_cols).agg(F.expr("coalesce(avg(auc), 0.5D)"))


SCORERS: dict[str, Scorer] = {
    "roc_auc": mean_auc,
    "accuracy": accuracy,
    "f1_micro": accuracy,
}


@dataclass(frozen=True)
class Trial:
    """One hyperparameter combination and its score on each held-out fold."""

    settings: Hyperparameters
    fold_scores: list[float]

    @property
    def mean_score(self) -> float:
        return fmean(self.fold_scores)


@dataclass(frozen=True)
class SearchResult:
    """All trials, and the forest refitted on all `n_rows` rows with the best hyperparameters."""

    trials: list[Trial]
    forest: Forest
    n_rows: int


def expand_grid(
    steps: Mapping[str, Mapping[str, Sequence] | None],
) -> list[Hyperparameters]:
    """Return every distinct combination of the listed hyperparameter values.

    Unknown steps are ignored, so one file can serve several model types. An unknown option in a
    known step raises an error.
    """
    param_grid = {}
    for step, known_options in GRID_OPTIONS.items():
        for option, values in (steps.get(step) or {}).items():
            if option not in known_options:
                raise ValueError(
                    f"{step} has no option {option!r}; it has {list(known_options)}"
                )
            if not isinstance(values, list | tuple) or not values:
                raise ValueError(
                    f"{step}.{option} needs a list of values, got {values!r}"
                )
            param_name = known_options[option]
            param_grid[param_name] = [
                _UNLIMITED.get(param_name) if v is None else v for v in values
            ]
    combinations = (
        Hyperparameters(**dict(zip(param_grid, values)))
        for values in product(*param_grid.values())
    )
    return list(dict.fromkeys(combinations))


def read_grid(path: str | Path) -> list[Hyperparameters]:
    """Read and expand a YAML grid of steps, options and candidate values."""
    return expand_grid(yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {})


def run_grid_search(
    df: DataFrame,
    task: TaskSpec,
    grid: Sequence[Hyperparameters],
    n_folds: int = 5,
    scorer: Scorer = mean_auc,
) -> SearchResult:
    """Evaluate every grid point on the same stratified folds, then refit the best on all rows.

    Preprocessing is fitted once per fold and preprocessing configuration, excluding the held-out
    rows. The input is materialized once, fits run concurrently, and one query evaluates them all.
    """
    spark = df.sparkSession
    folds_df = stratified_folds(df, task.keys, task.label, n_folds)
    partitioned_df = repartition_deterministically(
        folds_df, task, training_partition_count(df, task)
    )
    counts = class_counts(partitioned_df, task.label, task.max_classes)
    if max(counts.values(), default=0) < n_folds:
        raise ValueError(
            f"{n_folds} folds need a class with as many rows, got {counts}"
        )
    score_cols = {score_column(name): name for name in counts}

    def get_preprocessing_params(params: Hyperparameters) -> Hyperparameters:
        return Hyperparameters(params.impute_strategy, params.variance_threshold)

    def prepare_fold(job: tuple[Hyperparameters, int]) -> TrainingSet:
        preprocessing_params, fold = job
        return TrainingSet.prepare(
            partitioned_df, task, preprocessing_params, held_out=f"{FOLD} = {fold}"
        )

    jobs = list(
        product(dict.fromkeys(map(get_preprocessing_params, grid)), range(n_folds))
    )
    training_sets = dict(zip(jobs, map_concurrently(spark, prepare_fold, jobs)))

    def fit_and_score(job: tuple[int, int]) -> DataFrame:
        trial, fold = job
        scored_df = training_sets[
            get_preprocessing_params(grid[trial]), fold
        ].held_out_scores(grid[trial], score_cols)
        return scored_df.selectExpr(f"{trial} AS trial", f"{fold} AS {FOLD}", "*")

    scored_dfs = map_concurrently(
        spark, fit_and_score, product(range(len(grid)), range(n_folds))
    )
    all_scores_df = reduce(DataFrame.union, scored_dfs)
    metric_rows = scorer(
        all_scores_df, ["trial", FOLD], OUTCOME, list(counts)
    ).collect()
    metrics_by_job = {(trial, fold): metric for trial, fold, metric in metric_rows}
    trials = [
        Trial(params, [metrics_by_job[trial, fold] for fold in range(n_folds)])
        for trial, params in enumerate(grid)
    ]
    best = max(trials, key=lambda trial: trial.mean_score)
    log.info(
        "best of %d settings, with %.4f: %s", len(grid), best.mean_score, best.settings
    )
    return SearchResult(
        trials, Forest.fit(partitioned_df, task, best.settings), sum(counts.values())
    )
