"""Build training and scoring matrices by joining a spec's cohort to its feature tables."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.functions.numbers import nan_to_null
from foldcast.functions.sql_text import array_of, in_list_expr, quoted
from foldcast.modeling.registry import MODEL_ID
from foldcast.modeling.spec import FIT, PREDICT, ROLE, ModelSpec
from foldcast.modeling.split import SPLIT, TEST, TRAIN
from foldcast.operators.bounded import collect_bounded
from foldcast.operators.joins import join_skewed
from foldcast.sources.tables import Tables

MAX_MODELS = 10_000


def resolve_feature_columns(spec: ModelSpec, tables: Tables) -> dict[str, str]:
    """Map each feature column to its source table, in matrix order, using the table schemas.

    Key, label and filter columns are never treated as features.

    Raises:
        ValueError: An excluded column does not exist, or a feature name appears in multiple tables.
    """
    reserved = {*spec.keys, spec.label, spec.eligible, spec.cohorts.col, ROLE}
    features = []
    for table, excluded in spec.features.items():
        columns = tables[table].columns
        if unknown := sorted(set(excluded) - set(columns)):
            raise ValueError(f"{table} has no columns {unknown} to exclude")
        features += [
            (name, table) for name in columns if name not in reserved.union(excluded)
        ]
    name_counts = Counter(name.lower() for name, _ in features)
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise ValueError(f"several feature tables have the columns {duplicates}")
    return dict(features)


def cohort_keys(spec: ModelSpec, tables: Tables) -> DataFrame:
    """Return the key columns and role (`fit` or `predict`) of each row in the spec's cohorts."""
    cohort_df = tables[spec.cohorts.tbl].where(_cohort_condition(spec, [FIT, PREDICT]))
    return cohort_df.select(*spec.keys, ROLE)


def labelled_keys(spec: ModelSpec, tables: Tables) -> DataFrame:
    """Return the keys and labels of the training matrix without reading any feature table."""
    return _build_labelled_rows(spec, tables, {})


def training_matrix(spec: ModelSpec, tables: Tables) -> DataFrame:
    """Return keys, label and features for labelled `fit` rows. Missing values are null."""
    return _build_labelled_rows(spec, tables, resolve_feature_columns(spec, tables))


def build_scoring_matrix(spec: ModelSpec, tables: Tables) -> DataFrame:
    """Return keys and features for eligible `predict` rows, including rows with no features."""
    eligible = quoted(spec.eligible) if spec.eligible else "true"
    conditions = [
        (spec.cohorts.tbl, _cohort_condition(spec, [PREDICT])),
        (spec.predictions, eligible),
    ]
    return _assemble_matrix(
        spec, tables, conditions, resolve_feature_columns(spec, tables)
    )


def find_unscored_by_model(
    df: DataFrame,
    score_log: DataFrame,
    keys: Sequence[str],
    split: str,
    max_models: int = MAX_MODELS,
) -> DataFrame:
    """For each model in the score log, return the rows of `df` that have no score in `split`.

    Raises an error if the log contains more than `max_models` models.
    """
    models = collect_bounded(
        score_log.select(MODEL_ID).distinct(), max_models, "models in the score log"
    )
    model_ids_expr = f"CAST({array_of(model[0] for model in models)} AS array<bigint>)"
    # Join once, then explode each row only for the models that have not scored it.
    scores_by_key = score_log.where(in_list_expr(SPLIT, [split])).groupBy(*keys)
    joined_df = df.join(
        scores_by_key.agg(F.collect_set(MODEL_ID).alias("_by")), list(keys), "left"
    )
    missing_ids_expr = f"array_except({model_ids_expr}, coalesce(_by, array()))"
    return joined_df.selectExpr(
        f"explode({missing_ids_expr}) AS {MODEL_ID}", "* EXCEPT (_by)"
    )


def restore_split(
    matrix: DataFrame, score_log: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Join the score log's train and test rows to the label and features in `matrix`."""
    split_df = score_log.where(in_list_expr(SPLIT, [TRAIN, TEST])).drop(label)
    leading_cols = ", ".join(map(quoted, [MODEL_ID, SPLIT, *keys, label]))
    joined_df = join_skewed(split_df, matrix, keys)
    return joined_df.selectExpr(
        MODEL_ID, SPLIT, *keys, quoted(label), f"* EXCEPT ({leading_cols})"
    )


def _cohort_condition(spec: ModelSpec, roles: Sequence[str]) -> str:
    return f"{in_list_expr(quoted(spec.cohorts.col), spec.cohorts.included)} AND {in_list_expr(ROLE, roles)}"


def _build_labelled_rows(
    spec: ModelSpec, tables: Tables, features: dict[str, str]
) -> DataFrame:
    conditions = [
        (spec.cohorts.tbl, _cohort_condition(spec, [FIT])),
        (spec.outcomes, f"{quoted(spec.label)} IS NOT NULL"),
    ]
    return _assemble_matrix(
        spec, tables, conditions, {spec.label: spec.outcomes, **features}
    )


def _assemble_matrix(
    spec: ModelSpec,
    tables: Tables,
    conditions: list[tuple[str, str]],
    columns: dict[str, str],
) -> DataFrame:
    """Inner join the tables filtered by `conditions`, then left join the other sources of `columns`.

    Each table is read once, even if it serves as the cohort, outcome and feature table.
    """
    matrix = None
    for table in dict.fromkeys(
        [*(table for table, _ in conditions), *columns.values()]
    ):
        filters = [condition for source, condition in conditions if source == table]
        selected_cols = [name for name, source in columns.items() if source == table]
        table_df = tables[table].where(" AND ".join(filters) or "true")
        table_df = table_df.selectExpr(*map(quoted, [*spec.keys, *selected_cols]))
        how = "inner" if filters else "left"
        matrix = (
            table_df if matrix is None else matrix.join(table_df, list(spec.keys), how)
        )
    return nan_to_null(matrix.selectExpr(*map(quoted, [*spec.keys, *columns])))
