"""Column profiling for feature matrices: categorical inference and value distributions.

Columns are unpivoted and aggregated by name. This takes one scan and a small query plan regardless
of the column count, whereas per-column aggregation would compile hundreds of expressions.
"""

import math
import re
from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.functions.numbers import FLOATING_TYPES
from foldcast.functions.sql_text import (
    array_of,
    literal_expr,
    literal,
    in_list_expr,
    quoted,
)
from foldcast.operators.measures import SKETCH_BITS
from foldcast.operators.ranking import covers_position_expr, rank_counts
from foldcast.sources.scratch import checkpoint_df

FEATURE = "feature"

# Course counts by letter grade stay numeric even if they have only two distinct values.
_GRADE_COUNT = re.compile(r"_[abcdf]\Z", re.IGNORECASE)

_QUARTILE_ACCURACY = 1000


def numeric_expr(name: str) -> str:
    """Build SQL that casts a numeric or boolean column to double, mapping NaN to null."""
    return f"nanvl(double({quoted(name)}), NULL)"


def text_expr(name: str, dtype: str) -> str:
    """Build SQL that casts a column to a canonical string, or null if the value is missing."""
    if dtype in FLOATING_TYPES:
        return f"string({numeric_expr(name)} + 0D)"
    return f"string({quoted(name)})"


def unpivot_features(
    df: DataFrame,
    feature_exprs: Mapping[str, str],
    value_col: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and feature, with `id_cols`, `feature` and `value_col`."""
    quoted_ids = list(map(quoted, id_cols))
    long_df = df.selectExpr(*quoted_ids, _posexplode_expr(feature_exprs, value_col))
    return long_df.selectExpr(
        *quoted_ids, f"{_feature_name_expr(feature_exprs)} AS {FEATURE}", value_col
    )


def aggregate_columns(
    df: DataFrame,
    feature_exprs: Mapping[str, str],
    agg_exprs: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply `agg_exprs` to the unpivoted `value` column, grouped by feature and `by` expressions.

    A null value is appended for every feature so that each has a row even if the input is empty.
    """
    # On a wide table, an array built inside a generator would be interpreted instead of compiled.
    arrays_df = df.selectExpr(f"array({', '.join(feature_exprs.values())}) AS _cells")
    null_row_df = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"array_repeat(NULL, {len(feature_exprs)})"
    )
    # With a non-outer generator, Spark would rebuild each array to check that it is not empty.
    long_df = arrays_df.union(null_row_df).selectExpr(
        "posexplode_outer(_cells) AS (_at, value)"
    )
    long_df = long_df.where("_at IS NOT NULL")
    # Group by position to keep the grouping keys narrow, then attach the feature names.
    grouped_df = long_df.groupBy("_at", *map(F.expr, by)).agg(*map(F.expr, agg_exprs))
    return grouped_df.selectExpr(
        f"{_feature_name_expr(feature_exprs)} AS {FEATURE}", "* EXCEPT (_at)"
    )


def value_counts(df: DataFrame, numeric_exprs: Mapping[str, str]) -> DataFrame:
    """Return checkpointed row counts (`n_rows`) for each feature and non-null `value`."""
    by_value = ["double(value) AS value"]
    counts_df = aggregate_columns(
        df, numeric_exprs, ["count(value) AS n_rows"], by_value
    )
    return checkpoint_df(counts_df.where("n_rows > 0"))


def exact_quantiles(
    counts_df: DataFrame, probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return each feature's distinct, linearly interpolated quantiles from its `value_counts`."""
    # Safe to collect: at most two values bracket each quantile of each feature.
    bounds_df = (
        rank_counts(counts_df, [FEATURE], "value", ["n_rows"])
        .selectExpr("*", f"explode({array_of(probabilities)}) AS share")
        .withColumn("position", F.expr("share * (n_rows_in_group - 1)"))
        .where(
            f"{covers_position_expr('floor(position)')} OR {covers_position_expr('ceil(position)')}"
        )
        .select(FEATURE, "position", "value")
    )
    quantiles = {}
    for (feature, position), rows in groupby(
        sorted(bounds_df.collect()), lambda row: row[:2]
    ):
        values = [row.value for row in rows]
        quantiles.setdefault(feature, set()).add(
            values[0] + position % 1 * (values[-1] - values[0])
        )
    return {feature: sorted(points) for feature, points in quantiles.items()}


def infer_column_roles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's exact cardinality and whether it is categorical (string or binary)."""
    dtypes = dict(df.dtypes)
    is_string = in_list_expr(
        FEATURE, (name for name in features if dtypes[name] == "string")
    )
    is_grade_count = in_list_expr(FEATURE, filter(_GRADE_COUNT.search, features))
    feature_exprs = {name: text_expr(name, dtypes[name]) for name in features}
    return (
        aggregate_columns(df, feature_exprs, ["count(*) AS n_rows"], by=["value"])
        .groupBy(FEATURE)
        .agg(F.count("value").alias("n_distinct"))
        .selectExpr(
            "*",
            f"{is_string} OR (n_distinct = 2 AND NOT {is_grade_count}) AS is_categorical",
        )
    )


def infer_categoricals(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the features that `infer_column_roles` marks as categorical, in input order."""
    categorical = {
        row[FEATURE]
        for row in infer_column_roles(df, features).where("is_categorical").collect()
    }
    return [name for name in features if name in categorical]


def profile_columns(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute exact null counts and approximate cardinality or quartiles for each feature.

    String and boolean features get a cardinality; numeric ones get quartiles. This takes a single
    pass and shuffles only fixed-size sketches. NaN counts as the largest number, as in a sort,
    rather than as null. The sketch cannot order NaN, so infinity is substituted for it.
    """
    dtypes = dict(df.dtypes)
    inf_literal = literal(math.inf)
    nan_literal = literal(math.nan)
    categorical = [name for name in features if dtypes[name] in ("string", "boolean")]
    feature_exprs = {
        name: (
            f"struct(string({quoted(name)}) AS level, double(NULL) AS number)"
            if name in categorical
            else f"struct(string(NULL) AS level, nanvl(double({quoted(name)}), {inf_literal}) AS number)"
        )
        for name in features
    }
    agg_exprs = [
        "count(value) AS n_rows",
        "count(value) - count(value.level) - count(value.number) AS n_nulls",
        f"theta_sketch_estimate(theta_sketch_agg(xxhash64(value.level), {SKETCH_BITS})"
        " FILTER (WHERE value.level IS NOT NULL)) AS levels",
        f"percentile_approx(value.number, array(.25, .5, .75), {_QUARTILE_ACCURACY}) AS quartiles",
    ]
    return aggregate_columns(df, feature_exprs, agg_exprs).selectExpr(
        FEATURE,
        "n_rows",
        "n_nulls",
        f"IF({in_list_expr(FEATURE, categorical)}, levels, NULL) AS approx_levels",
        *(
            f"IF(quartiles[{i}] = {inf_literal}, {nan_literal}, quartiles[{i}]) AS q{percentile}"
            for i, percentile in enumerate((25, 50, 75))
        ),
    )


def feature_lookup_expr(values_by_feature: Mapping[str, object], dtype: str) -> str:
    """Build SQL that looks up an unpivoted row's feature in `values_by_feature`."""
    return f"{literal_expr(values_by_feature, f'map<string, {dtype}>')}[{FEATURE}]"


def _posexplode_expr(feature_exprs: Mapping[str, str], value_col: str) -> str:
    return (
        f"posexplode(array({', '.join(feature_exprs.values())})) AS (_at, {value_col})"
    )


def _feature_name_expr(feature_exprs: Mapping[str, str]) -> str:
    return f"string(get({array_of(feature_exprs)}, _at))"
