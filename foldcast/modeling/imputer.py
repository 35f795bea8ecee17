"""Missing-value imputation for numeric features, fitted on training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldcast.functions.sql_text import literal
from foldcast.modeling.columns import (
    FEATURE,
    aggregate_columns,
    numeric_expr,
    exact_quantiles,
    feature_lookup_expr,
    unpivot_features,
    value_counts,
)

# Multiples of 1/1024 sum exactly and the residuals are tiny. Unlike `avg`, this mean therefore
# almost never depends on row order, which keeps models reproducible bit for bit.
_ROUNDED_VALUE = "rint(value * 1024) / 1024"
_MEAN = (
    f"try_divide(sum({_ROUNDED_VALUE}) + sum(value - {_ROUNDED_VALUE}), count(value))"
)

_STRATEGIES = ("mean", "median")


def compute_imputation_stats(
    df: DataFrame, features: Sequence[str], strategy: str = "mean"
) -> DataFrame:
    """Return the `fill` and post-imputation population `variance` of each non-empty feature."""
    if strategy not in _STRATEGIES:
        raise ValueError(f"the strategy must be one of {_STRATEGIES}, got {strategy!r}")
    numeric_exprs = {name: numeric_expr(name) for name in features}
    fill_expr = "mean"
    if strategy == "median":
        medians = exact_quantiles(value_counts(df, numeric_exprs), [0.5])
        fill_expr = f"{feature_lookup_expr(medians, 'array<double>')}[0]"
    agg_exprs = [
        # Subtract 1 to exclude the null row that `aggregate_columns` appends.
        "try_divide(count(value), count(*) - 1) AS present",
        "var_pop(value) AS spread",
        "min(value) = max(value) AS is_constant",
        # Clamp the mean so floating-point error cannot shift the fill value of a constant feature.
        f"greatest(min(value), least(max(value), {_MEAN})) AS mean",
    ]
    variance_expr = (
        "IF(is_constant, 0D, present * (spread + (1 - present) * pow(mean - fill, 2)))"
    )
    return (
        aggregate_columns(df, numeric_exprs, agg_exprs)
        .where("present > 0")
        .selectExpr(
            FEATURE, f"double({fill_expr}) AS fill", f"{variance_expr} AS variance"
        )
    )


@dataclass(frozen=True)
class Imputer:
    """Per-feature fill values and variances. Features with no training values are omitted."""

    fills: dict[str, float]
    variances: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], strategy: str = "mean"
    ) -> Imputer:
        stats = {
            row[FEATURE]: row
            for row in compute_imputation_stats(df, features, strategy).collect()
        }
        ordered_stats = [stats[name] for name in features if name in stats]
        return cls(
            {row[FEATURE]: row.fill for row in ordered_stats},
            {row[FEATURE]: row.variance for row in ordered_stats},
        )

    def filled(self, feature: str) -> str:
        """Build SQL for the imputed feature as a double, using 0 if it has no fill value."""
        return f"coalesce({numeric_expr(feature)}, {literal(self.fills.get(feature, 0.0))})"

    def filled_cells(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Return `feature_value` and `was_missing` per row and fitted feature, in long format."""
        long_df = unpivot_features(
            df, {name: numeric_expr(name) for name in self.fills}, "given", keys
        )
        return long_df.selectExpr(
            "* EXCEPT (given)",
            f"coalesce(given, {feature_lookup_expr(self.fills, 'double')}) AS feature_value",
            "given IS NULL AS was_missing",
        )
