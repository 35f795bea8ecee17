"""Background distributions fitted on the training data, used to sample a row's neighbours."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from foldcast.functions.sql_text import literal_expr, quoted
from foldcast.modeling.columns import (
    FEATURE,
    exact_quantiles,
    feature_lookup_expr,
    value_counts,
)
from foldcast.modeling.imputer import Imputer
from foldcast.modeling.preparation import Preprocessor
from foldcast.modeling.vocabulary import Vocabulary

_QUARTILES = (0.25, 0.5, 0.75)


class FeatureBin(NamedTuple):
    """A bin selected with probability `share` and sampled uniformly from `low` to `high`."""

    share: float
    low: float
    high: float


def to_numeric_features(df: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Encode every feature as a non-null double. Unseen levels get the missing-value code."""
    code_columns = {
        feature: F.expr(
            f"double(coalesce({quoted(feature)}, {missing_level.level_code}))"
        )
        for feature, missing_level in preprocessor.vocabulary.missing.items()
    }
    return preprocessor.coded(df).withColumns(code_columns)


@dataclass(frozen=True)
class Quartiles:
    """Value counts after imputation and distinct exact quartiles for each numeric feature."""

    counts: DataFrame
    cuts: dict[str, list[float]]

    @classmethod
    def fit(cls, train_df: DataFrame, imputer: Imputer) -> Quartiles:
        """Compute linearly interpolated quartiles with a single scan of the training data."""
        counts_df = value_counts(
            train_df, {name: imputer.filled(name) for name in imputer.fills}
        )
        quartiles = exact_quantiles(counts_df, _QUARTILES)
        return cls(counts_df, {name: quartiles.get(name, []) for name in imputer.fills})

    def bins(self) -> DataFrame:
        """Return the non-empty bins. A value's `bin_index` counts the cuts strictly below it."""
        cuts_expr = feature_lookup_expr(self.cuts, "array<double>")
        return (
            self.counts.selectExpr("*", f"{cuts_expr} AS cuts")
            .selectExpr(
                "*", "array_size(filter(cuts, cut -> cut < value)) AS bin_index"
            )
            # Take moments about the bin edge to avoid precision loss on large, close values.
            .selectExpr("*", "cuts[least(bin_index, array_size(cuts) - 1)] AS edge")
            .groupBy(
                FEATURE,
                "bin_index",
                F.expr("get(cuts, bin_index) AS upper_cut"),
                "edge",
            )
            .agg(
                F.expr("sum(n_rows) AS n_rows"),
                F.expr("sum(n_rows * (value - edge)) / sum(n_rows) AS shift"),
                F.expr("sum(n_rows * pow(value - edge, 2)) / sum(n_rows) AS square"),
                F.expr("min(value) AS lowest"),
                F.expr("max(value) AS highest"),
            )
            .selectExpr(
                FEATURE,
                "bin_index",
                "upper_cut",
                "n_rows",
                f"n_rows / sum(n_rows) OVER (PARTITION BY {FEATURE}) AS share",
                "greatest(lowest, least(highest, edge + shift)) AS bin_mean",
                "IF(lowest = highest, 0D, sqrt(greatest(square - shift * shift, 0D))) AS bin_std",
                "lowest",
                "highest",
            )
        )


@dataclass(frozen=True)
class Background:
    """The marginal distribution of each feature in the training data.

    Attributes:
        stretches: The levels or bins of each feature with their training shares, in feature order.
        cuts: The cut points between the bins of each numeric feature.
        vocabulary: Set only if there are too many levels to list. Each categorical feature then has
            a single bin that samples a number from 0 to 1, which is used to look up a level here.
    """

    stretches: dict[str, list[FeatureBin]]
    cuts: dict[str, list[float]]
    vocabulary: Vocabulary | None

    @classmethod
    def fit(cls, train_df: DataFrame, preprocessor: Preprocessor) -> Background:
        quartiles = Quartiles.fit(train_df, preprocessor.imputer)
        bins_by_feature = {feature: [] for feature in preprocessor.features}
        for row in sorted(quartiles.bins().collect()):
            bins_by_feature[row[FEATURE]].append(_moment_matched_bin(row))
        vocabulary = preprocessor.vocabulary
        levels_by_feature = preprocessor.vocabulary.listed
        for feature, levels in (levels_by_feature or {}).items():
            observed_levels = (
                (level.share, level.level_code) for level in levels if level.n_rows
            )
            bins_by_feature[feature] = [
                FeatureBin(share, code, code) for share, code in observed_levels
            ]
        for feature, bins in bins_by_feature.items():
            if not bins:
                bins.append(
                    FeatureBin(
                        1,
                        0,
                        int(
                            levels_by_feature is None and feature in vocabulary.missing
                        ),
                    )
                )
        cuts = {name: quartiles.cuts.get(name, []) for name in preprocessor.numeric}
        return cls(
            bins_by_feature, cuts, vocabulary if levels_by_feature is None else None
        )

    def distributions(self) -> list[np.ndarray]:
        """Return a three-row array per feature: cumulative bin shares, lower bounds and widths."""
        bin_arrays = (np.array(bins, dtype=float).T for bins in self.stretches.values())
        return [
            np.array([shares.cumsum(), lows, highs - lows])
            for shares, lows, highs in bin_arrays
        ]

    def cells(self, values_expr: str) -> str:
        """Return SQL that maps an array of all feature values to level codes or bin indices."""
        cuts_expr = literal_expr(
            [self.cuts.get(name) for name in self.stretches], "array<array<double>>"
        )
        index_expr = (
            "IF(cuts IS NULL, int(value), array_size(filter(cuts, cut -> cut < value)))"
        )
        return f"zip_with({values_expr}, {cuts_expr}, (value, cuts) -> {index_expr})"


def _moment_matched_bin(row: Row) -> FeatureBin:
    """Return a uniform interval with the bin's mean and standard deviation, clipped to the bin."""
    half_width = math.sqrt(3) * row.bin_std
    # Round the bounds: their last digits depend on row order, and sampling must be deterministic.
    bounds = (
        float(f"{bound:.9g}")
        for bound in (row.bin_mean - half_width, row.bin_mean + half_width)
    )
    return FeatureBin(
        row.share, *(min(max(bound, row.lowest), row.highest) for bound in bounds)
    )
