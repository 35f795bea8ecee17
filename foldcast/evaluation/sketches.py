"""Single-pass approximate metrics for very large score logs. Only quantile sketches are shuffled.

The error is bounded in rank, so the bound holds regardless of the score distribution or ties.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldcast.evaluation.metrics import parse_top_fraction
from foldcast.functions.numbers import is_number
from foldcast.functions.sql_text import array_of, quoted

# Maximum rank error of a quantile sketch, as a fraction of the row count.
_RELATIVE_ERROR = 1 / 10_000
_N_QUANTILES = 500


def approx_cutoffs(
    scores: DataFrame, group_cols: Sequence[str], score_col: str, ks: Sequence[float]
) -> DataFrame:
    """Return the exact `n_rows` and an approximate score cutoff for each top share `k`."""
    top_fractions = array_of(float(parse_top_fraction(k)) for k in ks)
    return (
        scores.where(is_number(score_col))
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(
                f"{_approx_quantiles_expr(f'-{quoted(score_col)}', top_fractions)} AS negated"
            ),
        )
        .selectExpr("*", f"posexplode({array_of(ks)}) AS (place, k)")
        .selectExpr(
            *map(quoted, group_cols), "k", "n_rows", "-negated[place] AS cutoff"
        )
    )


def approx_roc_auc(
    scores: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    positive_condition: str,
) -> DataFrame:
    """Return exact class counts and an approximate ROC AUC with absolute error below 0.003.

    Each class is summarised by 500 evenly spaced score quantiles. This shifts each distribution by
    at most 0.001 plus the sketch error, and the AUC by at most the sum of the two shifts.
    """
    midpoints = array_of((i + 0.5) / _N_QUANTILES for i in range(_N_QUANTILES))
    quantiles_df = (
        scores.where(is_number(score_col))
        .groupBy(*group_cols, F.expr(f"({positive_condition}) IS TRUE AS is_hit"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(
                f"{_approx_quantiles_expr(quoted(score_col), midpoints)} AS quantiles"
            ),
        )
        .select(
            *group_cols, "is_hit", "n_rows", F.explode("quantiles").alias("quantile")
        )
    )
    # Each group has at most 1,000 quantile rows. The default RANGE frame includes all tied rows.
    negative_count = F.expr("count_if(NOT is_hit)")
    negatives_at_or_below = negative_count.over(
        Window.partitionBy(*group_cols).orderBy("quantile")
    )
    negatives_tied = negative_count.over(Window.partitionBy(*group_cols, "quantile"))
    auc_expr = "avg(beaten) FILTER (WHERE is_hit) / nullif(count_if(NOT is_hit), 0)"
    return (
        quantiles_df.withColumn("beaten", negatives_at_or_below - negatives_tied / 2)
        .groupBy(*group_cols)
        .agg(
            F.expr("max(IF(is_hit, n_rows, 0)) AS n_positive"),
            F.expr("max(IF(is_hit, 0, n_rows)) AS n_negative"),
            F.expr(f"{auc_expr} AS approx_auc"),
        )
    )


def _approx_quantiles_expr(value_expr: str, probabilities_expr: str) -> str:
    return f"percentile_approx({value_expr}, {probabilities_expr}, {round(1 / _RELATIVE_ERROR)})"
