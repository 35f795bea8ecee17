"""Exact classification metrics. All rank-based metrics are derived from `rank_scores`."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldcast.functions.numbers import is_number
from foldcast.functions.sql_text import Scalar, array_of, literal, in_list_expr, quoted
from foldcast.modeling.classes import class_index_expr, score_column
from foldcast.operators.joins import join_lookup
from foldcast.operators.ranking import covers_position_expr, rank_counts
from foldcast.sources.scratch import checkpoint_df

# Each negative forms a concordant pair with every higher-scored positive; ties count as half.
_CONCORDANT_PAIRS = "sum((n_rows - n_hits) * (n_hits_so_far - n_hits / 2D))"
_AUC = f"try_divide({_CONCORDANT_PAIRS}, double(sum(n_hits)) * sum(n_rows - n_hits))"


def filter_labelled_scores(
    scores: DataFrame, label: str, score_cols: Sequence[str]
) -> DataFrame:
    """Keep rows with a non-null label and a valid number in each of `score_cols`."""
    return scores.where(
        " AND ".join([f"{quoted(label)} IS NOT NULL", *map(is_number, score_cols)])
    )


def rank_scores(
    scores: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    positive_condition: str = "false",
) -> DataFrame:
    """Count rows and hits per group and distinct score (`threshold`), with running and group totals.

    A hit is a row that satisfies the SQL `positive_condition`. Rows without a score are excluded.
    """
    counts_df = (
        scores.where(is_number(score_col))
        .groupBy(*group_cols, F.col(quoted(score_col)).alias("threshold"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({positive_condition}) AS n_hits"),
        )
    )
    count_cols = ["n_rows", "n_hits"]
    return rank_counts(
        checkpoint_df(counts_df), group_cols, "threshold", count_cols, descending=True
    )


def rank_by_class(
    scores: DataFrame, group_cols: Sequence[str], label: str, classes: Sequence[Scalar]
) -> DataFrame:
    """Apply `rank_scores` one-vs-rest for each class, adding `class_name` as a grouping column."""
    stack_args = ", ".join(
        f"{literal(name)}, {quoted(score_column(name))}, {quoted(label)} = {literal(name)}"
        for name in classes
    )
    stacked_df = filter_labelled_scores(
        scores, label, list(map(score_column, classes))
    ).selectExpr(
        *map(quoted, group_cols),
        f"stack({len(classes)}, {stack_args}) AS (class_name, score, is_class)",
    )
    return rank_scores(stacked_df, [*group_cols, "class_name"], "score", "is_class")


def precision_recall_curve(
    ranked_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute precision, recall and population share for the rows at or above each threshold."""
    return ranked_df.selectExpr(
        *map(quoted, group_cols),
        "threshold",
        "n_rows_so_far AS n_selected",
        "n_hits_so_far / n_rows_so_far AS precision_at",
        "try_divide(n_hits_so_far, n_hits_in_group) AS recall_at",
        "n_rows_so_far / n_rows_in_group AS population_share",
    )


def roc_auc(ranked_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC AUC as the fraction of concordant positive-negative pairs; ties count as half."""
    return ranked_df.groupBy(*group_cols).agg(
        F.expr("sum(n_hits) AS n_positive"),
        F.expr("sum(n_rows - n_hits) AS n_negative"),
        F.expr(f"{_AUC} AS auc"),
    )


def class_aucs(
    scores: DataFrame, group_cols: Sequence[str], label: str, classes: Sequence[Scalar]
) -> DataFrame:
    """Compute `roc_auc` per group and class, plus their mean `macro_auc` (null if any is null)."""
    class_auc_df = roc_auc(
        rank_by_class(scores, group_cols, label, classes), [*group_cols, "class_name"]
    )
    return with_macro_auc(class_auc_df, group_cols)


def with_macro_auc(class_auc_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `macro_auc`, the mean of the per-class AUCs in each group."""
    group_window = Window.partitionBy(*group_cols)
    all_defined = F.expr("bool_and(auc IS NOT NULL)").over(group_window)
    return class_auc_df.withColumn(
        "macro_auc", F.when(all_defined, F.avg("auc").over(group_window))
    )


def parse_top_fraction(k: float) -> Fraction:
    """Convert `k` to a fraction. Values from 1 to 100 are percentages; below 1, fractions."""
    if not 0 <= k <= 100:
        raise ValueError(f"k must lie between 0 and 100, got {k}")
    return Fraction(str(k)) / (100 if k >= 1 else 1)


def precision_at(
    ranked_df: DataFrame, group_cols: Sequence[str], ks: Sequence[float]
) -> DataFrame:
    """Compute the `cutoff` for each top share `k`, with precision and recall strictly above it.

    The cutoff is the score at position `floor(rows * fraction)` in descending order, so ties at the
    cutoff are never split. For the whole population the cutoff is null and every row is flagged.
    """
    fractions_by_k = {k: parse_top_fraction(k) for k in ks}
    position_structs = ", ".join(
        f"struct({literal(k)}, n_rows_in_group * {fraction.numerator} DIV {fraction.denominator})"
        for k, fraction in fractions_by_k.items()
    )
    return (
        ranked_df.selectExpr("*", f"inline(array({position_structs})) AS (k, position)")
        .where(covers_position_expr("least(position, n_rows_in_group - 1)"))
        .withColumn("cuts", F.expr("position < n_rows_in_group"))
        .selectExpr(
            *map(quoted, group_cols),
            "k",
            "IF(cuts, threshold, NULL) AS cutoff",
            "n_rows_so_far - IF(cuts, n_rows, 0) AS n_flagged",
            "n_hits_so_far - IF(cuts, n_hits, 0) AS n_hits",
            "n_hits_in_group",
        )
        .selectExpr(
            "* EXCEPT (n_hits_in_group)",
            "try_divide(n_hits, n_flagged) AS precision_at",
            "try_divide(n_hits, n_hits_in_group) AS recall_at",
        )
    )


def flag_top_k(
    scores: DataFrame, group_cols: Sequence[str], score_col: str, k: float
) -> DataFrame:
    """Return the scored rows with their group's top-`k` `cutoff` and a `flagged` column."""
    if not group_cols:
        raise ValueError(
            "name the columns, such as model or date, within which rows are ranked"
        )
    # Pack the grouping columns into a struct to make the join key null-safe.
    join_key_expr = f"struct({', '.join(map(quoted, group_cols))}) AS _group"
    cutoffs_df = precision_at(
        rank_scores(scores, group_cols, score_col), group_cols, [k]
    )
    scored_df = scores.where(is_number(score_col)).selectExpr("*", join_key_expr)
    return join_lookup(
        scored_df, cutoffs_df.selectExpr(join_key_expr, "cutoff"), ["_group"]
    ).selectExpr(
        "* EXCEPT (_group)", f"({quoted(score_col)} > cutoff) IS NOT FALSE AS flagged"
    )


def argmax_class_expr(classes: Sequence[Scalar]) -> str:
    """Return SQL for the index of a row's most probable class; ties resolve to the lowest index."""
    probabilities = (
        f"array({', '.join(quoted(score_column(name)) for name in classes)})"
    )
    return f"int(array_position({probabilities}, array_max({probabilities})) - 1)"


def accuracy(
    scores: DataFrame, group_cols: Sequence[str], label: str, classes: Sequence[Scalar]
) -> DataFrame:
    """Compute the fraction of rows per group whose label matches the most probable class."""
    is_correct = f"{class_index_expr(label, classes)} <=> {argmax_class_expr(classes)}"
    labelled_df = filter_labelled_scores(
        scores, label, list(map(score_column, classes))
    )
    return labelled_df.groupBy(*group_cols).agg(
        F.expr(f"avg(int({is_correct})) AS accuracy")
    )


def confusion_matrix(
    scores: DataFrame, group_cols: Sequence[str], label: str, classes: Sequence[Scalar]
) -> DataFrame:
    """Count rows by true and predicted class, with empty cells and each cell's true-class share."""
    n_classes = len(classes)
    class_array = array_of(classes)
    cell_index = F.expr(
        f"{class_index_expr(label, classes)} * {n_classes} + {argmax_class_expr(classes)} AS cell"
    )
    true_class_window = Window.partitionBy(*group_cols, "true_class")
    return (
        filter_labelled_scores(scores, label, list(map(score_column, classes)))
        .where(in_list_expr(quoted(label), classes))
        .groupBy(*group_cols, cell_index)
        .count()
        .groupBy(*group_cols)
        .agg(F.expr("map_from_entries(collect_list(struct(cell, count))) AS counts"))
        .selectExpr("*", f"explode(sequence(0, {n_classes * n_classes - 1})) AS cell")
        .selectExpr(
            *map(quoted, group_cols),
            f"{class_array}[int(cell DIV {n_classes})] AS true_class",
            f"{class_array}[cell % {n_classes}] AS predicted_class",
            "coalesce(try_element_at(counts, cell), 0) AS n_rows",
        )
        .withColumn(
            "share_of_true",
            F.try_divide("n_rows", F.sum("n_rows").over(true_class_window)),
        )
    )
