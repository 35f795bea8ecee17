"""Evaluate every model in a score log and write the metric tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.evaluation import metrics
from foldcast.functions.sql_text import Scalar, in_list_expr, quoted
from foldcast.modeling.classes import score_column
from foldcast.modeling.registry import MODEL_ID
from foldcast.modeling.split import SPLIT, TEST, TRAIN
from foldcast.sources.scratch import checkpoint_df
from foldcast.workspace import Workspace

_GROUP_KEYS = [MODEL_ID, SPLIT]


def write_evaluation(
    scores_df: DataFrame,
    workspace: Workspace,
    label_col: str,
    classes: Sequence[Scalar],
    positive_class: Scalar,
    k: float = 10,
    prefix: str = "",
) -> DataFrame:
    """Write the confusion matrix, the precision-recall curve and a summary per model and split.

    The scores are ranked once, and the ranking is reused for the AUC and for the curve and top `k`
    percent metrics of `positive_class`. Report names start with `prefix`.

    Returns:
        The stored summary.
    """
    if len(classes) == 2:
        # A binary classifier logs only the probability of the second class.
        first_col, second_col = map(score_column, classes)
        scores_df = scores_df.withColumn(first_col, 1 - F.col(quoted(second_col)))
    eval_df = scores_df.where(
        f"{in_list_expr(SPLIT, [TRAIN, TEST])} AND {in_list_expr(quoted(label_col), classes)}"
    )
    confusion_df = metrics.confusion_matrix(eval_df, _GROUP_KEYS, label_col, classes)
    stored_confusion_df = workspace.write_report(
        f"{prefix}confusion_matrix", confusion_df
    )
    ranked_df = checkpoint_df(
        metrics.rank_by_class(eval_df, _GROUP_KEYS, label_col, classes)
    )
    positive_class_df = ranked_df.where(in_list_expr("class_name", [positive_class]))
    pr_curve_df = metrics.precision_recall_curve(positive_class_df, _GROUP_KEYS)
    workspace.write_report(f"{prefix}precision_recall_curve", pr_curve_df)

    accuracy_df = stored_confusion_df.groupBy(*_GROUP_KEYS).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr(
            "sum(IF(true_class = predicted_class, n_rows, 0)) / sum(n_rows) AS accuracy"
        ),
    )
    class_auc_df = metrics.with_macro_auc(
        metrics.roc_auc(ranked_df, [*_GROUP_KEYS, "class_name"]), _GROUP_KEYS
    )
    macro_auc_df = class_auc_df.select(*_GROUP_KEYS, "macro_auc").distinct()
    top_k_df = metrics.precision_at(positive_class_df, _GROUP_KEYS, [k]).selectExpr(
        *_GROUP_KEYS, "precision_at AS top_precision", "recall_at AS top_recall"
    )
    summary_df = accuracy_df.join(macro_auc_df, _GROUP_KEYS).join(top_k_df, _GROUP_KEYS)
    return workspace.write_report(f"{prefix}summary", summary_df)
