"""Label encoding helpers: class indices, indicator arrays and score columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.functions.numbers import round_half_even
from foldcast.functions.sql_text import Scalar, array_of, array_index_expr, quoted
from foldcast.operators.bounded import collect_bounded

MAX_CLASSES = 1000


def class_counts(
    df: DataFrame, label_col: str, max_classes: int = MAX_CLASSES
) -> dict[Scalar, int]:
    """Return row counts per class, sorted by class. Raise if there are more than `max_classes`."""
    counts_df = (
        df.where(f"{quoted(label_col)} IS NOT NULL").groupBy(quoted(label_col)).count()
    )
    return dict(
        sorted(
            collect_bounded(counts_df, max_classes, f"classes: is {label_col} a label?")
        )
    )


def class_index_expr(label_col: str, classes: Sequence[Scalar]) -> str:
    """Build SQL for the label's zero-based index in `classes`, or null if it is not found."""
    return array_index_expr(array_of(classes), quoted(label_col))


def score_column(class_name: Scalar) -> str:
    """Return the name of the probability column for a class."""
    return f"predicted_{class_name}"


def net_score(positive_class: Scalar, negative_class: Scalar | None = None) -> Column:
    """Return one class's probability minus another's (default: all others), to two decimals."""
    positive_prob = F.col(quoted(score_column(positive_class)))
    negative_prob = (
        1 - positive_prob
        if negative_class is None
        else F.col(quoted(score_column(negative_class)))
    )
    return round_half_even(positive_prob - negative_prob, 2)


def encode_label(df: DataFrame, label_col: str, classes: Sequence[Scalar]) -> DataFrame:
    """Add `class_index` and one-hot `indicators`, with a single indicator for up to two classes."""
    encoded_indices = range(len(classes)) if len(classes) > 2 else [1]
    indicators = ", ".join(f"int(class_index <=> {index})" for index in encoded_indices)
    indexed_df = df.selectExpr(
        "*", f"{class_index_expr(label_col, classes)} AS class_index"
    )
    return indexed_df.selectExpr("*", f"array({indicators}) AS indicators")


def decode_label_expr(indicators_col: str, classes: Sequence[Scalar]) -> str:
    """Build SQL that decodes an indicator array column back to its class label."""
    index = (
        f"array_position({indicators_col}, 1) - 1"
        if len(classes) > 2
        else f"{indicators_col}[0]"
    )
    return f"get({array_of(classes)}, int({index}))"
