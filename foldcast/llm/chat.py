r"""Format conversations as training text with a loss mask.

Each turn is rendered as `<turn>role<say>text</turn>` followed by a newline. Tags inside a role or
text are escaped by adding a backslash after the `<`, even if they are already escaped: `</turn>`
becomes `<\/turn>`. This prevents turn injection, leaves all other text unchanged and makes parsing
lossless.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcast.llm.reply_trees import BRANCH, CONV_ID, select_best_branches
from foldcast.llm.texts import text_or_empty

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>\n"

_TAG_SUFFIX_PATTERN = r"(\\*+(?:/?turn|say)>)"


def format_conversations(
    messages: DataFrame,
    n_branches: int | None = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format each branch that `reply_trees.select_best_branches` picks from `messages` as one row.

    A null role or text is treated as an empty string. Each branch is aggregated into a single
    value, so it must fit in a task's memory; the full reply tree does not have to.

    Returns:
        `conv_id`, `branch`, `leaf_id`, `branch_score`, the `formatted` text, and `loss_spans`:
        the zero-based `start` and `length` of each message text from `trained_roles`. Spans are
        measured in UTF-8 bytes so that they align with byte-level tokens.
    """
    branch_cols = [CONV_ID, BRANCH, "leaf_id", "branch_score"]
    turns = select_best_branches(messages, n_branches).select(
        *branch_cols,
        "position",
        F.col("role").isin(*trained_roles).alias("trained"),
        F.concat(F.lit(OPEN), escape_tags(text_or_empty("role")), F.lit(SAY)).alias(
            "head"
        ),
        escape_tags(text_or_empty()).alias("body"),
    )
    body_length = F.octet_length("body")
    branch_window = Window.partitionBy(CONV_ID, BRANCH).orderBy("position")
    cumulative_window = branch_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_end = F.sum(F.octet_length("head") + body_length + len(CLOSE)).over(
        cumulative_window
    )
    span = F.struct(
        (turn_end - len(CLOSE) - body_length).cast("int").alias("start"),
        body_length.alias("length"),
    )
    turns_with_spans = turns.select(
        *branch_cols,
        F.struct(
            "position", F.concat("head", "body", F.lit(CLOSE)).alias("text")
        ).alias("turn"),
        F.when(F.col("trained"), span).alias("span"),
    )
    return turns_with_spans.groupBy(CONV_ID, BRANCH).agg(
        *(F.any_value(name).alias(name) for name in ("leaf_id", "branch_score")),
        F.array_join(F.sort_array(F.collect_list("turn"))["text"], "").alias(
            "formatted"
        ),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )


def escape_tags(text: Column) -> Column:
    return F.regexp_replace(text, f"<{_TAG_SUFFIX_PATTERN}", r"<\\$1")


def unescape_tags(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_TAG_SUFFIX_PATTERN}", "<$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the unescaped `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, SAY, 1), OPEN, -1)
        text = F.substring_index(turn, SAY, -1)
        return F.struct(
            unescape_tags(role).alias("role"), unescape_tags(text).alias("text")
        )

    return F.transform(F.array_remove(F.split(formatted, CLOSE), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_spans(encoded: Column) -> Column:
        segments = F.transform(
            loss_spans, lambda span: F.substring(encoded, span.start + 1, span.length)
        )
        return F.transform(
            segments, lambda segment: unescape_tags(segment.cast("string"))
        )

    # The outer transform only binds the bytes to a variable, to avoid copying them for every span.
    return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]
