"""Extract conversations from reply trees as ranked root-to-leaf paths.

Ancestors are resolved by pointer jumping: each self-join doubles the distance covered, so depth d
takes log2(d) iterations. These joins use only the edges; texts are joined to the selected branches
last. No iteration collects a tree in one task, and AQE's skew join splits replies to a hot message.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldcast.sources.scratch import checkpoint_df

CONV_ID = "conv_id"
BRANCH = "branch"

_PATH_COLUMNS = [CONV_ID, BRANCH, "leaf_id", "branch_score"]
# Ordering used to deduplicate rows with the same message id: the maximum is kept.
_DEDUP_ORDER_COLUMNS = "nanvl(coalesce(double(score), 0), 0) AS score, parent_id"


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert (`conv_id`, `turn`, `role`, `text`) rows to messages that reply to the previous turn.

    All rows are preserved, and null turns sort last. Ties are broken by role and a hash of the
    text, so that the edges can be computed without shuffling the texts.
    """
    sort_keys = F.asc_nulls_last("turn"), "role", F.xxhash64("text")
    window = Window.partitionBy(CONV_ID).orderBy(*sort_keys)
    numbered_df = turns.select(
        CONV_ID, F.row_number().over(window).alias("message_id"), "role", "text"
    )
    return numbered_df.selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "0D AS score"
    )


def select_best_branches(messages: DataFrame, n_branches: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's top-ranked root-to-leaf paths.

    Paths are ranked by highest mean message score, then greatest length, then lowest leaf id.

    Args:
        messages: `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`; other columns
            are ignored. A message with a null or missing parent is a root. Messages unreachable
            from a root, such as those in a cycle, are dropped. Null and NaN scores count as 0, and
            null is a valid id. Duplicate ids are resolved by keeping the highest-scoring row.
            The input is read twice and must not change between reads.
        n_branches: The number of paths to select per conversation, or None for all.

    Returns:
        `conv_id`, `branch` (the 1-based rank), `leaf_id`, `branch_score`, `position` (0-based),
        `role` and `text`.
    """
    id_type = dict(messages.dtypes)["message_id"]
    parent_key = f"struct({CONV_ID}, CAST(kept.parent_id AS {id_type}) AS message_id)"
    best_row = F.expr(f"max(struct({_DEDUP_ORDER_COLUMNS})) AS kept")
    deduped_df = messages.groupBy(CONV_ID, "message_id").agg(best_row)
    nodes = checkpoint_df(
        deduped_df.selectExpr(
            f"struct({CONV_ID}, message_id) AS node",
            f"IF(kept.parent_id IS NULL, NULL, {parent_key}) AS above",
            "1L AS depth",
            "kept.score",
        )
    )
    ancestor_tables, reachable_nodes = _build_ancestor_tables(nodes)

    parent_nodes = nodes.selectExpr("above AS node").distinct()
    leaves = reachable_nodes.join(parent_nodes, "node", "left_anti").selectExpr(
        "node", "node.*", "depth - 1 AS position", "score / depth AS branch_score"
    )
    sort_keys = F.desc("branch_score"), F.desc("position"), "message_id"
    rank = F.row_number().over(Window.partitionBy(CONV_ID).orderBy(*sort_keys))
    path_nodes = leaves.withColumn(BRANCH, rank).withColumnRenamed(
        "message_id", "leaf_id"
    )
    if n_branches is not None:
        path_nodes = path_nodes.where(F.col(BRANCH) <= n_branches)

    for level, ancestor_table in reversed(list(enumerate(ancestor_tables))):
        ancestor = f"struct(above AS node, position - {2**level} AS position)"
        expanded_df = path_nodes.join(ancestor_table, "node", "left").selectExpr(
            *_PATH_COLUMNS, f"inline(array(struct(node, position), {ancestor}))"
        )
        path_nodes = expanded_df.where("position >= 0")
    return _join_message_texts(path_nodes, messages, few_paths=n_branches is not None)


def _join_message_texts(
    path_nodes: DataFrame, messages: DataFrame, few_paths: bool
) -> DataFrame:
    """Attach the `role` and `text` of each `node` on a path.

    With few paths per message, this uses a union and an aggregation. Unlike a join, that avoids
    shuffling texts that are already partitioned by conversation, as reply chains are. With an
    unbounded number of paths, a root becomes a hot key, and Spark only handles that skew in a join.
    """
    contents = messages.selectExpr(
        CONV_ID, "message_id", f"struct({_DEDUP_ORDER_COLUMNS}, role, text) AS said"
    )
    best_row = F.max("said").alias("kept")
    if not few_paths:
        deduped_df = contents.groupBy(
            F.struct(CONV_ID, "message_id").alias("node")
        ).agg(best_row)
        return path_nodes.join(deduped_df, "node").select(
            *_PATH_COLUMNS, "position", "kept.role", "kept.text"
        )
    step = F.struct(BRANCH, "leaf_id", "branch_score", "position").alias("step")
    steps_df = path_nodes.select(CONV_ID, "node.message_id", step).repartition(CONV_ID)
    return (
        contents.unionByName(steps_df, allowMissingColumns=True)
        .groupBy(CONV_ID, "message_id")
        .agg(best_row, F.collect_list("step").alias("steps"))
        .select(CONV_ID, F.inline("steps"), "kept.role", "kept.text")
    )


def _build_ancestor_tables(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return the 2**k-th ancestor tables, and each node's `depth` and total `score` from its root.

    Each row aggregates the path from its node up to, but excluding, the ancestor in `above`. A row
    is resolved once `above` is null. If an iteration resolves no rows, only cycles remain.
    """
    ancestor_tables = []
    resolved_dfs = [edges.where("above IS NULL")]
    pending_df = edges.where("above IS NOT NULL")
    prev_n_pending = None
    n_pending = pending_df.count()
    while n_pending and n_pending != prev_n_pending:
        ancestor_tables.append(pending_df.select("node", "above"))
        all_nodes = reduce(DataFrame.union, resolved_dfs, pending_df)
        next_hops = all_nodes.selectExpr(
            "node AS above", "struct(above, depth, score) AS onward"
        )
        edges = checkpoint_df(
            pending_df.join(next_hops, "above", "left").selectExpr(
                "node",
                "onward.above",
                "depth + coalesce(onward.depth, 0) AS depth",
                "score + coalesce(onward.score, 0) AS score",
            )
        )
        resolved_dfs.append(edges.where("above IS NULL"))
        pending_df = edges.where("above IS NOT NULL")
        prev_n_pending = n_pending
        n_pending = pending_df.count()
    return ancestor_tables, reduce(DataFrame.union, resolved_dfs)
