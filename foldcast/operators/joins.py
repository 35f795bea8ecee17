"""Join strategies for skewed keys, lookup tables and point-in-time tables with a shared key."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.folds import AS_OF
from foldcast.functions.sql_text import in_list_expr, quoted
from foldcast.session import shuffle_partition_count
from foldcast.sources.scratch import checkpoint_df

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024

# A key is hot if it exceeds this fraction of the rows, so there are at most 200 hot keys.
_HOT_KEY_SHARE = 0.005

# Target stored size, per task, of the build side of a shuffle hash join.
_HASHED_BYTES = 2 * 1024 * 1024


def join_skewed(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join two large tables with key salting, where `facts` may be skewed but `other` is not.

    Unless Spark will broadcast `other`, the join keys of `facts` are scanned for hot keys. Only
    those keys are salted in `facts` and replicated in `other`. The salt is derived from the input
    partition ID, which separates even exact duplicates, and from the `spread_by` columns. Neither
    depends on row order, so task retries assign the same salts. To skip the scan, pass precomputed
    `counts` with the key columns and each key's `n_rows` in `facts`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how!r} join would return the repeated rows")
    spark = facts.sparkSession
    if facts.isStreaming or _is_broadcastable(other):
        return facts.join(other, list(keys), how)

    # Equal keys only produce the same hash if they have the same data type.
    cast_keys = (
        f"try_cast({quoted(name)} AS {dtype})"
        for name, dtype in facts.select(*keys).dtypes
    )
    key_hash = f"xxhash64({', '.join(cast_keys)})"
    if counts is None:
        (hot_hashes,) = (
            facts.selectExpr(f"{key_hash} AS key")
            .freqItems(["key"], _HOT_KEY_SHARE)
            .first()
        )
    else:
        (total,) = counts.selectExpr("coalesce(sum(n_rows), 0)").first()
        hot_keys_df = counts.where(F.col("n_rows") > _HOT_KEY_SHARE * total)
        hot_hashes = [row[0] for row in hot_keys_df.selectExpr(key_hash).collect()]
    n_salts = (
        f"IF({in_list_expr(key_hash, hot_hashes)}, {shuffle_partition_count(spark)}, 1)"
    )
    salt_inputs = ", ".join(["spark_partition_id()", *map(quoted, spread_by)])
    salted_df = facts.selectExpr("*", f"pmod(hash({salt_inputs}), {n_salts}) AS _salt")
    replicated_df = other.selectExpr(
        "*", f"explode(sequence(0, {n_salts} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join a lookup table, broadcasting it when possible to avoid shuffling `facts`.

    A lookup of at most `broadcast_limit` bytes is broadcast. If the optimizer's estimate exceeds
    the limit, the lookup is checkpointed and measured. Larger lookups fall back to `join_skewed`.
    """
    if _estimated_bytes(lookup) > broadcast_limit:
        lookup = checkpoint_df(lookup)
        if _measured_bytes(lookup) > broadcast_limit:
            return join_skewed(facts, lookup, keys, how)
    return facts.join(F.broadcast(lookup), list(keys), how)


def join_narrow(
    wide_df: DataFrame, narrow_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join a narrow, materialized table with unique keys, without sorting `wide_df`.

    `narrow_df` is the build side of a hash join, and its partition count scales with its size.
    """
    if not _is_broadcastable(narrow_df):
        min_partitions = math.ceil(_estimated_bytes(narrow_df) / _HASHED_BYTES)
        n_partitions = max(
            min_partitions, shuffle_partition_count(narrow_df.sparkSession)
        )
        narrow_df = narrow_df.repartition(n_partitions, *keys).hint("shuffle_hash")
    return wide_df.join(narrow_df, list(keys))


def _is_broadcastable(df: DataFrame) -> bool:
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _measured_bytes(df: DataFrame) -> int:
    return df.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[
        0
    ]


def attach_features_by_date(
    panel: DataFrame, features_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Left join `features_df` to `panel` on key and date, as a struct column called `name`.

    Both inputs have at most one row per key and `as_of_date`, and point-in-time aggregates are
    already partitioned by key. Comparing the dates with `=` would add them to the join key and
    reshuffle both sides. Packing the features in a struct lets later joins copy them as one field.
    """
    feature_cols = ", ".join(
        quoted(column) for column in features_df.columns if column not in (AS_OF, key)
    )
    packed_df = features_df.selectExpr(
        f"{key} AS _key", f"{AS_OF} AS _day", f"struct({feature_cols}) AS {name}"
    )
    join_condition = F.expr(f"{key} = _key AND datediff({AS_OF}, _day) = 0")
    return panel.join(packed_df.hint("merge"), join_condition, "left").drop(
        "_key", "_day"
    )
