"""DataFrame helpers for scalable deterministic sampling and skewed joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.sources.scratch import checkpoint_df


def hash_sample(
    df: DataFrame, key: str, size: int, n_rows: int | None = None
) -> DataFrame:
    """Return the `size` rows with the lowest hash of the unique `key`, regardless of partitioning.

    Rows are prefiltered by hash; otherwise every partition would send `size` rows to a single task.
    """
    fraction = (2 * size + 100) / max(df.count() if n_rows is None else n_rows, 1)
    key_hash = F.shiftrightunsigned(F.xxhash64(key), 1)
    return (
        df.where(key_hash / float(2**63) <= fraction).orderBy(key_hash, key).limit(size)
    )


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate grouped by the same join keys, which may be heavily skewed.

    The aggregate is checkpointed first. Spark's adaptive skew join splits a skewed partition only
    if both sides come directly from a shuffle, and not if one is aggregated in the join's stage.
    """
    return df.join(checkpoint_df(agg_df), list(keys), how)
