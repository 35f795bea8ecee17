"""Exact stratified train/test splits and cross-validation folds.

Rows are ordered by a seeded hash of their key, so splits are independent of row order and
partitioning, and are deterministic across task retries.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.functions.sql_text import Scalar, array_of, quoted
from foldcast.modeling.classes import class_counts, class_index_expr
from foldcast.operators.ranking import hash_bucket, add_running_totals

# Default random seed for splits, forests and explanations.
SEED = 1100

SPLIT = "split_name"
TRAIN, TEST, CURRENT = "train", "test", "current"
FOLD = "_fold"


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    test_fraction: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add `split_name` (`train` or `test`), stratified by label. Keys must be unique."""
    if SPLIT in df.columns:
        raise ValueError(f"the rows already have a column {SPLIT}")
    counts = class_counts(df, label)
    test_counts = allocate_holdout_counts(counts, test_fraction)
    test_count_expr = f"get({array_of(test_counts.values())}, {class_index_expr(label, list(test_counts))})"
    split_expr = F.expr(f"IF(_place <= {test_count_expr}, '{TEST}', '{TRAIN}')")
    return (
        _add_random_class_rank(df, keys, label, seed)
        .withColumn(SPLIT, split_expr)
        .drop("_place")
    )


def stratified_folds(
    df: DataFrame, keys: Sequence[str], label: str, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based `FOLD` column, assigned round-robin in random order within each class."""
    fold_expr = F.expr(f"int((_place - 1) % {n_folds})")
    return (
        _add_random_class_rank(df, keys, label, seed)
        .withColumn(FOLD, fold_expr)
        .drop("_place")
    )


def allocate_holdout_counts(
    counts: Mapping[Scalar, int], fraction: float
) -> dict[Scalar, int]:
    """Allocate `ceil(total * fraction)` rows by largest remainder; ties favour earlier classes."""
    if not 0 < fraction < 1:
        raise ValueError(f"the test share must lie between 0 and 1, got {fraction}")
    total = sum(counts.values())
    n_holdout = math.ceil(total * Fraction(str(fraction)))
    holdout_counts = {
        name: n_holdout * count // total for name, count in counts.items()
    }
    by_remainder = sorted(counts, key=lambda name: -(n_holdout * counts[name] % total))
    for name in by_remainder[: n_holdout - sum(holdout_counts.values())]:
        holdout_counts[name] += 1
    return holdout_counts


def _add_random_class_rank(
    df: DataFrame, keys: Sequence[str], label: str, seed: int
) -> DataFrame:
    """Add `_place`, a one-based row number in random order within each class."""
    hash_expr = f"xxhash64({seed}, {', '.join(map(quoted, keys))})"
    hashed_df = df.selectExpr("*", f"{hash_expr} AS _ticket", "1 AS _row")
    bucket_expr = hash_bucket(hashed_df, "_ticket")
    ranked_df = add_running_totals(
        hashed_df, [label], ["_ticket", *keys], bucket_expr, ["_row"]
    )
    return ranked_df.selectExpr(*map(quoted, df.columns), "_row_so_far AS _place")
