"""Exact running totals over groups of any size.

A window partitioned by group sorts each group in a single task, and a score log has only a few
groups. To parallelize the sort, rows are split into ordered buckets. Each bucket is sorted
independently and offset by the total of the preceding buckets, taken from a second, small
aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcast.functions.sql_text import (
    array_of,
    binary_search_expr,
    literal_expr,
    quoted,
    binary_search_strides,
)
from foldcast.session import shuffle_partition_count

_BUCKETS_PER_PARTITION = 8
_MAX_BUCKETS = 16_384


def hash_bucket(df: DataFrame, hash_col: str) -> Column:
    """Return an order-preserving, evenly distributed bucket ID from a 64-bit hash's leading bits."""
    return F.shiftright(hash_col, 64 - _bucket_count(df).bit_length())


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    bucket_id: Column,
    count_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total `<count>_so_far` and a group total `<count>_in_group`.

    Args:
        df: The input rows, which must have no ties on `order_by` within a group.
        group_cols: The grouping columns. Null forms its own group.
        order_by: The sort keys.
        bucket_id: A number that is non-decreasing along `order_by` and has bounded cardinality.
        count_cols: The columns to sum.
    """
    bucketed_df = df.withColumn("_slice", bucket_id)
    bucket_keys = [*map(quoted, group_cols), "_slice"]
    group_window = Window.partitionBy(*map(quoted, group_cols)).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # Each bucket's offset is unioned in as a row that sorts first, which avoids a join.
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*(F.sum(column).alias(column) for column in count_cols))
        .select(
            *bucket_keys,
            F.lit(True).alias("_opening"),
            *(
                F.sum(column).over(full_window).alias(f"{column}_in_group")
                for column in count_cols
            ),
            *(
                F.sum(column).over(preceding_window).alias(column)
                for column in count_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(F.desc_nulls_last("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {}
    for column in count_cols:
        totals[f"{column}_so_far"] = F.sum(column).over(running_window)
        totals[f"{column}_in_group"] = F.first(f"{column}_in_group").over(
            running_window
        )
    combined_df = bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
    return (
        combined_df.withColumns(totals)
        .where("_opening IS NULL")
        .drop("_opening", "_slice")
    )


def rank_counts(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_cols: Sequence[str],
    *,
    descending: bool = False,
) -> DataFrame:
    """Apply `add_running_totals` ordered by a numeric or string column of any distribution.

    `counts_df` must have one row per group and value, so that ties are aggregated before sorting.
    Values must not be null or NaN. The input is read three times, so it should be materialized or
    checkpointed.
    """
    bucket_id = _range_bucket(counts_df, group_cols, value_col)
    if descending:
        return add_running_totals(
            counts_df, group_cols, [F.desc(quoted(value_col))], -bucket_id, count_cols
        )
    return add_running_totals(
        counts_df, group_cols, [quoted(value_col)], bucket_id, count_cols
    )


def covers_position_expr(position: str) -> str:
    """Build a SQL predicate for whether a ranked row's `n_rows` span a zero-based `position`."""
    return f"({position}) BETWEEN n_rows_so_far - n_rows AND n_rows_so_far - 1"


def _bucket_count(df: DataFrame) -> int:
    return min(
        _BUCKETS_PER_PARTITION * shuffle_partition_count(df.sparkSession), _MAX_BUCKETS
    )


def _range_bucket(df: DataFrame, group_cols: Sequence[str], value_col: str) -> Column:
    """Return a bucket ID that range-partitions the rows by `value_col` into roughly equal sizes.

    The bounds are a fixed-size sample: rows are grouped by hash, and the row with the minimum hash
    is taken from each group. They only affect load balancing; any bounds give the same totals.
    """
    n_buckets = _bucket_count(df)
    row_hash = f"xxhash64({', '.join(map(quoted, [*group_cols, value_col]))})"
    sample_df = df.groupBy(F.expr(f"pmod({row_hash}, {n_buckets})")).agg(
        F.expr(f"min_by({quoted(value_col)}, {row_hash}) AS bound")
    )
    bounds = sorted({row.bound for row in sample_df.collect()})
    bounds_array = literal_expr(bounds, f"array<{dict(df.dtypes)[value_col]}>")
    return F.expr(
        binary_search_expr(
            bounds_array, array_of(binary_search_strides(n_buckets)), quoted(value_col)
        )
    )
