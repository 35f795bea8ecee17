"""Change detection between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.functions.sql_text import quoted
from foldcast.operators.joins import join_lookup
from foldcast.sources.scratch import checkpoint_df

# Broadcasting the changed keys avoids shuffling two wide tables, which justifies a higher limit.
_CHANGED_KEYS_BYTES = 64 * 1024 * 1024

# By default, JSON serialization truncates timestamps to milliseconds.
_FULL_PRECISION_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def diff_rows(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that were `added`, `removed` or `changed`.

    For changed keys, `n_changed` is the number of columns that differ. Both versions must have the
    same columns and unique, non-null keys. Row hashes are compared first, and only the rows that
    differ are compared column by column. Map comparison is sensitive to entry order.
    """
    old_df, new_df = _nested_as_json(old_df, keys), _nested_as_json(new_df, keys)
    value_cols = [quoted(name) for name in old_df.columns if name not in keys]
    # xxhash64 skips nulls, so include a null flag for each column.
    row_hash = (
        f"xxhash64(0{''.join(f', {name}, {name} IS NULL' for name in value_cols)})"
    )
    change_kind = "CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END"
    diff_df = checkpoint_df(
        old_df.selectExpr(*keys, f"{row_hash} AS was")
        .join(new_df.selectExpr(*keys, f"{row_hash} AS now"), list(keys), "full")
        .where("NOT was <=> now")
        .selectExpr(*keys, f"{change_kind} AS change_kind")
    )
    changed_keys_df = diff_df.where("change_kind = 'changed'").select(*keys)

    def pack_changed_rows(df: DataFrame, alias: str) -> DataFrame:
        changed_df = join_lookup(
            df, changed_keys_df, keys, "left_semi", broadcast_limit=_CHANGED_KEYS_BYTES
        )
        return changed_df.selectExpr(
            *keys, f"struct({', '.join(value_cols)}) AS {alias}"
        )

    equality_checks = ", ".join(
        ["true", *(f"was.{name} <=> now.{name}" for name in value_cols)]
    )
    pairs_df = pack_changed_rows(old_df, "was").join(
        pack_changed_rows(new_df, "now"), list(keys)
    )
    change_counts_df = pairs_df.selectExpr(
        *keys, "'changed'", f"size(array_remove(array({equality_checks}), true))"
    )
    added_or_removed_df = diff_df.where("change_kind != 'changed'").selectExpr(
        "*", "int(NULL) AS n_changed"
    )
    return added_or_removed_df.union(change_counts_df)


def _nested_as_json(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Serialize nested non-key columns to JSON so they can be hashed reliably.

    Spark's hash ignores nulls and element boundaries in arrays and structs, and rejects maps.
    """
    nested_cols = [
        name for name, dtype in df.dtypes if "<" in dtype and name not in keys
    ]
    return df.withColumns(
        {
            name: F.to_json(quoted(name), _FULL_PRECISION_TIMESTAMP_OPTIONS)
            for name in nested_cols
        }
    )
