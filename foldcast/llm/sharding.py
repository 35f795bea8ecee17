"""Shard assignment by weighted rendezvous hashing (Thaler and Ravishankar, 1998).

Each key goes to the shard with the highest hash score. A score depends only on the key and that
shard's id and weight. Adding a shard or increasing its weight therefore moves records only into
that shard, and removing a shard moves only the records it held.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcast.functions.sql_text import literal_expr, quoted
from foldcast.llm.texts import DOC_ID
from foldcast.session import shuffle_partition_count

SHARD = "shard"
SLOT = "slot"

ShardSpec = int | Mapping[int, float]


def compute_shard_id(key: str, shards: ShardSpec) -> Column:
    """Return the shard id for a key column. Keys are hashed as strings, and null is a valid key.

    `shards` is either a number of equally weighted shards, numbered from 0, or a mapping from
    shard id to weight. Each shard receives keys in proportion to its weight.
    """
    entries = [
        {"shard": shard, "weight": weight}
        for shard, weight in _shard_weights(shards).items()
    ]
    key_hash = f"xxhash64(string({quoted(key)}), _entry.shard)"
    uniform = f"(shiftrightunsigned({key_hash}, 12) + 0.5D) / {2**52}D"
    scored_shard = (
        f"struct(_entry.weight / -ln({uniform}) AS lot, _entry.shard AS shard)"
    )
    entries_sql = literal_expr(entries, "array<struct<shard: int, weight: double>>")
    return F.expr(
        f"array_max(transform({entries_sql}, _entry -> {scored_shard})).shard"
    )


def assign_shards(
    records: DataFrame, shards: ShardSpec, key: str = DOC_ID
) -> DataFrame:
    """Add `shard` and `slot`, the record's consecutive 0-based index within its shard.

    Slots are ordered by a hash of the whole record, giving a pseudorandom order that is the same on
    any cluster. No task sorts a whole shard: it is range-partitioned by that hash, which also
    splits hot keys, and each partition's slots are offset by the row count of those before it.

    All rows are preserved, including those with nulls, and duplicates get adjacent slots. Existing
    `shard` and `slot` columns are overwritten.
    """
    weights = _shard_weights(shards)
    partitions_per_weight = shuffle_partition_count(records.sparkSession) / sum(
        weights.values()
    )
    partition_counts = [
        math.ceil(weight * partitions_per_weight) for weight in weights.values()
    ]
    ranges = [
        {"first": end - n, "n": n}
        for n, end in zip(partition_counts, accumulate(partition_counts))
    ]
    shard_ids = literal_expr(list(weights), "array<int>")
    range_map = f"map_from_arrays({shard_ids}, {literal_expr(ranges, 'array<struct<first: int, n: int>>')})"
    partition_id = f"{range_map}[shard].first + shiftright(shiftrightunsigned(ticket, 32) * {range_map}[shard].n, 31)"

    records = records.drop(SHARD, SLOT)
    hashable_cols = [
        f"to_json({quoted(name)})" if "map<" in dtype else quoted(name)
        for name, dtype in records.dtypes
    ]
    assigned_df = records.select(
        F.struct("*").alias("record"),
        compute_shard_id(key, weights).alias(SHARD),
        F.expr(
            f"shiftrightunsigned(xxhash64({', '.join(hashable_cols)}), 1) AS ticket"
        ),
    ).withColumn("part", F.expr(f"int({partition_id})"))

    preceding_window = (
        Window.partitionBy(SHARD)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum("count").over(preceding_window), F.lit(0)).alias("start")
    offsets_df = assigned_df.groupBy(SHARD, "part").count().select("part", offset)
    row_number = F.row_number().over(
        Window.partitionBy(SHARD, "part").orderBy("ticket")
    )
    return (
        assigned_df.join(F.broadcast(offsets_df), "part")
        .repartitionById(sum(partition_counts), "part")
        .select("record.*", SHARD, (F.col("start") + row_number - 1).alias(SLOT))
    )


def write_shards(
    records: DataFrame, output_dir: str, shards: ShardSpec, key: str = DOC_ID
) -> DataFrame:
    """Write the result of `assign_shards` to a new directory and read it back.

    Each shard is a `shard=<id>` partition whose Parquet files each hold a sorted range of slots.
    """
    sharded_df = assign_shards(records, shards, key)
    sharded_df.write.partitionBy(SHARD).parquet(output_dir, compression="zstd")
    return records.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _shard_weights(shards: ShardSpec) -> dict[int, float]:
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )
    return weights
