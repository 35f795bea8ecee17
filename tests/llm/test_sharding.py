import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from foldcast.llm import queries
from foldcast.llm.sharding import assign_shards, compute_shard_id, write_shards
from tests.llm.support import (
    make_documents_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import get_data_dir, database, get_physical_plan, collect_sorted_rows

N_KEYS = 60_000


def get_shard_move_fractions(spark, old_shards, new_shards):
    """Return the fraction of keys that move for each (old shard, new shard) pair."""
    counts_df = (
        spark.range(N_KEYS)
        .groupBy(compute_shard_id("id", old_shards), compute_shard_id("id", new_shards))
        .count()
    )
    return {
        (old, new): count / N_KEYS
        for old, new, count in counts_df.collect()
        if old != new
    }


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shard = compute_shard_id("id", {3: 1, 7: 2.5, 9: 6.5})
    counts = dict(spark.range(N_KEYS).groupBy(shard).count().collect())
    assert counts == pytest.approx(
        {3: 0.1 * N_KEYS, 7: 0.25 * N_KEYS, 9: 0.65 * N_KEYS}, rel=0.04
    )


def test_resharding_moves_minimal_records(spark):
    move_fractions = get_shard_move_fractions(spark, 16, 17)
    assert {new for _, new in move_fractions} == {16}
    assert sum(move_fractions.values()) == pytest.approx(1 / 17, rel=0.06)
    assert {
        old for old, _ in get_shard_move_fractions(spark, 4, {0: 1, 2: 1, 3: 1})
    } == {1}
    assert {
        new for _, new in get_shard_move_fractions(spark, 3, {0: 1, 1: 2, 2: 1})
    } == {1}


def test_shard_id_is_stable_across_key_types(spark):
    keys_df = spark.range(100).selectExpr(
        "id", "int(id) AS narrow", "string(id) AS text"
    )
    shard_ids_df = keys_df.select(
        *(compute_shard_id(name, 16) for name in keys_df.columns)
    )
    assert all(len(set(row)) == 1 for row in shard_ids_df.collect())


def test_hot_key_is_spread_across_tasks_and_slots_ignore_input_partitioning(spark):
    skewed_df = spark.range(6000).selectExpr("IF(id < 2000, NULL, id) AS doc_id", "id")
    sharded_df = assign_shards(skewed_df, 1)
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert_contiguous_slots(rows)
    assert max(Counter(row.task for row in rows).values()) < 1700
    assert collect_sorted_rows(
        assign_shards(skewed_df.repartition(7), 1)
    ) == collect_sorted_rows(sharded_df)


def test_records_are_shuffled_once_without_python_udfs(spark):
    plan = get_physical_plan(
        assign_shards(spark.range(9).selectExpr("id AS doc_id"), 16)
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert sum("ticket" in columns for columns in exchange_inputs) == 1
    assert not re.search("Python|Pandas|Arrow|SinglePartition", plan)


def test_assigns_slots_to_all_edge_case_rows(spark, tmp_path):
    rows = [(1, None), (2, ""), (None, "a"), (3, "b"), (3, "b"), (4, "long" * 500_000)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "shard", "slot")
    written_df = write_shards(
        docs_df.withColumn("tags", F.expr("map('a', 1)")), f"{tmp_path}/all", 3
    )
    assert Counter(collect_sorted_rows(written_df.select("doc_id", "text"))) == Counter(
        rows
    )
    assert_contiguous_slots(written_df.collect())
    assert preserves_conflicting_columns(written_df)
    assert write_shards(docs_df.limit(0), f"{tmp_path}/none", 3).isEmpty()


def test_each_file_contains_sorted_contiguous_slots(spark, tmp_path):
    write_shards(spark.range(500), f"{tmp_path}/shards", 2, key="id")
    files = list(tmp_path.glob("shards/shard=*/*.parquet"))
    assert len(files) == 4
    for path in files:
        slots = pq.read_table(path)["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[-1] + 1))


@pytest.mark.parametrize("shards", [0, {}, {0: 0}, {0: float("nan")}])
def test_rejects_shards_without_positive_weight(spark, shards):
    with pytest.raises(ValueError, match="weight"):
        compute_shard_id("id", shards)


def test_corpus_is_split_into_sixteen_shards_without_data_loss(spark):
    data_dir = get_data_dir("sf0.01")
    texts = (
        database(data_dir).sql("SELECT doc_id, encode(text) FROM documents").fetchall()
    )
    rows = queries.shard_placements(spark, data_dir).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in sorted(texts)
    ]
    assert sorted(row[:3] for row in rows) == expected
    assert {row.shard for row in rows} == set(range(16))
    assert all(row.grown_shard in (row.shard, 16) for row in rows)
    assert_contiguous_slots(rows)
