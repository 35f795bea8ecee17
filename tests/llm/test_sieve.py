from pyspark.sql import functions as F

from foldcast.llm import decontamination, sieve
from foldcast.llm.decontamination import Decontaminator
from foldcast.llm.jaccard_join import JaccardJoin
from foldcast.llm.sieve import bloom_filter_condition
from foldcast.operators.bounded import create_small_df
from tests.llm.support import make_documents_df
from tests.support import get_physical_plan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(id, 0) AS key", "id % 4 = 0 AS member")
    filtered_df = df.where(bloom_filter_condition(df.where("member"), "key"))
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(member)", "count_if(NOT member)"
    ).first()
    assert true_positives == 50_000 and false_positives < 0.003 * 150_000
    plan = get_physical_plan(filtered_df)
    assert "Exchange" not in plan and len(plan) < 10_000


def test_empty_bloom_filter_rejects_all_keys(spark):
    df = spark.range(5).withColumn("id", F.nullif("id", F.lit(0)))
    assert df.where(~bloom_filter_condition(df.limit(0), "id")).count() == 5


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_SIEVE_BYTES", 8)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_DIGESTS", 0)
    rows = [(n, " ".join(f"{word}{n // 2}" for word in "abcde")) for n in range(120)]
    docs_df = make_documents_df(spark, rows)
    assert sorted(JaccardJoin(docs_df).representatives().collect()) == rows[::2]
    benchmark_df = create_small_df(spark, rows[:80:2], "item_id long, text string")
    assert (
        sorted(Decontaminator(benchmark_df).drop_contaminated(docs_df).collect())
        == rows[80:]
    )
