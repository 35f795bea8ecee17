import math
import random
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from foldcast import Calendar
from foldcast.operators.bounded import collect_bounded, create_small_df
from foldcast.operators.changes import diff_rows
from foldcast.operators.joins import join_lookup, join_skewed
from foldcast.operators.labels import label_churn
from foldcast.operators.latest import latest_rows_as_of, filter_min_per_key
from foldcast.operators.ranking import rank_counts
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

JAN_14, JAN_21, JAN_28 = (date(2018, 1, day) for day in (14, 21, 28))


@pytest.fixture
def many_partitions(spark, without_broadcasts):
    overrides = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def get_largest_partition_fraction(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_matches_regular_join(spark, without_broadcasts, how):
    facts_df = spark.range(0, 900, numPartitions=6).selectExpr(
        "int(nullif(id % 3 * id, 4)) AS key"
    )
    right_df = spark.range(400).selectExpr("nullif(id % 300, 7) AS key", "id")
    expected_df = facts_df.join(right_df, "key", how)
    assert collect_sorted_rows(
        join_skewed(facts_df, right_df, ["key"], how)
    ) == collect_sorted_rows(expected_df)


def test_skewed_join_spreads_duplicate_rows_across_partitions(spark, many_partitions):
    facts_df = spark.range(0, 20_000, numPartitions=32).selectExpr("id % 2 * id AS key")
    right_df = spark.range(20_000).selectExpr("id + 0 AS key")
    assert get_largest_partition_fraction(facts_df.join(right_df, "key")) > 0.5
    assert (
        get_largest_partition_fraction(join_skewed(facts_df, right_df, ["key"])) < 0.2
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, without_broadcasts):
    facts_df = spark.range(200).selectExpr("id % 7 AS key")
    lookup_df = spark.range(5).selectExpr("id AS key", "repeat('x', 100) AS text")
    broadcast_df = join_lookup(facts_df, lookup_df, ["key"], "left")
    shuffled_df = join_lookup(facts_df, lookup_df, ["key"], "left", broadcast_limit=10)
    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert (
        collect_sorted_rows(broadcast_df)
        == collect_sorted_rows(shuffled_df)
        == collect_sorted_rows(facts_df.join(lookup_df, "key", "left"))
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize(
    ("dtype", "values"),
    [
        (
            "double",
            [
                -math.inf,
                math.inf,
                5e-324,
                1e308,
                *(step / 7 for step in range(-90, 90)),
            ],
        ),
        ("string", ["", " ", "Z", "a", "é", "\uffff", "😀", *map(str, range(150))]),
    ],
)
def test_running_totals_follow_sort_order(spark, dtype, values, descending):
    rng = random.Random(1)
    rows = [(group, value, rng.randrange(4)) for group in (1, None) for value in values]
    ranked_df = rank_counts(
        create_small_df(spark, rows, f"group int, value {dtype}, n int"),
        ["group"],
        "value",
        ["n"],
        descending=descending,
    )
    expected = []
    for group, value, n in rows:
        group_rows = [
            (other, count) for other_group, other, count in rows if other_group == group
        ]
        counts_so_far = (
            count
            for other, count in group_rows
            if other == value or (other > value) == descending
        )
        expected.append(
            (group, value, n, sum(counts_so_far), sum(count for _, count in group_rows))
        )
    totals_df = ranked_df.select("group", "value", "n", "n_so_far", "n_in_group")
    assert_same_rows(collect_sorted_rows(totals_df), expected)


def test_large_group_of_clustered_values_is_ranked_across_partitions(
    spark, many_partitions
):
    counts_df = spark.range(20_000).selectExpr(
        "1 AS model", "0.5 + id * 1e-12 AS score", "1 AS n"
    )
    assert (
        get_largest_partition_fraction(
            rank_counts(counts_df, ["model"], "score", ["n"])
        )
        < 0.15
    )


def test_latest_rows_keep_ties_and_include_entire_as_of_date(spark):
    end_of_day = datetime(2018, 1, 21, 23, 59, 59)
    next_day = datetime(2018, 1, 22)
    events = [
        (1, end_of_day, "a"),
        (1, end_of_day, "b"),
        (1, next_day, "c"),
        (1, None, "d"),
        (2, next_day, "e"),
    ]
    events_df = create_small_df(spark, events, "key int, at timestamp_ntz, what string")
    latest_df = latest_rows_as_of(events_df, ["key"], "at", Calendar([JAN_21, JAN_28]))
    assert collect_sorted_rows(latest_df.select("as_of_date", "what")) == [
        (JAN_21, "a"),
        (JAN_21, "b"),
        (JAN_28, "c"),
        (JAN_28, "e"),
    ]


def test_filter_min_per_key_keeps_ties_and_nulls(spark):
    census = [("a", "001"), ("a", "001"), ("a", "003"), ("a", None), ("b", None)]
    filtered_df = filter_min_per_key(
        create_small_df(spark, census, "zip string, fips string"), ["zip"], "fips"
    )
    assert_same_rows(
        collect_sorted_rows(filtered_df), [row for row in census if row[1] != "003"]
    )


def test_latest_date_is_unlabeled_and_empty_snapshot_means_all_churned(spark):
    members = [(JAN_14, 1), (JAN_14, 2), (JAN_21, 2), (JAN_21, 3)]
    panel_df = create_small_df(spark, members, "as_of_date date, id int")
    first_week_labels = [(JAN_14, 1, 7, True), (JAN_14, 2, 7, False)]
    assert (
        collect_sorted_rows(label_churn(panel_df, ["id"], Calendar([JAN_14, JAN_21])))
        == first_week_labels
    )
    assert collect_sorted_rows(
        label_churn(panel_df, ["id"], Calendar([JAN_14, JAN_21, JAN_28]))
    ) == [
        *first_week_labels,
        (JAN_21, 2, 7, True),
        (JAN_21, 3, 7, True),
    ]


def test_diff_rows_treats_matching_nulls_and_nans_as_equal(spark):
    schema = "id int, a double, b string"
    old_df = create_small_df(
        spark, [(1, math.nan, None), (2, 1.0, None), (3, None, None)], schema
    )
    new_df = create_small_df(
        spark, [(1, math.nan, None), (2, 2.0, "x"), (4, None, None)], schema
    )
    assert collect_sorted_rows(diff_rows(old_df, new_df, ["id"])) == [
        (2, "changed", 2),
        (3, "removed", None),
        (4, "added", None),
    ]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")
