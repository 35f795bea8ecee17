"""Tests for the physical plan properties that let queries scale to tables of any size."""

import re
from inspect import getmembers, isfunction

import pytest

from foldcast.plans import churn, customers, evaluation, features, matrices, snapshots
from tests.support import get_data_dir, get_physical_plan

RELATIONAL_QUERIES = [
    *(
        func
        for _, func in getmembers(features, isfunction)
        if func.__module__ == features.__name__
    ),
    customers.fold_calendar,
    customers.status_as_of,
    customers.eligibility_audit,
    customers.eligible_by_sql_file,
    churn.churn_rate_by_segment,
    churn.event_log_churn_panel,
    matrices.unscored_applicants,
    matrices.stratified_split,
    evaluation.roc_auc,
    evaluation.top_tenth,
]


@pytest.mark.parametrize("query", RELATIONAL_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, query):
    plan = get_physical_plan(query(spark, get_data_dir("sf0.001")))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|InPandas|InArrow", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = get_physical_plan(features.web_visits(spark, get_data_dir("sf0.001")))
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert "EqualTo(feed,web_page_visits)" in pushed_filters
    assert (
        "GreaterThanOrEqual(client_timestamp" in pushed_filters
        and "LessThan(client_timestamp" in pushed_filters
    )
    assert "struct<user_id:bigint,feed:string,client_timestamp:timestamp_ntz>" in plan


def test_events_are_partially_aggregated_before_first_shuffle(spark):
    plan_tree = get_physical_plan(
        features.ratings(spark, get_data_dir("sf0.001"))
    ).split("\n\n")[0]
    operators = re.findall("Exchange|HashAggregate|Generate|Scan", plan_tree)[::-1]
    assert operators[:3] == ["Scan", "HashAggregate", "Exchange"]
    assert "Exchange" not in operators[operators.index("Generate") :]


@pytest.mark.parametrize(
    ("query", "table", "scans"),
    [
        (features.order_totals, "menu_order_boxes", 2),
        (features.recipes, "menu_order_boxes", 2),
        (snapshots.feature_snapshot, "menu_order_boxes", 4),
        (features.support_issues, "service_logs", 1),
    ],
)
def test_source_table_scan_count(
    spark, without_broadcasts, monkeypatch, query, table, scans
):
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df, *args):
            plans.append(get_physical_plan(df))
            return action(df, *args)

        return wrapper

    # Also count scans triggered by eager actions that run before the final plan.
    for name in ("checkpoint", "collect", "freqItems"):
        monkeypatch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
    plans.append(get_physical_plan(query(spark, get_data_dir("sf0.001"))))
    assert len(re.findall(rf"Location: .*/{table}\.parquet", "".join(plans))) == scans


def test_snapshot_rows_are_not_shuffled_after_adding_as_of_date(
    spark, without_broadcasts
):
    plan = get_physical_plan(snapshots.feature_snapshot(spark, get_data_dir("sf0.001")))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs and not any(
        "as_of_date" in columns for columns in shuffle_inputs
    )
    # Only the census and support lookup tables are broadcast, each after a size check.
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)
    broadcast_keys = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: \[(\w+)", plan)
    assert set(broadcast_keys) == {"zip_code", "reported_issue"}
