import math
import random
from bisect import bisect_left, bisect_right

import pytest

from foldcast.evaluation import metrics, sketches
from foldcast.jobs.reports import write_evaluation
from foldcast.features.activity import estimate_feed_reach
from foldcast.folds import Calendar
from foldcast.operators.bounded import create_small_df
from foldcast.plans import evaluation, features
from foldcast.plans.sql import load_cross_check_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    database,
    pairwise_auc,
    collect_sorted_rows,
)

SCHEMA = "model int, score double, hit boolean"


@pytest.fixture(scope="module")
def four(spark):
    """Four scored rows and two rows with a null or NaN score, all with a null model ID."""
    rows = zip(
        [0.9, 0.8, 0.8, 0.1, None, math.nan], [True, True, False, False, True, True]
    )
    return create_small_df(spark, [(None, *row) for row in rows], SCHEMA)


def test_pr_curve_and_auc_treat_tied_scores_as_one_threshold(four):
    ranked_df = metrics.rank_scores(four, [], "score", "hit")
    assert collect_sorted_rows(metrics.roc_auc(ranked_df, [])) == [(2, 2, 0.875)]
    assert_same_rows(
        collect_sorted_rows(metrics.precision_recall_curve(ranked_df, [])),
        [(0.9, 1, 1.0, 0.5, 0.25), (0.8, 3, 2 / 3, 1.0, 0.75), (0.1, 4, 0.5, 1.0, 1.0)],
    )


@pytest.mark.parametrize(
    ("k", "n_flagged"), [(50, 1), (0.5, 1), (1, 0), (75, 3), (100, 4)]
)
def test_flag_top_k_does_not_split_ties(four, k, n_flagged):
    flags = [
        row.flagged for row in metrics.flag_top_k(four, ["model"], "score", k).collect()
    ]
    assert (len(flags), sum(flags)) == (4, n_flagged)


def test_precision_at_avoids_floating_point_truncation(spark):
    ranked_df = metrics.rank_scores(
        spark.range(100).selectExpr("double(id) AS score"), [], "score"
    )
    assert (
        metrics.precision_at(ranked_df, [], [29]).first().n_flagged
        == 29
        != int(100 * 0.29)
    )


def test_roc_auc_matches_pairwise_auc(spark):
    rng = random.Random(4)
    rows = [
        (model, round(rng.gauss(label, 1), model), label)
        for model in range(3)
        for label in rng.choices([False, True], k=300)
    ] + [(9, 0.5, True)]
    ranked_df = metrics.rank_scores(
        create_small_df(spark, rows, SCHEMA), ["model"], "score", "hit"
    )
    assert_same_rows(
        collect_sorted_rows(
            metrics.roc_auc(ranked_df, ["model"]).select("model", "auc")
        ),
        [
            (id_, pairwise_auc(row[1:] for row in rows if row[0] == id_))
            for id_ in (0, 1, 2, 9)
        ],
    )


def test_binary_score_log_is_evaluated_from_single_probability_column(spark, workspace):
    score_log_df = create_small_df(
        spark,
        [(1, "test", "no", 0.5), (1, "test", "no", 0.7), (1, "test", "yes", 0.9)],
        "algorithm_id bigint, split_name string, outcome string, predicted_yes double",
    )
    summary_df = write_evaluation(
        score_log_df, workspace, "outcome", ["no", "yes"], "yes", k=50
    )
    assert_same_rows(
        collect_sorted_rows(summary_df), [(1, "test", 3, 2 / 3, 1.0, 1.0, 1.0)]
    )
    confusion_df = spark.read.parquet(f"{workspace.root}/reports/confusion_matrix")
    assert [row[2:] for row in collect_sorted_rows(confusion_df)] == [
        ("no", "no", 1, 0.5),
        ("no", "yes", 1, 0.5),
        ("yes", "no", 0, 0.0),
        ("yes", "yes", 1, 1.0),
    ]
    assert (
        spark.read.parquet(f"{workspace.root}/reports/precision_recall_curve").count()
        == 3
    )


@pytest.mark.parametrize("score", ["x", "round(x)", "0.5 + x * 1e-9", "exp(30 * x)"])
def test_sketches_stay_within_error_bounds_across_score_distributions(spark, score):
    df = spark.range(120_000).selectExpr(
        "1 AS model",
        "id % 5 = 0 AS hit",
        "hash(id) / 4e9 + int(hit) / 3 AS x",
        f"{score} AS score",
    )
    exact = metrics.roc_auc(metrics.rank_scores(df, [], "score", "hit"), []).first()
    estimate = sketches.approx_roc_auc(df, ["model"], "score", "hit").first()
    assert estimate[1:] == (*exact[:2], pytest.approx(exact.auc, abs=0.003))

    negated = sorted(-df.select("score").toArrow()["score"].to_numpy())
    for row in sketches.approx_cutoffs(df, ["model"], "score", [1, 10, 50]).collect():
        left = bisect_left(negated, -row.cutoff)
        right = bisect_right(negated, -row.cutoff)
        assert left < right and left - 25 <= row.n_rows * row.k // 100 <= right + 25


def test_score_log_estimates_are_close_to_exact_values(spark, damaged):
    predictions = (
        database(damaged)
        .sql(
            "SELECT algorithm_id, split_name, predicted_invite, outcome = 'invite'"
            " FROM past_predictions WHERE NOT isnan(predicted_invite)"
        )
        .fetchall()
    )
    for row in evaluation.estimated_auc(spark, damaged).collect():
        labeled_scores = [
            pred[2:]
            for pred in predictions
            if pred[:2] == row[:2] and pred[3] is not None
        ]
        assert row.n_positive + row.n_negative == len(labeled_scores)
        assert row.approx_auc == pytest.approx(pairwise_auc(labeled_scores), abs=0.003)
    for row in evaluation.estimated_cutoffs(spark, damaged).collect():
        scores = sorted(
            pred[2] for pred in predictions if pred[:2] == (row[0], "current")
        )[::-1]
        position = len(scores) * row.k_percent // 100
        assert row.n_rows == len(scores)
        assert row.cutoff in scores[max(position - 1, 0) : position + 2]


def test_reach_is_exact_below_sketch_capacity(spark, damaged):
    expected_sql = f"""
        SELECT fold_end_date, feed, count(*) AS n_events,
            count(DISTINCT user_id) + count(DISTINCT external_user_id) FILTER (user_id IS NULL)
                AS approx_visitors
        FROM ({load_cross_check_sql("fold_ends")})
        JOIN tracking_events ON client_timestamp::DATE BETWEEN fold_end_date - 56 AND fold_end_date
        WHERE user_id IS NOT NULL OR external_user_id IS NOT NULL
        GROUP BY ALL
    """
    assert_matches_sql(features.fold_reach(spark, damaged), expected_sql, damaged)


def test_reach_is_within_five_percent_above_sketch_capacity(spark):
    # 40,000 new visitors per day, each of whom returns the next day.
    events_df = spark.range(400_000).selectExpr(
        "id DIV 2 AS user_id",
        "string(NULL) AS external_user_id",
        "'web' AS feed",
        "timestampadd(DAY, id DIV 80000 + id % 2, TIMESTAMP_NTZ'2018-01-01') AS client_timestamp",
    )
    calendar = Calendar(["2018-01-02", "2018-01-05"])
    reach, reach_with_duplicates = (
        [
            row[-1]
            for row in collect_sorted_rows(estimate_feed_reach(df, calendar, window=2))
        ]
        for df in (events_df, events_df.union(events_df))
    )
    assert reach == reach_with_duplicates == pytest.approx([80_000, 160_000], rel=0.05)
    assert reach != [80_000, 160_000]
