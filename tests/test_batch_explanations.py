"""Test batched neighbour sampling and scoring against Spark's xxhash64 and MLlib's scores."""

from dataclasses import replace

import pytest

from foldcast.explain.background import Background, FeatureBin
from foldcast.explain.neighbours import (
    feature_values,
    score_feature_values,
    with_neighbours,
)
from foldcast.explain.surrogate import compute_local_weights
from foldcast.modeling.forest import Forest
from tests.support import get_physical_plan, collect_sorted_rows
from tests.test_forest import SMALL_FOREST_SETTINGS, TASK, make_synthetic_df


def test_samples_derive_from_hash_of_seed_key_neighbour_and_feature(spark):
    bins = [FeatureBin(0.5, 0, 1), FeatureBin(0.5, 2, 3)]
    df = (
        spark.range(100).selectExpr("id", "array(7D, 7D) AS feature_values").coalesce(1)
    )
    sampled_df = with_neighbours(
        df, ["id"], Background({"a": bins, "b": bins}, {}, None), 130, 5
    )
    hash_expr = "xxhash64(5, id, neighbour, place)"
    value_expr = f"IF(neighbour = 0, 7D, IF({hash_expr} < 0, 2, 0) + ({hash_expr} & {2**32 - 1}) / {2**32})"
    exploded_df = df.selectExpr("id", "explode(sequence(0, 129)) AS neighbour")
    expected_df = exploded_df.selectExpr(
        "*", f"transform(array(1, 2), place -> {value_expr})"
    )
    assert collect_sorted_rows(sampled_df) == collect_sorted_rows(expected_df)


def test_explanation_does_not_build_vectors_for_neighbours(spark):
    df = make_synthetic_df(spark, 0, 200)
    forest = Forest.fit(df, TASK, SMALL_FOREST_SETTINGS)
    weights_df = compute_local_weights(
        df, ["id"], forest, Background.fit(df, forest.preparation), True
    )
    assert "UDF" not in get_physical_plan(weights_df) and weights_df.count() == 200


@pytest.mark.parametrize(
    ("n_classes", "learner"), [(2, "auto"), (3, "joint"), (3, "by_class")]
)
def test_batch_scores_match_vector_scores_without_building_vectors(
    spark, n_classes, learner
):
    label_expr = (
        f"(int(label) + int(id % 5 = 0) + int(colour IS NULL)) % {n_classes} AS label"
    )
    df = make_synthetic_df(spark, 0, 400).selectExpr("* EXCEPT (label)", label_expr)
    forest = Forest.fit(
        df, TASK, replace(SMALL_FOREST_SETTINGS, max_depth=5, learner=learner)
    )
    columns = forest.score_columns([0, 1, 2, 3])
    scored_df = score_feature_values(
        feature_values(df, ["id"], forest), forest, columns
    )
    assert "UDF" not in get_physical_plan(scored_df)
    assert collect_sorted_rows(scored_df.drop("feature_values")) == collect_sorted_rows(
        forest.score(df, ["id"], columns)
    )
