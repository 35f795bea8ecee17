import json
import math
from collections import Counter
from dataclasses import replace
from statistics import correlation

import pytest

from foldcast import Tables
from foldcast.modeling import matrix
from foldcast.modeling.classes import decode_label_expr, encode_label
from foldcast.modeling.spec import ModelSpec
from foldcast.modeling.split import (
    FOLD,
    allocate_holdout_counts,
    stratified_folds,
    stratified_split,
)
from foldcast.operators.bounded import create_small_df
from foldcast.plans import matrices
from tests.support import fail_first_task_attempt, collect_sorted_rows

SPEC = ModelSpec.from_mapping(
    {
        "algorithm_name": "renewal",
        "keys": ["id"],
        "cohorts": {"tbl": "cohorts", "col": "year", "included": [2016, 2017]},
        "outcomes": "outcomes",
        "predictions": "open_cases",
        "features": {"profile": ["name"], "usage": None},
    }
)


@pytest.fixture(scope="module")
def tables(spark):
    """Build a separate table for each input referenced by the spec."""
    roles = ["fit", "fit", "fit", "predict", "predict", "predict"]
    cohorts = [
        *((id_, 2016, role) for id_, role in enumerate(roles, 1)),
        (7, 2015, "fit"),
    ]
    table_definitions = {
        "cohorts": (cohorts, "id int, year int, fit_or_predict string"),
        "outcomes": (
            [(1, "yes"), (2, "no"), (3, None), (7, "no")],
            "id int, outcome string",
        ),
        "open_cases": ([(1,), (4,), (5,)], "id int"),
        "profile": (
            [(1, "a", 30), (4, "b", 40), (9, "c", 50)],
            "id int, name string, age int",
        ),
        "usage": ([(1, math.nan), (5, 2.5)], "id int, hours double"),
    }
    return Tables.of(
        spark,
        {
            name: create_small_df(spark, *definition)
            for name, definition in table_definitions.items()
        },
    )


def test_feature_joins_do_not_add_or_drop_rows(tables):
    training_df = matrix.training_matrix(SPEC, tables)
    assert training_df.columns == ["id", "outcome", "age", "hours"]
    assert collect_sorted_rows(training_df) == [
        (1, "yes", 30, None),
        (2, "no", None, None),
    ]
    assert collect_sorted_rows(matrix.build_scoring_matrix(SPEC, tables)) == [
        (4, 40, None),
        (5, None, 2.5),
    ]


def test_rejects_unknown_exclusions_and_duplicate_column_names(tables):
    with pytest.raises(ValueError, match="nickname"):
        matrix.resolve_feature_columns(
            replace(SPEC, features={"profile": ["nickname"]}), tables
        )
    conflicting_tables = tables.replacing(
        {"usage": tables["usage"].withColumnRenamed("hours", "Age")}
    )
    with pytest.raises(ValueError, match="age"):
        matrix.resolve_feature_columns(SPEC, conflicting_tables)


def test_spec_round_trips_through_json_and_rejects_invalid_fields():
    spec_dict = json.loads(SPEC.to_json())
    assert ModelSpec.from_mapping(spec_dict) == SPEC
    for invalid_override in (
        {"feature": {}},
        {"algorithm_name": "../elsewhere"},
        {"net_score": ["yes"]},
    ):
        with pytest.raises(ValueError):
            ModelSpec.from_mapping(spec_dict | invalid_override)


@pytest.mark.parametrize(
    ("counts", "share", "quotas"),
    [
        ([80, 20], 0.2, [16, 4]),
        ([15], 0.2, [3]),
        ([100], 0.07, [7]),
        ([2, 2, 2], 0.2, [1, 1, 0]),
        ([1, 9, 11], 0.2, [0, 2, 3]),
        ([], 0.2, []),
    ],
)
def test_holdout_counts_are_allocated_by_largest_remainder(counts, share, quotas):
    assert (
        list(allocate_holdout_counts(dict(enumerate(counts)), share).values()) == quotas
    )


def test_stratified_split_is_exact_random_and_reproducible(spark):
    df = spark.range(1000).selectExpr("id", "IF(id < 800, 'no', 'yes') AS label")
    split_rows = collect_sorted_rows(stratified_split(df, ["id"], "label"))
    assert Counter(
        label for _, label, split_name in split_rows if split_name == "test"
    ) == {"no": 160, "yes": 40}
    assert (
        abs(
            correlation(
                *zip(
                    *((id_, split_name == "test") for id_, _, split_name in split_rows)
                )
            )
        )
        < 0.1
    )
    assert (
        collect_sorted_rows(
            stratified_split(
                fail_first_task_attempt(df.repartition(3)), ["id"], "label"
            )
        )
        == split_rows
    )
    assert (
        collect_sorted_rows(stratified_split(df, ["id"], "label", seed=1)) != split_rows
    )


def test_screening_split_holds_out_20_percent(spark, damaged):
    split_rows = matrices.stratified_split(spark, damaged).collect()
    class_counts = dict(sorted(Counter(row.outcome for row in split_rows).items()))
    holdout_counts = Counter(
        row.outcome for row in split_rows if row.split_name == "test"
    )
    assert len(split_rows) == matrices.training_matrix(spark, damaged).count()
    assert holdout_counts == Counter(allocate_holdout_counts(class_counts, 0.2))


def test_stratified_folds_preserve_class_proportions(spark):
    df = spark.range(100).selectExpr("id", "id < 20 AS label")
    counts_df = stratified_folds(df, ["id"], "label", 5).groupBy(FOLD, "label").count()
    expected = [
        (fold, *label_count)
        for fold in range(5)
        for label_count in [(False, 16), (True, 4)]
    ]
    assert collect_sorted_rows(counts_df) == expected


@pytest.mark.parametrize(
    ("classes", "indicators"),
    [
        ([7], [[0]]),
        ([2, 10], [[0], [1]]),
        ([1, 2, 10], [[1, 0, 0], [0, 1, 0], [0, 0, 1]]),
    ],
)
def test_label_encoding_round_trips(spark, classes, indicators):
    encoded_df = encode_label(
        create_small_df(spark, zip(classes), "label int"), "label", classes
    )
    actual = encoded_df.selectExpr(
        "indicators", decode_label_expr("indicators", classes)
    ).collect()
    assert actual == list(zip(indicators, classes))
