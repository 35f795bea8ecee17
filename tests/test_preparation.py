import math
from statistics import pvariance

import pytest

from foldcast.explain.background import Background
from foldcast.explain.neighbours import with_neighbours
from foldcast.modeling.columns import infer_categoricals
from foldcast.modeling.imputer import Imputer
from foldcast.modeling.preparation import VECTOR, Preprocessor, column_variances
from foldcast.modeling.vocabulary import MAX_INLINE_LEVELS, Vocabulary
from foldcast.operators.bounded import create_small_df
from tests.support import column_names, collect_sorted_rows


def test_string_and_two_valued_columns_are_inferred_as_categorical(spark):
    df = create_small_df(
        spark,
        [
            (0, 0, 1, "a", 0.0, True),
            (1, 1, 2, "a", -0.0, True),
            (None, 1, 3, "a", math.nan, None),
        ],
        "flag int, grade_A int, n int, word string, zero double, constant boolean",
    )
    assert infer_categoricals(df, df.columns) == ["flag", "word"]


@pytest.mark.parametrize(
    "inline_levels", [MAX_INLINE_LEVELS, 2], ids=["listed", "joined"]
)
def test_saved_vocabulary_distinguishes_unseen_from_missing_values(
    spark, tmp_path, inline_levels
):
    schema = "id int, c string, d boolean"
    train_df = create_small_df(
        spark, [(1, "z", True), (2, "a", True), (3, "a", True)], schema
    )
    Vocabulary.fit(train_df, ["c", "d"], inline_levels).save(str(tmp_path / "levels"))
    vocabulary = Vocabulary.load(spark, str(tmp_path / "levels"), inline_levels)

    values = ["a", "z", "new", None, "nan"]
    df = create_small_df(
        spark, [(id_, value, True) for id_, value in enumerate(values)], schema
    )
    assert [row[1:] for row in collect_sorted_rows(vocabulary.encode(df))] == [
        (code, 1) for code in (0, 2, None, 1, 1)
    ]
    one_hot_df = vocabulary.hot_indicators(df, ["id"]).where("feature = 'c'")
    assert [row[2:] for row in collect_sorted_rows(one_hot_df)] == [
        (3, "c_a", 0),
        (3, "c_z", 1),
        (3, None, None),
        (3, "c_nan", 2),
        (3, "c_nan", 2),
    ]
    slots_df = vocabulary.with_slots(
        vocabulary.encode(df), {"c": "c_slot", "d": "d_slot"}
    )
    assert [row[3:] for row in collect_sorted_rows(slots_df)] == [
        (n, None) for n in (0, 1, None, None, None)
    ]


def test_inline_and_joined_vocabularies_have_same_levels(spark):
    df = spark.range(100).selectExpr(
        "string(nullif(int(sqrt(id)), 3)) AS c", "id < 3 AS d"
    )
    inline_vocab, joined_vocab = (
        Vocabulary.fit(df, ["c", "d"], limit, 0.05) for limit in (100, 2)
    )
    assert (
        collect_sorted_rows(inline_vocab.table)
        == collect_sorted_rows(joined_vocab.table)
        and joined_vocab.listed is None
    )


def test_high_cardinality_levels_are_one_hot_encoded_and_sampled_by_frequency(spark):
    df = spark.range(50_000).selectExpr(
        "id", "lpad(least(id, 25000), 6, '0') AS name", "id % 2 AS half"
    )
    features = ["name", "half"]
    preprocessor = Preprocessor.fit(df, features, features)
    assert preprocessor.coded(df).where("name = least(id, 25000)").count() == 50_000
    names = column_names(preprocessor)
    selected_df = column_variances(df, features, features).where("kept")
    assert (
        names == sorted(row.column_name for row in selected_df.collect())
        and len(names) == 25_003
    )
    vector = preprocessor.assemble(preprocessor.coded(df.where("id = 24321"))).first()[
        VECTOR
    ]
    assert [names[index] for index in vector.indices] == ["half_1", "name_024321"]

    instances_df = spark.range(100).selectExpr("id", "array(0D, 0D) AS feature_values")
    neighbours_df = with_neighbours(
        instances_df, ["id"], Background.fit(df, preprocessor), 201
    )
    codes = [
        row.feature_values[0] for row in neighbours_df.where("neighbour > 0").collect()
    ]
    assert (
        len(codes) == 20_000
        and set(codes) <= set(range(25_001))
        and len(set(codes)) > 8000
    )
    assert codes.count(25_000) / len(codes) == pytest.approx(0.5, abs=0.02)


def test_imputer_median_is_exact_on_large_input(spark):
    df = spark.range(300_000).selectExpr("id * id AS x", "double(NULL) AS empty")
    assert Imputer.fit(df, df.columns, "median").fills == {
        "x": (149_999**2 + 150_000**2) / 2
    }


@pytest.mark.parametrize(("strategy", "fill"), [("mean", 4.0), ("median", 2.0)])
def test_variance_includes_imputed_values(spark, strategy, fill):
    df = create_small_df(spark, zip([1.0, 2.0, 9.0, None, math.nan]), "x double")
    imputer = Imputer.fit(df, ["x"], strategy)
    assert imputer.fills == {"x": fill}
    assert imputer.variances["x"] == pytest.approx(pvariance([1, 2, 9, fill, fill]))


def test_all_null_and_constant_columns_are_dropped_without_misaligning_names(spark):
    schema = "empty double, constant double, x int, same string, c string"
    train_rows = [(None, 0.1, 1, "s", "a")] * 3
    train_rows += [(None, None, None, "s", None), (None, 0.1, 5, "s", "b")]
    train_df = create_small_df(spark, train_rows, schema)
    preprocessor = Preprocessor.fit(train_df, train_df.columns, ["same", "c"])
    assert column_names(preprocessor) == ["x", "c_a", "c_b", "c_nan"]

    new_df = create_small_df(
        spark, [(1.0, 2.0, None, "t", "b"), (None, None, 7, None, "new")], schema
    )
    vectors = preprocessor.assemble(preprocessor.coded(new_df)).collect()
    assert [row[VECTOR].toArray().tolist() for row in vectors] == [
        [2, 0, 1, 0],
        [7, 0, 0, 0],
    ]

    strict_preprocessor = Preprocessor.fit(
        train_df, train_df.columns, ["same", "c"], variance_threshold=0.2
    )
    assert column_names(strict_preprocessor) == ["x", "c_a"]
