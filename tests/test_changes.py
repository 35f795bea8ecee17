import pytest

from foldcast.operators.changes import diff_rows
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "was, now",
    [
        ("array(1, NULL)", "array(NULL, 1)"),
        ("array(array(1), array(2))", "array(array(1, 2))"),
        ("struct(1 AS a, int(NULL) AS b)", "struct(int(NULL) AS a, 1 AS b)"),
        ("array(timestamp_micros(1))", "array(timestamp_micros(2))"),
        ("map('a', 1)", "map('a', 2)"),
        (
            "map('a', TIMESTAMP_NTZ '2018-01-01 00:00:00.000001')",
            "map('a', TIMESTAMP_NTZ '2018-01-01 00:00:00.000002')",
        ),
    ],
)
def test_detects_change_in_nested_value(spark, was, now):
    old_df = spark.range(2).selectExpr("id", f"{was} AS nested", "0 AS plain")
    new_df = spark.range(2).selectExpr(
        "id", f"IF(id = 1, {now}, {was}) AS nested", "0 AS plain"
    )
    assert collect_sorted_rows(diff_rows(old_df, new_df, ["id"])) == [(1, "changed", 1)]
