"""Test aggregation over all columns of a wide matrix."""

import re

from foldcast.modeling.columns import aggregate_columns
from tests.support import get_physical_plan, collect_sorted_rows


def test_wide_matrix_is_unpivoted_with_whole_stage_codegen(spark, tmp_path):
    names = [f"c{i:03d}" for i in range(120)]
    path = str(tmp_path / "matrix")
    spark.range(10).selectExpr(*(f"id AS {name}" for name in names)).write.parquet(path)
    value_exprs = {name: f"double({name})" for name in names}
    totals_df = aggregate_columns(
        spark.read.parquet(path), value_exprs, ["sum(value)", "count(*)"]
    )
    assert collect_sorted_rows(totals_df) == [(name, 45.0, 11) for name in names]
    assert re.search(r"\* Generate", get_physical_plan(totals_df))


def test_no_columns_returns_empty_result(spark):
    assert aggregate_columns(spark.range(3), {}, ["count(*)"]).isEmpty()
