"""Tests for catalog tables, SQL files, and a JDBC database embedded in the test JVM."""

import uuid
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldcast import Calendar, Tables
from foldcast.operators.bounded import create_small_df
from foldcast.sources.sql_file import run_sql_file, run_sql_file_by_date
from tests.support import collect_sorted_rows


def make_failing_df(spark):
    return spark.range(100).where(F.assert_true(F.col("id") < 90).isNull())


def test_sql_file_resolves_tables_and_binds_date_parameters(spark, tmp_path):
    path = tmp_path / "rule.sql"
    path.write_text(
        "WITH recent AS (SELECT * FROM Visits WHERE day BETWEEN :start_date AND :end_date)\n"
        "SELECT count(*) AS n, '{braces}' AS note FROM recent; -- the end\n"
    )
    visits_df = create_small_df(
        spark, [(date(2018, 1, day),) for day in (20, 27, 28)], "day date"
    )
    tables = Tables.of(spark, {"visits": visits_df})
    result_df = run_sql_file_by_date(
        path, tables, Calendar.ending("2018-01-28", 2), input_width=1
    )
    assert [(day.day, *rest) for day, *rest in collect_sorted_rows(result_df)] == [
        (21, 1, "{braces}"),
        (28, 2, "{braces}"),
    ]
    assert not spark.catalog.tableExists("visits")
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        run_sql_file(
            path, tables, {"start_date": "2018-01-01", "end_date": "28.1.2018"}
        )
    with pytest.raises(AnalysisException, match="end_date"):
        run_sql_file(path, tables, {"start_date": "2018-01-01"})
