"""Tests for how a SQL file's as-of dates are partitioned across tasks."""

from foldcast import Calendar, Tables
from foldcast.sources.sql_file import run_sql_file_by_date


def test_each_task_computes_at_most_one_date(spark, tmp_path):
    (path := tmp_path / "counts.sql").write_text(
        "SELECT shop, count(*) FROM visits GROUP BY shop"
    )
    tables = Tables.of(
        spark, {"visits": spark.range(200).selectExpr("id % 50 AS shop")}
    )
    result_df = run_sql_file_by_date(path, tables, Calendar.ending("2018-01-28", 3))
    rows = result_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len(rows) == 3 * 50
    assert len({(row.task, row.as_of_date) for row in rows}) == len(
        {row.task for row in rows}
    )
