"""Shared test helpers."""

import math
import os
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from functools import cache
from io import StringIO
from pathlib import Path

import duckdb
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldcast.modeling.preparation import Preprocessor
from foldcast.operators.bounded import create_small_df
from foldcast.sources.tables import SCHEMAS, Tables


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_source_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a source table from dict rows, filling omitted columns with null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    rows = list(rows)
    assert all(set(row) <= set(columns) for row in rows)
    return create_small_df(
        spark, ([row.get(column) for column in columns] for row in rows), SCHEMAS[name]
    )


def sources(spark: SparkSession, **rows_by_table: Iterable[dict]) -> Tables:
    """Return all source tables, leaving a table empty unless rows are provided for it."""
    return Tables(
        spark,
        lambda name: make_source_df(spark, name, rows_by_table.get(name, ())),
        SCHEMAS.keys,
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def column_names(preprocessor: Preprocessor) -> list[str]:
    """Return the column names of the preprocessor's feature vector, in order."""
    return [row.column_name for row in sorted(preprocessor.columns().collect())]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan: the operator tree followed by each operator's details."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits them to force a retry."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame and the DuckDB query have the same columns and rows.

    Row order is ignored, duplicate counts must match, and doubles are compared to nine digits.
    """
    expected = database(data_dir).sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    if len(actual) != len(expected):
        actual_counts = Counter(map(_row_sort_key, actual))
        expected_counts = Counter(map(_row_sort_key, expected))
        raise AssertionError(
            f"{len(actual)} rows instead of {len(expected)};"
            f" extra: {list(actual_counts - expected_counts)[:3]}; missing: {list(expected_counts - actual_counts)[:3]}"
        )
    for actual_row, expected_row in zip(actual, expected):
        mismatches = [
            (a, b)
            for a, b in zip(actual_row, expected_row, strict=True)
            if not _values_equal(a, b)
        ]
        assert not mismatches, f"{mismatches} in {actual_row}"


def pairwise_auc(labelled_scores: Iterable[tuple[float, bool]]) -> float | None:
    """Compute ROC AUC by comparing every positive score with every negative score."""
    counts = Counter(
        (score, bool(is_positive)) for score, is_positive in labelled_scores
    )
    positives = [
        (score, n) for (score, is_positive), n in counts.items() if is_positive
    ]
    negatives = [
        (score, n) for (score, is_positive), n in counts.items() if not is_positive
    ]
    n_pairs = sum(n for _, n in positives) * sum(n for _, n in negatives)
    u_statistic = sum(
        m * n * ((a > b) + (a == b) / 2) for a, m in positives for b, n in negatives
    )
    return u_statistic / n_pairs if n_pairs else None


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and isinstance(a, bool) == isinstance(b, bool)


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(
        f"{value + 0.0:.8g}" for value in row if isinstance(value, float)
    )
