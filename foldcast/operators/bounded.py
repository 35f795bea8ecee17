"""Transfer small datasets, such as a model's columns, between Spark and the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def collect_bounded(df: DataFrame, limit: int, error_detail: str) -> list[Row]:
    """Collect all rows, or raise ValueError with `error_detail` if there are more than `limit`."""
    rows = collect_if_small(df, limit)
    if rows is None:
        raise ValueError(f"more than {limit:,} {error_detail}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it is inlined in the plan and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
