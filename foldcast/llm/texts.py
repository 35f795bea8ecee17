"""Columns of whole texts: identifying them, and handing them to NumPy in batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from foldcast.workers import prepare_workers

DOC_ID = "doc_id"
TEXT = "text"


def text_or_empty(column: str = TEXT) -> Column:
    """A text column in which null counts as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def text_digest(column: str = TEXT) -> Column:
    """128 bits that are equal for equal texts. With 64, billions of texts would collide."""
    return F.unhex(F.md5(text_or_empty(column)))


def unique_column_name(name: str, columns: list[str]) -> str:
    """A name for a working column that is none of the caller's `columns`."""
    taken = {column.lower() for column in columns}
    while name in taken:
        name = f"_{name}"
    return name


def to_python_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Python strings. Null becomes empty, and bytes that are not UTF-8 become U+FFFD."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in encoded]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow column whose row i is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of several stretches starts when they are laid end to end, and where all end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def make_arrow_udf(
    spark: SparkSession,
    function: Callable[..., pa.Array | np.ndarray | list],
    returns: str,
) -> Callable[..., Column]:
    """A column function that gets Arrow arrays and gives one value of type `returns` per row.

    It is declared nondeterministic only so that Catalyst does not copy it into a filter on its
    own result, which would compute it twice.
    """
    prepare_workers(spark)
    dtype = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(dtype)

    def over_batch(*columns: pa.Array) -> pa.Array:
        values = function(*columns)
        if isinstance(values, pa.Array):
            return values.cast(arrow_type)
        return pa.array(values, arrow_type)

    over_batch.__name__ = function.__name__
    return F.arrow_udf(over_batch, dtype).asNondeterministic()
