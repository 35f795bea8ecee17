"""CSV datasets with lossless writes, appends, and column resolution by header name.

A dataset is a single file or a directory of files, with appended batches in subdirectories. Files
in one directory share a header, but headers may differ between directories. Quoting follows
RFC 4180 for compatibility with other tools. Null is an empty field and an empty string is `""`.
"""

import csv
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from foldcast.folds import Calendar
from foldcast.functions.sql_text import literal, quoted
from foldcast.sources.files import HadoopFileSystem

_BASE_OPTIONS = {"header": "true", "escape": '"'}

WRITE_OPTIONS = {
    **_BASE_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Multiline CSV is not splittable, so cap each file at a size that one task can handle.
    "maxRecordsPerFile": "5000000",
}

_READ_OPTIONS = {
    **_BASE_OPTIONS,
    "enforceSchema": "false",
    # Empty fields are always null. A sentinel that never occurs stops `""` being read as null too.
    "nullValue": uuid.uuid4().hex,
    # This defaults to NUL, which makes the parser drop NUL characters from quoted strings.
    "charToEscapeQuoteEscaping": '"',
}

_BATCH_PREFIX = "batch-"
_SOURCE_FILE = "_source_file"
_DATED_NAME_PATTERN = r"(?:[^/=]+=)?([0-9]{4}-[0-9]{2}-[0-9]{2})(?:\.csv[^/]*)?"
_BLANK_PATTERN = r"\A[ \t\r\n]*\z"
_ZERO_FRACTION_PATTERN = r"\.0*\s*\z"
_MONTH_FIRST_PATTERN = r"\A\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"


@dataclass(frozen=True)
class Dialect:
    """CSV format options for a dataset.

    Attributes:
        delimiter: Field separator.
        encoding: Character encoding, such as UTF-8, UTF-16 or ISO-8859-1.
        one_line_rows: Set only if no field contains a line break. Required for Spark to split a
            large file across tasks.
    """

    delimiter: str = ","
    encoding: str = "UTF-8"
    one_line_rows: bool = False

    def __post_init__(self):
        if self.one_line_rows and "\n".encode(self.encoding) != b"\n":
            raise ValueError(
                f"a file in {self.encoding} cannot be split at its line breaks"
            )

    @property
    def options(self) -> dict[str, str | bool]:
        multiline = not self.one_line_rows
        return {
            "sep": self.delimiter,
            "encoding": self.encoding,
            "multiLine": multiline,
        }


FREE_TEXT = Dialect()
ONE_LINE_ROWS = Dialect(one_line_rows=True)


def csv_location(root: str, prefix: str, name: str) -> str:
    """Build the path of dataset `name` under `prefix` in a root directory or bucket."""
    return f"{root.rstrip('/')}/{prefix.strip('/')}/{name.removesuffix('.csv')}.csv"


def write_csv(df: DataFrame, path: str, dialect: Dialect = FREE_TEXT) -> None:
    """Overwrite the dataset at `path` with `df`. Strings must be representable in the encoding."""
    _writer(df, dialect).mode("overwrite").csv(path)


def append_csv(df: DataFrame, path: str, dialect: Dialect = FREE_TEXT) -> None:
    """Append `df` to a dataset, creating the dataset if it does not exist.

    Each batch gets its own subdirectory, so adding a column does not rewrite existing data.
    Existing columns keep their order and new ones come last. Batches are committed atomically.

    Raises:
        ValueError: The path exists but is not a directory of CSV files.
    """
    fs = HadoopFileSystem(df.sparkSession)
    if fs.is_file(path):
        raise ValueError(f"{path} is a single file; only a folder can be appended to")
    existing_cols = [
        name for _, header in _iter_headers(fs, path, dialect) for name in header
    ]
    ordered_cols = [
        name
        for name in dict.fromkeys([*existing_cols, *df.columns])
        if name in df.columns
    ]
    batch_dir = f"{_BATCH_PREFIX}{uuid.uuid4().hex}"
    _writer(df.selectExpr(*map(quoted, ordered_cols)), dialect).csv(
        f"{path}/_{batch_dir}"
    )
    fs.rename(f"{path}/_{batch_dir}", f"{path}/{batch_dir}")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    blanks_as_null: bool = False,
    dialect: Dialect = FREE_TEXT,
) -> DataFrame:
    """Read a CSV dataset, resolving columns by header name and casting them to `schema`.

    Columns missing from a directory's header or from a short row are null. Integers may be written
    as `3.0`, and dates and timestamps in ISO or month-first format. An unparseable value, or a row
    with more fields than its header, fails the job rather than silently losing data.

    Args:
        spark: The Spark session.
        path: Path to the dataset.
        schema: Columns to read. If omitted, all are read, with an extra pass to infer their types.
        blanks_as_null: Treat empty or whitespace-only strings as null.
        dialect: The delimiter and encoding, and whether files are splittable.
    """
    return _read_datasets(spark, [path], schema, dialect, blanks_as_null).drop(
        _SOURCE_FILE
    )


def read_dated_csv(
    spark: SparkSession,
    base_path: str,
    schema: StructType | str | None,
    date_column: str,
    calendar: Calendar | None = None,
    dialect: Dialect = FREE_TEXT,
) -> DataFrame:
    """Union the date-named datasets under `base_path`, adding each one's date as `date_column`.

    Supported names are `2018-01-28`, `2018-01-28.csv` and `<column>=2018-01-28`. If `calendar` is
    given, only its dates are read, and a missing date raises an error.
    """
    matches = [
        re.fullmatch(_DATED_NAME_PATTERN, entry.name)
        for entry in HadoopFileSystem(spark).entries(base_path)
    ]
    date_by_name = {match[0]: match[1] for match in matches if match}
    requested_dates = (
        set(date_by_name.values()) if calendar is None else set(map(str, calendar))
    )
    if missing := sorted(requested_dates - set(date_by_name.values())):
        raise FileNotFoundError(f"{base_path} has no dataset for {', '.join(missing)}")
    paths = [
        f"{base_path}/{name}"
        for name, day in date_by_name.items()
        if day in requested_dates
    ]
    date_expr = f"regexp_extract({_SOURCE_FILE}, {literal(f'.*/{_DATED_NAME_PATTERN}(?:/|$)')}, 1)"
    df = _read_datasets(spark, paths, schema, dialect, blanks_as_null=False)
    return df.selectExpr(f"date({date_expr}) AS {quoted(date_column)}", "*").drop(
        _SOURCE_FILE
    )


def _writer(df: DataFrame, dialect: Dialect) -> DataFrameWriter:
    if not dialect.encoding.upper().startswith("UTF"):
        # The writer replaces unencodable characters with `?`. Round-trip via `encode` to fail instead.
        string_cols = (name for name, dtype in df.dtypes if dtype == "string")
        encoded_cols = {
            name: F.encode(quoted(name), dialect.encoding) for name in string_cols
        }
        validated_cols = {
            name: F.decode(col, dialect.encoding) for name, col in encoded_cols.items()
        }
        df = df.withColumns(validated_cols)
    # In a single-column dataset, a null would become a blank line, which readers skip. Write it as
    # `""` instead, or fail for a string column, where `""` means an empty string.
    if len(df.columns) == 1:
        ((name, dtype),) = df.dtypes
        null_fallback = (
            "raise_error('CSV cannot hold a lone null text')"
            if dtype == "string"
            else "''"
        )
        df = df.selectExpr(
            f"coalesce(string({quoted(name)}), {null_fallback}) AS {quoted(name)}"
        )
    return df.write.options(**WRITE_OPTIONS, **dialect.options)


def _read_datasets(
    spark: SparkSession,
    dataset_paths: Sequence[str],
    schema: StructType | str | None,
    dialect: Dialect,
    blanks_as_null: bool,
) -> DataFrame:
    """Read and union the datasets, using one scan per distinct header."""
    fs = HadoopFileSystem(spark)
    paths_by_header: dict[tuple[str, ...], list[str]] = {}
    for dataset_path in dataset_paths:
        if not fs.exists(dataset_path):
            raise FileNotFoundError(dataset_path)
        for path, header in _iter_headers(fs, dataset_path, dialect):
            paths_by_header.setdefault(header, []).append(path)

    if schema is None:
        schema = _infer_schema(spark, list(paths_by_header.values()), dialect)
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not paths_by_header:
        return spark.createDataFrame([], schema).selectExpr(
            "*", f"NULL AS {_SOURCE_FILE}"
        )
    if missing_cols := set(schema.names).difference(*paths_by_header):
        raise ValueError(f"no header has the columns {sorted(missing_cols)}")

    dfs = []
    for header, paths in paths_by_header.items():
        string_schema = StructType([StructField(name, StringType()) for name in header])
        dfs.append(
            spark.read.options(
                **_READ_OPTIONS, **dialect.options, maxColumns=len(header)
            )
            .csv(paths, string_schema)
            .selectExpr(
                *(
                    _cast_field_expr(field, field.name in header, blanks_as_null)
                    for field in schema
                ),
                f"_metadata.file_path AS {_SOURCE_FILE}",
            )
        )
    return reduce(DataFrame.union, dfs)


def _iter_headers(
    fs: HadoopFileSystem, path: str, dialect: Dialect
) -> Iterator[tuple[str, tuple[str, ...]]]:
    """Yield `(path, header)` for each part of a dataset, reading one header per directory."""
    if fs.is_file(path):
        if header := _read_header(fs, path, dialect):
            yield path, header
        return
    part_files = (
        f"{path}/{entry.name}" for entry in fs.entries(path) if not entry.is_folder
    )
    if header := next(
        filter(None, (_read_header(fs, part, dialect) for part in part_files)), None
    ):
        yield path, header
    for entry in fs.entries(path, f"{_BATCH_PREFIX}*" if header else "*"):
        if entry.is_folder:
            yield from _iter_headers(fs, f"{path}/{entry.name}", dialect)


def _read_header(
    fs: HadoopFileSystem, path: str, dialect: Dialect
) -> tuple[str, ...] | None:
    line = fs.first_line(path, dialect.encoding)
    if line is None:
        return None
    line = line.removeprefix("\N{BYTE ORDER MARK}")
    is_text = (
        line.replace("\t", "").isprintable() and "\N{REPLACEMENT CHARACTER}" not in line
    )
    names = next(csv.reader([line], delimiter=dialect.delimiter)) if is_text else []
    if not names or "" in names or len(set(names)) < len(names):
        raise ValueError(f"{path} does not start with a CSV header")
    return tuple(names)


def _infer_schema(
    spark: SparkSession, path_groups: list[list[str]], dialect: Dialect
) -> StructType:
    if not path_groups:
        raise ValueError("cannot infer the columns of an empty dataset")
    options = {**_READ_OPTIONS, **dialect.options, "inferSchema": True}
    inferred_dfs = [spark.read.options(**options).csv(paths) for paths in path_groups]
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), inferred_dfs
    ).schema


def _cast_field_expr(field: StructField, in_header: bool, blanks_as_null: bool) -> str:
    """Build the SQL expression that casts a raw string column to the field's type."""
    col = quoted(field.name)
    dtype = field.dataType.simpleString()
    if not in_header:
        return f"CAST(NULL AS {dtype}) AS {col}"
    is_blank = f"{col} RLIKE {literal(_BLANK_PATTERN)}"
    if isinstance(field.dataType, StringType):
        return f"IF({is_blank}, NULL, {col}) AS {col}" if blanks_as_null else col

    candidates = [col]
    if isinstance(field.dataType, IntegralType):
        candidates.append(
            f"regexp_replace({col}, {literal(_ZERO_FRACTION_PATTERN)}, '')"
        )
    if isinstance(field.dataType, DateType | TimestampType | TimestampNTZType):
        candidates.append(
            f"regexp_replace({col}, {literal(_MONTH_FIRST_PATTERN)}, '$3-$1-$2')"
        )
    try_casts = ", ".join(
        f"try_cast({candidate} AS {dtype})" for candidate in candidates
    )
    error_prefix = literal(f"{field.name} is not a valid {dtype}: ")
    fallback = f"IF(NOT {is_blank}, raise_error(concat({error_prefix}, {col})), NULL)"
    return f"coalesce({try_casts}, {fallback}) AS {col}"
