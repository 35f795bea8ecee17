"""User-supplied SQL files as a source for custom eligibility rules or features."""

import re
from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.folds import AS_OF, Calendar, parse_date
from foldcast.sources.tables import Tables

_TRAILING_SEMICOLON = re.compile(r";(?:\s|--.*+)*\Z")

# Larger than any query's partition count, so coalescing to it merges no partitions.
_ALL_PARTITIONS = 2**24


def run_sql_file(
    path: str | Path, tables: Tables, date_params: Mapping[str, date | str]
) -> DataFrame:
    """Run the query in a SQL file, binding `date_params` to its `:name` parameters.

    The query references `tables` by unqualified name. They are exposed as CTEs, so session views
    of the same name are neither used nor replaced. An unbound parameter raises an error.
    """
    sql_args = {name: parse_date(value) for name, value in date_params.items()}
    query = _TRAILING_SEMICOLON.sub("", Path(path).read_text(encoding="utf-8"))
    tokens = set(re.findall(r"\w+", query.lower()))
    table_dfs = {
        f"table_{name}": tables[name]
        for name in tables.names()
        if name.lower() in tokens
    }
    if not table_dfs:
        return tables.spark.sql(query, sql_args)
    ctes = ", ".join(
        f"{key.removeprefix('table_')} AS (TABLE {{{key}}})" for key in table_dfs
    )
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return tables.spark.sql(
        f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)", sql_args, **table_dfs
    )


def run_sql_file_by_date(
    path: str | Path,
    tables: Tables,
    calendar: Calendar,
    input_width: int = 0,
    offset: int = 0,
) -> DataFrame:
    """Run the query for each date in `calendar` and union the results, adding `as_of_date`.

    `:end_date` is bound to that date, `:start_date` to `input_width` days earlier, and
    `:outcome_date` to `offset` days later. Each date runs in separate tasks.
    """

    def run_for_date(day: date) -> DataFrame:
        date_params = {
            "start_date": day - timedelta(input_width),
            "end_date": day,
            "outcome_date": day + timedelta(offset),
        }
        df = run_sql_file(path, tables, date_params).select(
            F.lit(day).alias(AS_OF), "*"
        )
        # Without this, a union of co-partitioned inputs runs every date's joins in the same tasks.
        return df.coalesce(_ALL_PARTITIONS)

    return reduce(DataFrame.unionByName, map(run_for_date, calendar))
