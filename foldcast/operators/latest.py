"""Select the latest or minimum rows per key.

The max or min is computed with an aggregate and joined back. Unlike a ranking window, this never
sorts a key's entire history in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.folds import AS_OF, Calendar
from foldcast.functions.dates import utc_date
from foldcast.functions.sql_text import quoted
from foldcast.operators.as_of import aggregate_as_of
from foldcast.operators.joins import join_skewed
from foldcast.operators.measures import Measure

# Predicate on the `state_measures` columns: true if any row at the latest timestamp is active.
IS_ACTIVE = "last_active_at = last_changed_at"


def state_measures(time_col: str, active_condition: str) -> list[Measure]:
    """Return the measures `IS_ACTIVE` uses to check whether a change log's latest row is active."""
    return [
        Measure("last_changed_at", "max", quoted(time_col)),
        Measure("last_active_at", "max", quoted(time_col), where=active_condition),
    ]


def latest_rows_as_of(
    log_df: DataFrame, keys: Sequence[str], time_col: str, calendar: Calendar
) -> DataFrame:
    """Return each key's latest rows on or before each as-of date, including ties."""
    max_time = Measure(time_col, "max", quoted(time_col))
    latest_df = aggregate_as_of(log_df, keys, utc_date(time_col), calendar, [max_time])
    return join_skewed(log_df, latest_df, [*keys, time_col]).select(
        AS_OF, *log_df.columns
    )


def filter_min_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the rows with the minimum `order_col` per key, plus those with a null key or value."""
    min_df = df.groupBy(*keys).agg(F.min(order_col).alias(order_col))
    has_null = " OR ".join(f"{quoted(name)} IS NULL" for name in [*keys, order_col])
    return df.where(has_null).unionByName(
        join_skewed(df, min_df, [*keys, order_col], "left_semi")
    )
