"""Date arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from calendar import SUNDAY

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_WEEKDAY = 3
_MAX_WEEKDAY_NAME_LENGTH = len("Wednesday")


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, in a form that allows Parquet filter pushdown."""
    return F.col(timestamp_col).cast("date")


def effective_date(timestamp_col: str, as_loaded: bool) -> Column:
    """Return the date on which a log row takes effect, or null if its timestamp is null.

    This is the event date or, with `as_loaded`, the later of the event and warehouse load dates.
    """
    if not as_loaded:
        return utc_date(timestamp_col)
    return F.when(
        F.col(timestamp_col).isNotNull(),
        F.greatest(utc_date(timestamp_col), utc_date("loaded_at")),
    )


def local_date(timestamp_col: str, time_zone: str) -> Column:
    """Convert a UTC timestamp to the local date in `time_zone`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), timestamp_col).cast(
        "date"
    )


def weeks_between(
    start: Column | str, end: Column | str, first_weekday: int = SUNDAY
) -> Column:
    """Count the week boundaries from `start` to `end`, so Saturday to Sunday is one week."""

    def week_index(date_col: Column | str) -> Column:
        return F.floor((F.unix_date(date_col) + (_EPOCH_WEEKDAY - first_weekday)) / 7)

    return week_index(end) - week_index(start)


def week_start(date_col: Column, first_weekday: int = SUNDAY) -> Column:
    """Truncate a date to the first day of its week."""
    return F.date_sub(date_col, F.pmod(F.weekday(date_col) - first_weekday, F.lit(7)))


def weekday_name(date_col: Column | str) -> Column:
    """Return the English weekday name, right-padded with spaces to match warehouse formatting."""
    return F.rpad(F.date_format(date_col, "EEEE"), _MAX_WEEKDAY_NAME_LENGTH, " ")
