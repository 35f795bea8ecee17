"""As-of date calendars and overlapping time-based folds anchored on an outcome date."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.functions.sql_text import array_of

# The as-of date of a result. Labels call it the input date because they also use a later date.
AS_OF = "as_of_date"
INPUT_DATE = "input_date"
FOLD_END = "fold_end_date"

_ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def parse_date(value: date | str) -> date:
    """Return `value` as a date. Strings must be in YYYY-MM-DD format."""
    if type(value) is date:
        return value
    if not isinstance(value, str) or not _ISO_DATE.fullmatch(value):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {value!r}")
    return date.fromisoformat(value)


class Calendar:
    """The as-of dates, in ascending order, for which to compute point-in-time results.

    The dates are inlined in the query plan as a literal, so one source scan covers all of them.
    """

    def __init__(self, dates: Iterable[date | str]):
        self.dates = tuple(sorted({parse_date(day) for day in dates}))
        if not self.dates:
            raise ValueError("a calendar needs at least one date")

    @classmethod
    def ending(cls, end_date: date | str, count: int, step: int = 7) -> Calendar:
        """Create a calendar of `count` dates, `step` days apart, ending on `end_date`."""
        if step < 1:
            raise ValueError(f"step must be at least one day, got {step}")
        return cls(parse_date(end_date) - timedelta(step * i) for i in range(count))

    @property
    def first(self) -> date:
        return self.dates[0]

    @property
    def last(self) -> date:
        return self.dates[-1]

    def shifted(self, days: int) -> Calendar:
        """Return a calendar with every date shifted forward by `days`."""
        return Calendar(day + timedelta(days) for day in self)

    def with_successors(self, days: int) -> Calendar:
        """Return these dates and those `days` later: the snapshot dates needed for labelling."""
        return Calendar([*self, *self.shifted(days)])

    def each_date(self) -> Column:
        """Return an `as_of_date` column that explodes each input row into one row per date."""
        return F.expr(f"explode({array_of(self.dates)}) AS {AS_OF}")

    def __iter__(self) -> Iterator[date]:
        return iter(self.dates)

    def __len__(self) -> int:
        return len(self.dates)

    def __repr__(self) -> str:
        return f"Calendar({len(self)} dates, {self.first} to {self.last})"


@dataclass(frozen=True)
class FoldPlan:
    """The latest fold and `n_folds` earlier folds, spaced `offset` days apart.

    A fold's input window ends `offset` days before its outcome date and starts `input_width`
    days before that end. Both bounds are inclusive.
    """

    outcome_date: date
    offset: int = 7
    input_width: int = 56
    n_folds: int = 10

    def __post_init__(self):
        object.__setattr__(self, "outcome_date", parse_date(self.outcome_date))
        if self.offset < 1 or self.input_width < 0 or self.n_folds < 0:
            raise ValueError(
                f"offset must be positive, width and folds not negative: {self}"
            )

    @property
    def outcome_dates(self) -> Calendar:
        return Calendar.ending(self.outcome_date, self.n_folds + 1, self.offset)

    @property
    def input_ends(self) -> Calendar:
        return self.outcome_dates.shifted(-self.offset)

    @property
    def first_input_day(self) -> date:
        return self.input_ends.first - timedelta(self.input_width)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per fold with its outcome date and input window. Fold 0 is the latest."""
        fold_index = F.col("id").cast("int")
        outcome_date = F.date_sub(F.lit(self.outcome_date), fold_index * self.offset)
        return spark.range(0, self.n_folds + 1, numPartitions=1).select(
            fold_index.alias("fold"),
            outcome_date.alias("outcome_date"),
            F.date_sub(outcome_date, self.offset + self.input_width).alias(
                "input_start"
            ),
            F.date_sub(outcome_date, self.offset).alias("input_end"),
        )
