"""Measure definitions for point-in-time aggregation."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from foldcast.functions.sql_text import literal, quoted

# A theta sketch keeps the 2**14 smallest hashes: exact up to that count, within about 1% above it.
SKETCH_BITS = 14


class TwoPhaseAggregate(NamedTuple):
    """SQL templates for an aggregate: `partials` pre-aggregate rows and `merge` combines them."""

    partials: tuple[str, ...]
    merge: str


_COUNT = TwoPhaseAggregate(("count({})",), "coalesce(sum({}), 0)")

# Spark serializes and deserializes a high-precision decimal sum for every row. To avoid that, money
# is summed, still exactly, as two integers: multiples of ten million and the remainder in cents.
_MONEY_SPLIT_BASE = 10_000_000
_MONEY = TwoPhaseAggregate(
    (
        f"sum(IF(abs({{0}}) < {_MONEY_SPLIT_BASE}, 0, {{0}} DIV {_MONEY_SPLIT_BASE}))",
        f"sum(bigint(IF(abs({{0}}) < {_MONEY_SPLIT_BASE}, {{0}}, {{0}} % {_MONEY_SPLIT_BASE}) * 100))",
    ),
    f"CAST(sum({{}}) AS decimal(19,0)) * {_MONEY_SPLIT_BASE} + sum({{}}) * 0.01",
)

AGGREGATES = {
    "count": _COUNT,
    "sum": TwoPhaseAggregate(("sum({})",), "sum({})"),
    "avg": TwoPhaseAggregate(
        ("sum({})", "count({})"), "try_divide(double(sum({})), sum({}))"
    ),
    "money_sum": _MONEY,
    "money_avg": TwoPhaseAggregate(
        (*_MONEY.partials, "count({})"),
        f"try_divide(double({_MONEY.merge}), sum({{}}))",
    ),
    "min": TwoPhaseAggregate(("min({})",), "min({})"),
    "max": TwoPhaseAggregate(("max({})",), "max({})"),
    "any": TwoPhaseAggregate(("bool_or({})",), "bool_or({})"),
    "all": TwoPhaseAggregate(("bool_and({})",), "bool_and({})"),
    "distinct": _COUNT,
    "distinct_entries": _COUNT,
    "approx_distinct": TwoPhaseAggregate(
        (f"theta_sketch_agg({{}}, {SKETCH_BITS})",),
        f"theta_sketch_estimate(theta_union_agg({{}}, {SKETCH_BITS}))",
    ),
}


@dataclass(frozen=True)
class Measure:
    """One output column of a point-in-time aggregate.

    Nulls are ignored. With no values, counts are 0 and other aggregates are null, or `default`.

    Attributes:
        name: The output column name.
        kind: A key of `AGGREGATES`. `distinct_entries` counts distinct array elements.
            `money_sum` and `money_avg` are for decimals with a scale of at most 2.
        value: A SQL expression over the event columns. The default counts every row.
        where: A SQL predicate that filters the events.
        window: Include only events 0 to this many days before the as-of date; None includes all.
        default: The value that replaces a null result.
        dtype: The SQL type to cast the result to; None keeps the aggregate's type.
    """

    name: str
    kind: str
    value: str = "1"
    where: str | None = None
    window: int | None = None
    default: int | float | None = None
    dtype: str | None = None

    def __post_init__(self):
        if self.kind not in AGGREGATES:
            raise ValueError(
                f"{self.name}: kind {self.kind!r} is not one of {list(AGGREGATES)}"
            )
        if self.window is not None and self.window < 0:
            raise ValueError(f"{self.name}: a window cannot be negative")

    @property
    def input(self) -> str:
        """The SQL expression to aggregate: `value`, or null for rows that fail `where`."""
        return f"IF({self.where}, {self.value}, NULL)" if self.where else self.value


def expand_over_windows(
    measures: Sequence[Measure], windows: Mapping[str, int | None]
) -> list[Measure]:
    """Return a copy of each measure for each window, named `<measure>_<suffix>`."""
    return [
        replace(measure, name=f"{measure.name}_{suffix}", window=days)
        for suffix, days in windows.items()
        for measure in measures
    ]


def category_count_measures(
    column: str, categories: Mapping[str, str | int] | Iterable[str]
) -> list[Measure]:
    """Return a count measure per category. Pass a name-to-category mapping to alias the counts."""
    categories_by_name = (
        categories
        if isinstance(categories, Mapping)
        else {name: name for name in categories}
    )
    return [
        Measure(name, "count", where=f"{quoted(column)} = {literal(category)}")
        for name, category in categories_by_name.items()
    ]


def measures_by_role(
    roles: Mapping[str, Sequence[str]], window: int | None = None
) -> list[Measure]:
    """Return a `<role>_<column>` measure for each column under a role such as `sum` or `any`."""
    return [
        Measure(f"{role}_{column}", role, quoted(column), window=window)
        for role, columns in roles.items()
        for column in columns
    ]
