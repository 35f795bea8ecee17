"""Point-in-time aggregation of an event log for many as-of dates in one query plan.

Cross joining raw events with dates would multiply the largest input by the number of dates.
Instead, the timeline is split into *periods* at every window boundary. All days in a period belong
to the same dates and windows, so events are first pre-aggregated to one row per key and period.
That step uses a map-side combine, which mitigates key skew. The remaining rows per key are bounded
by the calendar, and only those are repartitioned by key, exploded over the dates and merged.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.folds import AS_OF, Calendar
from foldcast.functions.sql_text import literal_expr, literal, aliased_exprs, quoted
from foldcast.operators.joins import join_skewed
from foldcast.operators.measures import AGGREGATES, Measure

# A period is identified by its end date. A partial aggregate is valid from that date until
# `_UNTIL` (exclusive), if set.
_PERIOD = "_period"
_UNTIL = "_until"
_PERIOD_NUMBER = "_period_number"

_DISTINCT_KINDS = ("distinct", "distinct_entries")

# Periods per 64-bit bitmap word. The sign bit is unused, so subtraction cannot overflow.
_BITS_PER_WORD = 63


def aggregate_as_of(
    events: DataFrame,
    keys: Sequence[str],
    event_date: Column,
    calendar: Calendar,
    measures: Sequence[Measure],
    *,
    owners: DataFrame | None = None,
) -> DataFrame:
    """Compute `measures` per key and as-of date from the events on or before that date.

    Args:
        events: The event log.
        keys: The columns that identify an entity. If empty, the result has one row per date.
        event_date: The date an event takes effect. Events with a null date are ignored.
        calendar: The as-of dates.
        measures: The aggregates to compute, one per output column.
        owners: A mapping table from `keys` to owner IDs (its remaining columns), which replace
            `keys` in the result. Events are attributed to every owner of their key, and events
            with no owner are dropped.

    Returns:
        `as_of_date`, the keys and the measures, for each date and key with an event in the widest
        window. The result is partitioned by key, so a join on the key needs no further shuffle.
    """
    windows = {measure.window for measure in measures}
    max_window = None if None in windows else max(windows)
    in_range = event_date <= F.lit(calendar.last)
    if max_window is not None:
        in_range &= event_date >= F.lit(calendar.first - timedelta(max_window))
    periods = _period_end_dates(calendar, windows)
    bucketed_df = events.where(in_range).withColumn(
        _PERIOD_NUMBER, _period_number(event_date, periods)
    )

    inputs = _group_measures_by_input(measures)
    partials_df = _aggregate_by_period(bucketed_df, keys, inputs, periods)
    if owners is not None:
        owner_keys = [name for name in owners.columns if name not in keys]
        partials_df, keys = (
            join_skewed(owners, partials_df, keys, spread_by=owner_keys),
            owner_keys,
        )
    if keys:
        partials_df = partials_df.repartition(*keys)

    is_valid_as_of = (
        f"{_PERIOD} <= {AS_OF} AND ({_UNTIL} IS NULL OR {AS_OF} < {_UNTIL})"
    )
    final_aggs = {
        m.name: _merge_partials(m, column, group)
        for column, group in inputs.items()
        for m in group
    }
    return (
        partials_df.select("*", calendar.each_date())
        .where(f"{is_valid_as_of} AND {_window_condition(max_window)}")
        .groupBy(*keys, AS_OF)
        .agg(*(final_aggs[measure.name] for measure in measures))
        .selectExpr(AS_OF, f"* EXCEPT ({AS_OF})")
    )


def _period_end_dates(calendar: Calendar, windows: set[int | None]) -> list[date]:
    """Return the as-of dates and the day before each trailing window starts, sorted."""
    boundaries = {
        as_of - timedelta(days + 1) for as_of in calendar for days in windows - {None}
    }
    return sorted(boundaries.union(calendar))


def _period_number(event_date: Column, periods: list[date]) -> Column:
    """Return the index of the first period that ends on or after `event_date`."""
    days = (
        periods[0] + timedelta(offset)
        for offset in range((periods[-1] - periods[0]).days + 1)
    )
    index_by_offset = F.expr(
        literal_expr([bisect_left(periods, day) for day in days], "array<int>")
    )
    return F.get(
        index_by_offset, F.greatest(F.datediff(event_date, F.lit(periods[0])), F.lit(0))
    )


def _group_measures_by_input(measures: Sequence[Measure]) -> dict[str, list[Measure]]:
    """Group measures that can share an intermediate input column, keyed by that column's name."""
    names = [measure.name for measure in measures]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"measure names repeat: {duplicates}")
    groups: dict[tuple[str, str], list[Measure]] = {}
    for measure in measures:
        input_kind = measure.kind if measure.kind in _DISTINCT_KINDS else "plain"
        groups.setdefault((input_kind, measure.input), []).append(measure)
    return {f"_input{index}": group for index, group in enumerate(groups.values())}


def _partial_aggregate_names(column: str, group: Sequence[Measure]) -> dict[str, str]:
    """Name each partial aggregate of an input column. `sum` and `avg` share one partial sum."""
    templates = dict.fromkeys(
        partial for measure in group for partial in AGGREGATES[measure.kind].partials
    )
    return {template: f"{column}_{index}" for index, template in enumerate(templates)}


def _aggregate_by_period(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    inputs: dict[str, list[Measure]],
    periods: list[date],
) -> DataFrame:
    """Reduce events to partial aggregates per key and period in a single scan.

    Each distinct value becomes a set of non-overlapping validity intervals, so counting the
    intervals that cover a date gives the distinct count. An all-time count needs only the first
    occurrence. A trailing window needs the latest occurrence as of each date, so each occurrence
    is valid until the next. Grouping by value as well as key distributes a key with very many
    distinct values across all tasks.
    """
    end_dates = literal_expr(periods, "array<date>")
    key_cols = list(map(quoted, keys))
    distinct_cols = [
        column for column, group in inputs.items() if group[0].kind in _DISTINCT_KINDS
    ]
    partials = {
        name: template.format(column)
        for column, group in inputs.items()
        for template, name in _partial_aggregate_names(column, group).items()
        if column not in distinct_cols
    }
    input_exprs = aliased_exprs(
        {column: group[0].input for column, group in inputs.items()}
    )
    facts = bucketed_df.selectExpr(
        *key_cols,
        _PERIOD_NUMBER,
        f"{end_dates}[{_PERIOD_NUMBER}] AS {_PERIOD}",
        *input_exprs,
    )
    if not distinct_cols:
        partials_df = facts.groupBy(*keys, _PERIOD).agg(
            *map(F.expr, aliased_exprs(partials))
        )
        return partials_df.selectExpr("*", f"date(NULL) AS {_UNTIL}")

    # Track each value's periods in a bitmap to keep the aggregation buffer fixed-width.
    period_bit = f"shiftleft(1L, {_PERIOD_NUMBER} % {_BITS_PER_WORD})"
    bitmap_words = {
        f"_seen{word}": f"bit_or(IF({_PERIOD_NUMBER} DIV {_BITS_PER_WORD} = {word}, {period_bit}, 0L))"
        for word in range(math.ceil(len(periods) / _BITS_PER_WORD))
    }
    windowed_cols = [
        name
        for name in distinct_cols
        if any(m.window is not None for m in inputs[name])
    ]
    is_windowed = (
        " OR ".join(f"{name} IS NOT NULL" for name in windowed_cols) or "false"
    )
    candidate_periods = (
        f"sequence(_earliest, IF({is_windowed}, {len(periods) - 1}, _earliest))"
    )
    valid_until = f"IF({is_windowed}, {end_dates}[{_first_set_bit_expr(bitmap_words, '_n + 1')}], NULL)"
    return (
        _explode_distinct_values(facts, keys, inputs)
        .groupBy(*keys, *distinct_cols, "_own")
        .agg(
            *map(F.expr, aliased_exprs(partials | bitmap_words)),
            F.min(_PERIOD_NUMBER).alias("_earliest"),
        )
        .selectExpr("*", f"explode_outer({candidate_periods}) AS _n")
        .where(f"_n = _earliest OR _n = {_first_set_bit_expr(bitmap_words, '_n')}")
        .groupBy(
            *keys,
            F.expr(f"{end_dates}[_n] AS {_PERIOD}"),
            F.expr(f"{valid_until} AS {_UNTIL}"),
        )
        .agg(
            *(
                F.expr(f"max(IF(_own IS NULL, NULL, {name})) AS {name}")
                for name in partials
            ),
            *(F.expr(f"count({name}) AS {name}_0") for name in distinct_cols),
        )
    )


def _first_set_bit_expr(words: Iterable[str], start: str) -> str:
    """Build SQL for the index of the first set bit in `words` at or after `start`, or null."""
    branches = []
    for index, word in enumerate(words):
        skipped_bits = (
            f"least(greatest({start} - {index * _BITS_PER_WORD}, 0), {_BITS_PER_WORD})"
        )
        masked = f"({word} & shiftleft(-1L, {skipped_bits}))"
        branches.append(
            f"WHEN {masked} > 0 THEN {index * _BITS_PER_WORD} + bit_count(~{masked} & ({masked} - 1))"
        )
    return f"CASE {' '.join(branches)} END"


def _explode_distinct_values(
    facts: DataFrame, keys: Sequence[str], inputs: dict[str, list[Measure]]
) -> DataFrame:
    """Explode each event into a base row plus one row per distinct-count value.

    The base row carries the event's period in `_own` and the inputs of the non-distinct measures.
    """
    columns = {"_own": f"IF(_row = 0, {_PERIOD}, NULL)"}
    distinct_cols = []
    n_rows = "1"
    for column, (measure, *_) in inputs.items():
        if measure.kind == "distinct_entries":
            columns[column] = f"get({column}, _row - ({n_rows}))"
            n_rows += f" + coalesce(array_size({column}), 0)"
        elif measure.kind == "distinct":
            columns[column] = f"IF(_row = {n_rows}, {column}, NULL)"
            n_rows += " + 1"
        else:
            columns[column] = f"IF(_row = 0, {column}, NULL)"
            continue
        distinct_cols.append(column)
    return (
        facts.selectExpr("*", f"explode(sequence(0, {n_rows} - 1)) AS _row")
        .selectExpr(*map(quoted, keys), _PERIOD_NUMBER, *aliased_exprs(columns))
        .where(" OR ".join(f"{name} IS NOT NULL" for name in ("_own", *distinct_cols)))
    )


def _window_condition(window: int | None) -> str:
    return "true" if window is None else f"datediff({AS_OF}, {_PERIOD}) <= {window}"


def _merge_partials(measure: Measure, column: str, group: Sequence[Measure]) -> Column:
    """Merge the partial aggregates of the periods within the measure's window."""
    aggregate = AGGREGATES[measure.kind]
    partial_names = _partial_aggregate_names(column, group)
    partials = [partial_names[template] for template in aggregate.partials]
    if measure.window is not None:
        partials = [
            f"IF({_window_condition(measure.window)}, {partial}, NULL)"
            for partial in partials
        ]
    result = aggregate.merge.format(*partials)
    if measure.default is not None:
        result = f"coalesce({result}, {literal(measure.default)})"
    if measure.dtype is not None:
        result = f"CAST({result} AS {measure.dtype})"
    return F.expr(f"{result} AS {quoted(measure.name)}")
