"""Backfill and refresh date-partitioned feature snapshots."""

import logging
from collections.abc import Callable
from dataclasses import asdict
from datetime import date
from functools import partial, reduce
from itertools import batched
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.features.boxes import MONEY_TOTAL_TYPE
from foldcast.features.snapshot import FEATURES, build_snapshots
from foldcast.folds import AS_OF, Calendar
from foldcast.operators.bounded import create_small_df
from foldcast.operators.changes import diff_rows
from foldcast.operators.sizing import bounded_tasks
from foldcast.rules import CUSTOMER_ID, DEFAULT_RULES, BusinessRules
from foldcast.sources.dated import DatedStore
from foldcast.sources.scratch import checkpoint_df
from foldcast.sources.sql_file import run_sql_file_by_date
from foldcast.sources.tables import Tables

log = logging.getLogger(__name__)

DATES_PER_JOB = 26

# Computes snapshots for the given dates, from either the built-in features or custom SQL.
Extract = Callable[[Calendar], DataFrame]


class FeatureSet(NamedTuple):
    """A snapshot extract function and its full definition, for `DatedStore.defined_by`."""

    extract: Extract
    definition: dict[str, object]

    @classmethod
    def built_in(
        cls, tables: Tables, rules: BusinessRules = DEFAULT_RULES
    ) -> "FeatureSet":
        definition = {"rules": asdict(rules), "features": FEATURES}
        return cls(partial(build_snapshots, tables, rules=rules), definition)

    @classmethod
    def from_sql(
        cls, tables: Tables, path: str | Path, input_width: int
    ) -> "FeatureSet":
        definition = {
            "query": Path(path).read_text(encoding="utf-8"),
            "input_width": input_width,
        }
        return cls(
            partial(run_sql_file_by_date, path, tables, input_width=input_width),
            definition,
        )


def backfill(
    store: DatedStore,
    calendar: Calendar,
    extract: Extract,
    dates_per_job: int = DATES_PER_JOB,
) -> list[date]:
    """Compute and write missing or incomplete partitions, newest first, and return their dates.

    Complete partitions are neither read nor written, so a restart processes only what remains.
    Dates in the same batch share table scans, but must all be recomputed if the batch fails.
    """
    missing_dates = store.missing_dates(calendar)
    run_id = store.next_run()
    for batch in map(Calendar, batched(reversed(missing_dates), dates_per_job)):
        with bounded_tasks(snapshots_df := extract(batch), batch):
            store.write(snapshots_df, batch, run_id)
    log.info(
        "stored %d snapshots; %d were complete already",
        len(missing_dates),
        len(calendar) - len(missing_dates),
    )
    return missing_dates


def refresh(
    store: DatedStore,
    calendar: Calendar,
    extract: Extract,
    dates_per_job: int = DATES_PER_JOB,
) -> DataFrame:
    """Recompute stored partitions, e.g. after late-arriving data, and return changed customers.

    Only partitions with changes are overwritten.
    """
    diff_dfs, run_id = [], store.next_run()
    for batch in map(Calendar, batched(reversed(calendar.dates), dates_per_job)):
        stored_df = store.read(batch)
        with bounded_tasks(snapshots_df := extract(batch), batch):
            recomputed_df = checkpoint_df(snapshots_df)
            diff_dfs.append(
                diff_df := checkpoint_df(
                    diff_rows(stored_df, recomputed_df, [AS_OF, CUSTOMER_ID])
                )
            )
        if stale_dates := [
            row[0] for row in diff_df.select(AS_OF).distinct().collect()
        ]:
            store.write(
                recomputed_df.where(F.col(AS_OF).isin(stale_dates)),
                Calendar(stale_dates),
                run_id,
            )
    return reduce(DataFrame.union, diff_dfs).withColumnRenamed(
        "n_changed", "n_changed_features"
    )


def summarise_partitions(store: DatedStore, calendar: Calendar) -> DataFrame:
    """Return each partition's control totals and the run that wrote it, including empty ones."""
    totals_df = (
        store.read(calendar)
        .groupBy(AS_OF)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(CUSTOMER_ID).alias("n_customers"),
            F.sum("total_gov").alias("order_value"),
            F.sum("total_rating_count").alias("ratings"),
        )
    )
    run_id_by_date = store.complete_dates()
    runs_df = create_small_df(
        store.spark,
        [(day, run_id_by_date[day]) for day in calendar],
        f"{AS_OF} date, finished_by_run int",
    )
    return runs_df.join(totals_df, AS_OF, "left").selectExpr(
        AS_OF,
        "coalesce(n_rows, 0) AS n_rows",
        "coalesce(n_customers, 0) AS n_customers",
        f"CAST(coalesce(order_value, 0) AS {MONEY_TOTAL_TYPE}) AS sum_total_gov",
        "coalesce(ratings, 0) AS sum_rating_count",
        "finished_by_run",
    )
