"""Queries for folds and for the active, eligible and snapshot populations on each date."""

from pyspark.sql import DataFrame, SparkSession

from foldcast import population, presets
from foldcast.features.boxes import fold_coverage
from foldcast.folds import AS_OF
from foldcast.jobs.publish import publish_population
from foldcast.operators.latest import latest_rows_as_of
from foldcast.plans.dates import FOLDS, LATEST_DATE, LATEST_CALENDAR, WEEKLY_CALENDAR
from foldcast.rules import CUSTOMER_ID
from foldcast.sources.sql_file import run_sql_file
from foldcast.sources.tables import Tables
from foldcast.workspace import Workspace


def fold_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overlapping weekly folds with the delivery coverage of each input window."""
    return fold_coverage(Tables.in_folder(spark, folder)["menu_order_boxes"], FOLDS)


def status_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's latest status change as of each weekly date, including ties."""
    status_changes = Tables.in_folder(spark, folder)["subscription_events"].drop(
        "loaded_at"
    )
    return latest_rows_as_of(
        status_changes, [CUSTOMER_ID], population.CHANGED_AT, WEEKLY_CALENDAR
    )


def active_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers whose latest status change is not a cancellation, for each weekly date."""
    status_changes = Tables.in_folder(spark, folder)["subscription_events"]
    return population.active_customers(status_changes, WEEKLY_CALENDAR)


def boxes_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's highest delivery number as of each weekly date."""
    return population.boxes_delivered(
        Tables.in_folder(spark, folder)["menu_order_boxes"], WEEKLY_CALENDAR
    )


def staff_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts excluded from modelling due to a staff discount, for each weekly date."""
    return population.staff_accounts(
        Tables.in_folder(spark, folder)["user_accounts"], WEEKLY_CALENDAR
    )


def eligibility_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report why each active customer is eligible or ineligible on each weekly date."""
    return population.audit_eligibility(
        Tables.in_folder(spark, folder), WEEKLY_CALENDAR
    )


def eligible_population(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers eligible on the latest date, with tenure and delivery count."""
    audit_df = population.audit_eligibility(
        Tables.in_folder(spark, folder), LATEST_CALENDAR
    )
    return audit_df.where("eligible").select(
        CUSTOMER_ID, "weeks_since_activation", "n_boxes_delivered"
    )


def eligible_by_sql_file(spark: SparkSession, folder: str) -> DataFrame:
    """Select the eligible population using a SQL file, binding the latest date to `:end_date`."""
    tables = Tables.in_folder(spark, folder)
    return run_sql_file(presets.ELIGIBILITY_RULE, tables, {"end_date": LATEST_DATE})


def eligible_by_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers eligible at the end of each fold's input window."""
    return population.eligible_customers(Tables.in_folder(spark, folder), FOLDS)


def eligible_any_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct customers eligible in at least one fold."""
    return eligible_by_fold(spark, folder).select(CUSTOMER_ID).distinct()


def published_population(spark: SparkSession, folder: str) -> DataFrame:
    """Export eligible customers, overwrite the subscriber table from the export, and return it."""
    publish_result = publish_population(
        eligible_by_fold(spark, folder), FOLDS, Workspace.scratch(spark)
    )
    return spark.table(publish_result.table)


def snapshot_population(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers included in the feature snapshot for each weekly date."""
    members = population.snapshot_members(
        Tables.in_folder(spark, folder), WEEKLY_CALENDAR
    )
    return members.select(AS_OF, CUSTOMER_ID)
