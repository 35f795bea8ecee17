"""Point-in-time customer populations: active, eligible for modelling, and snapshot members."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.features.boxes import COHORT_DATES, REGULAR_DELIVERY, SHIPPED
from foldcast.folds import AS_OF, FOLD_END, Calendar, FoldPlan
from foldcast.functions.dates import utc_date, effective_date, local_date, weeks_between
from foldcast.functions.sql_text import in_list_expr
from foldcast.operators.as_of import aggregate_as_of
from foldcast.operators.latest import IS_ACTIVE, state_measures
from foldcast.operators.measures import Measure
from foldcast.rules import CUSTOMER_ID, DEFAULT_RULES, BusinessRules
from foldcast.sources.tables import Tables

CHANGED_AT = "subscription_changed_at"

# Cancellations are recorded as both an event name ('cancelation', sic) and a change type, which
# can disagree. Eligibility uses the event name and snapshots use the change type. Both predicates
# treat null as inactive.
ACTIVE_BY_EVENT_NAME = "subscription_status_change_event <> 'cancelation'"
ACTIVE_BY_CHANGE_TYPE = "change_type <> 2"

# Uses the source system's delivery sequence number rather than a row count.
_BOXES_DELIVERED = Measure("n_boxes_delivered", "max", "nth_delivery")


def active_customers(changes_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the customers active as of each date, with the time of their latest status change."""
    measures = state_measures(CHANGED_AT, ACTIVE_BY_EVENT_NAME)
    state_df = aggregate_as_of(
        changes_df, [CUSTOMER_ID], utc_date(CHANGED_AT), calendar, measures
    )
    return state_df.where(IS_ACTIVE).select(AS_OF, CUSTOMER_ID, "last_changed_at")


def boxes_delivered(boxes_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each customer's highest delivery number per date, over shipped boxes of any type."""
    return aggregate_as_of(
        boxes_df.where(SHIPPED),
        [CUSTOMER_ID],
        F.col("delivery_date"),
        calendar,
        [_BOXES_DELIVERED],
    )


def staff_accounts(
    accounts_df: DataFrame, calendar: Calendar, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the accounts with a staff discount created on or before each date."""
    staff_df = accounts_df.select(
        CUSTOMER_ID, _first_discount_day(rules.staff_discounts).alias("since")
    )
    exploded_df = staff_df.where("since IS NOT NULL").select(calendar.each_date(), "*")
    return exploded_df.where(f"since <= {AS_OF}").drop("since")


def audit_eligibility(
    tables: Tables, calendar: Calendar, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return every active account per date, with an `eligible` flag and the columns behind it.

    An account is eligible if it has received a box and has no company email or staff discount.
    """
    active_df = _active_with_boxes(
        tables, calendar, ACTIVE_BY_EVENT_NAME, SHIPPED, [_BOXES_DELIVERED]
    )
    accounts_df = tables["user_accounts"].select(
        CUSTOMER_ID,
        local_date("source_created_at", rules.time_zone).alias("join_date"),
        _has_company_email(rules).alias("company_email"),
        _first_discount_day(rules.staff_discounts).alias("staff_since"),
    )
    audit_df = active_df.join(accounts_df.hint("merge"), CUSTOMER_ID).select(
        AS_OF,
        CUSTOMER_ID,
        "join_date",
        weeks_between("join_date", AS_OF, rules.first_weekday).alias(
            "weeks_since_activation"
        ),
        "company_email",
        "n_boxes_delivered",
        F.expr(f"(staff_since <= {AS_OF}) IS TRUE AS is_staff"),
    )
    is_eligible = "NOT company_email AND NOT is_staff AND n_boxes_delivered IS NOT NULL"
    return audit_df.selectExpr("*", f"({is_eligible}) IS TRUE AS eligible")


def eligible_customers(
    tables: Tables, folds: FoldPlan, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return customers eligible at each fold's input window end, with tenure and delivery count."""
    eligible_df = audit_eligibility(tables, folds.input_ends, rules).where("eligible")
    return eligible_df.select(
        F.col(AS_OF).alias(FOLD_END),
        CUSTOMER_ID,
        "weeks_since_activation",
        "n_boxes_delivered",
    )


def snapshot_members(
    tables: Tables,
    calendar: Calendar,
    rules: BusinessRules = DEFAULT_RULES,
    *,
    as_loaded: bool = False,
) -> DataFrame:
    """Return the customers in each date's snapshot, with their account columns and cohort dates.

    A member is active, has received a regular box, had an account at the start of the day, and has
    no employee discount or company email. With `as_loaded`, a status change takes effect no
    earlier than the day it was loaded into the warehouse.
    """
    active_df = _active_with_boxes(
        tables,
        calendar,
        ACTIVE_BY_CHANGE_TYPE,
        REGULAR_DELIVERY,
        COHORT_DATES,
        as_loaded,
    )
    accounts_df = (
        tables["user_accounts"]
        .where(~_has_company_email(rules))
        .withColumn("employee_since", _first_discount_day(rules.employee_discounts))
    )
    return (
        active_df.where("first_delivery_date IS NOT NULL")
        .join(accounts_df.hint("merge"), CUSTOMER_ID)
        .where(f"source_created_at <= CAST({AS_OF} AS timestamp_ntz)")
        .where(f"(employee_since <= {AS_OF}) IS NOT TRUE")
        .drop("employee_since")
    )


def _active_with_boxes(
    tables: Tables,
    calendar: Calendar,
    active_condition: str,
    box_condition: str,
    box_measures: Sequence[Measure],
    as_loaded: bool = False,
) -> DataFrame:
    """Return active customers per date with box aggregates, using a union to avoid a join."""
    changes_df = tables["subscription_events"].withColumn(
        "_day", effective_date(CHANGED_AT, as_loaded)
    )
    boxes_df = (
        tables["menu_order_boxes"]
        .where(box_condition)
        .selectExpr("*", "delivery_date AS _day")
    )
    events_df = changes_df.unionByName(boxes_df, allowMissingColumns=True)
    measures = [*state_measures(CHANGED_AT, active_condition), *box_measures]
    state_df = aggregate_as_of(
        events_df, [CUSTOMER_ID], F.col("_day"), calendar, measures
    )
    return state_df.where(IS_ACTIVE).drop("last_changed_at", "last_active_at")


def _has_company_email(rules: BusinessRules) -> Column:
    return F.col("email").endswith(f"@{rules.company_domain}")


def _first_discount_day(categories: Sequence[str]) -> Column:
    matching_discounts = f"filter(discounts, discount -> {in_list_expr('discount.category', categories)})"
    return F.expr(f"date(array_min({matching_discounts}.created_at))")
