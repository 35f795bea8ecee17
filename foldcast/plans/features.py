"""Queries for individual feature groups. Each covers every weekly date unless noted otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.features import accounts, activity, boxes, geography, preferences, service
from foldcast.folds import AS_OF, FOLD_END
from foldcast.operators.as_of import aggregate_as_of
from foldcast.operators.latest import filter_min_per_key
from foldcast.operators.measures import measures_by_role
from foldcast.plans.dates import FOLDS, LATEST_CALENDAR, WEEKLY_CALENDAR
from foldcast.rules import CUSTOMER_ID, MONTH, WEEK
from foldcast.sources.tables import Tables

_BOX_ROLES = {
    "sum": ["gov", "dessert_plates"],
    "avg": ["transit_time"],
    "max": ["nth_delivery"],
    "min": ["delivery_date"],
    "any": ["has_overridden_shipping_address"],
    "all": ["has_overridden_delivery_date"],
}


def cohort_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's first delivery, first billing and latest delivery dates."""
    return boxes.cohort_dates(
        Tables.in_folder(spark, folder)["menu_order_boxes"], WEEKLY_CALENDAR
    )


def box_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer, menu week and status, as of the latest date."""
    return boxes.box_slots(
        Tables.in_folder(spark, folder)["menu_order_boxes"], LATEST_CALENDAR
    )


def early_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count each customer's boxes in their first four weeks and in the fourth week alone."""
    return boxes.early_retention_features(
        Tables.in_folder(spark, folder)["menu_order_boxes"], WEEKLY_CALENDAR
    )


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate deliveries, cancellations, addresses, order value and servings over all history."""
    boxes_df = Tables.in_folder(spark, folder)["menu_order_boxes"]
    return boxes.order_features(boxes_df, WEEKLY_CALENDAR, boxes.ORDER_TOTALS)


def orders_of_month(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trailing-month deliveries, cancellations, addresses, order value and desserts."""
    boxes_df = Tables.in_folder(spark, folder)["menu_order_boxes"]
    monthly_df = boxes.order_features(
        boxes_df, WEEKLY_CALENDAR, [boxes.DELIVERIES, *boxes.MONTHLY_ORDER_MEASURES]
    )
    # The all-time measure is only included so that customers with no recent box still get a row.
    return monthly_df.drop(boxes.DELIVERIES.name)


def recipes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, variety and mean portion price of the recipes received."""
    return boxes.recipe_features(
        Tables.in_folder(spark, folder)["menu_order_boxes"], WEEKLY_CALENDAR
    )


def boxes_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the boxes in each fold's input window using each column's declared aggregation."""
    boxes_df = Tables.in_folder(spark, folder)["menu_order_boxes"]
    measures = measures_by_role(_BOX_ROLES, FOLDS.input_width)
    aggregated_df = aggregate_as_of(
        boxes_df, [CUSTOMER_ID], F.col("delivery_date"), FOLDS.input_ends, measures
    )
    total_order_value = F.col("sum_gov").cast(boxes.MONEY_TOTAL_TYPE)
    return aggregated_df.withColumnRenamed(AS_OF, FOLD_END).withColumn(
        "sum_gov", total_order_value
    )


def delivery_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's usual delivery weekday and default address."""
    tables = Tables.in_folder(spark, folder)
    return geography.get_delivery_defaults(
        tables["menu_order_boxes"], tables["user_accounts"], WEEKLY_CALENDAR
    )


def lowest_county_per_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Return census rows with the lowest FIPS code per ZIP, including ties. No as-of date."""
    return filter_min_per_key(
        Tables.in_folder(spark, folder)["zip_census"], ["zip_code"], "fips"
    )


def census(spark: SparkSession, folder: str) -> DataFrame:
    """Return county demographics for each customer's default address."""
    customer_zips = delivery_defaults(spark, folder).select(
        AS_OF, CUSTOMER_ID, "zip_code"
    )
    return geography.with_census(
        customer_zips, Tables.in_folder(spark, folder)["zip_census"], "inner"
    )


def lifecycle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days from each sign-up step to the first delivery, and since the latest delivery."""
    tables = Tables.in_folder(spark, folder)
    return accounts.lifecycle_gap_features(
        tables["user_accounts"], tables["menu_order_boxes"], WEEKLY_CALENDAR
    )


def acquisition(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's acquisition attributes. No as-of date."""
    return accounts.acquisition_features(
        Tables.in_folder(spark, folder)["user_accounts"]
    )


def card_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the type of each customer's most recently updated card."""
    return accounts.card_type_features(
        Tables.in_folder(spark, folder)["user_accounts"], WEEKLY_CALENDAR
    )


def referrals(spark: SparkSession, folder: str) -> DataFrame:
    """Count referral invites earned, sent and redeemed."""
    return accounts.referral_features(
        Tables.in_folder(spark, folder)["user_accounts"], WEEKLY_CALENDAR
    )


def stored_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dislikes stored on each account."""
    return preferences.get_stored_preferences(
        Tables.in_folder(spark, folder)["user_accounts"], WEEKLY_CALENDAR
    )


def event_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dislikes from the latest preference update event."""
    return preferences.get_latest_preference_updates(
        Tables.in_folder(spark, folder)["tracking_events"], WEEKLY_CALENDAR
    )


def preference_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Derive seven dislike flags from the latest update, falling back to the stored list."""
    tables = Tables.in_folder(spark, folder)
    return preferences.preference_flags(
        tables["user_accounts"], tables["tracking_events"], WEEKLY_CALENDAR
    )


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute star histograms and counts of ratings and written reviews per external ID."""
    return service.rating_features(
        Tables.in_folder(spark, folder)["reviews"], WEEKLY_CALENDAR
    )


def issued_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the service, marketing and referral credit issued."""
    return service.issued_credit_features(
        Tables.in_folder(spark, folder)["credit_events"], WEEKLY_CALENDAR
    )


def support_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Count support tickets by category, and the boxes affected."""
    tables = Tables.in_folder(spark, folder)
    return service.support_issue_features(
        tables["service_logs"], tables["issue_groups"], WEEKLY_CALENDAR
    )


def web_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Count active days on the website and days since the last visit."""
    tracking_events = Tables.in_folder(spark, folder)["tracking_events"]
    return activity.platform_activity(
        tracking_events, WEEKLY_CALENDAR, visits=[activity.WEB]
    )


def web_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Count skips, unskips and recipe changes on the website."""
    tracking_events = Tables.in_folder(spark, folder)["tracking_events"]
    return activity.platform_activity(
        tracking_events, WEEKLY_CALENDAR, actions=[activity.WEB]
    )


def app_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Count active days in each app and days since the last visit, per app user."""
    tracking_events = Tables.in_folder(spark, folder)["tracking_events"]
    return activity.platform_activity(
        tracking_events, WEEKLY_CALENDAR, visits=[activity.IOS, activity.ANDROID]
    )


def app_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Count skips, unskips and recipe changes in each app, per app user."""
    tracking_events = Tables.in_folder(spark, folder)["tracking_events"]
    return activity.platform_activity(
        tracking_events, WEEKLY_CALENDAR, actions=[activity.ANDROID, activity.IOS]
    )


def feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per account by feed and trailing window, across both customer IDs."""
    tables = Tables.in_folder(spark, folder)
    windows = {"total": None, "month": MONTH, "week": WEEK}
    return activity.count_feed_events(
        tables["tracking_events"],
        tables["user_accounts"],
        WEEKLY_CALENDAR,
        activity.FEEDS,
        windows,
    )


def fold_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count events and approximate distinct visitors per feed in each fold's input window."""
    tracking_events = Tables.in_folder(spark, folder)["tracking_events"]
    reach_df = activity.estimate_feed_reach(
        tracking_events, FOLDS.input_ends, FOLDS.input_width
    )
    return reach_df.withColumnRenamed(AS_OF, FOLD_END)
