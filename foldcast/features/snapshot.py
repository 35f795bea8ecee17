"""Feature snapshots: every feature group joined to the customers of each as-of date.

Each group is computed for all dates at once and is already partitioned by customer, so the joins
run in one stage. Groups stay nested in structs until the final projection, and the wide rows are
never shuffled.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.concurrency import run_concurrently
from foldcast.features import accounts, activity, boxes, geography, preferences, service
from foldcast.folds import AS_OF, Calendar
from foldcast.functions.sql_text import aliased_exprs
from foldcast.operators.joins import attach_features_by_date
from foldcast.operators.sizing import bounded_tasks
from foldcast.population import snapshot_members
from foldcast.rules import CUSTOMER_ID, DEFAULT_RULES, EXTERNAL_ID, BusinessRules
from foldcast.sources.tables import CENSUS_MEASURES, Tables

_PROFILE_FEATURES = (
    "email_domain",
    "preferred_delivery_day",
    "city",
    "state",
    "prospect_source_domain",
    "referral_state",
    "first_hit_utm_medium",
    "last_hit_utm_medium",
    "card_type",
)
_ORDER_FEATURES = (
    "num_boxes_first_4_weeks",
    "ordered_week_4",
    *(measure.name for measure in (*boxes.ORDER_TOTALS, *boxes.MONTHLY_ORDER_MEASURES)),
    "total_recipes_ordered",
    "distinct_recipes_ordered",
    "avg_portion_price",
)
_SERVICE_FEATURES = tuple(
    m.name for m in (*service.RATINGS, *service.CREDITS, *service.SUPPORT_ISSUES)
)
_APP_FEATURES = (
    "num_days_using_android",
    "num_days_since_last_android_visit",
    *(
        f"num_{action}_on_{platform.label}"
        for platform in (activity.ANDROID, activity.IOS)
        for action in platform.actions
    ),
)

# The 172 features of a snapshot, in column order.
FEATURES = (
    *accounts.LIFECYCLE_GAPS,
    *_PROFILE_FEATURES,
    *_ORDER_FEATURES,
    *preferences.DISLIKE_FLAGS,
    *accounts.REFERRALS,
    *_SERVICE_FEATURES,
    *_APP_FEATURES,
    *CENSUS_MEASURES,
)

# Website activity and iOS visits, included only when `with_optional` is set.
OPTIONAL_FEATURES = (
    "num_days_using_website",
    "num_days_since_last_web_visit",
    *(f"num_{action}_on_website" for action in activity.WEB.actions),
    "num_days_using_ios",
    "num_days_since_last_ios_visit",
)

# Log features default to 0 for a customer with no rows in that log, except these, which stay null.
_NULL_DEFAULT_FEATURES = {
    "num_deliveries",
    "num_addresses_delivered",
    "avg_transit_time",
    "total_gov",
    "avg_gov",
    "total_subscription_plates",
    "total_dessert_plates",
    "avg_plates_per_box",
    "num_addresses_delivered_month",
    "avg_portion_price",
    "num_days_since_last_web_visit",
    "num_days_since_last_ios_visit",
}
_ZERO_DEFAULT_FEATURES = {
    *_ORDER_FEATURES,
    *_SERVICE_FEATURES,
    *_APP_FEATURES,
    *OPTIONAL_FEATURES,
} - _NULL_DEFAULT_FEATURES

# Features derived from the account row, the default address and the current dislikes.
_PROFILE_EXPRESSIONS = {
    **accounts.LIFECYCLE_GAPS,
    **accounts.ACQUISITION,
    **accounts.CARD_TYPE,
    **accounts.REFERRALS,
    **preferences.DISLIKE_FLAGS,
    "preferred_delivery_day": "preferred_delivery_day",
    "city": "home.city",
    "state": "home.state",
}


def build_snapshots(
    tables: Tables,
    calendar: Calendar,
    rules: BusinessRules = DEFAULT_RULES,
    *,
    as_loaded: bool = False,
    with_optional: bool = False,
) -> DataFrame:
    """Build one row per date and snapshot member with `as_of_date`, the customer id and `FEATURES`.

    Args:
        tables: The nine subscription tables.
        calendar: The snapshot dates.
        rules: The business rules to apply.
        as_loaded: Use only data loaded by each snapshot date, excluding late-arriving status
            changes and tracking events.
        with_optional: Include `OPTIONAL_FEATURES`.
    """
    feature_groups = _build_log_feature_groups(
        tables, calendar, rules, as_loaded, with_optional
    )
    tables = tables.replacing(
        {"user_accounts": accounts.with_invite_dates(tables["user_accounts"])}
    )
    df = snapshot_members(tables, calendar, rules, as_loaded=as_loaded)
    df = _build_profiles(
        df, feature_groups.pop("defaults"), feature_groups.pop("updates")
    )
    column_paths = {column: f"profile.{column}" for column in _PROFILE_EXPRESSIONS}
    for name, group_df in feature_groups.items():
        df = attach_features_by_date(df, group_df, CUSTOMER_ID, name)
        column_paths |= {column: f"{name}.{column}" for column in group_df.columns}

    feature_exprs = {}
    for feature in FEATURES + OPTIONAL_FEATURES if with_optional else FEATURES:
        path = column_paths.get(feature, feature)
        feature_exprs[feature] = (
            f"coalesce({path}, 0)" if feature in _ZERO_DEFAULT_FEATURES else path
        )
    enriched_df = geography.with_census(df, tables["zip_census"])
    return enriched_df.selectExpr(AS_OF, CUSTOMER_ID, *aliased_exprs(feature_exprs))


def _build_profiles(
    members: DataFrame, defaults: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each member's `zip_code` and `profile` struct, dropping the large account arrays."""
    df = attach_features_by_date(members, defaults, CUSTOMER_ID, "defaults")
    df = attach_features_by_date(df, updates, CUSTOMER_ID, "updates").selectExpr(
        "*",
        "defaults.*",
        f"coalesce(updates.all_dislikes, {preferences.STORED_DISLIKES}) AS all_dislikes",
    )
    return df.withColumn("home", F.expr(geography.DEFAULT_ADDRESS)).selectExpr(
        AS_OF,
        CUSTOMER_ID,
        "home.zip_code",
        f"struct({', '.join(aliased_exprs(_PROFILE_EXPRESSIONS))}) AS profile",
    )


def _build_log_feature_groups(
    tables: Tables,
    calendar: Calendar,
    rules: BusinessRules,
    as_loaded: bool,
    with_optional: bool,
) -> dict[str, DataFrame]:
    """Build the feature groups that aggregate event logs, each keyed by date and customer."""
    boxes_df = tables["menu_order_boxes"]
    tracking = tables["tracking_events"]
    owners = tables["user_accounts"].selectExpr(
        f"external_id AS {EXTERNAL_ID}", CUSTOMER_ID
    )
    apps = [activity.ANDROID, activity.IOS]
    order_measures = [
        *boxes.ORDER_TOTALS,
        *boxes.MONTHLY_ORDER_MEASURES,
        *boxes.RECIPE_TOTALS,
    ]
    build_activity = partial(
        activity.platform_activity, tracking, calendar, rules, as_loaded=as_loaded
    )

    def build_slot_features() -> tuple[DataFrame, DataFrame]:
        slots = boxes.stored_slots(boxes_df, calendar)
        totals = boxes.order_features(boxes_df, calendar, order_measures, rules, slots)
        return boxes.early_retention_features(
            boxes_df, calendar, rules, slots
        ), boxes.with_mean_price(totals)

    builders = {
        "by_slot": build_slot_features,
        "defaults": lambda: geography.get_box_defaults(boxes_df, calendar),
        "updates": lambda: preferences.get_latest_preference_updates(
            tracking, calendar, as_loaded=as_loaded
        ),
        "apps": lambda: build_activity(
            visits=apps if with_optional else [activity.ANDROID],
            actions=apps,
            owners=owners,
        ),
        "credit": lambda: service.issued_credit_features(
            tables["credit_events"], calendar, rules
        ),
        "ratings": lambda: service.rating_features(
            tables["reviews"], calendar, rules, owners=owners
        ),
        "support": lambda: service.support_issue_features(
            tables["service_logs"], tables["issue_groups"], calendar, rules
        ),
    }
    if with_optional:
        builders["web"] = lambda: build_activity(
            visits=[activity.WEB], actions=[activity.WEB]
        )
    # Build concurrently: query planning is slow, and some groups first scan for hot keys.
    # The slots are materialized here, before the caller has a DataFrame to size their tasks by.
    with bounded_tasks(boxes_df, calendar):
        feature_groups = dict(
            zip(builders, run_concurrently(tables.spark, *builders.values()))
        )
    retention, orders = feature_groups.pop("by_slot")
    return {"retention": retention, **feature_groups, "orders": orders}
