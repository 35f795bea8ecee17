"""Customer service features: dish ratings, issued credit and support tickets."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.features.boxes import MONEY_TOTAL_TYPE
from foldcast.folds import Calendar
from foldcast.functions.dates import utc_date
from foldcast.functions.sql_text import in_list_expr
from foldcast.operators.as_of import aggregate_as_of
from foldcast.operators.joins import join_lookup
from foldcast.operators.measures import (
    Measure,
    category_count_measures,
    expand_over_windows,
)
from foldcast.rules import (
    CUSTOMER_ID,
    DEFAULT_RULES,
    EXTERNAL_ID,
    MONTH,
    WEEK,
    BusinessRules,
)

# Credit event types, grouped by the reason the credit was issued.
CREDIT_GROUPS = {
    "cx": ("User::ServiceLog", "ReplacementCreditIssuance"),
    "marketing": (
        "User::PromoRedemption",
        "LoyaltyMarketingEvent",
        "PromotionalCreditIssuance",
    ),
    "referral": ("ReferralConversion",),
}

# Maps each feature name prefix to its category in the support lookup table.
ISSUE_CATEGORIES = {
    "delivery_not_received": "Delivery issue (did not receive)",
    "delivery_late": "Delivery issue (received late)",
    "box_damaged": "Box damaged in transit",
    "box_changes": "Change/Skip box",
    "product_help": "Site usage/Product help",
    "payment_error": "Payment error/credit/refund",
    "food_safety": "Food safety",
    "nutrition_ingredient": "Nutrition/dietary/ingredient inquiry",
    "spoiled_ingredient": "Spoiled/Compromised ingredient",
    "missing_ingredient": "Missing/Wrong ingredient",
    "missing_meal": "Missing/Wrong meal",
    "culinary_confusion": "Culinary issue: Confusion",
    "poor_value": "Poor/Inadequate value",
    "culinary_taste": "Culinary issue: taste",
}

_RECENT_WINDOWS = {"week": WEEK, "month": MONTH}

_STAR_COUNTS = category_count_measures(
    "value",
    {
        "five_star_count": 5,
        "four_star_count": 4,
        "three_star_count": 3,
        "two_star_count": 2,
        "one_star_count": 1,
    },
)
_RATING_COUNT = Measure("total_rating_count", "count")
_REVIEW_COUNT = Measure("total_review_count", "count", "notes")
RATINGS = (
    *expand_over_windows(_STAR_COUNTS, {"total": None}),
    _RATING_COUNT,
    *(
        Measure(
            f"total_{metric}_on_{channel}",
            "count",
            column,
            where=f"source = '{channel}'",
        )
        for metric, column in (("star_ratings", "value"), ("reviews", "notes"))
        for channel in ("website", "mobile")
    ),
    _REVIEW_COUNT,
    *expand_over_windows(
        [*_STAR_COUNTS, _RATING_COUNT, _REVIEW_COUNT], _RECENT_WINDOWS
    ),
)

_CREDIT_BY_GROUP = {
    group: Measure(
        f"total_{group}_credit_issued",
        "money_sum",
        "balance_change",
        where=in_list_expr("event_type", event_types),
        default=0,
        dtype=MONEY_TOTAL_TYPE,
    )
    for group, event_types in CREDIT_GROUPS.items()
}
CREDITS = (
    *_CREDIT_BY_GROUP.values(),
    *expand_over_windows(
        [_CREDIT_BY_GROUP["cx"], _CREDIT_BY_GROUP["marketing"]], _RECENT_WINDOWS
    ),
)

SUPPORT_ISSUES = tuple(
    expand_over_windows(
        [
            Measure("boxes_with_issues", "distinct", "internal_menu_order_id"),
            *(
                replace(measure, kind="sum", value="n_matches", default=0)
                for measure in category_count_measures(
                    "issue_feature", ISSUE_CATEGORIES
                )
            ),
        ],
        {"lifetime": None, "month": MONTH, "week": WEEK},
    )
)


def rating_features(
    reviews: DataFrame,
    calendar: Calendar,
    rules: BusinessRules = DEFAULT_RULES,
    *,
    owners: DataFrame | None = None,
) -> DataFrame:
    """Compute star histograms and counts of ratings and written reviews.

    The result is keyed by external id, or by the owner that `owners` maps it to.
    """
    review_date = utc_date("created_at")
    valid_reviews = reviews.where(
        F.col("user_id").isNotNull() & (review_date >= F.lit(rules.history_start))
    )
    valid_reviews = valid_reviews.withColumnRenamed("user_id", EXTERNAL_ID)
    return aggregate_as_of(
        valid_reviews, [EXTERNAL_ID], review_date, calendar, RATINGS, owners=owners
    )


def issued_credit_features(
    credit_events: DataFrame, calendar: Calendar, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Sum the service, marketing and referral credit issued, excluding spending and reversals."""
    event_date = utc_date("created_at")
    issued_credits = credit_events.where("balance_change > 0").where(
        event_date >= F.lit(rules.history_start)
    )
    issued_credits = issued_credits.withColumnRenamed("user_id", CUSTOMER_ID)
    return aggregate_as_of(issued_credits, [CUSTOMER_ID], event_date, calendar, CREDITS)


def classify_tickets(tickets: DataFrame, issue_groups: DataFrame) -> DataFrame:
    """Return one row per ticket and `issue_feature`, joining on the lower-cased issue text.

    The lookup table is maintained manually and may contain duplicates. These are counted in the
    weight `n_matches` so they do not fan out the join. Unmatched tickets are dropped. `tickets`
    may be a streaming DataFrame.
    """
    weighted_lookup = issue_groups.groupBy("reported_issue", "issue_feature").agg(
        F.count("*").alias("n_matches")
    )
    normalized_tickets = tickets.withColumn("reported_issue", F.lower("reported_issue"))
    return join_lookup(normalized_tickets, weighted_lookup, ["reported_issue"])


def support_issue_features(
    tickets: DataFrame,
    issue_groups: DataFrame,
    calendar: Calendar,
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Count tickets per category and affected boxes over lifetime, month and week windows."""
    logged_date = utc_date("logged_at")
    valid_tickets = tickets.where(
        F.col(CUSTOMER_ID).isNotNull() & (logged_date >= F.lit(rules.history_start))
    )
    classified_tickets = classify_tickets(valid_tickets, issue_groups)
    return aggregate_as_of(
        classified_tickets, [CUSTOMER_ID], logged_date, calendar, SUPPORT_ISSUES
    )
