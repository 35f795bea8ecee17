"""Features derived from the account row and its nested arrays.

Each is a SQL expression over the account columns and `as_of_date`, so no shuffle is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.features.boxes import cohort_dates
from foldcast.folds import AS_OF, Calendar
from foldcast.functions.sql_text import aliased_exprs
from foldcast.rules import CUSTOMER_ID, MONTH, WEEK

ACQUISITION = {
    "email_domain": "split_part(email, '@', 2)",
    "prospect_source_domain": "prospect_source_domain",
    "referral_state": "who_referred_me IS NOT NULL",
    "first_hit_utm_medium": "first_hit_utm_medium",
    "last_hit_utm_medium": "last_hit_utm_medium",
}

# Maps each sign-up step to its date or timestamp column.
_SIGN_UP_STEPS = {
    "email_submission": "prospect_created_at",
    "account_creation": "source_created_at",
    "accepting_terms": "accepted_terms",
    "conversion": "first_order_billed_date",
}

# These expressions also require the customer's cohort dates.
LIFECYCLE_GAPS = {
    **{
        f"days_from_{step}_to_first_delivery": f"datediff(first_delivery_date, date({time_col}))"
        for step, time_col in _SIGN_UP_STEPS.items()
    },
    "days_from_most_recent_delivery": f"datediff({AS_OF}, most_recent_delivery_date)",
}

CARD_TYPE = {"card_type": f"""
        array_max(transform(payment_profiles, card -> IF(
            card.card_type IS NOT NULL AND date(card.updated_at) <= {AS_OF},
            struct(card.updated_at AS updated_at, card.card_type AS card_type),
            NULL))).card_type
    """}

# Maps each stage of a referral invite to its timestamp field.
_REFERRAL_STAGES = {
    "earned": "referral_issued_at",
    "sent": "sent_at",
    "redeemed": "converted_at",
}


def _invite_count_expr(time_field: str, window: int | None) -> str:
    """Build SQL counting invites issued by the as-of date that reached a stage by that date.

    If `window` is set, the stage must have been reached at most that many days earlier.
    """
    age_days = f"datediff({AS_OF}, date(invite.{time_field}))"
    in_window = (
        f"{age_days} >= 0"
        if window is None
        else f"{age_days} >= 0 AND {age_days} <= {window}"
    )
    is_issued = f"date(invite.referral_issued_at) <= {AS_OF}"
    return f"coalesce(array_size(filter(referral_invites, invite -> {in_window} AND {is_issued})), 0)"


REFERRALS = {
    f"referrals_{stage}_{suffix}": f"bigint({_invite_count_expr(time_field, window)})"
    for suffix, window in {"total": None, "week": WEEK, "month": MONTH}.items()
    for stage, time_field in _REFERRAL_STAGES.items()
}


def with_invite_dates(accounts: DataFrame) -> DataFrame:
    """Cast invite timestamps to dates once, so `REFERRALS` need not do it for every as-of date."""
    date_fields = ", ".join(
        f"date(invite.{time_field}) AS {time_field}"
        for time_field in _REFERRAL_STAGES.values()
    )
    invite_dates = F.expr(
        f"transform(referral_invites, invite -> struct({date_fields}))"
    )
    return accounts.withColumn("referral_invites", invite_dates)


def acquisition_features(accounts: DataFrame) -> DataFrame:
    """Return static acquisition features: email domain, source, referral, first and last medium."""
    return accounts.selectExpr(CUSTOMER_ID, *aliased_exprs(ACQUISITION))


def lifecycle_gap_features(
    accounts: DataFrame, boxes: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute days from each sign-up step to the first delivery, and since the latest delivery."""
    joined_df = cohort_dates(boxes, calendar).join(accounts.hint("merge"), CUSTOMER_ID)
    return joined_df.selectExpr(AS_OF, CUSTOMER_ID, *aliased_exprs(LIFECYCLE_GAPS))


def card_type_features(accounts: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the type of the last updated card as of each date, taking the maximum type on ties."""
    card_types = compute_array_features(
        accounts, "payment_profiles", CARD_TYPE, calendar
    )
    return card_types.where("card_type IS NOT NULL")


def referral_features(accounts: DataFrame, calendar: Calendar) -> DataFrame:
    """Count invites earned, sent and redeemed, in total and over the trailing week and month."""
    counts = compute_array_features(accounts, "referral_invites", REFERRALS, calendar)
    return counts.where("referrals_earned_total > 0")


def compute_array_features(
    accounts: DataFrame, array_col: str, features: dict[str, str], calendar: Calendar
) -> DataFrame:
    """Evaluate `features` on every as-of date for accounts with a non-empty `array_col`."""
    account_dates = accounts.where(f"array_size({array_col}) > 0").select(
        "*", calendar.each_date()
    )
    return account_dates.selectExpr(AS_OF, CUSTOMER_ID, *aliased_exprs(features))
