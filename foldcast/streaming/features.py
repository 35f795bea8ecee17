"""Customer features as streaming aggregations.

No watermark is used. Events arrive up to a month late and some device clocks are off by years, so
a watermark would drop late data and let bad timestamps evict valid rows. State size is limited by
other means. The streams have no end date: the cutoff is applied at read time, so it can be
advanced at any point.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.features.activity import EVENT_TIME, PLATFORMS, WEB
from foldcast.features.service import classify_tickets
from foldcast.folds import AS_OF, Calendar
from foldcast.functions.dates import utc_date, week_start
from foldcast.functions.sql_text import literal
from foldcast.operators.latest import IS_ACTIVE, state_measures
from foldcast.population import ACTIVE_BY_EVENT_NAME, CHANGED_AT
from foldcast.rules import CUSTOMER_ID, DEFAULT_RULES, MONTH, WEEK, BusinessRules
from foldcast.streaming.keyed_table import UpdateStream

_DAYS_PER_WORD = 64


def subscription_state(changes: DataFrame) -> UpdateStream:
    """Track each customer's latest status change and whether they are active.

    The state is two max aggregates, so out-of-order and duplicate events do not affect it.
    """
    measures = state_measures(CHANGED_AT, ACTIVE_BY_EVENT_NAME)
    state_df = (
        changes.where(F.col(CHANGED_AT).isNotNull())
        .groupBy(CUSTOMER_ID)
        .agg(
            *(F.expr(f"max({measure.input}) AS {measure.name}") for measure in measures)
        )
        .selectExpr(
            CUSTOMER_ID, "last_changed_at", f"({IS_ACTIVE}) IS TRUE AS is_active"
        )
    )
    return UpdateStream(state_df, [CUSTOMER_ID])


def visit_days(
    tracking_df: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> UpdateStream:
    """Track visit days per platform and visitor as 64-bit bitmaps starting at `first_day`."""
    visitor_cases = " ".join(
        f"WHEN {platform.is_view}"
        f" THEN struct({literal(platform.name)} AS platform, string({platform.id_column}) AS visitor)"
        for platform in PLATFORMS
    )
    visits_df = (
        tracking_df.where(utc_date(EVENT_TIME) >= F.lit(rules.history_start))
        .selectExpr(f"CASE {visitor_cases} END AS who", f"date({EVENT_TIME}) AS day")
        .selectExpr("who.*", "day", f"pmod(unix_date(day), {_DAYS_PER_WORD}) AS bit")
        .selectExpr("*", "date_sub(day, bit) AS first_day")
        .where("visitor IS NOT NULL")
    )
    keys = ["platform", "visitor", "first_day"]
    return UpdateStream(
        visits_df.groupBy(*keys).agg(F.expr("bit_or(shiftleft(1L, bit)) AS days")), keys
    )


def visit_features(visit_days_df: DataFrame, as_of_date: date) -> DataFrame:
    """Compute active day counts and visit recency as of a date from the `visit_days` table."""
    future_bit_count = f"greatest({_DAYS_PER_WORD - 1} - datediff({literal(as_of_date)}, first_day), 0)"
    return (
        visit_days_df.where(F.col("first_day") <= F.lit(as_of_date))
        .withColumn(
            "days", F.expr(f"days & shiftrightunsigned(-1L, {future_bit_count})")
        )
        .where("days != 0")
        .groupBy("platform", "visitor")
        .agg(
            F.expr("sum(bit_count(days)) AS num_days"),
            F.expr(
                "max(date_add(first_day, length(bin(days)) - 1)) AS last_visit_date"
            ),
        )
        .withColumn(
            "days_since_last_visit", F.datediff(F.lit(as_of_date), "last_visit_date")
        )
    )


def weekly_actions(
    tracking_df: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> UpdateStream:
    """Count website actions per week and customer, deduplicating by timestamp at any lateness.

    An action is new only in the first micro-batch that contains it. Unlike `dropDuplicates`, the
    aggregation combines duplicates map-side, so a client stuck in a loop does not cause skew.
    """
    action_cases = " ".join(
        f"WHEN {WEB.is_action(name)} THEN {literal(name)}" for name in WEB.actions
    )
    deduplicated_df = (
        tracking_df.where(utc_date(EVENT_TIME) >= F.lit(rules.history_start))
        .where(" OR ".join(map(WEB.is_action, WEB.actions)))
        .selectExpr(
            f"{WEB.id_column} AS {CUSTOMER_ID}",
            EVENT_TIME,
            f"CASE {action_cases} END AS action",
        )
        .where(F.col(CUSTOMER_ID).isNotNull())
        # In a streaming query this is the micro-batch timestamp, which is stable across replays.
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(CUSTOMER_ID, EVENT_TIME, "action")
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
    )
    increments_df = deduplicated_df.where("is_new").select(
        week_start(utc_date(EVENT_TIME), rules.first_weekday).alias("week_start"),
        CUSTOMER_ID,
        *(
            F.expr(f"bigint(action = {literal(name)}) AS num_{name}")
            for name in WEB.actions
        ),
    )
    return UpdateStream(increments_df, ["week_start", CUSTOMER_ID], additive=True)


def daily_issues(tickets_df: DataFrame, issue_groups_df: DataFrame) -> UpdateStream:
    """Count tickets per day, customer and issue category."""
    valid_df = tickets_df.where(f"{CUSTOMER_ID} IS NOT NULL AND logged_at IS NOT NULL")
    classified_df = classify_tickets(
        valid_df, issue_groups_df.where("issue_feature IS NOT NULL")
    )
    keys = ["day", CUSTOMER_ID, "issue_feature"]
    grouped = classified_df.withColumn("day", utc_date("logged_at")).groupBy(*keys)
    return UpdateStream(grouped.agg(F.sum("n_matches").alias("n_tickets")), keys)


def support_issues(daily_issues_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute trailing week and month ticket counts per date from the `daily_issues` table."""
    return (
        daily_issues_df.where(
            F.col("day").between(calendar.first - timedelta(MONTH), calendar.last)
        )
        .select("*", calendar.each_date())
        .withColumn("age", F.datediff(AS_OF, "day"))
        .where(f"age BETWEEN 0 AND {MONTH}")
        .groupBy(AS_OF, CUSTOMER_ID, "issue_feature")
        .agg(
            F.expr(f"sum(IF(age <= {WEEK}, n_tickets, 0)) AS n_week"),
            F.expr("sum(n_tickets) AS n_month"),
        )
    )
