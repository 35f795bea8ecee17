"""Website and app activity features, computed from the union of the tracking feeds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.folds import AS_OF, Calendar
from foldcast.functions.dates import utc_date, effective_date
from foldcast.functions.sql_text import literal, in_list_expr
from foldcast.operators.as_of import aggregate_as_of
from foldcast.operators.measures import (
    Measure,
    category_count_measures,
    expand_over_windows,
)
from foldcast.rules import CUSTOMER_ID, DEFAULT_RULES, EXTERNAL_ID, BusinessRules

EVENT_TIME = "client_timestamp"

# The internal id, falling back to the external id. The prefix prevents collisions between the two.
VISITOR = "coalesce(concat('i', user_id), concat('e', external_user_id)) AS visitor"


@dataclass(frozen=True)
class Platform:
    """A client platform's id column, view and action feeds, and event names for each action."""

    name: str
    label: str
    id_column: str
    view_feed: str
    action_feed: str
    actions: Mapping[str, tuple[str, ...]]

    @property
    def is_view(self) -> str:
        return f"feed = {literal(self.view_feed)}"

    def is_action(self, action: str) -> str:
        event_filter = in_list_expr("event_name", self.actions[action])
        return f"feed = {literal(self.action_feed)} AND {event_filter}"


# The feeds and event names that each client sends.
WEB = Platform(
    name="web",
    label="website",
    id_column="user_id",
    view_feed="web_page_visits",
    action_feed="web_track_events",
    actions={
        "skips": ("Skipped Box",),
        "unskips": ("Unskipped Box",),
        "recipe_changes": ("Box Recipes Changed",),
    },
)
IOS = Platform(
    name="ios",
    label="ios",
    id_column=EXTERNAL_ID,
    view_feed="app_screen_views",
    action_feed="app_track_events",
    actions={
        "recipe_changes": ("Selected another recipe while editing a box",),
        "skips": (
            "Tapped skip week button",
            "Skipped a week from the Feed",
            "Tapped the skip button in the feature tour",
        ),
        "unskips": ("Unskipped a week from the Feed",),
    },
)
ANDROID = Platform(
    name="android",
    label="android",
    id_column=EXTERNAL_ID,
    view_feed="android_views",
    action_feed="android_events",
    actions={
        "recipe_changes": ("Tapped Swap in My Box on Upcoming Modify Box",),
        "skips": ('Tapped "Skip Week" on Upcoming Home',),
        "unskips": ('Tapped "Unskip Week" on Upcoming Home',),
    },
)
PLATFORMS = (WEB, IOS, ANDROID)
FEEDS = tuple(
    feed
    for platform in PLATFORMS
    for feed in (platform.view_feed, platform.action_feed)
)


def platform_activity(
    tracking: DataFrame,
    calendar: Calendar,
    rules: BusinessRules = DEFAULT_RULES,
    *,
    visits: Sequence[Platform] = (),
    actions: Sequence[Platform] = (),
    owners: DataFrame | None = None,
    as_loaded: bool = False,
) -> DataFrame:
    """Compute active days and recency for `visits` platforms, and counts for `actions` platforms.

    Clients fire some events twice, so actions are deduplicated by timestamp and visits by day.
    All platforms must share one id column. The result is keyed by that column, or by the owner
    that `owners` maps it to.
    """
    id_columns = {platform.id_column for platform in (*visits, *actions)}
    if len(id_columns) != 1:
        raise ValueError(
            f"expected platforms that share one id column, got {sorted(id_columns)}"
        )
    key = id_columns.pop()

    counter_filters = {
        f"num_days_using_{platform.label}": platform.is_view for platform in visits
    }
    for platform in actions:
        for action in platform.actions:
            counter_filters[f"num_{action}_on_{platform.label}"] = platform.is_action(
                action
            )
    when_clauses = " ".join(
        f"WHEN {condition} THEN {index}"
        for index, condition in enumerate(counter_filters.values())
    )
    action_time = F.when(F.col("counter") >= len(visits), F.col(EVENT_TIME))
    deduplicated_events = (
        tracking.where(" OR ".join(counter_filters.values()))
        .where(F.col(key).isNotNull())
        .where(utc_date(EVENT_TIME).between(rules.history_start, calendar.last))
        .selectExpr("*", f"CASE {when_clauses} END AS counter")
        .groupBy(key, "counter", utc_date(EVENT_TIME).alias("day"), action_time)
        .agg(F.min(effective_date(EVENT_TIME, as_loaded)).alias("known_on"))
    )

    measures, recency_exprs = [], {}
    for index, name in enumerate(counter_filters):
        measures.append(Measure(name, "count", where=f"counter = {index}"))
        if index < len(visits):
            recency_col = f"num_days_since_last_{visits[index].name}_visit"
            measures.append(
                Measure(recency_col, "max", "day", where=f"counter = {index}")
            )
            recency_exprs[recency_col] = F.datediff(AS_OF, recency_col)
    counts = aggregate_as_of(
        deduplicated_events, [key], F.col("known_on"), calendar, measures, owners=owners
    )
    return counts.withColumns(recency_exprs).withColumnRenamed(
        WEB.id_column, CUSTOMER_ID
    )


def count_feed_events(
    tracking: DataFrame,
    accounts: DataFrame,
    calendar: Calendar,
    feeds: Sequence[str],
    windows: Mapping[str, int | None],
    rules: BusinessRules = DEFAULT_RULES,
) -> DataFrame:
    """Count events per account, feed and window, matching on the internal or external id."""
    event_date = utc_date(EVENT_TIME)
    events = tracking.where(
        F.col("feed").isin(*feeds) & (event_date >= F.lit(rules.history_start))
    )
    owners = accounts.selectExpr(
        CUSTOMER_ID,
        f"explode(array(concat('i', {CUSTOMER_ID}), concat('e', external_id))) AS visitor",
    )
    feed_measures = category_count_measures("feed", feeds)
    measures = [
        measure
        for feed_measure in feed_measures
        for measure in expand_over_windows([feed_measure], windows)
    ]
    return aggregate_as_of(
        events.selectExpr("*", VISITOR),
        ["visitor"],
        event_date,
        calendar,
        measures,
        owners=owners,
    )


def estimate_feed_reach(
    tracking: DataFrame, calendar: Calendar, window: int
) -> DataFrame:
    """Count events and approximate distinct visitors per feed over the trailing `window` days.

    Only sketches are shuffled, and they are reused across overlapping windows.
    """
    identified_events = tracking.selectExpr("*", VISITOR).where("visitor IS NOT NULL")
    measures = [
        Measure("n_events", "count", window=window),
        Measure("approx_visitors", "approx_distinct", "visitor", window=window),
    ]
    return aggregate_as_of(
        identified_events, ["feed"], utc_date(EVENT_TIME), calendar, measures
    )
