"""Food dislike features, from stored account preferences and website update events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.features.accounts import compute_array_features
from foldcast.folds import AS_OF, Calendar
from foldcast.functions.dates import effective_date
from foldcast.functions.sql_text import aliased_exprs
from foldcast.functions.text import extract_json_field
from foldcast.operators.as_of import aggregate_as_of
from foldcast.operators.measures import Measure
from foldcast.rules import CUSTOMER_ID

# The website event for preference updates, and the tags that get a flag column.
UPDATE_EVENT = "Taste Preferences Updated"
DISLIKE_TAGS = ("beef", "fish", "lamb", "pork", "poultry", "shellfish", "vegetarian")

STORED_DISLIKES = f"""
    array_join(
        sort_array(transform(
            filter(no_interests, tag -> tag.slug IS NOT NULL AND date(tag.updated_at) <= {AS_OF}),
            tag -> struct(
                tag.tag_id IS NULL AS unnumbered, tag.tag_id AS id, tag.slug AS slug,
                concat('"', tag.slug, '"') AS text))).text,
        ', ')
"""

# Requires an `all_dislikes` column. Including the quotes stops "fish" from matching "shellfish".
DISLIKE_FLAGS = {
    f"dislikes_{tag}": f"""contains(all_dislikes, '"{tag}"') IS TRUE"""
    for tag in DISLIKE_TAGS
}


def get_stored_preferences(accounts: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the stored dislikes as quoted text ordered by tag id, such as `"beef", "fish"`."""
    dislikes_df = compute_array_features(
        accounts, "no_interests", {"all_dislikes": STORED_DISLIKES}, calendar
    )
    return dislikes_df.where("all_dislikes <> ''")


def get_latest_preference_updates(
    tracking: DataFrame, calendar: Calendar, *, as_loaded: bool = False
) -> DataFrame:
    """Return the latest update's timestamp and dislikes; dislikes are null if its JSON has none."""
    updates = tracking.where(
        (F.col("feed") == "web_track_events")
        & (F.col("event_name") == UPDATE_EVENT)
        & F.col("user_id").isNotNull()
    ).withColumns(
        {
            CUSTOMER_ID: F.col("user_id"),
            "all_dislikes": extract_json_field("properties", "new_dislikes"),
        }
    )
    latest_measure = Measure(
        "latest", "max", "struct(client_timestamp AS updated_at, all_dislikes)"
    )
    update_date = effective_date("client_timestamp", as_loaded)
    latest_updates = aggregate_as_of(
        updates, [CUSTOMER_ID], update_date, calendar, [latest_measure]
    )
    return latest_updates.select(AS_OF, CUSTOMER_ID, "latest.*")


def preference_flags(
    accounts: DataFrame, tracking: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return one flag per tag. An update overwrites the stored list, so an empty one clears it."""
    stored_df = get_stored_preferences(accounts, calendar).withColumnRenamed(
        "all_dislikes", "stored"
    )
    updates_df = get_latest_preference_updates(tracking, calendar).withColumnRenamed(
        "all_dislikes", "updated"
    )
    return (
        stored_df.join(updates_df, [AS_OF, CUSTOMER_ID], "full")
        .withColumn("all_dislikes", F.coalesce("updated", "stored"))
        .selectExpr(AS_OF, CUSTOMER_ID, *aliased_exprs(DISLIKE_FLAGS))
    )
