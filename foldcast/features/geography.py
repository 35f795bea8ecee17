"""Features for a customer's default delivery day and address, and county demographics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldcast.folds import AS_OF, Calendar
from foldcast.functions.dates import utc_date, weekday_name
from foldcast.operators.as_of import aggregate_as_of
from foldcast.operators.joins import join_lookup
from foldcast.operators.measures import Measure
from foldcast.rules import CUSTOMER_ID
from foldcast.sources.tables import CENSUS_MEASURES

# Requires the account's `addresses` and the `default_address_id` from `get_box_defaults`.
DEFAULT_ADDRESS = "get(filter(addresses, entry -> entry.id = default_address_id), 0)"


def get_box_defaults(boxes: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the weekday and address id, each from the latest locked box not overriding it."""
    measures = [
        Measure(
            "usual_date",
            "max",
            "delivery_date",
            where="NOT has_overridden_delivery_date",
        ),
        Measure(
            "usual_box",
            "max",
            "struct(delivery_date, shipping_address_id)",
            where="NOT has_overridden_shipping_address AND delivery_date IS NOT NULL",
        ),
    ]
    return aggregate_as_of(
        boxes, [CUSTOMER_ID], utc_date("locked_at"), calendar, measures
    ).select(
        AS_OF,
        CUSTOMER_ID,
        weekday_name("usual_date").alias("preferred_delivery_day"),
        F.col("usual_box.shipping_address_id").alias("default_address_id"),
    )


def get_delivery_defaults(
    boxes: DataFrame, accounts: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the preferred delivery weekday and the default address's city, state and ZIP code."""
    addresses_df = accounts.select(CUSTOMER_ID, "addresses").hint("merge")
    return (
        get_box_defaults(boxes, calendar)
        .join(addresses_df, CUSTOMER_ID, "left")
        .withColumn("home", F.expr(DEFAULT_ADDRESS))
        .selectExpr(AS_OF, CUSTOMER_ID, "preferred_delivery_day", "home.* EXCEPT (id)")
    )


def with_census(df: DataFrame, census: DataFrame, how: str = "left") -> DataFrame:
    """Replace `zip_code` with county `fips` and census measures, joining on the five-digit ZIP.

    A ZIP code that spans several counties uses the lowest `fips`, so rows are never duplicated.
    """
    sort_order = [F.asc_nulls_last(name) for name in ("fips", *CENSUS_MEASURES)]
    # Spark keeps only each task's first row per ZIP code before it shuffles for this window.
    row_number = F.row_number().over(
        Window.partitionBy("zip_code").orderBy(*sort_order)
    )
    county_lookup = (
        census.withColumn("_place", row_number).where("_place = 1").drop("_place")
    )
    zip5_df = df.withColumn("zip_code", F.substring("zip_code", 1, 5))
    return join_lookup(zip5_df, county_lookup, ["zip_code"], how).drop("zip_code")
