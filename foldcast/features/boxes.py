"""Order features computed from each customer's boxes.

A reshipped box appears as an extra row for the same menu week. To exclude reshipments, boxes are
grouped into *slots*, one per customer, menu week and status, and only boxes on a slot's first
delivery date are eligible.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldcast.folds import AS_OF, Calendar, FoldPlan
from foldcast.functions.dates import weeks_between
from foldcast.operators.as_of import aggregate_as_of
from foldcast.operators.joins import join_skewed
from foldcast.operators.measures import Measure, expand_over_windows
from foldcast.rules import CUSTOMER_ID, DEFAULT_RULES, MONTH, BusinessRules
from foldcast.sources.scratch import checkpoint_df

SHIPPED = "status = 'shipped'"
NORMAL_SCHEDULE = "delivery_schedule_type = 'normal'"
REGULAR_DELIVERY = f"{SHIPPED} AND {NORMAL_SCHEDULE}"
MONEY_TOTAL_TYPE = "decimal(28,2)"

_SLOT_KEYS = [CUSTOMER_ID, "delivery_schedule_name", "status"]

COHORT_DATES = (
    Measure("first_delivery_date", "min", "delivery_date"),
    Measure("first_order_billed_date", "min", "date(menu_order_placed)"),
    Measure("most_recent_delivery_date", "max", "delivery_date"),
)

# Unlike the other counts, this one is null for a customer with only canceled orders.
DELIVERIES = Measure("num_deliveries", "sum", where=SHIPPED)
_CANCELLATIONS = Measure("num_canceled_orders", "count", where="status = 'canceled'")
_ADDRESSES = Measure(
    "num_addresses_delivered",
    "distinct",
    "concat(shipping_address_line_1, shipping_zip_code)",
    SHIPPED,
)
_ORDER_VALUE = Measure("total_gov", "money_sum", "gov", SHIPPED, dtype=MONEY_TOTAL_TYPE)
_MEAN_ORDER_VALUE = Measure("avg_gov", "money_avg", "gov", SHIPPED)
_DESSERTS = Measure("total_dessert_plates", "sum", "dessert_plates", SHIPPED)

ORDER_TOTALS = (
    DELIVERIES,
    _CANCELLATIONS,
    _ADDRESSES,
    Measure("avg_transit_time", "avg", "transit_time", SHIPPED),
    _ORDER_VALUE,
    _MEAN_ORDER_VALUE,
    Measure("total_subscription_plates", "sum", "subscription_plates", SHIPPED),
    _DESSERTS,
    Measure("avg_plates_per_box", "avg", "subscription_plates", SHIPPED),
    *(
        Measure(
            f"num_{size}_serving_boxes",
            "count",
            where=f"{SHIPPED} AND num_{size}_portion_main_plates > 0",
        )
        for size in (2, 3, 4)
    ),
)

MONTHLY_ORDER_MEASURES = tuple(
    replace(measure, default=0)
    for measure in expand_over_windows(
        [
            DELIVERIES,
            _CANCELLATIONS,
            _ADDRESSES,
            _ORDER_VALUE,
            _MEAN_ORDER_VALUE,
            _DESSERTS,
        ],
        {"month": MONTH},
    )
)

# Sum order lines within each box's array, so that only the distinct count has to explode them.
_PRICES = "array_compact(recipes.price_per_portion)"
_PRICE_SUM = (
    f"aggregate({_PRICES}, CAST(0 AS {MONEY_TOTAL_TYPE}),"
    f" (total, price) -> CAST(total + price AS {MONEY_TOTAL_TYPE}))"
)
RECIPE_TOTALS = (
    Measure(
        "total_recipes_ordered",
        "sum",
        "array_size(array_compact(recipes.recipe_id))",
        SHIPPED,
        default=0,
    ),
    Measure(
        "distinct_recipes_ordered", "distinct_entries", "recipes.recipe_id", SHIPPED
    ),
    Measure("portion_price_sum", "money_sum", _PRICE_SUM, SHIPPED, dtype="double"),
    Measure("portion_price_count", "sum", f"array_size({_PRICES})", SHIPPED),
)


def cohort_dates(boxes: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the first delivery, first billing and latest delivery dates of regular boxes.

    Boxes from before the history start are included.
    """
    return aggregate_as_of(
        boxes.where(REGULAR_DELIVERY),
        [CUSTOMER_ID],
        F.col("delivery_date"),
        calendar,
        COHORT_DATES,
    )


def fold_coverage(boxes: DataFrame, folds: FoldPlan) -> DataFrame:
    """Count the shipped boxes and their distinct customers in each fold's input window."""
    measures = [
        Measure("n_boxes", "count", window=folds.input_width),
        Measure("n_customers", "distinct", CUSTOMER_ID, window=folds.input_width),
    ]
    counts = aggregate_as_of(
        boxes.where(SHIPPED), [], F.col("delivery_date"), folds.input_ends, measures
    )
    folds_df = folds.table(boxes.sparkSession)
    return (
        folds_df.join(counts, F.expr(f"input_end = {AS_OF}"), "left")
        .drop(AS_OF)
        .fillna(0)
    )


def box_slots(boxes: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the slots that exist as of each date. A null menu week or status is its own group."""
    slots = _aggregate_slots(boxes, calendar).select(
        calendar.each_date(), *_SLOT_KEYS, "delivery_date"
    )
    return slots.where(f"delivery_date <= {AS_OF}")


def stored_slots(boxes: DataFrame, calendar: Calendar) -> DataFrame:
    """Checkpoint the slots so that several feature groups can reuse them through `slots`."""
    return checkpoint_df(_aggregate_slots(boxes, calendar))


def early_retention_features(
    boxes: DataFrame,
    calendar: Calendar,
    rules: BusinessRules = DEFAULT_RULES,
    slots: DataFrame | None = None,
) -> DataFrame:
    """Count shipped slots in the four weeks from the first delivery, and in week four alone."""
    shipped_slots = (slots or _aggregate_slots(boxes, calendar)).where(
        f"{SHIPPED} AND delivery_date IS NOT NULL"
    )
    # Pre-aggregate to one row per day so window partitions stay small even for skewed customers.
    daily_counts = shipped_slots.groupBy(CUSTOMER_ID, "delivery_date").count()
    first_delivery_date = F.min("delivery_date").over(Window.partitionBy(CUSTOMER_ID))
    week_index = weeks_between(
        first_delivery_date, "delivery_date", rules.first_weekday
    )
    measures = [
        Measure("num_boxes_first_4_weeks", "sum", "count"),
        Measure("ordered_week_4", "sum", "count", where="week = 3", default=0),
    ]
    first_weeks_df = daily_counts.withColumn("week", week_index).where("week < 4")
    return aggregate_as_of(
        first_weeks_df, [CUSTOMER_ID], F.col("delivery_date"), calendar, measures
    )


def order_features(
    boxes: DataFrame,
    calendar: Calendar,
    measures: Sequence[Measure],
    rules: BusinessRules = DEFAULT_RULES,
    slots: DataFrame | None = None,
) -> DataFrame:
    """Aggregate `measures`, such as `ORDER_TOTALS`, over eligible boxes since the history start."""
    eligible_boxes = _filter_eligible_boxes(boxes, calendar, rules, slots)
    return aggregate_as_of(
        eligible_boxes, [CUSTOMER_ID], F.col("delivery_date"), calendar, measures
    )


def recipe_features(
    boxes: DataFrame, calendar: Calendar, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Compute total and distinct recipes and mean portion price over eligible shipped boxes."""
    non_empty_boxes = _filter_eligible_boxes(
        boxes.where(SHIPPED), calendar, rules
    ).where("array_size(recipes) > 0")
    totals = aggregate_as_of(
        non_empty_boxes, [CUSTOMER_ID], F.col("delivery_date"), calendar, RECIPE_TOTALS
    )
    return with_mean_price(totals)


def with_mean_price(totals: DataFrame) -> DataFrame:
    """Replace the price sum and count from `RECIPE_TOTALS` with `avg_portion_price`."""
    price_cols = "portion_price_sum, portion_price_count"
    return totals.selectExpr(
        f"* EXCEPT ({price_cols})", f"try_divide({price_cols}) AS avg_portion_price"
    )


def _aggregate_slots(boxes: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each slot's `n_rows` across schedule types and its first normal delivery date, if any.

    Later boxes never change that date, so the result can be reused for every as-of date.
    """
    first_date_expr = (
        f"min(IF({NORMAL_SCHEDULE}, delivery_date, NULL)) AS delivery_date"
    )
    return (
        boxes.where(F.col("delivery_date") <= F.lit(calendar.last))
        .groupBy(*_SLOT_KEYS)
        .agg(F.expr(first_date_expr), F.count("*").alias("n_rows"))
    )


def _filter_eligible_boxes(
    boxes: DataFrame,
    calendar: Calendar,
    rules: BusinessRules,
    slots: DataFrame | None = None,
) -> DataFrame:
    """Keep boxes of any type on their slot's first date, unless it precedes the history start."""
    slots = slots or stored_slots(boxes, calendar)
    in_history = F.col("delivery_date").between(rules.history_start, calendar.last)
    first_dates = slots.where(in_history).select(
        *_SLOT_KEYS, F.col("delivery_date").alias("_first")
    )
    joined_df = join_skewed(
        boxes.where(in_history), first_dates, _SLOT_KEYS, counts=slots
    )
    return joined_df.where("delivery_date = _first").drop("_first")
