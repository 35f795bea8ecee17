"""Churn labels for entities that are present on one date and absent on a later one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldcast.folds import AS_OF, Calendar
from foldcast.functions.sql_text import array_of, in_list_expr

HORIZON = "horizon_days"
CANCELED = "canceled"


def label_churn(
    panel: DataFrame,
    keys: Sequence[str],
    calendar: Calendar,
    horizons: Sequence[int] = (7,),
) -> DataFrame:
    """Label each panel row per horizon as `canceled` if its key is absent that many days later.

    `panel` has one row per key and `as_of_date`, so the rows per key are bounded by the calendar.
    `calendar` lists the dates for which the panel is complete, since the data alone cannot
    distinguish a date on which every entity had churned from one that was never computed. No row
    is emitted for a horizon whose label date is not in the calendar.
    """
    if not horizons or min(horizons) < 1:
        raise ValueError(f"horizons must be positive numbers of days, got {horizons}")
    label_date = f"date_add({AS_OF}, {HORIZON})"
    return (
        panel.withColumn(
            "_present", F.collect_set(AS_OF).over(Window.partitionBy(*keys))
        )
        .selectExpr("*", f"explode({array_of(sorted(set(horizons)))}) AS {HORIZON}")
        .where(in_list_expr(label_date, calendar))
        .withColumn(CANCELED, F.expr(f"NOT array_contains(_present, {label_date})"))
        .drop("_present")
    )
