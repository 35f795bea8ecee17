"""Missing-value handling and rounding for floating-point columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.functions.sql_text import quoted

FLOATING_TYPES = ("float", "double")


def is_number(name: str) -> str:
    """Build a SQL predicate that checks that a column is neither null nor NaN."""
    return f"{quoted(name)} IS NOT NULL AND NOT isnan({quoted(name)})"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if dtype in FLOATING_TYPES
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even by scaling, rounding and rescaling in double precision; NaN becomes null.

    This matches NumPy. `bround` works on decimal digits and rounds 0.575 to 0.58 instead of 0.57.
    """
    scale = 10.0**decimals
    # Adding 0.0 normalises -0.0 to 0.0.
    return F.nanvl(F.rint(value * scale) / scale + 0.0, F.lit(None))
