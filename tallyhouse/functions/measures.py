"""The order line sales amount and the measure definitions shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, try_divide

from tallyhouse.schemas import AMOUNT, AMOUNT_TOTAL


def sales_amount() -> Column:
    """Compute quantity * unit_price + tax, rounded to the cent with ties away from zero.

    Tax is an amount for the whole line, not a rate. Returns null on any null input or on overflow.
    """
    return F.round(col("quantity") * col("unit_price") + col("tax"), 2).try_cast(AMOUNT)


def revenue() -> Column:
    """Sum sales amounts, including tax. Returns null if there are no non-null values."""
    return F.sum("sales_amount").alias("revenue")


def units() -> Column:
    """Sum quantities, net of returned items. Returns null if there are no non-null values."""
    return F.sum("quantity").alias("units")


def line_count() -> Column:
    """Count order lines."""
    return count("*").alias("line_count")


def order_count() -> Column:
    """Return the exact count of distinct order numbers."""
    return count_distinct("sales_order_number").alias("order_count")


def amount_or_zero(total: Column | str) -> Column:
    """Return a monetary total, replacing null with zero."""
    return coalesce(total, lit(0)).cast(AMOUNT_TOTAL)


def ratio(part: Column | str, whole: Column | str) -> Column:
    """Return part / whole as a double, or null if either is null or the divisor is zero."""
    part, whole = (col(arg) if isinstance(arg, str) else arg for arg in (part, whole))
    return try_divide(part.cast("double"), whole.cast("double"))
