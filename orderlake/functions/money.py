"""Monetary amounts, which are doubles in messages but are stored and summed as exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit

from orderlake.schemas import MONEY, MONEY_TOTAL


def is_finite(number: Column) -> Column:
    """Return whether a number is neither NaN nor infinite, or null for null input."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.abs(number) < float("inf")


def as_money(number: Column) -> Column:
    """Cast to ``MONEY``, rounding half away from zero to cents; null if not representable."""
    return number.try_cast(MONEY)


def amount(number: Column) -> Column:
    """Convert an order total to revenue, rounded to cents; zero if null or not representable."""
    return coalesce(as_money(number), lit(0).cast(MONEY))


def sum_money(values: Column | str) -> Column:
    """Return the exact sum of a group's monetary amounts, or zero if there are none."""
    return coalesce(F.sum(values), lit(0)).cast(MONEY_TOTAL)


def order_total(price: Column, quantity: Column) -> Column:
    """Multiply price by quantity, rounding half to even to two decimal places."""
    return bround(price * quantity, 2)
