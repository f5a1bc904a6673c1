"""Exact integer arithmetic on counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit


def sum_or_zero(values: Column | str) -> Column:
    """Sum a group's non-null values, returning zero if there are none."""
    return coalesce(F.sum(values), lit(0))


def ceil_div(count: Column, divisor: int) -> Column:
    """Divide a non-negative integer by ``divisor`` and round up, using only integer arithmetic."""
    return call_function("div", count + (divisor - 1), lit(divisor))
