"""Calendar attributes of a date."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    explode,
    month,
    quarter,
    sequence,
    transform,
    trunc,
    unix_date,
    weekday,
    year,
)

_SATURDAY = 5


def calendar_attributes(date: Column) -> dict[str, Column]:
    """Return day of month, month, quarter, year and weekend flag; all null for a null date."""
    return {
        "day": dayofmonth(date),
        "month": month(date),
        "quarter": quarter(date),
        "year": year(date),
        "is_weekend": is_weekend(date),
    }


def is_weekend(date: Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return weekday(date) >= _SATURDAY


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return an index that increases by one for each calendar month."""
    return year(date) * 12 + month(date)


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive. Requires ``start <= end``."""
    start_day, end_day = (unix_date(bound.cast("date")) for bound in (start, end))
    return explode(transform(sequence(start_day, end_day), date_from_unix_date))
