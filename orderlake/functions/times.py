"""Parse, format and bucket timestamps stored as UTC wall-clock time (``timestamp_ntz``)."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    get,
    lit,
    pmod,
    regexp_extract,
    rpad,
    split,
    substring_index,
    trim,
    unix_micros,
    when,
)

_DATE = r"\d{4}-\d{2}-\d{2}"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = timedelta(microseconds=1)


def event_date(text: Column) -> Column:
    """Extract the date prefix of an ISO-8601 string as written, even if the time is malformed."""
    return regexp_extract(text, rf"^ *({_DATE})(?:[T ]|\z)", 1).try_cast("date")


def event_time(text: Column) -> Column:
    """Parse an ISO-8601 string to UTC, or null if malformed. Assume UTC if there is no offset.

    A full date is required, since a plain cast would fill in today's date for a time-only string.
    """
    text = trim(text)
    # Fast path: nearly all input is already UTC, and parsing without the zone takes half the time.
    is_utc = text.rlike(rf"^{_DATE}(?:[T ][\d:.]++(?:\+00:00)?)?\z")
    has_date = text.rlike(rf"^{_DATE}[T ]")
    return when(is_utc, substring_index(text, "+", 1).try_cast("timestamp_ntz")).when(
        has_date, utc_wall_time(text.try_cast("timestamp"))
    )


def format_event_time(time: Column) -> Column:
    """Format a UTC time as ISO-8601 with offset ``+00:00``, omitting fractional seconds if zero."""
    parts = split(time.cast("string"), r"[ .]")
    fraction = concat(lit("."), rpad(get(parts, 2), 6, "0"))
    return concat(
        parts[0], lit("T"), parts[1], coalesce(fraction, lit("")), lit("+00:00")
    )


def utc_wall_time(timestamp: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(unix_micros(timestamp))


def epoch_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(expr(_EPOCH), time)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return expr(_EPOCH) + micros * interval(_MICROSECOND)


def interval(duration: timedelta) -> Column:
    """Convert a duration to a day-time interval literal."""
    seconds, micros = divmod(to_micros(duration), 1_000_000)
    return expr(f"INTERVAL '{seconds}.{micros:06d}' SECOND")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // _MICROSECOND


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return call_function("div", end - start, interval(_MICROSECOND))


def floor_time(time: Column, step: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``step``, aligned to the Unix epoch."""
    micros = micros_between(expr(_EPOCH), time)
    return from_epoch_micros(micros - pmod(micros, lit(to_micros(step))))
