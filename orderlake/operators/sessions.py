"""Sessionization: group events into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from orderlake.functions.times import floor_time, interval
from orderlake.operators.frames import union_all
from orderlake.operators.skew import lookup, separate_hot_groups


def activity_spans(
    events: DataFrame, keys: Sequence[str], ts_col: str, gap: timedelta
) -> DataFrame:
    """Return the min and max event time (``span_start``, ``span_end``) per key and ``period``.

    Each period is a time bucket of width ``gap``, so no session can end inside a span. The number
    of spans per key is bounded by the time range, regardless of the event count.
    """
    return events.groupBy(*keys, floor_time(col(ts_col), gap).alias("period")).agg(
        F.min(ts_col).alias("span_start"), F.max(ts_col).alias("span_end")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Assign each span to a session, identified by ``session_start``. Spans may overlap."""
    window = Window.partitionBy(*keys).orderBy("span_start")
    max_prev_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    same_session = (col("span_start") - max_prev_end <= interval(gap)).eqNullSafe(True)
    with_starts = spans.withColumn(
        "session_start", when(~same_session, col("span_start"))
    )
    return with_starts.withColumn("session_start", F.max("session_start").over(window))


def summarise_sessions(
    events: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    gap: timedelta,
    *agg_exprs: Column
) -> DataFrame:
    """Return ``keys``, ``session_start``, ``session_end`` and the aggregates for each session.

    Non-skewed keys need a single shuffle. For hot keys, only the pre-aggregated spans are sorted,
    and events are then joined to them to get their session.
    """
    non_skewed, skewed = separate_hot_groups(events.filter(isnotnull(ts_col)), keys)
    event_spans = non_skewed.withColumns(
        {"span_start": col(ts_col), "span_end": col(ts_col)}
    )
    hot_spans = merge_spans(activity_spans(skewed, keys, ts_col, gap), keys, gap)
    hot_events = skewed.withColumn("period", floor_time(col(ts_col), gap))
    sessionized_dfs = [
        merge_spans(event_spans, keys, gap),
        lookup(hot_events, hot_spans, [*keys, "period"], "inner", spread_by=ts_col),
    ]
    return union_all(
        df.groupBy(*keys, "session_start").agg(
            F.max(ts_col).alias("session_end"), *agg_exprs
        )
        for df in sessionized_dfs
    )
