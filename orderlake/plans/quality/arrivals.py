"""Audits of order arrivals: latency, completeness, outages and amendments."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from orderlake import scratch
from orderlake.functions.counts import sum_or_zero
from orderlake.functions.money import amount, sum_money
from orderlake.functions.times import floor_time, to_micros, interval, micros_between
from orderlake.operators.dedup import deduplicate
from orderlake.operators.frames import flatten_record
from orderlake.operators.ordered import (
    exact_percentiles,
    with_running_values,
    value_frequencies,
)
from orderlake.operators.sessions import activity_spans
from orderlake.operators.skew import lookup
from orderlake.orders.bronze import bronze_orders
from orderlake.orders.silver import (
    ARRIVAL_COLUMNS,
    parse_valid_messages,
    parse_order_ts,
)
from orderlake.schemas import MONEY_TOTAL, ORDER
from orderlake.sources.tables import order_topic


def compute_arrival_latency(messages: DataFrame) -> DataFrame:
    """Compute the delay from order time to arrival per arrival date, with exact percentiles."""
    orders = parse_order_ts(bronze_orders(messages, keep=["msg_ts"]))
    delay_record = struct(
        col("msg_ts").cast("date").alias("arrival_date"),
        micros_between(col("order_ts"), col("msg_ts")).alias("delay"),
    )
    delays = value_frequencies(
        flatten_record(orders, delay_record), ["arrival_date"], "delay"
    )
    delay = col("delay")
    frequency = col("frequency")
    buckets = {
        "early": delay < 0,
        "over_hour": delay > to_micros(timedelta(hours=1)),
        "over_day": delay > to_micros(timedelta(days=1)),
    }
    counts = delays.groupBy("arrival_date").agg(
        F.sum(frequency).alias("messages"),
        *(
            sum_or_zero(when(condition, frequency)).alias(name)
            for name, condition in buckets.items()
        ),
        F.max(delay).alias("max_micros"),
    )
    percents = {"p50_micros": 50, "p99_micros": 99}
    percentiles = exact_percentiles(delays, ["arrival_date"], "delay", percents)
    return counts.join(percentiles, "arrival_date").select(
        "arrival_date", "messages", *buckets, *percents, "max_micros"
    )


def compute_completeness(messages: DataFrame) -> DataFrame:
    """Compute cumulative orders and revenue per order date, by arrival delay in days.

    An order counts from its first valid message. ``share`` is the fraction of the date's final
    order count received within ``days_later`` days, which shows when its figures can be finalised.
    """
    order_date = col("order_date")
    first_messages = deduplicate(
        parse_valid_messages(messages), ["order_id"], ARRIVAL_COLUMNS
    ).filter(order_date.isNotNull())
    days_later = greatest(datediff(col("msg_ts").cast("date"), order_date), lit(0))
    daily_arrivals = first_messages.groupBy(
        order_date, days_later.alias("days_later")
    ).agg(
        count("*").alias("orders"),
        sum_money(amount(col("total_amount"))).alias("revenue"),
    )
    date_window = Window.partitionBy(order_date)
    running_window = date_window.orderBy("days_later")
    return daily_arrivals.select(
        order_date,
        "days_later",
        F.sum("orders").over(running_window).alias("known_orders"),
        F.sum("revenue").over(running_window).alias("known_revenue"),
        (
            F.sum("orders").over(running_window) / F.sum("orders").over(date_window)
        ).alias("share"),
    )


def silences(
    messages: DataFrame,
    gap_threshold: timedelta = timedelta(hours=1),
    normal_delay: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Find arrival gaps longer than ``gap_threshold`` and count the messages each one delayed.

    ``held_back`` counts messages with an order time inside the gap that arrived after it, more than
    ``normal_delay`` late. A gap without any indicates low traffic rather than an outage.
    """
    start = col("silence_start")
    end = col("silence_end")
    spans = scratch.materialize(
        activity_spans(messages, [], "msg_ts", gap_threshold), "arrivals"
    )
    lagged_spans = with_running_values(
        spans, [], ["period"], previous={"silence_start": "span_end"}
    )
    gaps = lagged_spans.select(start, col("span_start").alias("silence_end"))
    periods = sequence(
        *(floor_time(t, gap_threshold) for t in (start, end)), interval(gap_threshold)
    )
    # A period is shorter than any reported gap, so it overlaps at most two of them.
    long_gaps = gaps.filter(end - start > interval(gap_threshold))
    long_gaps = scratch.materialize(
        long_gaps.withColumn("period", explode(periods)), "silences"
    )

    orders = parse_order_ts(bronze_orders(messages, keep=ARRIVAL_COLUMNS))
    order_periods = orders.select(*ARRIVAL_COLUMNS, "order_ts").withColumn(
        "period", floor_time(col("order_ts"), gap_threshold)
    )
    candidates = lookup(
        order_periods, long_gaps, ["period"], "inner", spread_by="msg_offset"
    )
    order_ts = col("order_ts")
    arrival_ts = col("msg_ts")
    is_delayed = (arrival_ts >= end) & (arrival_ts - order_ts > interval(normal_delay))
    delayed = candidates.filter(order_ts.between(start, end) & is_delayed)
    by_gap = delayed.unionByName(long_gaps, allowMissingColumns=True).groupBy(
        start, end
    )
    return by_gap.agg(count("msg_ts").alias("held_back"))


def find_amendments(messages: DataFrame) -> DataFrame:
    """Return each valid message that differs from the previous valid message for its order.

    ``changed`` lists the changed fields, and ``revenue_change`` is the new total minus the old one.
    """
    fields = [name for name in ORDER.names if name != "order_id"]
    versions = parse_valid_messages(messages).select(
        "order_id", *ARRIVAL_COLUMNS, struct(*fields).alias("now")
    )
    materialized = scratch.materialize(versions, "versions")
    paired = with_running_values(
        materialized, ["order_id"], ARRIVAL_COLUMNS, previous={"before": "now"}
    )
    current, previous = col("now"), col("before")
    changed_fields = (
        when(~current[name].eqNullSafe(previous[name]), name) for name in fields
    )
    revenue_change = amount(current["total_amount"]) - amount(previous["total_amount"])
    diffs = paired.filter(previous.isNotNull()).select(
        "order_id",
        *ARRIVAL_COLUMNS,
        concat_ws(",", *changed_fields).alias("changed"),
        revenue_change.cast(MONEY_TOTAL).alias("revenue_change"),
    )
    return diffs.filter(col("changed") != "")


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's arrival latency, which shows how long past dates keep changing."""
    return compute_arrival_latency(order_topic(data_dir).read_all(spark))


def daily_sales_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each date's orders and revenue accumulate as late messages arrive."""
    return compute_completeness(order_topic(data_dir).read_all(spark))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's arrival gaps of over an hour, with their delayed message counts."""
    return silences(order_topic(data_dir).read_all(spark))


def order_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of the topic's orders, with changed fields and revenue impact."""
    return find_amendments(order_topic(data_dir).read_all(spark))
