"""Alerts for suspicious orders: high order velocity per customer and double submits.

New messages can raise an alert's severity but never retract it. Each job therefore appends to an
alert log, and its reader keeps the most severe version of each alert, making replays idempotent.
Jobs keep their history in keyed state, so a batch looks up only its own keys, however late it is.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from orderlake import scratch
from orderlake.functions.arrays import adjacent_pairs
from orderlake.functions.keys import hash_bucket
from orderlake.functions.times import (
    epoch_micros,
    floor_time,
    from_epoch_micros,
    to_micros,
    interval,
    micros_between,
)
from orderlake.operators.frames import stack_rows
from orderlake.orders.silver import parse_timestamped_orders
from orderlake.schemas import make_schema
from orderlake.sources.lake import append_files, scan_if_present
from orderlake.sources.tables import order_topic
from orderlake.sources.topic import Topic
from orderlake.streaming.runner import (
    MicroBatch,
    RunConfig,
    for_each_batch,
    one_off_run_config,
)

VELOCITY_ALERT = make_schema(
    customer_id=StringType(), window_start=TimestampNTZType(), orders=LongType()
)
DOUBLE_SUBMIT = make_schema(
    order_id=StringType(), customer_id=StringType(), gap_micros=LongType()
)

# Orders that match on these columns are treated as the same purchase.
_PURCHASE_KEY = ("customer_id", "product_id", "quantity", "unit_price")
_SALT_BUCKETS = 64
# With larger blocks, fewer orders span a block boundary, but every row is wider.
_WINDOWS_PER_BLOCK = 8


def watch_order_velocity(
    spark: SparkSession,
    topic: Topic,
    path: str,
    run: RunConfig,
    min_orders: int = 5,
    length: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=15),
) -> StreamingQuery:
    """Alert when a customer places at least ``min_orders`` orders in a sliding event-time window.

    Adjacent windows share state, so a new order may re-emit an alert for one of them.
    """
    window = F.window(
        "order_ts", *(f"{to_micros(span)} microseconds" for span in (length, slide))
    )
    orders = parse_timestamped_orders(topic.read(spark), "customer_id", "msg_offset")
    # Window boundaries are multiples of this step, so truncating to it preserves window membership.
    step = timedelta(microseconds=math.gcd(to_micros(length), to_micros(slide)))
    orders = orders.withColumn("order_ts", floor_time(col("order_ts"), step))
    # Streaming deduplication has no map-side stage, so a salted pass first reduces hot-key skew.
    salted = (
        orders.withColumn("lane", hash_bucket(_SALT_BUCKETS, "msg_offset"))
        .drop("msg_offset")
        .distinct()
    )
    windowed = salted.select(
        "customer_id", "order_id", epoch_micros(window["start"]).alias("at")
    )
    alerts = _count_orders_per_window(windowed, slide).filter(
        col("orders") >= min_orders
    )
    return _write_alerts(alerts, path, run)


def watch_double_submits(
    spark: SparkSession,
    topic: Topic,
    path: str,
    run: RunConfig,
    within: timedelta = timedelta(minutes=1),
) -> StreamingQuery:
    """Alert when an order duplicates a recent purchase under a different order ID.

    State holds a purchase's distinct messages for each pair of consecutive ``within``-long periods.
    """
    orders = parse_timestamped_orders(topic.read(spark), *_PURCHASE_KEY).filter(
        isnotnull("product_id")
    )
    period = floor_time(col("order_ts"), within)
    keyed = orders.withColumn(
        "period", explode(array(period - interval(within), period))
    )
    messages = collect_set(struct("order_ts", "order_id")).alias("messages")
    state = keyed.groupBy(*_PURCHASE_KEY, "period").agg(messages)
    # An order's smallest gap to an earlier message with a different ID is always between adjacent
    # messages, so no other pairs need to be compared.
    pairs = state.select("customer_id", inline(adjacent_pairs(sort_array("messages"))))
    gap = micros_between(col("earlier.order_ts"), col("later.order_ts"))
    is_repeat = (col("earlier.order_id") != col("later.order_id")) & (
        gap <= to_micros(within)
    )
    alerts = pairs.filter(is_repeat).select(
        "later.order_id", "customer_id", gap.alias("gap_micros")
    )
    return _write_alerts(alerts, path, run)


def read_velocity_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the velocity alerts, keeping the latest order count per customer and window."""
    alerts = scan_if_present(spark, f"{path}/alerts", VELOCITY_ALERT)
    return alerts.groupBy("customer_id", "window_start").agg(
        F.max("orders").alias("orders")
    )


def read_double_submits(spark: SparkSession, path: str) -> DataFrame:
    """Read each double-submitted order with its smallest time gap to the purchase it duplicates."""
    alerts = scan_if_present(spark, f"{path}/alerts", DOUBLE_SUBMIT)
    return alerts.groupBy("order_id", "customer_id").agg(
        F.min("gap_micros").alias("gap_micros")
    )


def stream_order_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return each customer's one-hour sliding windows with 5+ orders."""
    path = scratch.new_folder(spark, "velocity")
    watch_order_velocity(
        spark, order_topic(data_dir), path, one_off_run_config(spark)
    ).awaitTermination()
    return read_velocity_alerts(spark, path)


def stream_double_submits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return the orders that duplicate a purchase within one minute."""
    path = scratch.new_folder(spark, "double-submits")
    watch_double_submits(
        spark, order_topic(data_dir), path, one_off_run_config(spark)
    ).awaitTermination()
    return read_double_submits(spark, path)


def _count_orders_per_window(df: DataFrame, slide: timedelta) -> DataFrame:
    """Count distinct orders per customer and window start (``at``, in epoch microseconds).

    Consecutive windows form a *block* that is aggregated in one row. Each input row flags its
    window in an otherwise null struct. Spark's shuffle hash skips null fields, so an order's rows
    in a block are co-located and their long IDs compress well, while a hot customer's orders are
    still spread across partitions.
    """
    offsets = {f"window_{n}": n * to_micros(slide) for n in range(_WINDOWS_PER_BLOCK)}
    block_offset = pmod("at", lit(_WINDOWS_PER_BLOCK * to_micros(slide)))
    flags = (
        when(block_offset == offset, True).alias(name)
        for name, offset in offsets.items()
    )
    flagged = df.withColumns(
        {"block": col("at") - block_offset, "marks": struct(*flags)}
    )
    blocks = flagged.drop("at").distinct().groupBy("customer_id", "block")
    counts = blocks.agg(*(count(f"marks.{name}").alias(name) for name in offsets))
    windows = stack_rows(
        {"window_start": from_epoch_micros(col("block") + offset), "orders": col(name)}
        for name, offset in offsets.items()
    )
    return counts.select("customer_id", windows).filter(col("orders") > 0)


def _write_alerts(alerts: DataFrame, path: str, run: RunConfig) -> StreamingQuery:
    def append_batch(batch: MicroBatch) -> None:
        append_files(batch.rows.hint("rebalance").write, f"{path}/alerts")

    return for_each_batch(alerts, append_batch, run)
