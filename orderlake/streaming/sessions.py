"""Incremental sessionization of the order stream, including late-arriving orders.

Event time is bucketed into periods the length of the session gap, so a customer's orders in one
period always share a session. This makes a session's distinct order count additive: +1 per (order,
period) pair and -1 per *link* between consecutive periods of an order that both fall in the
session. The state store tracks each order's periods, so a batch only writes deltas for spans,
counts and links and never reads history. Merging the deltas combines spans into sessions and
applies the links they contain.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampNTZType

from orderlake import scratch
from orderlake.functions.arrays import adjacent_pairs
from orderlake.functions.times import floor_time, interval
from orderlake.operators.frames import stack_rows
from orderlake.orders.silver import parse_timestamped_orders
from orderlake.schemas import make_schema
from orderlake.sources.tables import order_topic
from orderlake.sources.topic import Topic
from orderlake.streaming.folded import MergeOnReadTable
from orderlake.streaming.runner import (
    MicroBatch,
    RunConfig,
    batch_time,
    for_each_batch,
    one_off_run_config,
)

SESSION_GAP = timedelta(minutes=30)
SESSION = make_schema(
    customer_id=StringType(),
    session_start=TimestampNTZType(),
    session_end=TimestampNTZType(),
    orders=LongType(),
)

# For link rows, session_start and session_end are the start times of the two linked periods.
_SESSION_CHANGE = make_schema(SESSION, is_link=BooleanType())
_ORDER_KEY = ["customer_id", "order_id"]


def maintain_sessions(
    spark: SparkSession,
    topic: Topic,
    path: str,
    run: RunConfig,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain sessions per customer. A late order extends or merges sessions within ``gap`` of it."""
    period = floor_time(col("order_ts"), gap)
    orders = parse_timestamped_orders(topic.read(spark), "customer_id").withColumns(
        {"own_period": period, "batch_time": batch_time()}
    )
    # Each order has one state row per period, plus a null-period row that lists all its periods.
    order_periods = orders.withColumn("period", explode(array("own_period", lit(None))))
    state = order_periods.groupBy(*_ORDER_KEY, "period").agg(
        F.min("order_ts").alias("first"),
        F.max("order_ts").alias("last"),
        collect_set("own_period").alias("periods"),
        F.min("batch_time").alias("first_seen"),
    )

    def process_batch(batch: MicroBatch) -> None:
        _table(spark, path, gap).add(
            batch.number, _merge_sessions(gap, _compute_session_changes(batch.rows))
        )

    updates = state.withColumn("is_new", col("first_seen") == batch_time())
    return for_each_batch(updates, process_batch, run)


def read_sessions(
    spark: SparkSession, path: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Read the sessions written by ``maintain_sessions`` with the same gap, including open ones."""
    return (
        _table(spark, path, gap).read().filter(~col("is_link")).select(*SESSION.names)
    )


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the order topic, splitting on over 30 minutes of inactivity, and return the result."""
    path = scratch.new_folder(spark, "sessions")
    maintain_sessions(
        spark, order_topic(data_dir), path, one_off_run_config(spark)
    ).awaitTermination()
    return read_sessions(spark, path)


def _table(spark: SparkSession, path: str, gap: timedelta) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark, f"{path}/sessions", _SESSION_CHANGE, partial(_merge_sessions, gap)
    )


def _compute_session_changes(updates: DataFrame) -> DataFrame:
    """Return a batch's updated spans with their new order counts, plus added and retracted links."""
    period_updates = updates.filter(isnotnull("period"))
    spans = period_updates.groupBy("customer_id", "period").agg(
        F.min("first"), F.max("last"), count_if("is_new"), lit(False)
    )

    multi_period = updates.filter(size("periods") > 1).select(*_ORDER_KEY, "periods")
    new_periods = (
        period_updates.filter("is_new")
        .join(multi_period, _ORDER_KEY, "left_semi")
        .groupBy(*_ORDER_KEY)
    )
    current_periods = sort_array("periods")
    previous_periods = array_except(current_periods, "entered")
    chains = multi_period.join(
        new_periods.agg(collect_list("period").alias("entered")), _ORDER_KEY
    ).select(
        "customer_id",
        stack_rows(
            [
                {"chain": current_periods, "orders": -1},
                {"chain": previous_periods, "orders": 1},
            ]
        ),
    )
    pairs = inline(adjacent_pairs(col("chain")))
    links = chains.select("customer_id", pairs, "orders", lit(True))
    return spans.drop("period").union(links).toDF(*_SESSION_CHANGE.names)


def _merge_sessions(gap: timedelta, changes: DataFrame) -> DataFrame:
    """Merge spans into sessions and apply the links contained in each session.

    Other links stay pending until a session covers both ends. Sessions only grow, so any range of
    batches can be merged independently. The row count per customer is bounded by the time range
    covered, regardless of order volume.
    """
    start = col("session_start")
    end = col("session_end")
    is_link = col("is_link")
    order_count = F.sum("orders").alias("orders")
    net_changes = changes.groupBy("customer_id", start, end, is_link).agg(order_count)
    net_changes = net_changes.filter(~is_link | (col("orders") != 0))

    period = floor_time(start, gap)
    start_window = Window.partitionBy("customer_id").orderBy(
        period, is_link, start, end
    )
    last_order_ts = F.max(when(~is_link, end))
    previous_end = last_order_ts.over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = (start - previous_end <= interval(gap)).eqNullSafe(True)
    with_start_flag = net_changes.withColumn("opens", ~is_link & ~within_gap)
    sessionized = with_start_flag.withColumn(
        "number", count_if("opens").over(start_window)
    )
    within_session = end <= last_order_ts.over(
        Window.partitionBy("customer_id", "number")
    )
    with_pending_flag = sessionized.withColumn(
        "waits", is_link & ~within_session.eqNullSafe(True)
    )

    is_pending = col("waits")
    defines_bounds = is_pending | ~is_link
    pending_link = when(is_pending, struct(start, end))
    merged = with_pending_flag.groupBy(
        "customer_id", "number", is_pending, pending_link
    ).agg(
        F.min(when(defines_bounds, start)).alias("session_start"),
        F.max(when(defines_bounds, end)).alias("session_end"),
        order_count,
    )
    return merged.select(*SESSION.names, is_pending.alias("is_link"))
