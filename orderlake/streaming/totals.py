"""Running sales totals, deduplicated to the first valid message per order.

Each batch appends its orders to a ledger and adds them to the stored totals. If an earlier message
arrives for an order that is already recorded, the old entry is retracted by appending its negation.
Only retractions require reading history, and only from the ledger buckets of the superseded orders.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, explode, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampNTZType

from orderlake import scratch
from orderlake.functions.keys import hash_bucket
from orderlake.functions.money import amount, sum_money
from orderlake.functions.times import floor_time
from orderlake.operators.dedup import top_per_group
from orderlake.orders.catalogue import categorise
from orderlake.orders.silver import ARRIVAL_COLUMNS, parse_valid_messages
from orderlake.schemas import MONEY_TOTAL, make_schema
from orderlake.sources.tables import order_topic, read_table
from orderlake.sources.topic import Topic
from orderlake.streaming.folded import MergeOnReadTable
from orderlake.streaming.runner import (
    MicroBatch,
    RunConfig,
    for_each_batch,
    one_off_run_config,
)
from orderlake.streaming.winners import select_winning_messages

_MEASURES = {"orders": LongType(), "units": LongType(), "revenue": MONEY_TOTAL}

HOURLY_SALES = make_schema(
    hour_start=TimestampNTZType(), category=StringType(), **_MEASURES
)
CUSTOMER_TOTALS = make_schema(
    customer_id=StringType(), **_MEASURES, last_order_ts=TimestampNTZType()
)

# When ``restated`` is true, ``last_order_ts`` overrides the values from all earlier batches.
_CUSTOMER_CHANGE = make_schema(
    CUSTOMER_TOTALS, restated=BooleanType(), batch=LongType(), bucket=LongType()
)
_NUM_BUCKETS = 1024


def maintain_hourly_sales(
    spark: SparkSession, topic: Topic, path: str, run: RunConfig, catalogue: DataFrame
) -> StreamingQuery:
    """Maintain order count, units and revenue per product category and UTC hour of order time."""
    hour_start = floor_time(col("order_ts"), timedelta(hours=1))

    def process_batch(batch: MicroBatch) -> None:
        entries = _write_ledger_entries(
            path, categorise(batch.rows, catalogue), batch.number
        )
        hourly_entries = entries.filter(isnotnull("order_ts")).withColumn(
            "hour_start", hour_start
        )
        _hourly_table(spark, path).add(
            batch.number, _merge_hourly_changes(hourly_entries)
        )

    winners = _deduplicate_messages(
        topic.read(spark), "product_id", bucket_by="order_id"
    )
    return for_each_batch(winners, process_batch, run)


def maintain_customer_totals(
    spark: SparkSession, topic: Topic, path: str, run: RunConfig
) -> StreamingQuery:
    """Maintain order count, units, revenue and latest order timestamp per customer."""

    def process_batch(batch: MicroBatch) -> None:
        entries = _write_ledger_entries(path, batch.rows, batch.number)
        changes = entries.groupBy("customer_id", "bucket", "batch").agg(
            *_sum_measures(),
            F.max("order_ts").alias("last_order_ts"),
            lit(False).alias("restated"),
        )
        if not entries.filter(col("orders") < 0).isEmpty():
            changes = _recompute_last_order_ts(path, changes, entries, batch.number)
        _customer_table(spark, path).add(batch.number, changes)

    winners = _deduplicate_messages(
        topic.read(spark), "customer_id", bucket_by="customer_id"
    )
    return for_each_batch(winners, process_batch, run)


def read_hourly_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by ``maintain_hourly_sales``."""
    return _hourly_table(spark, path).read().filter(col("orders") > 0)


def read_customer_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by ``maintain_customer_totals``."""
    customers = _customer_table(spark, path).read()
    return customers.filter(col("orders") > 0).select(*CUSTOMER_TOTALS.names)


def stream_hourly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into hourly sales by category and return them."""
    path = scratch.new_folder(spark, "hourly-sales")
    run = one_off_run_config(spark)
    catalogue = read_table(spark, data_dir, "product_catalog")
    maintain_hourly_sales(
        spark, order_topic(data_dir), path, run, catalogue
    ).awaitTermination()
    return read_hourly_sales(spark, path)


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into running totals per customer and return them."""
    path = scratch.new_folder(spark, "customer-totals")
    run = one_off_run_config(spark)
    maintain_customer_totals(spark, order_topic(data_dir), path, run).awaitTermination()
    return read_customer_totals(spark, path)


def _deduplicate_messages(
    messages: DataFrame, group_col: str, bucket_by: str
) -> DataFrame:
    """Return the first valid message per order, keeping only the required columns in state."""
    orders = parse_valid_messages(messages).select(
        *ARRIVAL_COLUMNS,
        "order_id",
        "order_ts",
        group_col,
        col("quantity").alias("units"),
        amount(col("total_amount")).alias("revenue"),
        hash_bucket(_NUM_BUCKETS, bucket_by).alias("bucket"),
    )
    return select_winning_messages(orders, F.min, col("bucket"))


def _hourly_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark, f"{path}/totals", HOURLY_SALES, _merge_hourly_changes
    )


def _customer_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark, f"{path}/totals", _CUSTOMER_CHANGE, _merge_customer_changes, ["bucket"]
    )


def _ledger_table(path: str, entries: DataFrame) -> MergeOnReadTable:
    """Return the ledger table with the schema of ``entries``. Merging only compacts its files."""
    spark = entries.sparkSession
    cluster_cols = ["bucket", "batch_time"]
    return MergeOnReadTable(
        spark, f"{path}/ledger", entries.schema, lambda df: df, cluster_cols
    )


def _sum_measures() -> list[Column]:
    counts = [F.sum(name).alias(name) for name in ("orders", "units")]
    return [*counts, sum_money("revenue").alias("revenue")]


def _merge_hourly_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("hour_start", "category").agg(*_sum_measures())


def _merge_customer_changes(changes: DataFrame) -> DataFrame:
    """Merge changes per customer. Each stored directory has at most one row per customer."""
    batch = col("batch")
    restated_batch = when(col("restated"), batch).otherwise(0)
    is_current = batch >= F.max(restated_batch).over(Window.partitionBy("customer_id"))
    current = changes.withColumn(
        "last_order_ts", when(is_current, col("last_order_ts"))
    )
    max_aggs = (
        F.max(name).alias(name) for name in ("last_order_ts", "restated", "batch")
    )
    return current.groupBy("customer_id", "bucket").agg(*_sum_measures(), *max_aggs)


def _write_ledger_entries(path: str, winners: DataFrame, batch_id: int) -> DataFrame:
    """Write and return a batch's winning messages, plus retractions of the entries they supersede.

    Ledger history is read only for superseded orders, and only back to when they were first seen.
    """
    batch = lit(batch_id).cast("long")
    entries = winners.drop("supersedes", "first_seen", "places")
    entries = entries.withColumns({"orders": lit(1), "batch": batch})
    ledger = _ledger_table(path, entries)
    superseding = winners.filter("supersedes")
    if not superseding.isEmpty():
        order_buckets = superseding.select(
            "first_seen", explode("places").alias("bucket")
        )
        min_first_seen, buckets = order_buckets.agg(
            F.min("first_seen"), collect_set("bucket")
        ).first()
        recent_entries = ledger.read_clusters(batch_id - 1, buckets).filter(
            col("batch_time") >= min_first_seen
        )
        prior_entries = recent_entries.filter(col("orders") == 1).join(
            superseding, "order_id", "left_semi"
        )
        superseded = top_per_group(
            prior_entries, ["order_id"], [desc("batch")], 1
        ).drop("place")
        negated_measures = {name: -col(name) for name in _MEASURES}
        entries = entries.unionByName(
            superseded.withColumns({**negated_measures, "batch": batch})
        )
    return ledger.add(batch_id, entries).filter(col("batch") == batch_id)


def _recompute_last_order_ts(
    path: str, changes: DataFrame, entries: DataFrame, batch_id: int
) -> DataFrame:
    """Recompute ``last_order_ts`` from the ledger for customers whose latest order was retracted.

    Unlike a sum, a maximum cannot be corrected by adding a negated entry.
    """

    def count_net_orders(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id", "bucket", "order_ts").agg(
            F.sum("orders").alias("net")
        )

    def materialize_with_buckets(df: DataFrame) -> tuple[DataFrame, list[int]]:
        df = scratch.materialize(df, "losses")
        return df, df.agg(collect_set("bucket")).first()[0]

    retractions = (
        count_net_orders(entries)
        .filter(col("net") < 0)
        .groupBy("customer_id", "bucket")
    )
    retractions, buckets = materialize_with_buckets(
        retractions.agg(F.max("order_ts").alias("last_order_ts"))
    )
    stored_totals = _customer_table(entries.sparkSession, path).read_clusters(
        batch_id - 1, buckets
    )
    affected, buckets = materialize_with_buckets(
        retractions.join(stored_totals, retractions.columns, "left_semi")
    )
    if not buckets:
        return changes
    ledger = _ledger_table(path, entries).read_clusters(batch_id, buckets)
    active_ts = when(col("net") > 0, col("order_ts"))
    by_customer = count_net_orders(
        ledger.join(affected, "customer_id", "left_semi")
    ).groupBy("customer_id")
    recomputed = by_customer.agg(
        F.max(active_ts).alias("standing_ts"), lit(True).alias("lost")
    )
    is_restated = isnotnull("lost")
    last_order_ts = when(is_restated, col("standing_ts")).otherwise(
        col("last_order_ts")
    )
    joined = changes.join(recomputed, "customer_id", "left")
    return joined.withColumns({"last_order_ts": last_order_ts, "restated": is_restated})
