"""Partition-level merges and backfills for the silver table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orderlake import scratch
from orderlake.operators.changes import find_changes, with_action
from orderlake.orders.silver import is_earlier_copy, silver_orders
from orderlake.sources.lake import PartitionedTable, overwrite_layer, silver_table
from orderlake.sources.tables import read_table


def merge_bronze(silver: PartitionedTable, bronze: DataFrame) -> DataFrame:
    """Merge bronze rows into silver, keeping the earliest record per order; return the changes.

    The merge is idempotent, and its result matches a full rebuild from all rows merged so far.
    """
    silver.recover()
    stored = silver.read(silver.partitions_holding(bronze, ["order_id"]))
    changes = find_changes(stored, silver_orders(bronze), ["order_id"], is_earlier_copy)
    changes = scratch.materialize(changes, "changes")
    silver.apply(changes, ["order_id"])
    return changes


def backfill_dates(
    silver: PartitionedTable, bronze: DataFrame, start_date: date, end_date: date
) -> None:
    """Rebuild only the partitions from ``start_date`` to ``end_date`` (inclusive) from bronze.

    To keep orders unique, deduplication runs over all of bronze, and an order already stored in a
    partition outside the range stays there.
    """
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it begins on {start_date}"
        )
    silver.recover()
    in_range = col("order_date").between(start_date, end_date)
    backfill_orders = scratch.materialize(
        silver_orders(bronze).filter(in_range), "restated"
    )
    partitions = [
        str(start_date + timedelta(days=offset))
        for offset in range((end_date - start_date).days + 1)
    ]
    out_of_range_orders = silver.read(
        set(silver.partitions_holding(backfill_orders, ["order_id"])) - set(partitions)
    )
    silver.rewrite(
        partitions, backfill_orders.join(out_of_range_orders, "order_id", "left_anti")
    )


def create_scratch_copy(silver: DataFrame) -> PartitionedTable:
    """Copy silver to a date-partitioned scratch table, for jobs that must not modify their input."""
    path = scratch.new_folder(silver.sparkSession, "silver")
    overwrite_layer(silver, path, "order_date")
    return silver_table(silver.sparkSession, path)


def merge_bronze_into_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bronze table into a copy of silver; return it with each order's ``action``."""
    silver = create_scratch_copy(read_table(spark, data_dir, "silver_orders"))
    changes = merge_bronze(silver, read_table(spark, data_dir, "bronze_orders"))
    return with_action(
        silver.read(), changes, ["order_id"], replaced="replaced", untouched="kept"
    )


def backfill_silver_dates(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2026, 4, 27),
    end_date: date = date(2026, 5, 3),
) -> DataFrame:
    """Backfill a date range in a copy of silver, and return its row count and units per date."""
    silver = create_scratch_copy(read_table(spark, data_dir, "silver_orders"))
    backfill_dates(
        silver, read_table(spark, data_dir, "bronze_orders"), start_date, end_date
    )
    by_date = silver.read().groupBy("order_date")
    return by_date.agg(count("*").alias("row_count"), F.sum("quantity").alias("units"))
