"""Audits of the bronze layer: profiling, rejected rows, duplicates and key skew."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, dense_rank, when
from pyspark.sql.types import StringType

from orderlake import scratch
from orderlake.functions.counts import sum_or_zero
from orderlake.operators.inspection import preview_layer, profile_columns
from orderlake.operators.rules import all_failed_rules, apply_rules, passes
from orderlake.operators.skew import heavy_hitters, separate_hot_groups
from orderlake.orders.silver import order_validation_rules, silver_orders
from orderlake.orders.star import is_sale
from orderlake.schemas import BRONZE, ORDER, make_schema
from orderlake.sources.lake import overwrite_layer, scan_layer
from orderlake.sources.tables import read_table

REJECTED_ORDER = make_schema(BRONZE, reasons=StringType())


def quarantine_rejects(bronze: DataFrame, quarantine_path: str) -> int:
    """Overwrite the quarantine with invalid rows and their failed rules; return the row count."""
    rules = order_validation_rules()
    rejected = bronze.filter(~passes(rules)).withColumn(
        "reasons", all_failed_rules(rules)
    )
    return overwrite_layer(rejected.hint("rebalance"), quarantine_path)


def count_row_outcomes(bronze: DataFrame) -> DataFrame:
    """Count rows per date that are rejected, dropped as duplicates, silver-only or loaded."""
    bronze_counts = bronze.groupBy("order_date").agg(
        count("*").alias("bronze_rows"),
        count_if(~passes(order_validation_rules())).alias("rejected"),
    )
    silver_counts = (
        silver_orders(bronze)
        .groupBy("order_date")
        .agg(
            count_if(~is_sale()).alias("silver_only"),
            count_if(is_sale()).alias("fact_rows"),
        )
    )
    total, rejected, silver_only, loaded = (
        sum_or_zero(name)
        for name in ("bronze_rows", "rejected", "silver_only", "fact_rows")
    )
    by_date = bronze_counts.unionByName(
        silver_counts, allowMissingColumns=True
    ).groupBy("order_date")
    return by_date.agg(
        total.alias("bronze_rows"),
        rejected.alias("rejected"),
        (total - rejected - silver_only - loaded).alias("duplicates"),
        silver_only.alias("silver_only"),
        loaded.alias("fact_rows"),
    )


def find_conflicting_duplicates(bronze: DataFrame) -> DataFrame:
    """Return orders whose valid duplicates conflict, with the names of the ``differing`` fields.

    Regular keys need a single shuffle by order id. A hot key has too many rows for one task,
    so an extra shuffle first pre-aggregates it to its distinct versions.
    """
    fields = [name for name in ORDER.names if name != "order_id"]

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    def aggregate_duplicates(
        df: DataFrame, row_count: Column, version_count: Column
    ) -> DataFrame:
        return df.groupBy("order_id").agg(
            row_count.alias("copies"),
            version_count.cast("long").alias("versions"),
            concat_ws(",", *(when(has_conflict(name), name) for name in fields)).alias(
                "differing"
            ),
        )

    regular_rows, hot_rows = separate_hot_groups(
        apply_rules(bronze, order_validation_rules()), ["order_id"]
    )
    version_window = Window.partitionBy("order_id").orderBy(*fields)
    full_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = regular_rows.withColumns(
        {
            "version": dense_rank().over(version_window),
            "copies": count("*").over(full_window),
        }
    )
    regular_orders = aggregate_duplicates(
        ranked.filter(col("copies") > 1), count("*"), F.max("version")
    )
    hot_orders = aggregate_duplicates(
        hot_rows.groupBy(*ORDER.names).count(), F.sum("count"), count("*")
    )
    return regular_orders.unionByName(hot_orders).filter(col("versions") > 1)


def inspect_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five bronze rows with the total row count, to check that the layer is readable."""
    return preview_layer(
        read_table(spark, data_dir, "bronze_orders"), total="bronze_rows"
    )


def profile_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's null count, distinct count, top value frequency and maximum length."""
    return profile_columns(read_table(spark, data_dir, "bronze_orders"))


def quarantine_rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid bronze rows with their rejection reasons, and return them."""
    path = scratch.new_folder(spark, "quarantine")
    quarantine_rejects(read_table(spark, data_dir, "bronze_orders"), path)
    return scan_layer(spark, path, REJECTED_ORDER)


def bronze_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze row counts with their downstream outcomes, per order date."""
    return count_row_outcomes(read_table(spark, data_dir, "bronze_orders"))


def conflicting_order_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose reported values depend on which row deduplication keeps."""
    return find_conflicting_duplicates(read_table(spark, data_dir, "bronze_orders"))


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the order, customer and product ids frequent enough in bronze to skew a shuffle."""
    bronze = read_table(spark, data_dir, "bronze_orders")
    hot_keys = heavy_hitters(
        bronze, ["order_id", "customer_id", "product_id"], min_share
    )
    return hot_keys.toDF("column_name", "key_value", "estimated_rows")
