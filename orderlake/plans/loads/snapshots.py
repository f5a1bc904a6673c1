"""Periodic snapshot fact table with month-end metrics for each customer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from orderlake import scratch
from orderlake.functions.calendar import month_index
from orderlake.functions.money import sum_money
from orderlake.orders.star import StarSchema, aggregate_sales_by_dimension
from orderlake.schemas import MONEY_TOTAL
from orderlake.sources.lake import overwrite_layer, scan_layer
from orderlake.sources.tables import read_warehouse


def build_monthly_customer_snapshot(
    star: StarSchema, start: date, end: date
) -> DataFrame:
    """Build one row per customer and month since first purchase, from ``start`` through ``end``.

    Months without orders are included, so finding customers inactive for three months as of March
    reads one partition instead of scanning all sales. The range is explicit rather than inferred,
    since one bad timestamp could add years of rows for every customer. Orders before the range
    count towards lifetime totals; orders after it are excluded.
    """
    month = month_index("month_start")
    start_index = month_index(lit(start))
    end_index = month_index(lit(end)) + 1
    monthly_sales = (
        aggregate_sales_by_dimension(star, "customer_id", "month_start")
        .dropna(subset=["customer_id", "month_start"])
        .groupBy("customer_id", "month_start")
        .agg(F.sum("orders").alias("orders"), sum_money("revenue").alias("revenue"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    running_totals = monthly_sales.withColumns(
        {
            "lifetime_orders": F.sum("orders").over(customer_window),
            "lifetime_revenue": F.sum("revenue").over(customer_window),
            "least_idle": greatest(start_index - month, lit(0)),
            "most_idle": least(lead(month).over(customer_window), end_index)
            - month
            - 1,
        }
    )
    idle_months = col("idle_months")
    in_range = running_totals.filter(col("least_idle") <= col("most_idle"))
    gap_filled = in_range.withColumn(
        "idle_months", explode(sequence("least_idle", "most_idle"))
    )
    return gap_filled.select(
        "customer_id",
        add_months("month_start", idle_months).alias("month_start"),
        when(idle_months == 0, col("orders")).otherwise(0).alias("orders"),
        when(idle_months == 0, col("revenue"))
        .otherwise(0)
        .cast(MONEY_TOTAL)
        .alias("revenue"),
        "lifetime_orders",
        "lifetime_revenue",
        idle_months,
    )


def rebuild_snapshot(star: StarSchema, path: str, start: date, end: date) -> DataFrame:
    """Overwrite ``path`` with the customer snapshot, partitioned by month, and read it back."""
    snapshot = build_monthly_customer_snapshot(star, start, end)
    overwrite_layer(snapshot, path, "month_start")
    return scan_layer(snapshot.sparkSession, path, snapshot.schema)


def build_customer_snapshot(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 1),
    end: date = date(2025, 5, 1),
) -> DataFrame:
    """Write the warehouse's customer snapshot for the given months and read it back."""
    path = scratch.new_folder(spark, "snapshot")
    return rebuild_snapshot(read_warehouse(spark, data_dir), path, start, end)
