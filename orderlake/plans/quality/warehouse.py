"""Warehouse constraint checks and reconciliation against the silver layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, count, lit, struct, when

from orderlake.functions.money import sum_money
from orderlake.operators import constraints
from orderlake.operators.dimensions import distinct_members
from orderlake.orders.star import (
    DIMENSIONS,
    FACT_TABLE,
    SPECS,
    StarSchema,
    is_sale,
    sales,
    typed_sales,
)
from orderlake.schemas import ORDER, SILVER
from orderlake.sources.tables import (
    WAREHOUSE_COLUMNS,
    WAREHOUSE_PREFIX,
    read_table,
    read_warehouse,
)


def reconcile(silver: DataFrame, star: StarSchema) -> DataFrame:
    """Compare silver with a star schema by order ID and aggregate by date and ``status``.

    An order's status is ``only_silver``, ``only_warehouse``, ``equal`` or ``different``.
    """
    order_struct = struct(*(name for name in SILVER.names if name != "order_id"))
    silver_orders = typed_sales(silver).select("order_id", order_struct.alias("silver"))
    facts = sales(star, *ORDER.names, "date").withColumnRenamed("date", "order_date")
    warehouse_orders = facts.select("order_id", order_struct.alias("warehouse"))
    left, right = col("silver"), col("warehouse")
    status = (
        when(right.isNull(), "only_silver")
        .when(left.isNull(), "only_warehouse")
        .when(left.eqNullSafe(right), "equal")
        .otherwise("different")
    )
    return (
        silver_orders.join(warehouse_orders, "order_id", "full")
        .groupBy(
            coalesce(left, right)["order_date"].alias("order_date"),
            status.alias("status"),
        )
        .agg(
            count("*").alias("orders"),
            sum_money(left["total_amount"]).alias("silver_total"),
            sum_money(right["total_amount"]).alias("warehouse_total"),
        )
    )


def reconcile_silver_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the silver table with the warehouse and report the results per date."""
    return reconcile(
        read_table(spark, data_dir, "silver_orders"), read_warehouse(spark, data_dir)
    )


def check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver values that would not fit their warehouse columns, as a pre-load check."""
    silver = read_table(spark, data_dir, "silver_orders")
    members = {
        dimension.name: distinct_members(silver, dimension) for dimension in DIMENSIONS
    }
    return constraints.check_bounds(
        {**members, FACT_TABLE: silver.filter(is_sale())}, SPECS
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in the warehouse's primary keys and required columns."""
    return _to_physical_names(
        constraints.check_not_null(read_warehouse(spark, data_dir), SPECS)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate values in the warehouse's primary keys and unique columns."""
    return _to_physical_names(
        constraints.check_unique(read_warehouse(spark, data_dir), SPECS)
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse fact rows whose foreign keys have no matching dimension row."""
    return constraints.check_references(read_warehouse(spark, data_dir), SPECS).drop(
        "table_name"
    )


def _to_physical_names(report: DataFrame) -> DataFrame:
    """Map tables and columns to their names in the data directory so findings can be looked up."""
    prefixed = report.withColumn(
        "table_name", concat(lit(WAREHOUSE_PREFIX), "table_name")
    )
    return prefixed.replace(WAREHOUSE_COLUMNS, subset=["column_name"])
