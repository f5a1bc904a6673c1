"""Per-customer order sequencing and sessionisation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit

from orderlake.functions.money import amount, sum_money
from orderlake.functions.times import micros_between
from orderlake.operators.ordered import with_running_values
from orderlake.operators.sessions import summarise_sessions
from orderlake.schemas import MONEY_TOTAL
from orderlake.sources.tables import read_table


def compute_order_sequence(silver: DataFrame) -> DataFrame:
    """Number each customer's orders and add the time gap, previous product and running spend.

    Orders with a null timestamp are excluded.
    """
    orders = silver.filter(isnotnull("order_ts")).select(
        "order_id",
        "customer_id",
        "product_id",
        "order_ts",
        amount(col("total_amount")).alias("amount"),
    )
    sequenced = with_running_values(
        orders,
        keys=["customer_id"],
        order=["order_ts", "order_id"],
        sums={"order_no": lit(1), "running_spend": col("amount")},
        previous={"previous_ts": "order_ts", "previous_product_id": "product_id"},
    )
    return sequenced.select(
        "order_id",
        "customer_id",
        "order_no",
        micros_between(col("previous_ts"), col("order_ts")).alias("gap_micros"),
        "previous_product_id",
        col("running_spend").cast(MONEY_TOTAL),
    )


def visits(silver: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Compute the order count, distinct products and revenue of each customer session.

    A session ends after a period of inactivity longer than ``gap``.
    """
    return summarise_sessions(
        silver,
        ["customer_id"],
        "order_ts",
        gap,
        count("*").alias("orders"),
        count_distinct("product_id").alias("products"),
        sum_money(amount(col("total_amount"))).alias("revenue"),
    )


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each silver order's position in its customer's order history."""
    return compute_order_sequence(read_table(spark, data_dir, "silver_orders"))


def shopping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group single-product silver orders into shopping sessions."""
    return visits(read_table(spark, data_dir, "silver_orders"))
