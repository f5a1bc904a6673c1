"""Audit of pending checkouts, to detect data loss that would otherwise surface only downstream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from orderlake.functions.money import sum_money
from orderlake.operators.rules import first_failed_rule
from orderlake.orders.checkout import price_checkouts
from orderlake.orders.silver import order_validation_rules, parse_order_ts
from orderlake.sources.tables import read_table


def summarize_checkout_outcomes(
    checkouts: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Aggregate order count and value by date and expected outcome (``fate``) if published now.

    Orders for an ``unlisted`` product are never published, those failing validation stay in bronze,
    and those with ``no_time`` stay in silver. The rest become a ``sale``. Duplicates count once.
    """
    orders = parse_order_ts(
        price_checkouts(checkouts.distinct(), catalogue, keep_unlisted=True)
    )
    rules = {
        "unlisted": isnotnull("unit_price"),
        **order_validation_rules(),
        "no_time": isnotnull("order_ts"),
    }
    order_date = col("order_ts").cast("date").alias("order_date")
    outcome = coalesce(first_failed_rule(rules), lit("sale")).alias("fate")
    return orders.groupBy(order_date, outcome).agg(
        count("*").alias("orders"), sum_money("total_amount").alias("value")
    )


def audit_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many pending checkouts will become sales, and where the rest will be dropped."""
    catalogue = read_table(spark, data_dir, "product_catalog")
    return summarize_checkout_outcomes(
        read_table(spark, data_dir, "checkouts"), catalogue
    )
