"""Audits of the silver layer for issues that validation does not catch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    trim,
    upper,
    when,
)

from orderlake.functions.money import amount, is_finite, sum_money
from orderlake.sources.tables import read_table

# Slightly above the maximum error from rounding to cents.
_TOTAL_TOLERANCE = 0.006


def find_invalid_totals(silver: DataFrame) -> DataFrame:
    """Return the orders whose total is ``missing``, ``not_finite`` or a ``mismatch``."""
    actual = col("total_amount")
    expected = col("unit_price") * col("quantity")
    problem = (
        when(actual.isNull(), "missing")
        .when(~is_finite(actual) | ~is_finite(expected), "not_finite")
        .when(F.abs(actual - expected) > _TOTAL_TOLERANCE, "mismatch")
    )
    checked = silver.select(
        "order_id", problem.alias("problem"), actual, expected.alias("expected_total")
    )
    return checked.filter(isnotnull("problem"))


def compute_date_drift(silver: DataFrame) -> DataFrame:
    """Count the orders per ``order_date`` whose UTC date is earlier, the same or later."""
    day_offset = datediff(col("order_ts").cast("date"), "order_date")
    return silver.groupBy("order_date").agg(
        count("*").alias("orders"),
        count_if(day_offset.isNull()).alias("not_comparable"),
        count_if(day_offset < 0).alias("utc_earlier"),
        count_if(day_offset == 0).alias("utc_same"),
        count_if(day_offset > 0).alias("utc_later"),
    )


def find_unmatched_products(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return order count, revenue and last order date for product ids missing from the catalogue.

    ``listed_as`` is a catalogue id that differs only in case or surrounding spaces. It
    distinguishes a misformatted id from a product that is discontinued or was never listed.
    """
    product_sales = silver.groupBy("product_id").agg(
        count("*").alias("orders"),
        sum_money(amount(col("total_amount"))).alias("revenue"),
        F.max("order_date").alias("last_date"),
    )
    unmatched = product_sales.filter(isnotnull("product_id")).join(
        catalogue, "product_id", "left_anti"
    )
    join_key = upper(trim("product_id")).alias("spelling")
    catalogue_ids = catalogue.groupBy(join_key).agg(
        F.min("product_id").alias("listed_as")
    )
    return (
        unmatched.select("*", join_key)
        .join(catalogue_ids, "spelling", "left")
        .drop("spelling")
    )


def audit_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver orders whose total does not equal unit price times quantity."""
    return find_invalid_totals(read_table(spark, data_dir, "silver_orders"))


def audit_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare silver order dates, which producers write in local time, with their UTC dates."""
    return compute_date_drift(read_table(spark, data_dir, "silver_orders"))


def unlisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products in silver that have no catalogue entry, and therefore no category."""
    catalogue = read_table(spark, data_dir, "product_catalog")
    return find_unmatched_products(
        read_table(spark, data_dir, "silver_orders"), catalogue
    )
