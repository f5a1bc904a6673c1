"""Approximate reports that use sketches and sampling to trade a bounded error for lower cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DateType, LongType, StringType

from orderlake import scratch
from orderlake.functions.calendar import month_start
from orderlake.functions.money import is_finite
from orderlake.operators.sampling import stratified_sample
from orderlake.orders.catalogue import categorise
from orderlake.schemas import make_schema
from orderlake.sources.lake import overwrite_layer, scan_layer
from orderlake.sources.tables import read_table

BUYER_SKETCH = make_schema(
    category=StringType(), order_date=DateType(), orders=LongType(), buyers=BinaryType()
)

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def buyer_sketches(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute the exact order count and a mergeable HLL sketch of buyers per category and date."""
    orders = categorise(silver, catalogue).filter(isnotnull("order_date"))
    # Hash the IDs first: the sketch ignores empty strings, which are valid customer IDs.
    buyer_sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_BITS)
    by_day = orders.groupBy("category", "order_date")
    return by_day.agg(count("*").alias("orders"), buyer_sketch.alias("buyers"))


def merge_buyer_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up order counts and estimated distinct buyers per category and month.

    Rows with a null ``month_start`` hold each category's all-time totals.
    """
    period = explode(array(month_start("order_date"), lit(None)))
    by_period = sketches.withColumn("month_start", period).groupBy(
        "category", "month_start"
    )
    return by_period.agg(
        F.sum("orders").alias("orders"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers"),
    )


def order_value_quantiles(silver: DataFrame) -> DataFrame:
    """Compute the count and approximate p50, p90 and p99 of finite order totals per month."""
    orders = silver.filter(isnotnull("order_date") & is_finite(col("total_amount")))
    quantiles = percentile_approx(
        "total_amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return orders.groupBy(month_start("order_date").alias("month_start")).agg(
        count("*").alias("orders"),
        *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily buyer sketches from silver and merge them into monthly and all-time estimates."""
    silver = read_table(spark, data_dir, "silver_orders")
    path = scratch.new_folder(spark, "buyer-sketches")
    overwrite_layer(
        buyer_sketches(silver, read_table(spark, data_dir, "product_catalog")), path
    )
    return merge_buyer_sketches(scan_layer(spark, path, BUYER_SKETCH))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quantiles of silver order values per month."""
    return order_value_quantiles(read_table(spark, data_dir, "silver_orders"))


def stratified_order_sample(
    spark: SparkSession, data_dir: str, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Return a deterministic audit sample stratified by product category, with sampling weights."""
    silver = read_table(spark, data_dir, "silver_orders")
    orders = categorise(silver, read_table(spark, data_dir, "product_catalog"))
    projected = orders.select("order_id", "category", "total_amount")
    return stratified_sample(projected, ["category"], "order_id", one_in, seed)
