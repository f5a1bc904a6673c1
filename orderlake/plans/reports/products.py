"""Product reports on the star schema: best sellers, ABC classes and order value percentiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit, when

from orderlake import scratch
from orderlake.functions.counts import sum_or_zero
from orderlake.functions.money import sum_money
from orderlake.operators.dedup import top_per_group
from orderlake.operators.ordered import (
    exact_percentiles,
    with_running_values,
    value_frequencies,
)
from orderlake.orders.catalogue import join_catalogue
from orderlake.orders.star import StarSchema, aggregate_sales_by_dimension
from orderlake.schemas import MONEY_TOTAL
from orderlake.sources.tables import read_table, read_warehouse

# A product qualifies for a class if higher-ranked products total under this percentage of revenue.
_ABC_THRESHOLDS = {"A": 80, "B": 95}


def best_sellers(star: StarSchema, catalogue: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by revenue per month and category, across all their prices."""
    monthly = (
        aggregate_sales_by_dimension(star, "product_id", "month_start")
        .dropna(subset=["month_start", "product_id"])
        .groupBy("month_start", "product_id")
        .agg(sum_money("revenue").alias("revenue"), sum_or_zero("units").alias("units"))
    )
    group_cols = ["month_start", "category"]
    order_by = [desc("revenue"), "product_id"]
    top_products = top_per_group(
        join_catalogue(monthly, catalogue, "category"), group_cols, order_by, top_n
    )
    return top_products.select(*group_cols, "place", "product_id", "revenue", "units")


def assign_abc_classes(star: StarSchema) -> DataFrame:
    """Rank products with positive revenue, highest first, and assign A, B or C by cumulative share."""
    product_sales = aggregate_sales_by_dimension(star, "product_id").filter(
        isnotnull("product_id")
    )
    revenue = col("revenue")
    product_revenue = product_sales.groupBy("product_id").agg(
        sum_money(revenue).alias("revenue")
    )
    product_revenue, metrics = scratch.materialize_with_metrics(
        product_revenue.filter(revenue > 0), "product-revenue", total=sum_money(revenue)
    )
    ranked = with_running_values(
        product_revenue.withColumn("descending", -revenue),
        keys=[],
        order=["descending", "product_id"],
        sums={"place": lit(1), "cumulative_revenue": revenue},
    )
    cumulative = col("cumulative_revenue").cast(MONEY_TOTAL)
    class_exprs = [
        when((cumulative - revenue) * 100 < lit(metrics["total"]) * percent, name)
        for name, percent in _ABC_THRESHOLDS.items()
    ]
    abc_class = coalesce(*class_exprs, lit("C")).alias("abc_class")
    return ranked.select("product_id", revenue, "place", cumulative, abc_class)


def compute_order_value_percentiles(star: StarSchema) -> DataFrame:
    """Compute the count and exact p50 and p95 of non-null order totals per product."""
    product_sales = aggregate_sales_by_dimension(
        star, "product_id", "total_amount"
    ).filter(isnotnull("product_id"))
    frequencies = value_frequencies(
        product_sales, ["product_id"], "total_amount", weight="orders"
    )
    report = exact_percentiles(
        frequencies, ["product_id"], "total_amount", {"p50": 50, "p95": 95}
    )
    return report.withColumnRenamed("row_count", "orders")


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five best-selling products per category and month in the warehouse."""
    catalogue = read_table(spark, data_dir, "product_catalog")
    return best_sellers(read_warehouse(spark, data_dir), catalogue)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ABC classification of warehouse products by cumulative revenue share."""
    return assign_abc_classes(read_warehouse(spark, data_dir))


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median and 95th percentile order value for each product in the warehouse."""
    return compute_order_value_percentiles(read_warehouse(spark, data_dir))
