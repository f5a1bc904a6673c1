"""Detect likely stock-outs from unexpectedly long gaps in a product's sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, when

from orderlake import scratch
from orderlake.operators.ordered import with_running_values
from orderlake.operators.skew import lookup
from orderlake.orders.star import is_sale
from orderlake.sources.tables import read_table


def detect_sales_gaps(silver: DataFrame, min_expected: float = 6.0) -> DataFrame:
    """Return gaps in a product's sales during which at least ``min_expected`` orders were expected.

    Gaps are measured in shop-wide orders rather than days, so closures cause no false positives and
    high-volume days carry more weight. Expected orders are based on the product's share of all
    orders from its first sale to its last. About one gap in ``exp(min_expected)`` is that long by chance.

    An ongoing gap has a null ``sold_again``. Its share is computed up to the shop's latest order,
    so that a product that sold only once or twice is not flagged indefinitely.
    """
    daily_sales = silver.filter(is_sale()).groupBy("product_id", "order_date").count()
    daily_sales = scratch.materialize(daily_sales, "product-days")
    daily_totals = daily_sales.groupBy("order_date").agg(F.sum("count").alias("on_day"))
    running_totals = with_running_values(
        daily_totals, [], ["order_date"], sums={"at_close": col("on_day")}
    )
    running_totals, metrics = scratch.materialize_with_metrics(
        running_totals, "clock", now=F.max("at_close")
    )
    sales_with_totals = lookup(
        daily_sales, running_totals, ["order_date"], spread_by="product_id"
    )

    product_window = Window.partitionBy("product_id")
    date_window = product_window.orderBy("order_date")
    opening_total = col("at_close") - col("on_day")
    next_opening_total = lead(opening_total).over(date_window)
    end_total = when(next_opening_total.isNull(), metrics["now"]).otherwise(
        F.max("at_close").over(product_window)
    )
    order_share = F.sum("count").over(product_window) / (
        end_total - F.min(opening_total).over(product_window)
    )
    gaps = sales_with_totals.select(
        "product_id",
        col("order_date").alias("last_sold"),
        lead("order_date").over(date_window).alias("sold_again"),
        (
            order_share * (coalesce(next_opening_total, end_total) - col("at_close"))
        ).alias("expected_orders"),
    )
    return gaps.filter(col("expected_orders") >= min_expected)


def product_sales_droughts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unusually long sales gaps per product in silver, with estimated lost orders."""
    return detect_sales_gaps(read_table(spark, data_dir, "silver_orders"))
