"""Month-over-month revenue bridge, split into volume, price and product assortment effects."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    nullifzero,
    when,
)

from orderlake.functions.money import sum_money
from orderlake.operators.frames import named
from orderlake.orders.catalogue import join_catalogue
from orderlake.orders.star import StarSchema, aggregate_sales_by_dimension
from orderlake.schemas import MONEY_TOTAL
from orderlake.sources.tables import read_table, read_warehouse


def compute_monthly_revenue_bridge(star: StarSchema, catalogue: DataFrame) -> DataFrame:
    """Split the change from ``previous_revenue`` into four additive effects per category and month.

    ``entered`` and ``exited`` cover products sold in only one of the two months. For the others,
    ``volume`` is the change in units times the previous month's mean price, truncated to whole
    cents per product, and ``price`` is the residual. Months with no fact rows are omitted because
    they indicate data that has not been loaded rather than zero sales.
    """
    revenue = col("revenue")
    prev_revenue = col("revenue_before")
    prev_units = nullifzero("units_before")
    volume_cents = call_function(
        "div", prev_revenue * 100 * (col("units") - prev_units), prev_units
    )
    volume_effect = sum_money(volume_cents * Decimal("0.01"))
    effects = {
        "previous_revenue": sum_money(prev_revenue),
        "volume": volume_effect,
        "price": (sum_money(revenue - prev_revenue) - volume_effect).cast(MONEY_TOTAL),
        "entered": sum_money(when(prev_revenue.isNull(), revenue)),
        "exited": sum_money(when(revenue.isNull(), -prev_revenue)),
        "revenue": sum_money(revenue),
    }
    products = join_catalogue(_pair_with_previous_month(star), catalogue, "category")
    active_count = count(revenue).alias("selling")
    bridge = products.groupBy("category", "month_start").agg(
        *named(effects), active_count
    )
    is_month_loaded = F.max("selling").over(Window.partitionBy("month_start")) > 0
    return (
        bridge.withColumn("loaded", is_month_loaded)
        .filter("loaded")
        .drop("selling", "loaded")
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly revenue bridge for each category in the warehouse."""
    catalogue = read_table(spark, data_dir, "product_catalog")
    return compute_monthly_revenue_bridge(read_warehouse(spark, data_dir), catalogue)


def _pair_with_previous_month(star: StarSchema) -> DataFrame:
    """Return current and previous month units and revenue per product, null if it had no sales."""
    monthly = aggregate_sales_by_dimension(star, "product_id", "month_start").filter(
        isnotnull("month_start")
    )
    lagged = monthly.withColumn("lag", explode(lit([0, 1])))
    measures = {
        f"{name}{suffix}": F.sum(when(col("lag") == lag, coalesce(name, lit(0))))
        for name in ("units", "revenue")
        for lag, suffix in enumerate(("", "_before"))
    }
    month = add_months("month_start", "lag").alias("month_start")
    return lagged.groupBy("product_id", month).agg(*named(measures))
