"""Product catalogue lookups and modal prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from orderlake.operators.skew import lookup


def join_catalogue(df: DataFrame, catalogue: DataFrame, *columns: str) -> DataFrame:
    """Left join catalogue ``columns`` on ``product_id``. Assumes few rows per product."""
    return df.join(catalogue.select("product_id", *columns), "product_id", "left")


def categorise(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``category`` to order-level rows, handling skew from best-selling products."""
    categories = catalogue.select("product_id", "category")
    return lookup(orders, categories, ["product_id"], spread_by="order_id")


def daily_category_orders(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count ``orders`` per category and date, excluding rows where either is null."""
    categorised = categorise(silver, catalogue).dropna(
        subset=["category", "order_date"]
    )
    return categorised.groupBy("category", "order_date").agg(count("*").alias("orders"))


def get_modal_prices(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's order count (``orders``) and modal price (``usual_price``).

    The modal price is the most frequent ``unit_price``; ties go to the highest price.
    """
    price_counts = orders.groupBy(*keys, "unit_price").count()
    return price_counts.groupBy(*keys).agg(
        F.sum("count").alias("orders"),
        F.max(struct("count", "unit_price"))["unit_price"].alias("usual_price"),
    )
