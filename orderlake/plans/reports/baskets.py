"""Market basket analysis. A basket is the set of products one customer orders on one date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, size

from orderlake.operators.baskets import Baskets
from orderlake.operators.graph import connected_components
from orderlake.orders.star import is_sale
from orderlake.sources.tables import read_table


def build_daily_baskets(silver: DataFrame) -> Baskets:
    """Build a basket of distinct products for each customer and date."""
    return Baskets(
        silver.filter(is_sale()), ["customer_id", "order_date"], "product_id"
    )


def compute_product_affinities(silver: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least ``min_baskets`` baskets."""
    baskets = build_daily_baskets(silver)
    count_ab, count_a, count_b = (
        col(n).cast("double") for n in ("baskets", "baskets_a", "baskets_b")
    )
    return baskets.frequent_pairs(min_baskets).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        "baskets",
        (count_ab / count_a).alias("confidence_ab"),
        (count_ab / count_b).alias("confidence_ba"),
        (count_ab * baskets.count / (count_a * count_b)).alias("lift"),
    )


def find_frequent_bundles(
    silver: DataFrame,
    max_size: int = 4,
    min_baskets: int = 3,
    support_denominator: int = 5000,
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` products.

    An itemset must appear in at least ``min_baskets`` baskets and have a support of at least
    ``1 / support_denominator``.
    """
    baskets = build_daily_baskets(silver)
    min_count = max(
        min_baskets, (baskets.count + support_denominator - 1) // support_denominator
    )
    return baskets.frequent_sets(min_count, max_size).select(
        *(get("items", i).alias(f"product_{i + 1}") for i in range(max_size)),
        size("items").alias("set_size"),
        "baskets",
    )


def group_product_families(
    silver: DataFrame, min_baskets: int = 2, confidence_denominator: int = 5
) -> DataFrame:
    """Group products into the connected components of the co-purchase graph.

    Two products share an edge if they co-occur in at least ``min_baskets`` baskets, with a
    confidence of at least ``1 / confidence_denominator`` in both directions.
    """
    baskets = build_daily_baskets(silver)
    edges = baskets.strong_pairs(min_baskets, confidence_denominator)
    components = connected_components(
        baskets.items.select("item"), edges.select("item_a", "item_b")
    )
    return components.toDF("product_id", "family_id", "family_size")


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequent product pairs in silver orders, with their confidence and lift."""
    return compute_product_affinities(read_table(spark, data_dir, "silver_orders"))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequent itemsets of two to four products in silver orders."""
    return find_frequent_bundles(read_table(spark, data_dir, "silver_orders"))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product in silver to a family based on same-day co-purchases."""
    return group_product_families(read_table(spark, data_dir, "silver_orders"))
