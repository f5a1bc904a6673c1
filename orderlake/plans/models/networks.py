"""Graphs of customers linked by shared orders and products linked by consecutive purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orderlake import scratch
from orderlake.operators.graph import connected_components, page_rank
from orderlake.operators.ordered import with_running_values
from orderlake.operators.skew import lookup
from orderlake.sources.tables import read_table


def group_linked_customers(bronze: DataFrame) -> DataFrame:
    """Group customer IDs into connected components, linking those that share an order ID.

    Each customer on an order is linked to its smallest customer ID, which avoids generating all pairs.
    """
    customer_orders = bronze.filter(col("customer_id") != "")
    order_customers = customer_orders.filter(col("order_id") != "").select(
        "order_id", "customer_id"
    )
    id_bounds = order_customers.groupBy("order_id").agg(
        F.min("customer_id").alias("smallest"), F.max("customer_id").alias("largest")
    )
    shared_orders = scratch.materialize(
        id_bounds.filter(col("smallest") < col("largest")), "shared"
    )
    edges = lookup(
        order_customers.distinct(),
        shared_orders,
        ["order_id"],
        "inner",
        spread_by="customer_id",
        like=order_customers,
    ).select("smallest", "customer_id")
    components = connected_components(
        customer_orders.select("customer_id").distinct(), edges
    )
    return components.toDF("customer_id", "group_id", "group_size")


def build_purchase_transitions(silver: DataFrame) -> DataFrame:
    """Return each customer's transitions from a ``source`` product to a different ``target``."""
    purchases = _get_timestamped_purchases(silver).withColumnRenamed(
        "product_id", "target"
    )
    sort_columns = ["order_ts", "order_id"]
    transitions = with_running_values(
        purchases, ["customer_id"], sort_columns, previous={"source": "target"}
    )
    return transitions.filter(col("source") != col("target")).select(
        "customer_id", "source", "target"
    )


def rank_products(silver: DataFrame) -> DataFrame:
    """Compute each product's PageRank in the graph from ``build_purchase_transitions``."""
    edges = (
        build_purchase_transitions(silver)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    products = _get_timestamped_purchases(silver).select("product_id").distinct()
    return page_rank(products, edges).toDF("product_id", "score")


def linked_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer ID in bronze with the group it is linked to by resubmitted orders."""
    return group_linked_customers(read_table(spark, data_dir, "bronze_orders"))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the products in silver by PageRank over customers' purchase transitions."""
    return rank_products(read_table(spark, data_dir, "silver_orders"))


def _get_timestamped_purchases(silver: DataFrame) -> DataFrame:
    return silver.select("customer_id", "order_ts", "order_id", "product_id").dropna()
