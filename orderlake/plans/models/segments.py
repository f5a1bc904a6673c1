"""Customer segmentation using k-means on purchase behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop

from orderlake import scratch
from orderlake.functions.money import is_finite
from orderlake.operators.frames import named
from orderlake.sources.tables import read_table

# A feature with a smaller standard deviation is constant apart from floating-point error.
_MIN_STDDEV = 1e-12


def segment_customers(
    silver: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers by order count, quantity and unit price.

    The three features are log-transformed and standardised so that they have equal weight.
    """
    price = col("unit_price")
    features = {
        "log_orders": log(count("*")),
        "log_quantity": avg(log("quantity")),
        "log_price": avg(log(price)),
    }
    paid_orders = silver.filter((col("quantity") > 0) & (price > 0) & is_finite(price))
    customers, metrics = scratch.materialize_with_metrics(
        paid_orders.groupBy("customer_id").agg(*named(features)),
        "traits",
        customers=count("*"),
        **{f"mean_{name}": avg(name) for name in features},
        **{f"spread_{name}": stddev_pop(name) for name in features},
    )
    if not metrics["customers"]:
        return customers.withColumn("segment", lit(0))

    def standardise(name: str) -> Column:
        mean = metrics[f"mean_{name}"]
        stddev = metrics[f"spread_{name}"]
        return (col(name) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)

    scaled = customers.withColumn(
        "features", array_to_vector(array(*map(standardise, features)))
    )
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    k_means = KMeans(k=num_segments, seed=seed, solver="row", maxIter=100, tol=0.01)
    return (
        k_means.setPredictionCol("segment")
        .fit(scaled)
        .transform(scaled)
        .drop("features")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customers in silver into five segments and return them with their features."""
    return segment_customers(read_table(spark, data_dir, "silver_orders"))
