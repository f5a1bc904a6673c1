"""Distribution drift between newly ingested and stored orders.

Validation rules check individual rows. A producer that switches to cents, or to local time without
an offset, passes all of them and can only be detected from the distribution.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, hour, lit, log, weekday, when

from orderlake.operators.frames import stack_rows, union_all
from orderlake.orders.catalogue import categorise
from orderlake.orders.silver import silver_orders
from orderlake.sources.tables import read_table

# Lower bounds of the quantity and price bins.
_BIN_EDGES = (0, 1, 2, 3, 5, 10, 20, 50, 100, 200, 500, 1000, 10_000)
# Added to every count, so that a bin that is empty on one side adds a large but finite drift.
_SMOOTHING = 0.5


def compute_distribution_drift(
    bronze: DataFrame, silver: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compare silver (``stored``) and bronze (``landed``) order counts per feature and bin.

    ``drift`` is the feature's population stability index (PSI), the sum of each bin's
    ``contribution``. By convention, below 0.1 is stable and above 0.25 is a significant shift.
    """
    bins = [
        {"feature": name, "band": bin_col.cast("string")}
        for name, bin_col in _features().items()
    ]
    binned = union_all(
        categorise(orders, catalogue).select(
            lit(is_new).alias("is_new"), stack_rows(bins)
        )
        for is_new, orders in ((False, silver), (True, silver_orders(bronze)))
    )
    counts = binned.groupBy("feature", "band").agg(
        count_if(~col("is_new")).alias("stored"), count_if("is_new").alias("landed")
    )
    feature_window = Window.partitionBy("feature")
    smoothed = (col(name) + _SMOOTHING for name in ("stored", "landed"))
    expected, actual = (count / F.sum(count).over(feature_window) for count in smoothed)
    contributions = counts.withColumn(
        "contribution", (actual - expected) * log(actual / expected)
    )
    return contributions.select(
        *counts.columns,
        F.round("contribution", 6).alias("contribution"),
        F.round(F.sum("contribution").over(feature_window), 6).alias("drift"),
    )


def order_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift of valid bronze orders from silver in quantity, price, timing and category."""
    table_names = ("bronze_orders", "silver_orders", "product_catalog")
    return compute_distribution_drift(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def _features() -> dict[str, Column]:
    def assign_bin(name: str) -> Column:
        return coalesce(
            *(when(col(name) >= edge, edge) for edge in reversed(_BIN_EDGES))
        )

    return {
        "quantity": assign_bin("quantity"),
        "unit_price": assign_bin("unit_price"),
        "hour": hour("order_ts"),
        "weekday": weekday("order_date") + 1,
        "category": col("category"),
    }
