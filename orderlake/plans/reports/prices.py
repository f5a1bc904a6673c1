"""Price history, price outlier and price elasticity reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    isnotnull,
    lag,
    lead,
    log,
    row_number,
    trunc,
    try_divide,
    var_pop,
)

from orderlake.functions.money import is_finite
from orderlake.operators.skew import lookup
from orderlake.orders.catalogue import get_modal_prices, join_catalogue
from orderlake.orders.star import is_sale
from orderlake.sources.tables import read_table

# Window functions here run over a product's daily or weekly aggregates, never individual orders.
_PRODUCT_DAY_KEY = ["product_id", "order_date"]


def build_price_versions(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version each time a product's daily modal price changes.

    Days without sales are ignored. ``valid_to`` is exclusive, and null for the current version.
    """
    window = Window.partitionBy("product_id").orderBy("order_date")
    price = col("usual_price")
    daily_prices = get_modal_prices(_filter_priced_sales(silver), _PRODUCT_DAY_KEY)
    changes = daily_prices.withColumn(
        "changed", ~price.eqNullSafe(lag(price).over(window))
    )
    return changes.filter("changed").select(
        "product_id",
        row_number().over(window).alias("version_no"),
        price.alias("unit_price"),
        col("order_date").alias("valid_from"),
        lead("order_date").over(window).alias("valid_to"),
    )


def find_price_outliers(silver: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find orders priced at least ``factor`` times above or below the reference price.

    The reference is the product's modal price on its most recent earlier day with sales.
    """
    orders = _filter_priced_sales(silver)
    window = Window.partitionBy("product_id").orderBy("order_date")
    prev_prices = get_modal_prices(orders, _PRODUCT_DAY_KEY).select(
        *_PRODUCT_DAY_KEY,
        lag("order_date").over(window).alias("reference_date"),
        lag("usual_price").over(window).alias("reference_price"),
    )
    price = col("unit_price")
    ref_price = col("reference_price")
    reference_prices = prev_prices.filter(ref_price > 0)
    joined = lookup(
        orders, reference_prices, _PRODUCT_DAY_KEY, "inner", spread_by="order_id"
    )
    outliers = joined.filter(
        (price <= ref_price / factor) | (price >= ref_price * factor)
    )
    return outliers.select("order_id", "product_id", price, "reference_date", ref_price)


def estimate_price_elasticities(silver: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Regress log weekly orders on log price per category, with product fixed effects.

    The least-squares slope is the sum of the products' co-moments divided by the sum of their
    second moments, so it can be computed with aggregations alone.
    """
    orders = _filter_priced_sales(silver).filter(col("unit_price") > 0)
    orders_with_week = orders.withColumn("week", trunc("order_date", "week"))
    log_price = log("usual_price")
    log_orders = log("orders")
    week_count = count("*")
    product_stats = (
        get_modal_prices(orders_with_week, ["product_id", "week"])
        .groupBy("product_id")
        .agg(
            week_count.alias("weeks"),
            (covar_pop(log_price, log_orders) * week_count).alias("xy"),
            (var_pop(log_price) * week_count).alias("xx"),
            (F.min("usual_price") < F.max("usual_price")).alias("repriced"),
        )
    )
    categorised = join_catalogue(
        product_stats.filter("repriced"), catalogue, "category"
    )
    by_category = categorised.filter(isnotnull("category")).groupBy("category")
    return by_category.agg(
        count("*").alias("products"),
        F.sum("weeks").alias("observations"),
        F.round(try_divide(F.sum("xy"), F.sum("xx")), 6).alias("elasticity"),
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's modal prices in silver, with their effective date ranges."""
    return build_price_versions(read_table(spark, data_dir, "silver_orders"))


def off_price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silver orders priced at most half or at least double the previous modal price."""
    return find_price_outliers(read_table(spark, data_dir, "silver_orders"))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the price elasticity of weekly demand for each category."""
    catalogue = read_table(spark, data_dir, "product_catalog")
    return estimate_price_elasticities(
        read_table(spark, data_dir, "silver_orders"), catalogue
    )


def _filter_priced_sales(silver: DataFrame) -> DataFrame:
    return silver.filter(is_sale() & is_finite(col("unit_price")))
