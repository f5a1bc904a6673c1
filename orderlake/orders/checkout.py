"""Producer logic: price checkouts and serialize them as order messages."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    md5,
    regexp_replace,
    timestamp_add,
)

from orderlake.functions.keys import hash_bucket, format_customer_id
from orderlake.functions.money import order_total
from orderlake.functions.payloads import encode_json
from orderlake.functions.times import format_event_time, to_micros
from orderlake.operators.frames import stack_rows
from orderlake.operators.ordered import with_running_values
from orderlake.operators.skew import lookup
from orderlake.schemas import CATALOGUE, CHECKOUT, ORDER

_MAX_QUANTITY = 5

# Fictional products: ID, name, category and price.
_DEMO_PRODUCTS = (
    ("P001", "Touring bicycle", "Sports", 890),
    ("P002", "Rain jacket", "Clothing", 120),
    ("P003", "Reading lamp", "Home", 45),
    ("P004", "Notebook", "Office", 6),
)


def demo_catalogue(spark: SparkSession) -> DataFrame:
    """Build a small sample catalogue for generating orders when no real one is available."""
    products = stack_rows(
        dict(zip(CATALOGUE.names, product)) for product in _DEMO_PRODUCTS
    )
    return spark.range(1).select(products).to(CATALOGUE)


def price_checkouts(
    checkouts: DataFrame, catalogue: DataFrame, *, keep_unlisted: bool = False
) -> DataFrame:
    """Convert checkouts to order payload fields at list price.

    Products missing from the catalogue are dropped, or get a null price if ``keep_unlisted``.
    """
    prices = catalogue.select("product_id", "price")
    how = "left" if keep_unlisted else "inner"
    return lookup(checkouts, prices, ["product_id"], how, spread_by="order_id").select(
        "order_id",
        format_customer_id(col("customer_no")).alias("customer_id"),
        "product_id",
        "quantity",
        col("price").alias("unit_price"),
        order_total(col("price"), col("quantity")).alias("total_amount"),
        format_event_time(col("placed_at")).alias("order_ts"),
    )


def order_messages(orders: DataFrame) -> DataFrame:
    """Serialize orders as JSON messages, keyed by customer to preserve per-customer ordering."""
    return orders.select(
        col("customer_id").cast("binary").alias("msg_key"),
        encode_json(*ORDER.names).cast("binary").alias("msg_value"),
    )


def generate_checkouts(
    catalogue: DataFrame,
    count: int,
    start: datetime,
    *,
    spacing: timedelta = timedelta(milliseconds=500),
    num_customers: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Generate synthetic checkouts for load tests, one every ``spacing`` from ``start`` (UTC).

    Product, customer and quantity are uniformly distributed. The output is deterministic.
    """
    products = with_running_values(
        catalogue.select("product_id"), [], ["product_id"], sums={"pick": lit(1)}
    )
    run_id = lit(f"{seed}/{start.isoformat()}")

    def sample_int(max_value: int, salt: str) -> Column:
        return hash_bucket(max_value, run_id, lit(salt), "id") + 1

    offset_micros = col("id") * to_micros(spacing)
    start_ts = lit(start.isoformat()).cast("timestamp_ntz")
    checkouts = catalogue.sparkSession.range(count).select(
        _deterministic_uuid(concat_ws("/", run_id, "id")).alias("order_id"),
        sample_int(num_customers, "customer").alias("customer_no"),
        sample_int(max(catalogue.count(), 1), "product").alias("pick"),
        sample_int(_MAX_QUANTITY, "quantity").cast("int").alias("quantity"),
        timestamp_add("MICROSECOND", offset_micros, start_ts).alias("placed_at"),
    )
    return checkouts.join(products, "pick").select(*CHECKOUT.names)


def _deterministic_uuid(name: Column) -> Column:
    """Format the MD5 hash of ``name`` as a version 4 UUID."""
    pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), pattern, "$1-$2-4$3-8$4-$5")
