"""Publish checkouts to the order topic."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake import scratch
from orderlake.orders.bronze import bronze_orders
from orderlake.orders.checkout import order_messages, price_checkouts
from orderlake.schemas import ORDER
from orderlake.sources.tables import read_table
from orderlake.sources.topic import ParquetTopic, Topic

log = logging.getLogger(__name__)


def publish_checkouts(checkouts: DataFrame, catalogue: DataFrame, topic: Topic) -> int:
    """Price checkouts from the catalogue, publish them and return the delivered message count."""
    delivered_count = topic.write(order_messages(price_checkouts(checkouts, catalogue)))
    log.info("delivered %d order messages", delivered_count)
    return delivered_count


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending checkouts, then read back each message's key and decoded fields."""
    catalogue = read_table(spark, data_dir, "product_catalog")
    topic = ParquetTopic(scratch.new_folder(spark, "topic"))
    publish_checkouts(read_table(spark, data_dir, "checkouts"), catalogue, topic)
    decoded = bronze_orders(topic.read_all(spark), keep=["msg_key"])
    return decoded.select(col("msg_key").cast("string"), *ORDER.names)
