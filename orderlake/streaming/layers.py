"""Streaming jobs that update the silver layer and star schema directly from the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from orderlake import scratch
from orderlake.operators.dimensions import derive_keys
from orderlake.orders.silver import parse_valid_messages
from orderlake.orders.star import DIMENSIONS, FACT_TABLE, denormalize_facts, is_sale
from orderlake.schemas import SILVER
from orderlake.sources.lake import silver_table
from orderlake.sources.stars import PERIOD, ParquetStar
from orderlake.sources.tables import order_topic
from orderlake.sources.topic import Topic
from orderlake.streaming.runner import (
    MicroBatch,
    RunConfig,
    for_each_batch,
    one_off_run_config,
)
from orderlake.streaming.winners import (
    slice_path,
    upsert_winners,
    select_winning_messages,
)


def maintain_silver(
    spark: SparkSession, topic: Topic, path: str, run: RunConfig
) -> StreamingQuery:
    """Upsert each order's first valid message into silver. This stream must be the only writer."""
    table = silver_table(spark, path)
    orders = parse_valid_messages(topic.read(spark))
    first_messages = select_winning_messages(
        orders, F.min, slice_path(col("order_date"))
    )

    def upsert_batch(batch: MicroBatch) -> None:
        upsert_winners(table, batch.rows, batch, run)

    return for_each_batch(first_messages, upsert_batch, run)


def maintain_star(
    spark: SparkSession, topic: Topic, path: str, run: RunConfig
) -> StreamingQuery:
    """Upsert each order's latest valid sale message into a star schema only this stream writes.

    Dimension rows are added before the facts that reference them, so foreign keys always resolve.
    """
    star = ParquetStar(spark, path)
    orders = parse_valid_messages(topic.read(spark)).filter(is_sale())

    def upsert_batch(batch: MicroBatch) -> None:
        star.add_all_members(batch.rows)
        with_period = batch.rows.withColumn(PERIOD, star.period_start())
        facts = derive_keys(with_period, DIMENSIONS, star.read_dimensions())
        upsert_winners(star.fact_table(), facts, batch, run)

    latest_messages = select_winning_messages(
        orders, F.max, slice_path(star.period_start())
    )
    return for_each_batch(latest_messages, upsert_batch, run)


def stream_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into silver and return the first valid message for each order."""
    path = scratch.new_folder(spark, "silver")
    maintain_silver(
        spark, order_topic(data_dir), path, one_off_run_config(spark)
    ).awaitTermination()
    return silver_table(spark, path).read()


def stream_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a star schema and return its facts denormalized into orders."""
    path = scratch.new_folder(spark, "star")
    maintain_star(
        spark, order_topic(data_dir), path, one_off_run_config(spark)
    ).awaitTermination()
    star = ParquetStar(spark, path).read()
    return denormalize_facts(star[FACT_TABLE], star).select(*SILVER.names)
