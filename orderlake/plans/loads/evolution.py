"""Schema evolution: add new producer fields to a running data lake without replaying the topic.

The ingest stream restarts from its checkpoint with the extended schema. Bronze is always read with
an explicit schema, so existing files need no rewrite and return null for the new fields. The next
refresh then rebuilds the silver and gold layers with the new columns.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake import scratch
from orderlake.orders.added_fields import NO_FIELDS, AddedFields
from orderlake.orders.star import FACT_TABLE, denormalize_facts
from orderlake.plans.loads.refresh import replay
from orderlake.schemas import SILVER
from orderlake.sources.stars import ParquetStar
from orderlake.sources.tables import read_table
from orderlake.sources.topic import ParquetTopic

CHANNEL_AND_COUPON = AddedFields(dimensional=("channel",), plain=("coupon",))


def evolve_order_schema(
    spark: SparkSession,
    data_dir: str,
    migration_date: date = date(2026, 7, 22),
    added: AddedFields = CHANNEL_AND_COUPON,
) -> DataFrame:
    """Ingest messages, evolving the schema at ``migration_date``, and return the stored sales."""
    messages = read_table(spark, data_dir, "order_messages")
    is_pre_migration = col("msg_ts").cast("date") < migration_date
    lake_dir = scratch.new_folder(spark, "lake")
    topic = ParquetTopic(f"{lake_dir}/topic")
    for batch_filter, fields in (is_pre_migration, NO_FIELDS), (
        ~is_pre_migration,
        added,
    ):
        messages.filter(batch_filter).write.parquet(topic.path, mode="append")
        target = ParquetStar(spark, f"{lake_dir}/gold", added=fields)
        replay(spark, topic, lake_dir, target, fields)
    star = target.read()
    return denormalize_facts(star[FACT_TABLE], star, added=added).select(
        *SILVER.names, *added.names
    )
