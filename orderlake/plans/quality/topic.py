"""Data quality audits for the order topic: schema drift, key routing and offset gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count_if,
    isnotnull,
    octet_length,
    posexplode,
    reverse,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
)

from orderlake.functions.bitmaps import bit_in_word, word_index
from orderlake.functions.counts import sum_or_zero
from orderlake.functions.payloads import json_shape, payload_text
from orderlake.operators.frames import stack_rows
from orderlake.orders.bronze import bronze_orders
from orderlake.schemas import ORDER
from orderlake.sources.tables import order_topic, read_table


def compute_field_usage(messages: DataFrame) -> DataFrame:
    """Return the message count and first/last seen times per top-level field and JSON type.

    Messages that are not a single JSON object are skipped. Duplicate fields use the last value.
    Producers emit few distinct payload shapes, so messages are grouped by shape before exploding.
    """
    shape = json_shape(payload_text(col("msg_value"))).alias("shape")
    shapes = (
        messages.select(shape, "msg_ts")
        .groupBy("shape")
        .agg(
            F.count("*").alias("n"),
            F.min("msg_ts").alias("first"),
            F.max("msg_ts").alias("last"),
        )
        .withColumn("shape", reverse("shape"))
    )
    fields = shapes.select("*", posexplode("shape").alias("position", "field"))
    name = col("field.name")
    deduped_fields = fields.filter(
        array_position("shape.name", name) == col("position") + 1
    )
    usage = deduped_fields.groupBy(
        name.alias("field_name"), col("field.kind").alias("json_type")
    ).agg(
        F.sum("n").alias("messages"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
    return usage.withColumn("in_schema", col("field_name").isin(ORDER.names))


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Return volume, offset range, gaps and the top key's message count per topic partition."""
    by_key = messages.groupBy("msg_partition", "msg_key").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        sum_or_zero(octet_length("msg_value")).alias("value_bytes"),
    )
    keyed_messages = when(isnotnull("msg_key"), col("messages")).otherwise(0)
    partition_stats = by_key.groupBy("msg_partition").agg(
        F.sum("messages").alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("value_bytes").alias("value_bytes"),
        F.max(keyed_messages).alias("top_key_messages"),
    )
    missing_offsets = col("last_offset") - col("first_offset") - col("messages") + 1
    return partition_stats.join(_count_offset_gaps(messages), "msg_partition").select(
        "msg_partition",
        "messages",
        "first_offset",
        "last_offset",
        "gaps",
        missing_offsets.alias("missing_offsets"),
        "value_bytes",
        "top_key_messages",
    )


def check_key_routing(messages: DataFrame) -> DataFrame:
    """Count the messages in each partition that could break per-customer ordering.

    A topic only guarantees ordering within a partition, so messages should be keyed by customer ID
    and each key should map to one partition. ``unkeyed`` counts null keys, ``mismatched`` counts
    keys that differ from the payload's customer ID, and ``strays`` counts messages outside their
    key's most frequent partition.
    """
    key, count = col("msg_key"), col("messages")
    orders = bronze_orders(messages, keep=["msg_key", "msg_partition"])
    by_key = orders.groupBy(key, "msg_partition").agg(
        F.count("*").alias("messages"),
        count_if(key != col("customer_id").cast("binary")).alias("mismatched"),
    )
    rank = row_number().over(
        Window.partitionBy(key).orderBy(count.desc(), "msg_partition")
    )
    flagged = by_key.withColumn("is_stray", key.isNotNull() & (rank > 1))
    return flagged.groupBy("msg_partition").agg(
        F.sum(count).alias("messages"),
        sum_or_zero(when(key.isNull(), count)).alias("unkeyed"),
        F.sum("mismatched").alias("mismatched"),
        sum_or_zero(when(col("is_stray"), count)).alias("strays"),
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed payload fields and types, and whether each field is in the order schema."""
    return compute_field_usage(order_topic(data_dir).read_all(spark))


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, volume and key skew for each topic partition."""
    return compute_partition_health(read_table(spark, data_dir, "order_messages"))


def audit_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the topic's message keys preserve per-customer ordering."""
    return check_key_routing(order_topic(data_dir).read_all(spark))


def _count_offset_gaps(messages: DataFrame) -> DataFrame:
    """Count the offset ``gaps`` in each partition without sorting.

    Offsets are packed into a bitmap of 64-bit words. An offset starts a contiguous run if it is
    present and its predecessor is not. The gap count is the number of runs minus one.
    """
    offset = col("msg_offset")
    word = col("word")
    bits = col("bits")
    bitmap_words = messages.groupBy(
        "msg_partition", word_index(offset).alias("word")
    ).agg(bit_or(bit_in_word(offset)).alias("bits"))
    masks = [
        {"word": word, "present": bits, "follows": shiftleft(bits, 1)},
        {"word": word + 1, "present": 0, "follows": shiftrightunsigned(bits, 63)},
    ]
    run_starts = bit_or("present").bitwiseAND(bitwise_not(bit_or("follows")))
    runs = (
        bitmap_words.select("msg_partition", stack_rows(masks))
        .groupBy("msg_partition", "word")
        .agg(bit_count(run_starts).alias("runs"))
    )
    return runs.groupBy("msg_partition").agg((F.sum("runs") - 1).alias("gaps"))
