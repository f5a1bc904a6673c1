"""Split the topic into valid orders and replayable dead letters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, octet_length, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from orderlake import scratch
from orderlake.operators.rules import Rules, first_failed_rule
from orderlake.orders.bronze import bronze_orders, is_decoded
from orderlake.orders.silver import order_validation_rules
from orderlake.schemas import BRONZE, MESSAGE, make_schema
from orderlake.sources.lake import scan_layer
from orderlake.sources.tables import order_topic
from orderlake.sources.topic import Topic
from orderlake.streaming.runner import (
    RunConfig,
    write_parquet_stream,
    one_off_run_config,
)

DEAD_LETTER = make_schema(MESSAGE, reason=StringType())

_ACCEPTED, _DEAD = "accepted", "dead_letter"


def message_validation_rules() -> Rules:
    """Return the validation rules for a message's raw payload and its decoded order."""
    return {
        "no_value": octet_length("msg_value") > 0,
        "undecodable": is_decoded(),
        **order_validation_rules(),
    }


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode each message and set ``reason`` to its first failed rule, or null if it is valid."""
    decoded = bronze_orders(messages, keep=MESSAGE.names)
    return decoded.withColumn("reason", first_failed_rule(message_validation_rules()))


def route_messages(
    spark: SparkSession, topic: Topic, path: str, run: RunConfig
) -> StreamingQuery:
    """Write valid messages as decoded orders, and invalid ones with their raw bytes and reason.

    The output partitions are ``route=accepted`` and ``route=dead_letter`` under ``path``. They
    share one commit log, so each batch is committed to both atomically.
    """
    validated = validate_messages(topic.read(spark))
    is_invalid = isnotnull("reason")
    raw_bytes = {name: when(is_invalid, col(name)) for name in ("msg_key", "msg_value")}
    routed = validated.withColumns(
        {**raw_bytes, "route": when(is_invalid, _DEAD).otherwise(_ACCEPTED)}
    )
    return write_parquet_stream(routed, path, "route", run)


def read_accepted(
    spark: SparkSession, path: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read committed valid messages as bronze rows, with the ``keep`` message columns appended."""
    extra_fields = {name: MESSAGE[name].dataType for name in keep}
    return _read_route(spark, path, _ACCEPTED, make_schema(BRONZE, **extra_fields))


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """Read committed dead letters with their original key, value, partition and offset."""
    return _read_route(spark, path, _DEAD, DEAD_LETTER)


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the whole topic and return each dead letter's position, failure reason and size."""
    path = scratch.new_folder(spark, "routed")
    route_messages(
        spark, order_topic(data_dir), path, one_off_run_config(spark)
    ).awaitTermination()
    payload_size = coalesce(octet_length("msg_value"), lit(0)).cast("long")
    return read_dead_letters(spark, path).select(
        "msg_partition",
        "msg_offset",
        "msg_ts",
        "reason",
        payload_size.alias("value_bytes"),
    )


def _read_route(
    spark: SparkSession, path: str, route: str, schema: StructType
) -> DataFrame:
    routed = scan_layer(spark, path, make_schema(schema, route=StringType()))
    return routed.filter(col("route") == route).drop("route")
