"""Bronze layer: one decoded row per message, including malformed messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnotnull

from orderlake.functions.counts import sum_or_zero
from orderlake.functions.payloads import decode_json, payload_text
from orderlake.functions.times import event_date
from orderlake.operators.frames import any_of, flatten_record
from orderlake.orders.added_fields import NO_FIELDS, AddedFields
from orderlake.schemas import ORDER


def bronze_orders(
    messages: DataFrame, keep: Sequence[str] = (), added: AddedFields = NO_FIELDS
) -> DataFrame:
    """Decode a batch or stream of messages, passing ``keep`` through as the leading columns.

    An unparseable message yields null order fields. ``order_date`` is the date as written by the
    producer, which may differ from the UTC date.
    """
    order = decode_json(payload_text(col("msg_value")), added.widen(ORDER))
    decoded = flatten_record(messages, order, keep)
    return decoded.withColumn("order_date", event_date(col("order_ts")))


def is_decoded() -> Column:
    """Check whether at least one order field was parsed from the message."""
    return any_of(isnotnull(name) for name in ORDER.names)


def daily_volume(bronze: DataFrame) -> DataFrame:
    """Count rows, distinct order IDs and units per date, including a group for null dates."""
    return bronze.groupBy("order_date").agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("order_ids"),
        sum_or_zero("quantity").alias("units"),
    )
