"""Recover orders from dead letters that only have formatting errors or lack a derivable value."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    nvl2,
    regexp_replace,
    struct,
    try_divide,
    try_element_at,
    when,
)

from orderlake import scratch
from orderlake.functions.payloads import json_fields, payload_text
from orderlake.operators.frames import flatten_record, named, union_all
from orderlake.operators.rules import apply_rules
from orderlake.operators.skew import lookup
from orderlake.orders.checkout import order_messages
from orderlake.orders.silver import ARRIVAL_COLUMNS, order_validation_rules
from orderlake.schemas import ORDER
from orderlake.sources.tables import order_topic
from orderlake.sources.topic import Topic
from orderlake.streaming.dead_letters import validate_messages

log = logging.getLogger(__name__)

_HALF_CENT = 0.005


def salvage(dead_letters: DataFrame) -> DataFrame:
    """Parse raw messages permissively and return the valid orders with their topic positions.

    Accepts an order wrapped in an array, field names in any case, quoted numbers and integer
    quantities written as decimals. A missing quantity or price is derived from the other two
    values if they divide exactly, and its name is recorded in ``derived``. Nothing else is inferred.
    """
    parsed_quantity, parsed_price, total = map(
        _parse_json_number, ("quantity", "unit_price", "total_amount")
    )
    derived_field = when(isnull("quantity"), "quantity").when(
        isnull("unit_price"), "unit_price"
    )
    quantity = nvl2(
        "quantity", parsed_quantity, F.round(try_divide(total, parsed_price))
    )
    price = nvl2(
        "unit_price", parsed_price, F.round(try_divide(total, parsed_quantity), 2)
    )
    matches_total = F.abs(quantity * price - total) < _HALF_CENT
    recoverable = _parse_permissive(dead_letters).filter(
        (quantity % 1 == 0) & (derived_field.isNull() | matches_total)
    )
    numeric_columns = {
        "quantity": quantity.try_cast("int"),
        "unit_price": price,
        "total_amount": total,
    }
    return apply_rules(
        recoverable.withColumns({**numeric_columns, "derived": derived_field}),
        order_validation_rules(),
    )


def mark_superseded(salvaged: DataFrame, accepted: DataFrame) -> DataFrame:
    """Flag salvaged orders that are ``superseded`` by a later accepted or salvaged message."""
    arrival = struct(*ARRIVAL_COLUMNS)
    accepted_matches = accepted.join(
        salvaged.select("order_id").distinct(), "order_id", "left_semi"
    )
    messages = union_all(
        df.select("order_id", *ARRIVAL_COLUMNS) for df in (salvaged, accepted_matches)
    )
    latest_arrivals = messages.groupBy("order_id").agg(F.max(arrival).alias("latest"))
    joined = lookup(salvaged, latest_arrivals, ["order_id"], spread_by="msg_offset")
    return joined.withColumn("superseded", arrival < col("latest")).drop("latest")


def republish(dead_letters: DataFrame, accepted: DataFrame, topic: Topic) -> int:
    """Publish the salvaged orders as well-formed messages and return the number delivered.

    Superseded orders are skipped, because a republished message arrives last and would overwrite
    a correction. Once a republished message appears in ``accepted``, it is not published again.
    """
    salvaged = scratch.materialize(salvage(dead_letters), "salvaged")
    current_orders = mark_superseded(salvaged, accepted).filter(~col("superseded"))
    delivered_count = topic.write(order_messages(current_orders))
    log.info("republished %d dead letters", delivered_count)
    return delivered_count


def salvage_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders recoverable from rejected messages, with a ``superseded`` flag."""
    validated = validate_messages(order_topic(data_dir).read_all(spark))
    salvaged = scratch.materialize(
        salvage(validated.filter(isnotnull("reason"))), "salvaged"
    )
    return mark_superseded(salvaged, validated.filter(isnull("reason")))


def _parse_permissive(messages: DataFrame) -> DataFrame:
    """Parse order fields as strings, keeping arrival columns. Duplicate keys use the last value."""
    json_text = regexp_replace(
        payload_text(col("msg_value")), r"(?s)^\s*\[(.*)\]\s*\z", "$1"
    )
    parsed = flatten_record(
        messages, struct(json_fields(json_text).alias("entries")), ARRIVAL_COLUMNS
    )

    def extract_field(name: str) -> Column:
        matching_entries = F.filter(
            "entries", lambda entry: lower(entry["key"]) == name
        )
        return try_element_at(matching_entries, lit(-1))["value"]

    order = struct(*named({name: extract_field(name) for name in ORDER.names}))
    return flatten_record(parsed, order, ARRIVAL_COLUMNS)


def _parse_json_number(name: str) -> Column:
    """Cast a string column to double if it holds a JSON-style number; otherwise return null."""
    is_number = col(name).rlike(r"^-?\d+(\.\d+)?([eE][-+]?\d+)?\z")
    return when(is_number, col(name).try_cast("double"))
