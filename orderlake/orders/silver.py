"""Silver layer: validated, typed and deduplicated orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from orderlake.functions.times import event_time
from orderlake.operators.dedup import deduplicate, preference_sort_key
from orderlake.operators.rules import Rules, apply_rules
from orderlake.orders.added_fields import NO_FIELDS, AddedFields
from orderlake.orders.bronze import bronze_orders

# Sort columns that define message arrival order.
ARRIVAL_COLUMNS = ("msg_ts", "msg_partition", "msg_offset")

# Deduplication keeps the row that sorts first by these columns. They cover the whole row, so the
# result is independent of input order.
DEDUP_ORDER = (
    "order_ts",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "total_amount",
)


def order_validation_rules() -> Rules:
    """Return all order validation rules. Empty-string IDs and zero or NaN prices are allowed."""
    return {
        "no_order_id": isnotnull("order_id"),
        "no_customer_id": isnotnull("customer_id"),
        "bad_quantity": col("quantity") > 0,
        "bad_price": col("unit_price") >= 0,
    }


def parse_order_ts(bronze: DataFrame) -> DataFrame:
    """Parse ``order_ts`` as a UTC timestamp; unparseable values become null."""
    return bronze.withColumn("order_ts", event_time(col("order_ts")))


def filter_valid_orders(bronze: DataFrame) -> DataFrame:
    """Return the valid, typed rows of a bronze batch or stream without deduplicating them."""
    return parse_order_ts(apply_rules(bronze, order_validation_rules()))


def parse_valid_messages(messages: DataFrame) -> DataFrame:
    """Parse a batch or stream into valid orders with ``ARRIVAL_COLUMNS`` and the silver columns."""
    return filter_valid_orders(bronze_orders(messages, keep=ARRIVAL_COLUMNS))


def parse_timestamped_orders(messages: DataFrame, *columns: str) -> DataFrame:
    """Select ``order_id``, ``order_ts`` and ``columns`` from valid messages with an event time."""
    orders = parse_valid_messages(messages).filter(isnotnull("order_ts"))
    return orders.select("order_id", "order_ts", *columns)


def silver_orders(bronze: DataFrame, added: AddedFields = NO_FIELDS) -> DataFrame:
    """Deduplicate orders across all dates, keeping the earliest valid record per ``order_id``.

    Validation runs first, so an invalid duplicate never replaces a valid record.
    """
    return deduplicate(
        filter_valid_orders(bronze), ["order_id"], [*DEDUP_ORDER, *added.names]
    )


def is_earlier_copy(copy: Column, other: Column) -> Column:
    """Check whether silver struct ``copy`` sorts strictly before ``other`` by ``DEDUP_ORDER``."""
    return preference_sort_key(copy, DEDUP_ORDER) < preference_sort_key(
        other, DEDUP_ORDER
    )
