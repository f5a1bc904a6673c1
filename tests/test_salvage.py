"""Test which dead-letter messages can be recovered. All payloads are synthetic."""

import json

from pyspark.sql.functions import col, isnotnull, isnull

from orderlake.plans.maintenance.salvage import republish, salvage, salvage_dead_letters
from orderlake.schemas import MESSAGE, ORDER
from orderlake.sources.tables import read_table
from orderlake.sources.topic import ParquetTopic
from orderlake.streaming.dead_letters import validate_messages
from tests.support import create_df, landed, make_message, values


def salvaged(spark, *payloads):
    messages_df = create_df(
        spark,
        MESSAGE,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )
    return values(salvage(messages_df), "order_id", "quantity", "unit_price", "derived")


def test_recovers_orders_with_nonstandard_formatting(spark):
    wrong_case = {
        "ORDER_ID": "shouted",
        "Customer_Id": "C1",
        "QUANTITY": 3,
        "unit_price": 2,
    }
    array_wrapped = json.dumps(
        [wrong_case | {"ORDER_ID": "wrapped"}], indent=1
    ).encode()
    quoted = landed("quoted", quantity="2", unit_price="1.5")
    assert salvaged(
        spark, wrong_case, array_wrapped, quoted, landed("whole", quantity=4.0)
    ) == [
        ("quoted", 2, 1.5, None),
        ("shouted", 3, 2.0, None),
        ("whole", 4, 10.0, None),
        ("wrapped", 3, 2.0, None),
    ]


def test_derives_missing_quantity_or_price_when_total_divides_exactly(spark):
    no_quantity = landed("a", quantity=None, unit_price=19.99, total_amount=59.97)
    no_price = landed("b", quantity=3, unit_price=None, total_amount=59.97)
    expected = [("a", 3, 19.99, "quantity"), ("b", 3, 19.99, "unit_price")]
    assert salvaged(spark, no_quantity, no_price) == expected


def test_skips_invalid_or_ambiguous_payloads(spark):
    invalid_fields = [
        {"quantity": value} for value in (0, -1, 2.5, 3_000_000_000, "two", "2d", [2])
    ]
    invalid_fields += [
        {"customer_id": None},
        {"unit_price": "-1"},
        {"quantity": None, "total_amount": 25.0},
        {"quantity": None, "unit_price": 0.0},
        {"quantity": None, "unit_price": None},
        {"quantity": 3, "unit_price": None},
    ]
    valid_payload = (
        b'{"order_id": "a", "customer_id": "C1", "quantity": 1, "unit_price": 1}'
    )
    malformed = [
        None,
        b"\xff",
        valid_payload[:-1],
        b"[%s, %s]" % (valid_payload, valid_payload),
    ]
    assert (
        salvaged(
            spark, *(landed("a", **fields) for fields in invalid_fields), *malformed
        )
        == []
    )


def test_republished_orders_are_all_accepted_unchanged(spark, tables, tmp_path):
    validated_df = validate_messages(read_table(spark, tables, "order_messages"))
    rejected_df = validated_df.filter(isnotnull("reason"))
    accepted_df = validated_df.filter(isnull("reason"))
    topic = ParquetTopic(str(tmp_path / "topic"))
    assert 0 < republish(rejected_df, accepted_df, topic) < rejected_df.count()
    republished_df = validate_messages(topic.read_all(spark))
    assert republished_df.filter(isnotnull("reason")).isEmpty()
    expected_df = salvage_dead_letters(spark, tables).filter(~col("superseded"))
    assert values(republished_df, *ORDER.names) == values(expected_df, *ORDER.names)


def test_republish_skips_orders_superseded_by_later_messages(spark, tmp_path):
    orders = [("corrected", "2"), ("corrected", 3), ("amended", 1), ("amended", "4")]
    orders += [("twice", "5"), ("twice", "6")]
    messages = [
        make_message(offset, landed(order_id, quantity=n))
        for offset, (order_id, n) in enumerate(orders)
    ]
    validated_df = validate_messages(create_df(spark, MESSAGE, messages))
    topic = ParquetTopic(str(tmp_path / "topic"))
    republish(
        validated_df.filter(isnotnull("reason")),
        validated_df.filter(isnull("reason")),
        topic,
    )
    republished = values(
        validate_messages(topic.read_all(spark)), "order_id", "quantity"
    )
    assert republished == [("amended", 4), ("twice", 6)]
