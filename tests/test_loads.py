"""Tests for the output of load jobs, including after failures and reruns."""

import json
import uuid
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when
from orderlake.plans.loads import publishing
from orderlake.schemas import BRONZE, CATALOGUE, CHECKOUT, SILVER, make_schema
from orderlake.sources.database import Database, IncompleteLoadError
from orderlake.sources.topic import ParquetTopic
from tests.support import NOON, create_df, order, values, write_rows

NAN = float("nan")


def stored(directory, schema, rows):
    path = directory / f"{uuid.uuid4().hex}.parquet"
    write_rows(path, schema, rows)
    return str(path)


@pytest.fixture
def database():
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture
def catalogue(spark):
    return create_df(
        spark,
        CATALOGUE,
        [(f"P{n}", None, None, Decimal("19.99") * n) for n in (1, 2, 3)],
    )


def test_published_messages_are_keyed_json_with_unique_offsets(
    spark, tmp_path, catalogue
):
    checkouts_df = create_df(
        spark, CHECKOUT, [("a", 7, "P1", 3, NOON), ("b", 7, "unlisted", 1, NOON)]
    )
    topic = ParquetTopic(str(tmp_path / "topic"))
    assert [
        publishing.publish_checkouts(checkouts_df, catalogue, topic) for _ in range(2)
    ] == [1, 1]
    first, second = topic.read_all(spark).collect()
    assert (
        first.msg_partition == second.msg_partition
        and first.msg_offset != second.msg_offset
    )
    assert (first.topic, first.msg_key) == ("orders", b"C0007")
    assert json.loads(first.msg_value) == {
        "order_id": "a",
        "customer_id": "C0007",
        "product_id": "P1",
        "quantity": 3,
        "unit_price": 19.99,
        "total_amount": 59.97,
        "order_ts": "2026-07-04T12:00:00+00:00",
    }


def test_offsets_are_contiguous_within_each_topic_partition(spark, tmp_path):
    key = when(col("id") % 3 > 0, col("id")).cast("string").cast("binary")
    messages_df = spark.range(0, 500, 1, 7).select(
        key.alias("msg_key"), key.alias("msg_value")
    )
    topic = ParquetTopic(str(tmp_path / "topic"))
    assert [topic.write(messages_df), topic.write(messages_df.limit(0))] == [500, 0]
    assert topic.write(messages_df) == 500
    partition_offsets = values(topic.read_all(spark), "msg_partition", "msg_offset")
    partition_sizes = Counter(partition for partition, _ in partition_offsets)
    assert partition_offsets == [
        (p, offset) for p in range(8) for offset in range(partition_sizes[p])
    ]


def test_database_load_fails_if_rows_are_duplicated(spark, database, monkeypatch):
    monkeypatch.setattr(Database, "count", lambda *_: 6)
    with pytest.raises(IncompleteLoadError, match="holds 6 rows after 3"):
        database.replace({"numbers": spark.range(3)})
