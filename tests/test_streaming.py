"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import os
import random
import shutil
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from orderlake.schemas import BRONZE, MESSAGE, SILVER
from orderlake.sources.lake import silver_table
from orderlake.sources.tables import read_table
from orderlake.sources.topic import ParquetTopic
from orderlake.streaming import (
    alerts,
    dead_letters,
    folded,
    layers,
    sessions,
    totals,
)
from orderlake.streaming import equivalent_sql as sql
from orderlake.streaming.runner import RunConfig
from tests.support import (
    get_file_mtimes,
    get_partition_file_mtimes,
    create_df,
    july,
    landed,
    make_message,
    settings,
    values,
    write_rows,
)
from tests.work import measured_work


class StreamHarness:
    """A test topic populated one micro-batch at a time, with output and checkpoint directories."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir / "topic"
        self.folder.mkdir()
        self.topic = ParquetTopic(str(self.folder), files_per_batch=1)
        self.output = str(base_dir / "output")
        self.run = RunConfig(str(base_dir / "checkpoint"))

    def send(self, *messages):
        filename = f"{len(get_file_mtimes(self.folder))}.parquet"
        write_rows(self.folder / f".{filename}", MESSAGE, messages)
        return (self.folder / f".{filename}").rename(self.folder / filename)

    def drain(self, job, *args):
        job(self.spark, self.topic, self.output, self.run, *args).awaitTermination()

    def forget_commit(self, batch_id):
        """Simulate a file sink failure between writing a batch and committing it."""
        for log_dir in (
            Path(self.output, "_spark_metadata"),
            Path(self.run.checkpoint, "commits"),
        ):
            for filename in (str(batch_id), f".{batch_id}.crc"):
                (log_dir / filename).unlink()


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    # Shorten the compaction interval so tables compact within the few batches of a test.
    monkeypatch.setattr(folded, "FOLD_EVERY", 3)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamHarness(spark, tmp_path)


def read_silver(spark, path):
    return silver_table(spark, path).read()


def test_routes_messages_exactly_once_and_preserves_dead_letter_bytes(spark, feed):
    # The corrupted bytes are synthetic test data.
    feed.send(
        make_message(0, landed("a")), make_message(1, b"\xff\x00", msg_key=b"\xfe")
    )
    feed.drain(dead_letters.route_messages)
    feed.forget_commit(0)
    feed.send(make_message(2, landed("a")), make_message(3, None))
    feed.drain(dead_letters.route_messages)

    assert len(get_file_mtimes(Path(feed.output, "route=dead_letter"))) == 3
    accepted_df = dead_letters.read_accepted(spark, feed.output)
    assert values(accepted_df) == [tuple(landed("a").values())] * 2
    dead_letters_df = dead_letters.read_dead_letters(spark, feed.output)
    assert values(dead_letters_df, "msg_offset", "msg_key", "msg_value", "reason") == [
        (1, b"\xfe", b"\xff\x00", "undecodable"),
        (3, b"key", None, "no_value"),
    ]


def test_silver_rewrites_partition_only_when_earlier_message_replaces_a_row(
    spark, feed
):
    feed.send(
        make_message(5, landed("moves", july(1))),
        make_message(6, landed("stays", july(2))),
    )
    feed.drain(layers.maintain_silver)
    initial_mtimes = get_partition_file_mtimes(feed.output, date(2026, 7, 2))
    feed.send(
        make_message(7, landed("stays", july(3))),
        make_message(8, landed("new", july(2))),
    )
    feed.send(make_message(0, landed("moves", july(4))))
    feed.drain(layers.maintain_silver)

    assert (
        initial_mtimes.items()
        < get_partition_file_mtimes(feed.output, date(2026, 7, 2)).items()
    )
    assert not get_partition_file_mtimes(feed.output, date(2026, 7, 1))
    silver_rows = values(read_silver(spark, feed.output), "order_id", "order_ts")
    assert silver_rows == [("moves", july(4)), ("new", july(2)), ("stays", july(2))]


def test_customer_totals_update_when_earlier_message_reassigns_an_order(spark, feed):
    feed.send(
        make_message(5, landed("a", july(9), customer_id="keeps one")),
        make_message(6, landed("b", july(2), customer_id="keeps one")),
        make_message(7, landed("c", july(2), customer_id="keeps none")),
    )
    feed.drain(totals.maintain_customer_totals)
    feed.send(
        *(
            make_message(n, landed(order_id, None, customer_id="gains"))
            for n, order_id in enumerate("ac")
        )
    )
    feed.drain(totals.maintain_customer_totals)
    assert values(totals.read_customer_totals(spark, feed.output)) == [
        ("gains", 2, 2, Decimal("20.00"), None),
        ("keeps one", 1, 1, Decimal("10.00"), july(2)),
    ]


def test_merge_on_read_table_is_idempotent_and_compacts_batches(spark, feed):
    def sum_by_key(changes_df):
        return changes_df.groupBy("key").agg(F.sum("total").alias("total"))

    schema = StructType.fromDDL("key string, total long")
    table = folded.MergeOnReadTable(spark, feed.output, schema, sum_by_key)
    assert table.read().isEmpty()
    # Batch 5 is empty, and batches 2 and 9 are replayed.
    for batch_id in (0, 1, 2, 2, 3, 4, 6, 7, 8, 9, 9):
        table.add(batch_id, create_df(spark, schema, [("k", 2**batch_id)]))
    write_rows(
        Path(feed.output, f"{10:010d}", "unfinished.parquet"), schema, [("k", 1)]
    )

    assert values(table.read()) == [("k", 0b1111011111)]
    assert values(table.read(through=6)) == [("k", 0b1011111)]
    assert {int(Path(path).parent.name) for path in table.read().inputFiles()} == {8, 9}


def test_late_order_merges_two_sessions_across_midnight(spark, feed):
    start_ts = july(1, 23, 40)
    half_hour = timedelta(minutes=30)
    feed.send(
        make_message(0, landed("a", start_ts)),
        make_message(1, landed("a", start_ts + 2 * half_hour)),
    )
    feed.drain(sessions.maintain_sessions)
    assert sessions.read_sessions(spark, feed.output).count() == 2
    feed.send(make_message(2, landed("b", start_ts + half_hour)))
    feed.drain(sessions.maintain_sessions)
    merged_session = ("C0001", start_ts, start_ts + 2 * half_hour, 2)
    assert values(sessions.read_sessions(spark, feed.output)) == [merged_session]


def test_velocity_does_not_shuffle_order_ids_once_per_window(spark, feed, tmp_path):
    ids = [random.Random(n).randbytes(100).hex() for n in range(2000)]
    orders = (
        landed(order_id, july(1) + timedelta(minutes=n))
        for n, order_id in enumerate(ids)
    )
    feed.send(*(make_message(n, order) for n, order in enumerate(orders)))
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        with measured_work(spark, tmp_path) as metrics:
            feed.drain(alerts.watch_order_velocity)
    assert 0 < metrics["bytes_shuffled"] < 3.5 * sum(map(len, ids))


@pytest.mark.parametrize("length, slide, min_orders", [(60, 15, 5), (50, 4, 0)])
def test_velocity_counts_duplicate_and_edge_case_orders_once_per_window(
    spark, feed, length, slide, min_orders
):
    epoch = datetime(1970, 1, 1)
    minute = timedelta(minutes=1)
    choice = random.Random(0).choice
    events = [
        (
            choice(["C1", "c1", "", None]),
            choice([*"abcdefgA", "", None]),
            choice(range(-150, 150)),
        )
        for _ in range(300)
    ]
    boundary_offsets = [timedelta(0), minute - timedelta(microseconds=1)]
    orders = [
        landed(
            o, epoch + event_minute * minute + choice(boundary_offsets), customer_id=c
        )
        for c, o, event_minute in events
    ]
    messages = [
        make_message(n, order)
        for n, order in enumerate([*orders, landed("z", None), None] * 2)
    ]
    feed.send(*messages[:150])
    feed.send(*messages[150:])
    feed.drain(alerts.watch_order_velocity, min_orders, length * minute, slide * minute)

    windowed_orders = {
        (customer, epoch + start * minute, order)
        for customer, order, event_minute in events
        for start in range(event_minute - length + 1, event_minute + 1)
        if start % slide == 0 and None not in (customer, order)
    }
    counts = Counter(entry[:2] for entry in windowed_orders)
    expected = sorted((*window, n) for window, n in counts.items() if n >= min_orders)
    assert (
        expected and values(alerts.read_velocity_alerts(spark, feed.output)) == expected
    )


def send_order_history(feed, days):
    """Send orders for one always-active customer and a new two-order customer every ten minutes."""
    timestamps = [july(1) + timedelta(minutes=5 * n) for n in range(288 * days)]
    orders = [
        landed(f"m{n}", ts, customer_id="market") for n, ts in enumerate(timestamps)
    ]
    orders += [
        landed(f"o{n}", ts, customer_id=f"C{n // 2}") for n, ts in enumerate(timestamps)
    ]
    feed.send(*(make_message(1 + n, order) for n, order in enumerate(orders)))
    return timestamps[-1]


@pytest.mark.parametrize(
    "job",
    [
        sessions.maintain_sessions,
        alerts.watch_order_velocity,
        alerts.watch_double_submits,
        totals.maintain_customer_totals,
    ],
)
def test_rows_read_by_small_batch_do_not_grow_with_history(spark, feed, tmp_path, job):
    rows_read = []
    for days in (2, 20):
        (tmp_path / str(days)).mkdir()
        harness = StreamHarness(spark, tmp_path / str(days))
        latest_ts = send_order_history(harness, days)
        harness.drain(job)
        harness.send(
            make_message(99_998, landed("new", latest_ts, customer_id="market")),
            make_message(99_999, landed("late", july(1), customer_id="market")),
        )
        with measured_work(spark, tmp_path) as metrics:
            harness.drain(job)
        rows_read.append(metrics["rows_read"])
    assert 0 < rows_read[1] <= rows_read[0] < 100


def test_retracting_latest_order_reads_few_ledger_pages(
    spark, feed, tmp_path, monkeypatch
):
    monkeypatch.setattr(folded, "PAGE_ROWS", 100)
    send_order_history(feed, days=20)
    feed.drain(totals.maintain_customer_totals)
    feed.send(make_message(0, landed("o1", july(1), customer_id="another")))
    with measured_work(spark, tmp_path) as metrics:
        feed.drain(totals.maintain_customer_totals)
    assert metrics["rows_read"] < 10 * folded.PAGE_ROWS
    totals_df = totals.read_customer_totals(spark, feed.output).filter(
        "customer_id = 'C0'"
    )
    assert values(totals_df, "orders", "last_order_ts") == [(1, july(1))]


def test_duplicates_with_distant_dates_read_only_affected_partitions(
    spark, feed, tmp_path
):
    send_order_history(feed, days=3)
    feed.send(make_message(9000, landed("a", datetime(2020, 1, 1))))
    feed.drain(layers.maintain_silver)
    feed.send(make_message(0, landed("a", datetime(9999, 12, 31))))
    with measured_work(spark, tmp_path) as metrics:
        feed.drain(layers.maintain_silver)
    assert metrics["rows_read"] < 50
    silver_df = read_silver(spark, feed.output).filter("order_id = 'a'")
    assert values(silver_df, "order_date") == [(date(9999, 12, 31),)]
