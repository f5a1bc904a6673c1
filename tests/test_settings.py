"""Test connector options, session settings and scratch space. Hosts and credentials are fake."""

from datetime import datetime, timezone
from pathlib import Path

import pytest

from orderlake import scratch
from orderlake.schemas import MESSAGE
from orderlake.session import default_settings, object_store_settings
from orderlake.sources import database
from orderlake.sources.database import Database
from orderlake.sources.topic import KafkaTopic, from_kafka_records
from tests.support import create_df, settings, values


def test_kafka_starting_offsets_default_to_earliest():
    servers = {"kafka.bootstrap.servers": "broker:9092"}
    topic = KafkaTopic("broker:9092")
    assert topic.read_options() == {
        **servers,
        "subscribe": "orders",
        "startingOffsets": "earliest",
    }
    assert topic.write_options() == {**servers, "topic": "orders"}
    latest = KafkaTopic("broker:9092", options={"startingOffsets": "latest"})
    assert latest.read_options()["startingOffsets"] == "latest"


def test_kafka_records_convert_to_messages_with_utc_arrival_times(spark):
    schema = "key binary, value binary, topic string, partition int, offset long"
    record = (b"k", b"v", "orders", 3, 99)
    arrival_ts = datetime(2026, 3, 8, 2, 30)
    rows = [(*record, arrival_ts.replace(tzinfo=timezone.utc))]
    messages_df = from_kafka_records(
        create_df(spark, f"{schema}, timestamp timestamp", rows)
    )
    assert messages_df.schema.simpleString() == MESSAGE.simpleString()
    assert values(messages_df) == [(*record, arrival_ts)]


def test_postgres_requires_tls_and_omits_password_from_repr():
    postgres = Database.postgres("db.example", 5432, "shop", "loader", "not-a-password")
    assert postgres.url.startswith(
        "jdbc:postgresql://db.example:5432/shop?sslmode=require"
    )
    assert postgres.options()["password"] == "not-a-password"
    assert "not-a-password" not in repr(postgres)


def test_cluster_requires_jdbc_url(spark, monkeypatch):
    monkeypatch.setattr(database, "is_local", lambda _: False)
    with pytest.raises(RuntimeError, match="spark.orderlake.jdbc.url"):
        Database.from_session(spark)
    with settings(
        spark, {"spark.orderlake.jdbc.url": "jdbc:x", "spark.orderlake.jdbc.user": "u"}
    ):
        assert Database.from_session(spark).options() == {"url": "jdbc:x", "user": "u"}


def test_object_store_credentials_are_optional():
    assert object_store_settings("https://store.example") == {
        "spark.hadoop.fs.s3a.endpoint": "https://store.example",
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }
    assert (
        len(object_store_settings("https://store.example", "name", "not-a-secret")) == 4
    )


def test_default_settings_do_not_override_session_and_are_unset_on_exit(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "99", "example.setting": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("example.setting") == "on"
    assert spark.conf.get("example.setting", None) is None


def test_temporary_scratch_uses_shared_directory_and_deletes_only_its_own_files(spark):
    materialized_df = scratch.materialize(spark.range(3), "kept")
    with scratch.temporary(spark):
        temp_dir = Path(scratch.new_folder(spark, "passing"))
        spark.range(1).write.parquet(str(temp_dir))
    assert temp_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not temp_dir.exists() and materialized_df.count() == 3


def test_cluster_requires_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "example.unset")
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.new_folder(spark, "any")
