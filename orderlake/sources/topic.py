"""Message topics backed by Kafka or by a Parquet directory that emulates it."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from orderlake import scratch
from orderlake.functions.keys import hash_bucket
from orderlake.functions.times import utc_wall_time
from orderlake.operators.inspection import observe_row_count
from orderlake.schemas import MESSAGE
from orderlake.sources.inbox import stream_files
from orderlake.sources.lake import append_files, scan_if_present

ORDER_TOPIC = "orders"


class Topic(Protocol):
    """A log of keyed binary messages."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Stream all messages from the earliest offset, with the ``MESSAGE`` schema."""

    def write(self, messages: DataFrame) -> int:
        """Append rows of binary ``msg_key`` and ``msg_value`` and return the row count.

        The write fails if any message cannot be delivered.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath.

    ``options`` are passed to the connector: ``maxOffsetsPerTrigger``, ``minPartitions`` (which
    splits a hot partition across several tasks), ``kafka.security.protocol`` and so on.
    """

    servers: str
    name: str = ORDER_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self) -> dict[str, str]:
        """Return the connector's read options. A checkpoint overrides the starting offsets."""
        return self._options(subscribe=self.name, startingOffsets="earliest")

    def write_options(self) -> dict[str, str]:
        """Return the connector's write options."""
        return self._options(topic=self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.read_options())
        )

    def write(self, messages: DataFrame) -> int:
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records, count = scratch.materialize_with_count(records, "outbox")
        records.write.save(format="kafka", **self.write_options())
        return count

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


@dataclass(frozen=True)
class ParquetTopic:
    """A topic backed by a Parquet file or directory. Only one producer may write at a time."""

    path: str
    name: str = ORDER_TOPIC
    files_per_batch: int | None = None
    partitions: int = 8

    def read(self, spark: SparkSession) -> DataFrame:
        return stream_files(spark, self.path, MESSAGE, self.files_per_batch)

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        return spark.read.schema(MESSAGE).parquet(self.path)

    def write(self, messages: DataFrame) -> int:
        """Append messages with contiguous offsets per topic partition and return the row count.

        Each task numbers its own messages in partition order. These ranges are then shifted to be
        contiguous, which avoids sending a whole topic partition through a single task.
        """
        bucketed = messages.withColumn(
            "msg_partition", hash_bucket(self.partitions, "msg_key").cast("int")
        )
        numbered = bucketed.sortWithinPartitions("msg_partition").withColumns(
            {"task": spark_partition_id(), "number": monotonically_increasing_id()}
        )
        numbered = scratch.materialize(numbered, "outbox")
        records = numbered.join(
            self._shifts(numbered), ["msg_partition", "task"]
        ).withColumns(
            {
                "topic": lit(self.name),
                "msg_offset": col("number") + col("shift"),
                "msg_ts": utc_wall_time(current_timestamp()),
            }
        )
        records, get_row_count = observe_row_count(records.select(*MESSAGE.names))
        append_files(records.write, self.path)
        return get_row_count()

    def _shifts(self, numbered: DataFrame) -> DataFrame:
        """Compute the offset shift per partition and task. Stored offsets go first, as task -1."""
        ranges = numbered.groupBy("msg_partition", "task").agg(
            F.count("*").alias("size"), F.min("number").alias("first")
        )
        stored = scan_if_present(numbered.sparkSession, self.path, MESSAGE).groupBy(
            "msg_partition"
        )
        ranges = ranges.union(stored.agg(lit(-1), F.max("msg_offset") + 1, lit(0)))
        end_offset = F.sum("size").over(
            Window.partitionBy("msg_partition").orderBy("task")
        )
        return ranges.withColumn("shift", end_offset - col("size") - col("first"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the ``MESSAGE`` schema."""
    msg_ts = utc_wall_time(col("timestamp"))
    messages = records.select("key", "value", "topic", "partition", "offset", msg_ts)
    return messages.toDF(*MESSAGE.names)
