"""Helpers for starting streaming queries and processing their micro-batches with batch code."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlake import scratch
from orderlake.session import default_settings, recommended_settings
from orderlake.sources import files

DEFAULT_TRIGGER_INTERVAL = "30 seconds"

# State grows with the number of orders, so keep it on disk and checkpoint only its changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for progress metrics would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunConfig:
    """Checkpoint location and trigger settings for a streaming query.

    If ``every`` is set, the query triggers a micro-batch at that interval until it is stopped.
    Otherwise it processes the data available at startup and then stops.
    """

    checkpoint: str
    every: str | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a stream, resuming from the checkpoint if there is one."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # A query captures its settings at startup, so the session's can be restored afterwards.
        with default_settings(
            spark, recommended_settings(spark) | _STATE_STORE_SETTINGS
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


@dataclass(frozen=True)
class MicroBatch:
    """A non-empty micro-batch. If ``maybe_replayed``, some of its output may already exist."""

    rows: DataFrame
    number: int
    maybe_replayed: bool


def batch_time() -> Column:
    """Return the micro-batch's planning time in epoch microseconds. It is stable across replays."""
    return unix_micros(current_timestamp())


def one_off_run_config(spark: SparkSession) -> RunConfig:
    """Return a config that processes all available input, using a new scratch checkpoint."""
    return RunConfig(scratch.new_folder(spark, "checkpoint"))


def write_parquet_stream(
    stream: DataFrame, path: str, partition_by: str, run: RunConfig
) -> StreamingQuery:
    """Append a stream to a Parquet directory, whose commit log provides exactly-once output."""
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(partition_by)
        .option("path", path)
    )
    return run.start(stream.sparkSession, writer)


def for_each_batch(
    stream: DataFrame, handler: Callable[[MicroBatch], None], run: RunConfig
) -> StreamingQuery:
    """Call ``handler`` with the new or updated rows of every non-empty micro-batch.

    The rows are materialized first, so the handler can read them repeatedly without rerunning the
    stream's stateful operators, and its joins get accurate size statistics and adaptive execution.
    """
    spark = stream.sparkSession
    # Spark logs a batch's offsets before running it, so only these batches can be replays.
    attempted = files.names(spark, f"{run.checkpoint}/offsets")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.temporary(spark):
            batch_path = scratch.new_folder(spark, "batch")
            batch_df.write.parquet(batch_path)
            staged_df = spark.read.schema(batch_df.schema).parquet(batch_path)
            if not staged_df.isEmpty():
                handler(
                    MicroBatch(
                        staged_df, batch_id, maybe_replayed=str(batch_id) in attempted
                    )
                )

    return run.start(
        spark, stream.writeStream.outputMode("update").foreachBatch(process_batch)
    )
