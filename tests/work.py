"""Collect Spark job and task metrics for a block of code using a dedicated event log."""

import json
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def measured_work(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Count the block's ``jobs``, ``rows_read``, ``rows_shuffled`` and ``bytes_shuffled``."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_path = folder / uuid.uuid4().hex
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_path.name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    metrics = Counter()
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, log_path.read_bytes().splitlines()):
        metrics["jobs"] += event["Event"] == "SparkListenerJobStart"
        if task_metrics := event.get("Task Metrics"):
            metrics["rows_read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["rows_shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["bytes_shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
