"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as tables, so they outlive any executor.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from orderlake.session import is_local
from orderlake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    root = _temporary_root.get() or _shared_root(spark)
    return f"{root}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary(spark: SparkSession) -> Iterator[None]:
    """Store the block's scratch data in a temporary directory that is deleted on exit.

    DataFrames that read scratch data must be consumed inside the block.
    """
    temp_dir = new_folder(spark, "temporary")
    filesystem, path = files.resolve_hadoop_path(spark, temp_dir)
    filesystem.mkdirs(path)
    token = _temporary_root.set(temp_dir)
    try:
        yield
    finally:
        _temporary_root.reset(token)
        filesystem.delete(path, True)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and return a scan of the result.

    This truncates the lineage and gives the planner an accurate size for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = new_folder(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and evaluate aggregate ``metrics`` over them in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed, label), observation.get


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, label, row_count=count("*"))
    return materialized, metrics["row_count"]


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="orderlake-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        spark.sparkContext.setCheckpointDir(temp_dir)
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/orderlake-{spark.sparkContext.applicationId}"
