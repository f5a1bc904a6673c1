"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.batches import SMALL_BUFFER_CONFIG
from orderlake.session import apply_default_settings
from orderlake.sources.tables import table_path

TABLES = ("documents", "labels", "benchmark", "embeddings", "pages", "conversations")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``TABLES`` as stored, and tune the session's buffer sizes for wide rows."""
    apply_default_settings(spark, SMALL_BUFFER_CONFIG)
    return spark.read.parquet(table_path(data_dir, name))
