"""Helpers for building small test corpora. All words and texts are synthetic."""

import hashlib
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}

_SYLLABLES = "ba ke lo mi nu ra se ti vo zu an el or ch st é ñ ü".split()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate ``count`` random words. Different seeds rarely share a word sequence."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 6))) for _ in range(count)]


def text(*parts: Iterable[str]) -> str:
    """Join lists of words into one space-separated string."""
    return " ".join(word for part in parts for word in part)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with multiple partitions."""
    return create_df(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("extra") for name in column_names.split()})


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a sample table as a list of tuples."""
    arrow_table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def sha256(content: str) -> str:
    """Return the SHA-256 hex digest of a string."""
    return hashlib.sha256(content.encode()).hexdigest()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically, even if they contain nulls or mixed types."""
    return sorted(map(tuple, rows), key=repr)
