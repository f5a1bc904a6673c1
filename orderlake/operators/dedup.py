"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, struct


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1 in the ``place`` column.

    For limits up to 1,000, Spark applies the limit in each map task before the shuffle, so at most
    ``n`` rows per group and task are shuffled, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def deduplicate(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by ``sort_cols`` ascending with nulls last."""
    order = [asc_nulls_last(name) for name in sort_cols]
    return top_per_group(df, keys, order, 1).drop("place")


def preference_sort_key(record: Column, sort_cols: Sequence[str]) -> Column:
    """Build a sort key that orders structs the same way ``deduplicate`` orders rows."""
    parts = [
        part for name in sort_cols for part in (record[name].isNull(), record[name])
    ]
    return struct(*(part.alias(f"_{position}") for position, part in enumerate(parts)))
