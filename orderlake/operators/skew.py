"""Data skew handling: detect hot keys and distribute their rows across tasks.

These operators scan their input several times, so it should be a materialized table or a cheap view
of one. Sampling only selects the processing strategy for a group; every row is always processed.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from orderlake import scratch
from orderlake.functions.counts import ceil_div
from orderlake.functions.keys import hash_bucket
from orderlake.operators.frames import empty_frame, join_on, stack_rows
from orderlake.session import get_shuffle_partitions

SLICE = "_slice"

# A group is hot if its row count exceeds both this minimum and total rows / slice count.
MIN_HOT_ROWS = 1_000
# Minimum target size of a slice (range partition), since each one costs a task and a file.
MIN_SLICE_ROWS = 10_000
SLICES_PER_PARTITION = 4
_SAMPLED_ROWS_PER_SLICE = 200
# Salted keys are hash partitioned, so use several salts per slice to balance the partitions.
_SALTS_PER_SLICE = 4


class HotKeys:
    """Lazily detects a table's hot groups for several grouping keys from one shared sample."""

    def __init__(self, rows: DataFrame, *keys: Sequence[str]):
        self._rows = rows
        self._keys = [list(key) for key in keys]

    def groups(self, key: Sequence[str]) -> tuple[DataFrame | None, float]:
        """Return the hot groups for ``key`` (or None) and their estimated total row count.

        ``_slices`` holds each group's size in slices. There is at most about one hot group per
        slice regardless of input size, so the result has a broadcast hint.
        """
        hot_groups, hot_row_counts = self._found
        key_index = self._keys.index(list(key))
        if not hot_row_counts[key_index]:
            return None, 0
        groups = hot_groups.filter(col("_key") == key_index).select(*key, "_slices")
        return broadcast(groups), hot_row_counts[key_index]

    @cached_property
    def _found(self) -> tuple[DataFrame | None, list[float]]:
        total_rows = self._rows.count()
        threshold = max(total_rows / _slice_count(self._rows), MIN_HOT_ROWS)
        if total_rows <= threshold:
            return None, [0] * len(self._keys)
        fraction = min(_SAMPLED_ROWS_PER_SLICE / threshold, 1.0)
        columns = list(dict.fromkeys(name for key in self._keys for name in key))
        stacked_keys = stack_rows(
            {
                "_key": index,
                **{name: when(lit(name in key), col(name)) for name in columns},
            }
            for index, key in enumerate(self._keys)
        )
        sampled = (
            self._rows.select(*columns)
            .sample(fraction=fraction, seed=0)
            .select(stacked_keys)
        )
        estimated_slices = count("*") / (fraction * threshold)
        group_sizes = sampled.groupBy(*sampled.columns).agg(
            estimated_slices.alias("_slices")
        )
        row_count_exprs = {
            str(index): F.sum(when(col("_key") == index, col("_slices") * threshold))
            for index in range(len(self._keys))
        }
        hot_groups, metrics = scratch.materialize_with_metrics(
            group_sizes.filter(col("_slices") > 1), "hot-groups", **row_count_exprs
        )
        return hot_groups, [metrics[name] or 0 for name in row_count_exprs]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, using null-safe equality.

    A table within the session's broadcast threshold is left for Spark to broadcast. Otherwise, hot
    keys are salted using the ``spread_by`` column, and only their lookup rows are replicated for
    each salt. If ``rows`` is expensive to compute, pass a materialized table with similar keys as
    ``like`` for hot key detection, or its ``HotKeys`` to share the detection across lookups.
    """
    if not isinstance(like, HotKeys):
        like = HotKeys(rows if like is None else like, keys)
    hot_groups = None if _fits_broadcast(table) else like.groups(keys)[0]
    if hot_groups is None:
        return join_on(rows, table, keys, how)
    num_salts = coalesce(ceil(col("_slices") * _SALTS_PER_SLICE), lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return join_on(df, hot_groups, keys, "left").select(
            *df.columns, salt.alias("_lane")
        )

    # Hashing the input partition ID distributes even duplicate rows and is stable on task retries.
    salted_rows = add_salt(
        rows, hash_bucket(num_salts, spread_by, spark_partition_id())
    )
    replicated_table = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return join_on(salted_rows, replicated_table, [*keys, "_lane"], how).drop("_lane")


def separate_hot_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into ``(non_skewed, skewed)`` DataFrames by whether their key is hot."""
    non_skewed, skewed, _ = _split_by_skew(rows, keys)
    return non_skewed, skewed


def slice_hot_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows like ``separate_hot_groups``, then range partition the hot groups by ``order``.

    ``SLICE`` increases with ``order`` within a hot group and is -1 in other groups. Without keys,
    all rows form one hot group. The sliced rows are materialized because range boundaries are
    sampled and would change on recomputation.
    """
    non_skewed, skewed, hot_row_count = _split_by_skew(rows, keys)
    non_skewed = non_skewed.withColumn(SLICE, lit(-1))
    if not hot_row_count:
        return non_skewed, skewed.withColumn(SLICE, lit(0))
    num_slices = min(_slice_count(rows), math.ceil(hot_row_count / MIN_SLICE_ROWS) + 1)
    sliced = skewed.repartitionByRange(num_slices, *keys, *order)
    return non_skewed, scratch.materialize(
        sliced.withColumn(SLICE, spark_partition_id()), "slices"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 256
) -> DataFrame:
    """Run a salted many-to-many equi-join that distributes a hot key's matches across tasks.

    A hot key's right rows are hashed into tiles (salt buckets); its left rows replicate per tile.
    """
    hot_groups = right.groupBy(key).count().filter(col("count") > tile_rows)
    tile_counts = scratch.materialize(
        hot_groups.select(key, ceil_div(col("count"), tile_rows).alias("_tiles")),
        "tiles",
    )
    num_tiles = coalesce("_tiles", lit(1))
    # An explicit partition count stops AQE from coalescing partitions based on their small input.
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def partition_by_tile(df: DataFrame, tile: Column) -> DataFrame:
        tiled = df.join(tile_counts, key, "left").select(
            *df.columns, tile.alias("_tile")
        )
        return tiled.repartition(num_partitions, key, "_tile")

    replicated_left = partition_by_tile(left, explode(sequence(lit(0), num_tiles - 1)))
    salted_right = partition_by_tile(right, hash_bucket(num_tiles, *right.columns))
    return replicated_left.join(salted_right.hint("merge"), [key, "_tile"]).drop(
        "_tile"
    )


def heavy_hitters(
    rows: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return non-null values with frequency >= ``min_support``, with exact counts in ``rows``.

    The first pass builds a Misra-Gries summary per column, which has no false negatives and at most
    ``2 / min_support`` candidates. The second pass counts only those candidates to avoid shuffling
    the long tail. All columns must have the same type.
    """
    summaries = rows.freqItems(list(columns), min_support / 2).toDF(*columns)
    candidates = summaries.unpivot([], list(columns), "column_name", "values").select(
        "column_name", explode("values").alias("value")
    )
    values = rows.unpivot([], list(columns), "column_name", "value")
    counts = (
        values.join(broadcast(candidates), ["column_name", "value"], "left_semi")
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
    )
    return counts.filter(col("rows") >= rows.select(count("*") * min_support).scalar())


def _slice_count(rows: DataFrame) -> int:
    return SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)


def _fits_broadcast(table: DataFrame) -> bool:
    """Check whether the optimizer's size estimate for a table is within the broadcast threshold."""
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size_bytes)) <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _split_by_skew(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, float]:
    """Return the non-skewed rows, the skewed rows and the estimated skewed row count."""
    empty_df = empty_frame(rows.sparkSession, rows.schema)
    if not keys:
        return empty_df, rows, rows.count()
    hot_groups, hot_row_count = HotKeys(rows, keys).groups(keys)
    if hot_groups is None:
        return rows, empty_df, 0
    return (
        join_on(rows, hot_groups, keys, "left_anti"),
        join_on(rows, hot_groups, keys, "left_semi"),
        hot_row_count,
    )
