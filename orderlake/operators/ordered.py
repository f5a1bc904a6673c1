"""Exact running sums, lag values and percentiles over groups of any size.

A plain window sorts a whole group in one task. Here, hot groups are split into slices that run in
parallel, and a summary with one row per group and slice carries state across slice boundaries.
The summary is bounded by the number of slices rather than the data size, so it is broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from orderlake import scratch
from orderlake.functions.counts import ceil_div
from orderlake.operators.frames import any_of, join_on
from orderlake.operators.skew import SLICE, slice_hot_groups


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and lag values, partitioned by ``keys`` and sorted ascending by ``order``.

    ``order`` must have no ties within a group.
    ``sums`` maps new columns to non-null expressions that are summed through the current row.
    ``previous`` maps new columns to columns of the preceding row, null for a group's first row.
    """
    sums, previous = sums or {}, previous or {}
    regular_df, hot_df = slice_hot_groups(df, keys, order)

    # With no hot groups, partition by the keys alone so later steps can reuse the partitioning.
    partition_cols = keys if keys and hot_df.isEmpty() else [*keys, SLICE]
    slice_window = Window.partitionBy(*partition_cols).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = Window.partitionBy(*keys).orderBy(SLICE)
    prior_slices_window = group_window.rowsBetween(Window.unboundedPreceding, -1)

    slice_aggs, carry_cols, output_cols = [], [], []
    for name, value in sums.items():
        slice_aggs.append(F.sum(value).alias(name))
        carry_cols.append(F.sum(name).over(prior_slices_window).alias(name))
        output_cols.append(
            (F.sum(value).over(running_window) + coalesce(name, lit(0))).alias(name)
        )
    if previous:
        row = struct(*dict.fromkeys([*order, *previous.values()]))
        slice_aggs.append(F.max(row).alias("_last"))
        carry_cols.append(lag("_last").over(group_window).alias("_last"))
        previous_row = coalesce(lag(row).over(slice_window), "_last")
        output_cols.extend(
            previous_row[column].alias(name) for name, column in previous.items()
        )

    carry_df = (
        hot_df.groupBy(*keys, SLICE).agg(*slice_aggs).select(*keys, SLICE, *carry_cols)
    )
    hot_df = join_on(hot_df, broadcast(carry_df), [*keys, SLICE])
    return hot_df.unionByName(regular_df, allowMissingColumns=True).select(
        *df.columns, *output_cols
    )


def value_frequencies(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute and materialize the ``frequency`` of each non-null value per group.

    If a ``weight`` column is given, it is summed instead of counting rows.
    """
    frequency = F.sum(weight) if weight else count("*")
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(frequency.alias("frequency"))
    )
    return scratch.materialize(counts, "frequencies")


def exact_percentiles(
    frequencies: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute each group's ``row_count`` and named percentiles from ``value_frequencies`` output.

    The p-th percentile of n values is the one at rank ``ceil(p * n / 100)`` (nearest-rank method).
    For hot groups, only the slices that contain a requested rank are sorted.
    """
    regular_df, hot_df = slice_hot_groups(frequencies, keys, [value_col])
    ranks = {name: ceil_div(col("_total") * p, 100) for name, p in percentiles.items()}

    group_window = Window.partitionBy(*keys)
    slice_sizes = hot_df.groupBy(*keys, SLICE).agg(F.sum("frequency").alias("_size"))
    slice_offsets = slice_sizes.withColumns(
        {
            "_before": F.sum("_size").over(group_window.orderBy(SLICE)) - col("_size"),
            "_total": F.sum("_size").over(group_window),
        }
    )
    target_slices = slice_offsets.filter(
        any_of(
            (rank - col("_before")).between(1, col("_size")) for rank in ranks.values()
        )
    )
    hot_df = join_on(hot_df, broadcast(target_slices), [*keys, SLICE])

    slice_window = Window.partitionBy(*keys, SLICE)
    cumulative_count = F.sum("frequency").over(
        slice_window.orderBy(value_col)
    ) + coalesce("_before", lit(0))
    total = coalesce("_total", F.sum("frequency").over(slice_window))
    ranked_df = hot_df.unionByName(regular_df, allowMissingColumns=True).select(
        *keys, value_col, cumulative_count.alias("_reached"), total.alias("_total")
    )
    return ranked_df.groupBy(*keys).agg(
        F.max("_total").alias("row_count"),
        *(
            F.min(when(col("_reached") >= rank, col(value_col))).alias(name)
            for name, rank in ranks.items()
        ),
    )
