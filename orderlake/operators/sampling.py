"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, shiftright, xxhash64

from orderlake import scratch
from orderlake.functions.counts import ceil_div
from orderlake.operators.frames import join_on

# Each stratum is split into at most 2 ** _BUCKET_BITS hash buckets.
_BUCKET_BITS = 16


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, downsample_factor: int, seed: int
) -> DataFrame:
    """Sample ``ceil(n / downsample_factor)`` of each stratum's n rows, with a sampling ``weight``.

    Selects the rows with the smallest seeded hashes of ``id_col``, which must be unique. Row counts
    per hash prefix identify the buckets that contain them, so the shuffle is roughly the size of
    the sample and no stratum needs a full sort.
    """
    hashed_df = df.withColumn("_hash", xxhash64(lit(seed), id_col)).withColumn(
        "_bucket", shiftright("_hash", 64 - _BUCKET_BITS)
    )
    stratum_window = Window.partitionBy(*strata)
    bucket_sizes = hashed_df.groupBy(*strata, "_bucket").count()
    buckets = bucket_sizes.select(
        *strata,
        "_bucket",
        (F.sum("count").over(stratum_window.orderBy("_bucket")) - col("count")).alias(
            "_before"
        ),
        F.sum("count").over(stratum_window).alias("_total"),
    ).withColumn("_quota", ceil_div(col("_total"), downsample_factor))
    target_buckets = scratch.materialize(
        buckets.filter(col("_before") < col("_quota")), "buckets"
    )

    bucket_window = Window.partitionBy(*strata, "_bucket").orderBy("_hash", id_col)
    ranked_df = join_on(hashed_df, target_buckets, [*strata, "_bucket"]).withColumn(
        "_rank", col("_before") + row_number().over(bucket_window)
    )
    sampled_df = ranked_df.filter(col("_rank") <= col("_quota"))
    return sampled_df.select(
        *df.columns, (col("_total") / col("_quota")).alias("weight")
    )
