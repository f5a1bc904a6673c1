"""Small-file compaction for lake layers."""

from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, xxhash64
from pyspark.sql.types import StructType

from orderlake import scratch
from orderlake.functions.counts import ceil_div
from orderlake.functions.keys import hash_bucket
from orderlake.operators.frames import join_on
from orderlake.operators.ordered import with_running_values
from orderlake.operators.skew import lookup
from orderlake.sources.lake import has_commit_log, scan_layer, merge_stored_schema
from orderlake.sources.landed import LandedLayer, written_at

TARGET_FILE_BYTES = 128 * 1024 * 1024


class CompactionMismatchError(RuntimeError):
    """Raised when the compacted layer's row counts differ from the source's."""


def compact_layer(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    schema: StructType,
    partition_by: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Copy a layer to a new directory in files of about ``file_bytes``, and verify the row counts.

    The source is not modified, so readers are unaffected until they switch to the target.
    Returns each partition's ``row_count``, ``files_before`` and ``files_after``.
    """
    source = scan_layer(
        spark, source_path, merge_stored_schema(spark, schema, source_path)
    )
    return _compact(source, target_path, partition_by, file_bytes)


def compact_new_files(
    layer: LandedLayer, partition_by: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact newly landed files into a sealed generation without stopping the stream.

    Files with the latest timestamp are deferred to the next run, since another file could still
    arrive with the same timestamp. Concurrent compactions are not supported. Returns the same
    report as ``compact_layer``.
    """
    if not has_commit_log(layer.spark, layer.path):
        raise ValueError(
            f"no stream writes {layer.path}; compact it into a new folder instead"
        )
    file_timestamps = layer.unsealed().select(
        struct(written_at(), "_metadata.file_path").alias("stamp")
    )
    cutoff, latest_file = file_timestamps.agg(F.max("stamp")).first()[0] or (0, None)
    if latest_file:
        # Schema evolution is additive only, so the latest file has every field.
        schema = merge_stored_schema(layer.spark, layer.schema, unquote(latest_file))
        layer = replace(layer, schema=schema)
    generation = layer.new_generation(cutoff)
    eligible_rows = layer.unsealed().filter(written_at() < cutoff)
    report = _compact(eligible_rows, layer.folder(generation), partition_by, file_bytes)
    layer.seal(generation)
    return report


def _compact(
    source: DataFrame, target_path: str, partition_by: str, file_bytes: int
) -> DataFrame:
    spark, schema = source.sparkSession, source.schema
    file_plan = _get_partition_stats(source, partition_by).withColumn(
        "planned", ceil_div(col("bytes"), file_bytes)
    )
    source_stats, plan_metrics = scratch.materialize_with_metrics(
        file_plan, "inventory", files=F.sum("planned")
    )
    file_ranges = with_running_values(
        source_stats, [], [partition_by], sums={"through": col("planned")}
    )
    file_ranges = scratch.materialize(
        file_ranges.select(partition_by, "planned", "through"), "files"
    )

    # Hashing the file path and row index distributes even duplicate rows and is stable across retries.
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    rows_with_ranges = lookup(
        source.withColumn("place", position_hash),
        file_ranges,
        [partition_by],
        spread_by="place",
    )
    file_number = col("through") - 1 - hash_bucket(col("planned"), "place")
    one_task_per_file = rows_with_ranges.repartitionById(
        plan_metrics["files"] or 1, file_number.cast("int")
    )
    one_task_per_file.select(*schema.names).write.partitionBy(partition_by).parquet(
        target_path
    )

    target_stats = _get_partition_stats(
        scan_layer(spark, target_path, schema), partition_by
    ).select(
        partition_by,
        col("row_count").alias("rows_after"),
        col("files").alias("files_after"),
    )
    report, report_metrics = scratch.materialize_with_metrics(
        join_on(source_stats, target_stats, [partition_by], "left"),
        "compaction",
        wrong=count_if(~col("row_count").eqNullSafe(col("rows_after"))),
    )
    if report_metrics["wrong"]:
        raise CompactionMismatchError(
            f"{report_metrics['wrong']} partitions of {target_path} differ in rows"
        )
    files_before = col("files").alias("files_before")
    return report.select(partition_by, "row_count", files_before, "files_after")


def _get_partition_stats(df: DataFrame, partition_by: str) -> DataFrame:
    """Return the row count, file count and bytes per partition without reading any data columns."""
    by_file = df.groupBy(
        partition_by, "_metadata.file_path", "_metadata.file_size"
    ).count()
    return by_file.groupBy(partition_by).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
    )
