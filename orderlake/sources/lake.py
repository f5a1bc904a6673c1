"""Data lake layers, stored as partitioned Parquet directories that any Parquet reader can use."""

import secrets
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    split,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from orderlake import scratch
from orderlake.operators.changes import STORED, find_changes
from orderlake.operators.frames import empty_frame
from orderlake.operators.inspection import observe_row_count
from orderlake.schemas import SILVER, make_schema
from orderlake.session import default_settings, get_shuffle_partitions
from orderlake.sources import files
from orderlake.sources.journal import Journal

# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def scan_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a layer with its declared schema, discovering partition columns from directory names.

    If a stream writes the layer, only the files in the stream's commit log are read.
    """
    return _scan(spark, schema, path)


def scan_partitions(
    spark: SparkSession, schema: StructType, base_path: str, paths: Sequence[str]
) -> DataFrame:
    """Read the given partition directories under ``base_path`` without listing the others."""
    return (
        _scan(spark, schema, *paths, basePath=base_path)
        if paths
        else empty_frame(spark, schema)
    )


def merge_stored_schema(
    spark: SparkSession, schema: StructType, *paths: str
) -> StructType:
    """Return ``schema`` extended with any extra columns found in the files under ``paths``."""
    try:
        stored = spark.read.option("mergeSchema", True).parquet(*paths).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return schema
    return make_schema(
        schema, **{f.name: f.dataType for f in stored if f.name not in schema.names}
    )


def has_commit_log(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains a streaming file sink's commit log."""
    return files.exists(spark, f"{path}/_spark_metadata")


def scan_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a layer with ``scan_layer``, or return an empty DataFrame if it does not exist yet."""
    if files.exists(spark, path):
        return scan_layer(spark, path, schema)
    return empty_frame(spark, schema)


def overwrite_layer(
    df: DataFrame, path: str, *partition_by: str, rebalance: bool = True
) -> int:
    """Overwrite a whole layer and return its row count. Partitions absent from ``df`` are deleted.

    Rebalancing writes a small partition as one file and splits a large one across tasks. It costs
    a shuffle, so it can be disabled if the rows are already grouped by partition.
    """
    _check_safe_to_overwrite(df.sparkSession, path, partition_by)
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    df, get_row_count = observe_row_count(df)
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite")
    return get_row_count()


def append_files(writer: DataFrameWriter, path: str) -> None:
    """Append Parquet files without publishing uncommitted output left by a killed writer.

    Hadoop's committer publishes all finished tasks that share its attempt ID, whichever job they
    belong to, so every append uses its own random ID.
    """
    attempt_id = secrets.randbelow(2**31)
    writer.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
        path, mode="append"
    )


def format_partition_name(*values: Column) -> Column:
    """Format a date and optional subpartition value as they appear in partition directory names."""
    return concat_ws(
        "/", *(coalesce(v.cast("string"), lit(_NULL_PARTITION)) for v in values)
    )


def partitions_of(df: DataFrame, partition_col: Column | str) -> list[str]:
    """Return the distinct partition names in ``df``. ``partition_col`` may be a Spark generator.

    Tables are partitioned by date, so the collected list is bounded by the dates in the data.
    """
    values = df.select(partition_col).toDF("value").distinct()
    return sorted(
        name for (name,) in values.select(format_partition_name(col("value"))).collect()
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table that is updated in place at the partition level.

    It is partitioned by a date column and optionally subpartitioned by ``sliced_by``. Overwriting a
    partition is not atomic, so new data is staged in a write-ahead journal that is otherwise empty.
    A writer replays any pending entries first, so a crash at any point causes no data loss.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str
    sliced_by: str | None = None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or list and read only the files of the given partitions."""
        return scan_partitions(
            self.spark, self.schema, self.path, self._folders(partitions)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows of ``df`` belong to."""
        return partitions_of(df, self._partition())

    def partitions_holding(self, df: DataFrame, keys: Sequence[str]) -> list[str]:
        """Return the partitions that contain a key from ``df``, possibly with false positives.

        Only an 8-byte hash of each stored key is shuffled. An update that affects a few dates can
        then read just those partitions, however long the table's history is.
        """
        key_hash = xxhash64(*keys).alias("_digest")
        stored_hashes = self.read().select(*self._levels, key_hash)
        matches = stored_hashes.join(
            df.select(key_hash).distinct(), "_digest", "left_semi"
        )
        return self.partitions_of(matches)

    def read_matching(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows whose key appears in ``df``, materialized in scratch space."""
        stored = self.read(self.partitions_holding(df, keys))
        matching = stored.join(df.select(*keys).distinct(), list(keys), "left_semi")
        return scratch.materialize(matching.select(*self.schema.names), "matching")

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        append_files(self._writer(df), self.path)

    def rewrite(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``, which may itself read from this table."""
        if not partitions:
            return
        if not (paths := self._folders(partitions)):
            # There is no existing data to lose, so skip the journal.
            self.append(df)
            return
        if extra := merge_stored_schema(self.spark, self.schema, *paths).names[
            len(self.schema) :
        ]:
            raise ValueError(
                f"a rewrite of {self.path} would lose its columns {', '.join(extra)}"
            )
        scope_col = explode(split(lit(" ".join(partitions)), " ")).alias("_scope")
        scope_df = self.spark.range(1, numPartitions=1).select(scope_col)
        self._journal.prepare(df.unionByName(scope_df, allowMissingColumns=True))
        self.recover()

    def recover(self) -> None:
        """Complete the last rewrite if it was interrupted. Call this before planning a change."""
        self._journal.finish(self._overwrite)

    def exchange(
        self,
        partitions: Collection[str],
        deletes: DataFrame,
        keys: Sequence[str],
        df: DataFrame,
    ) -> None:
        """Delete the rows in ``partitions`` whose key appears in ``deletes``, and insert ``df``.

        Those partitions are rewritten once; rows for other partitions are appended.
        """
        df = df.select(*self.schema.names)
        in_scope = self._partition().isin(list(partitions))
        retained = self.read(partitions).join(deletes, list(keys), "left_anti")
        self.rewrite(partitions, retained.unionByName(df.filter(in_scope)))
        self.append(df.filter(~in_scope))

    def apply(
        self, changes: DataFrame, keys: Sequence[str], df: DataFrame | None = None
    ) -> None:
        """Upsert materialized ``find_changes`` output or, if given, the ``df`` derived from it."""
        replaced = changes.filter(col(STORED).isNotNull()).select(f"{STORED}.*")
        df = changes if df is None else df
        self.exchange(self.partitions_of(replaced), replaced, keys, df)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], partitions: Collection[str]
    ) -> None:
        """Insert or replace rows by key, looking for existing keys only in ``partitions``."""
        self.recover()
        if self._folders(partitions):
            changes = find_changes(
                self.read(partitions), df.select(*self.schema.names), keys
            )
            self.apply(scratch.materialize(changes, "changes"), keys)
        else:
            self.append(df)

    @property
    def _levels(self) -> list[str]:
        return (
            [self.partition_by, self.sliced_by]
            if self.sliced_by
            else [self.partition_by]
        )

    @property
    def _journal(self) -> Journal:
        """The journal of new rows and, in ``_scope``, the names of the partitions to rewrite."""
        entry_schema = make_schema(self.schema, _scope=StringType())
        return Journal(self.spark, f"{self.path}/_journal", entry_schema)

    def _overwrite(self, entries: DataFrame) -> None:
        is_data_row = col("_scope").isNull()
        populated = collect_set(when(is_data_row, self._partition()))
        to_truncate = entries.agg(
            array_except(collect_set("_scope"), populated)
        ).first()[0]
        self._writer(entries.filter(is_data_row)).parquet(self.path, mode="overwrite")
        for path in self._folders(to_truncate):
            overwrite_layer(
                empty_frame(self.spark, self.schema), path, self.partition_by
            )

    def _partition(self) -> Column:
        return format_partition_name(*map(col, self._levels))

    def _folders(self, partitions: Collection[str] | None) -> list[str]:
        if partitions is None:
            return [self.path] if files.names(self.spark, self.path) else []
        leaves_by_parent = defaultdict(set)
        for name in partitions:
            *parents, leaf = map("=".join, zip(self._levels, name.split("/")))
            leaves_by_parent["/".join([self.path, *parents])].add(leaf)
        return [
            f"{parent}/{leaf}"
            for parent, leaves in leaves_by_parent.items()
            for leaf in files.names(self.spark, parent)
            if leaf in leaves
        ]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        rebalanced = df.select(*self.schema.names).hint("rebalance", *self._levels)
        writer = rebalanced.write.partitionBy(*self._levels)
        return writer.option("partitionOverwriteMode", "dynamic")


def silver_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the silver table at ``path``."""
    return PartitionedTable(spark, path, SILVER, "order_date")


def _check_safe_to_overwrite(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> None:
    """Raise if ``path`` holds unrelated files or streaming output, in case it was mistyped."""
    prefixes = ("part-", *(f"{column}=" for column in partition_by))
    if unexpected := [
        name for name in files.names(spark, path) if not name.startswith(prefixes)
    ]:
        raise FileExistsError(
            f"{path} is not replaced, because it holds {unexpected[0]}"
        )
    if has_commit_log(spark, path):
        raise FileExistsError(f"{path} is not replaced, because a stream writes it")


def _scan(
    spark: SparkSession, schema: StructType, *paths: str, **options: str
) -> DataFrame:
    # Cap listing parallelism: by default, Spark starts one task per date directory.
    parallelism = str(get_shuffle_partitions(spark))
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    with default_settings(spark, listing_conf):
        return (
            spark.read.schema(schema)
            .options(**options)
            .parquet(*paths)
            .select(*schema.names)
        )
