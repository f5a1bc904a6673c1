"""Atomic, resumable loads of a versioned star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderlake import scratch
from orderlake.operators.constraints import check_references, enforce
from orderlake.operators.dimensions import Dimension, build_dimension
from orderlake.operators.inspection import layer_counts
from orderlake.orders.star import (
    DIMENSIONS,
    FACT_TABLE,
    SPECS,
    TABLES,
    StarSchema,
    fact_sales,
)
from orderlake.session import run_concurrently
from orderlake.sources.stars import VersionedStar
from orderlake.sources.tables import read_table, read_warehouse


def stage_dimensions(silver: DataFrame, store: VersionedStar, load_id: str) -> None:
    """Run the first phase of a load: write any dimension tables that are not fully staged."""

    def stage_dimension(dimension: Dimension) -> None:
        store.stage(load_id, dimension.name, build_dimension(silver, dimension))

    run_concurrently(silver.sparkSession, stage_dimension, DIMENSIONS)


def load_version(silver: DataFrame, store: VersionedStar, load_id: str) -> None:
    """Run or resume the load ``load_id`` and publish its four tables atomically.

    A resumed load reuses its staged tables. If silver has gained dimension members since then, the
    referential integrity check fails, nothing is published, and the load must be rerun with a new ID.
    """
    is_resumed = any(store.is_staged(load_id, table) for table in TABLES)
    stage_dimensions(silver, store, load_id)
    dimensions = {
        dimension.name: store.staged(load_id, dimension.name)
        for dimension in DIMENSIONS
    }
    store.stage(load_id, FACT_TABLE, fact_sales(silver, dimensions))
    if is_resumed:
        enforce(
            {**dimensions, FACT_TABLE: store.staged(load_id, FACT_TABLE)},
            SPECS,
            [check_references],
        )
    store.publish(load_id)


def import_version(star: StarSchema, store: VersionedStar, load_id: str) -> None:
    """Publish an existing star schema, unchanged, as a new version."""
    run_concurrently(
        store.spark, lambda table: store.stage(load_id, table, star[table]), TABLES
    )
    store.publish(load_id)


def resume_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load interrupted before the fact table; count visible rows before and after resuming."""
    silver = read_table(spark, data_dir, "silver_orders")
    store = VersionedStar(spark, scratch.new_folder(spark, "star"))

    def count_published_rows(phase: str) -> DataFrame:
        return layer_counts(store.read(), "table_name").select(
            lit(phase).alias("phase"), "*"
        )

    import_version(read_warehouse(spark, data_dir), store, "warehouse")
    stage_dimensions(silver, store, "silver")
    interrupted_counts = count_published_rows("stopped")
    load_version(silver, store, "silver")
    return interrupted_counts.unionByName(count_published_rows("finished"))
