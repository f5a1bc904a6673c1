"""Incrementally refresh silver and the star schema from newly landed files.

A full refresh shuffles and rewrites all history every hour. An incremental refresh scans silver's
order IDs once and rewrites only the date partitions where a stored order is replaced by an earlier
duplicate. The replaced row identifies its fact partition, so all other fact partitions are pruned.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnotnull, trunc
from pyspark.sql.streaming import StreamingQuery

from orderlake import scratch
from orderlake.operators.changes import STORED
from orderlake.orders.star import FACT_TABLE, denormalize_facts, build_star
from orderlake.plans.maintenance.silver import merge_bronze, create_scratch_copy
from orderlake.plans.maintenance.star import (
    prepare_incoming_sales,
    resolve_dimension_keys,
)
from orderlake.schemas import BRONZE, SILVER
from orderlake.sources import files
from orderlake.sources.inbox import stream_files
from orderlake.sources.lake import PartitionedTable, partitions_of
from orderlake.sources.stars import ParquetStar
from orderlake.sources.tables import read_table, table_path
from orderlake.streaming.runner import (
    MicroBatch,
    RunConfig,
    for_each_batch,
    one_off_run_config,
)


def start_incremental_load(
    bronze_path: str, silver: PartitionedTable, star: ParquetStar, run_config: RunConfig
) -> StreamingQuery:
    """Load bronze files added since the last checkpoint into silver, then into the star schema.

    The star schema must have been built from this silver table. The result matches a full refresh,
    except that dimension members keep their keys and remain even when no order references them.
    """
    spark = silver.spark
    if not files.exists(spark, bronze_path):
        raise FileNotFoundError(f"nothing has landed in {bronze_path} yet")

    def process_batch(batch: MicroBatch) -> None:
        star.recover()
        orders = merge_bronze(silver, batch.rows)
        facts = star.fact_table()
        if batch.maybe_replayed:
            # An earlier attempt may have updated silver but failed before updating the star schema.
            orders = replaced_orders = silver.read_matching(batch.rows, ["order_id"])
            affected_partitions = facts.partitions_holding(orders, ["order_id"])
        else:
            replaced_orders = orders.filter(isnotnull(STORED))
            stored_date = col(f"{STORED}.order_ts").cast("date")
            # The fact table may be partitioned by day or by month.
            periods = partitions_of(
                replaced_orders,
                explode(array(stored_date, trunc(stored_date, "month"))),
            )
            affected_partitions = facts.partitions_of(
                facts.read(periods).join(replaced_orders, "order_id", "left_semi")
            )
        sales = resolve_dimension_keys(star, prepare_incoming_sales(star, orders))
        facts.exchange(affected_partitions, replaced_orders, ["order_id"], sales)

    return for_each_batch(
        stream_files(spark, bronze_path, BRONZE), process_batch, run_config
    )


def refresh_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load bronze into copies of silver and its star schema; return the stored sales."""
    history = read_table(spark, data_dir, "silver_orders")
    store = ParquetStar(spark, scratch.new_folder(spark, "star"))
    store.publish(build_star(history), rebalance=True)
    bronze_path = table_path(data_dir, "bronze_orders")
    start_incremental_load(
        bronze_path, create_scratch_copy(history), store, one_off_run_config(spark)
    ).awaitTermination()
    star = store.read()
    return denormalize_facts(star[FACT_TABLE], star).select(*SILVER.names)
