"""Erase customer IDs from every layer while preserving their sales records."""

import string
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, translate, trim, when

from orderlake import scratch
from orderlake.functions.counts import sum_or_zero
from orderlake.operators.frames import union_all
from orderlake.operators.inspection import layer_counts
from orderlake.operators.skew import lookup
from orderlake.orders.star import CUSTOMER, FACT_TABLE, sales
from orderlake.schemas import BRONZE, MONEY
from orderlake.sources.lake import (
    PartitionedTable,
    has_commit_log,
    overwrite_layer,
    silver_table,
)
from orderlake.sources.stars import ParquetStar
from orderlake.sources.tables import read_table, read_warehouse

ERASED = "ERASED"
ERASURE_REQUESTS = tuple(f"C{number:04d}" for number in range(901, 926))


class IncompleteErasureError(RuntimeError):
    """Raised when a layer still contains a customer ID that should have been erased."""


def erase(
    bronze: PartitionedTable,
    silver: PartitionedTable,
    star: ParquetStar,
    customer_ids: Collection[str],
) -> None:
    """Replace the IDs with ``ERASED``, ignoring ASCII case and surrounding spaces, and verify it.

    Only partitions with a matching row are rewritten. Bronze is processed first so that a rebuild
    cannot restore an ID, and an interrupted run can be completed by rerunning. If bronze is a
    streaming sink, erase a compacted copy instead: the commit log would not reflect a rewrite.
    """
    if has_commit_log(bronze.spark, bronze.path):
        raise ValueError(
            f"{bronze.path} cannot be rewritten, because a stream writes it"
        )
    needs_erasure = _needs_erasure(customer_ids)
    for layer in (bronze, silver):
        layer.recover()
        affected_partitions = layer.partitions_of(layer.read().filter(needs_erasure))
        masked_id = when(needs_erasure, ERASED).otherwise(col("customer_id"))
        layer.rewrite(
            affected_partitions,
            layer.read(affected_partitions).withColumn("customer_id", masked_id),
        )
    _erase_members(star, needs_erasure)

    layers = {"bronze": bronze.read(), "silver": silver.read()}
    layers[CUSTOMER.name] = star.read_table(CUSTOMER.name)
    match_counts = layer_counts(
        {name: df.filter(needs_erasure) for name, df in layers.items()}
    )
    if remaining_counts := dict(match_counts.filter(col("row_count") > 0).collect()):
        raise IncompleteErasureError(f"rows with listed ids remain: {remaining_counts}")


def erase_customers(
    spark: SparkSession, data_dir: str, customer_ids: Collection[str] = ERASURE_REQUESTS
) -> DataFrame:
    """Erase IDs from copies of the layers; return row counts and units per layer and customer ID."""
    lake_path = scratch.new_folder(spark, "lake")
    warehouse = read_warehouse(spark, data_dir)
    bronze = PartitionedTable(spark, f"{lake_path}/bronze", BRONZE, "order_date")
    silver = silver_table(spark, f"{lake_path}/silver")
    store = ParquetStar(spark, f"{lake_path}/gold", MONEY, period="month")
    for layer, table in (bronze, "bronze_orders"), (silver, "silver_orders"):
        overwrite_layer(read_table(spark, data_dir, table), layer.path, "order_date")
    store.publish(
        {table: warehouse[table] for table in (CUSTOMER.name, FACT_TABLE)},
        rebalance=True,
    )
    erase(bronze, silver, store, customer_ids)

    star = store.read()
    layers = {
        "bronze": bronze.read(),
        "silver": silver.read(),
        CUSTOMER.name: star[CUSTOMER.name].distinct().withColumn("quantity", lit(0)),
        FACT_TABLE: sales(star, "customer_id", "quantity"),
    }
    return union_all(
        df.groupBy(lit(name).alias("layer"), "customer_id").agg(
            count("*").alias("row_count"), sum_or_zero("quantity").alias("units")
        )
        for name, df in layers.items()
    )


def _needs_erasure(customer_ids: Collection[str]) -> Column:
    """Return a non-null predicate matching rows with one of the IDs, unless already erased."""
    requested_ids = [
        customer_id.strip(" ").encode().upper().decode() for customer_id in customer_ids
    ]
    normalized_id = translate(
        trim("customer_id"), string.ascii_lowercase, string.ascii_uppercase
    )
    return (
        normalized_id.isin(requested_ids) & (col("customer_id") != ERASED)
    ).eqNullSafe(True)


def _erase_members(star: ParquetStar, needs_erasure: Column) -> None:
    """Add the ``ERASED`` member, remap facts to it, and only then delete the matching members."""
    star.recover()
    key = col(CUSTOMER.key)
    facts = star.fact_table()
    keys_to_erase = (
        star.read_table(CUSTOMER.name).filter(needs_erasure).select(key).distinct()
    )
    keys_to_erase, key_count = scratch.materialize_with_count(
        keys_to_erase, "listed-members"
    )
    if not key_count:
        return
    star.add_members(CUSTOMER, keys_to_erase.select(lit(ERASED).alias("customer_id")))
    members = star.read_table(CUSTOMER.name)
    erased_key = members.filter(col("customer_id") == ERASED).agg(F.min(key)).first()[0]

    key_partitions = facts.read().select(key, facts.partition_by).distinct()
    affected_partitions = facts.partitions_of(
        key_partitions.join(keys_to_erase, CUSTOMER.key, "left_semi")
    )
    key_mapping = keys_to_erase.withColumn("new_key", lit(erased_key))
    mapped_facts = lookup(
        facts.read(affected_partitions),
        key_mapping,
        [CUSTOMER.key],
        spread_by="order_id",
    )
    facts.rewrite(
        affected_partitions,
        mapped_facts.withColumn(CUSTOMER.key, coalesce("new_key", key)),
    )
    star.rewrite_members(CUSTOMER, members.filter(~needs_erasure))
