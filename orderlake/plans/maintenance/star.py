"""Upsert and repair operations for a stored star schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from orderlake import scratch
from orderlake.operators.changes import find_changes, with_action
from orderlake.operators.constraints import check_references, check_unique, enforce
from orderlake.operators.dimensions import Dimension, lookup_keys, min_key_per_member
from orderlake.operators.frames import all_of, join_on
from orderlake.operators.skew import HotKeys, lookup
from orderlake.orders.star import (
    CUSTOMER,
    DIMENSIONS,
    FACT_TABLE,
    SPECS,
    StarSchema,
    denormalize_facts,
    is_sale,
)
from orderlake.schemas import MONEY
from orderlake.session import run_concurrently
from orderlake.sources.stars import PERIOD, ParquetStar
from orderlake.sources.tables import read_table, read_warehouse

UNKNOWN_KEY = -1

# The business values of a sale, independent of its surrogate keys.
SALE_VALUE_COLUMNS = (
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "unit_price",
    "total_amount",
    "order_ts",
)


def upsert_sales(store: ParquetStar, silver: DataFrame) -> DataFrame:
    """Upsert silver orders into the fact table and return the changes.

    Missing dimension members are inserted first and existing members keep their keys, so an
    interrupted run preserves referential integrity and can be completed by rerunning.
    """
    store.recover()
    facts = store.fact_table()
    incoming = prepare_incoming_sales(store, silver)
    matched_star = {
        **store.read_dimensions(),
        FACT_TABLE: facts.read_matching(incoming, ["order_id"]),
    }
    denormalized = denormalize_facts(matched_star[FACT_TABLE].distinct(), matched_star)
    stored = denormalized.select("order_id", *SALE_VALUE_COLUMNS, PERIOD)
    changes = find_changes(stored, incoming, ["order_id"], _has_changed)
    changes = scratch.materialize(changes, "changes")
    facts.apply(changes, ["order_id"], resolve_dimension_keys(store, changes))
    return changes


def prepare_incoming_sales(store: ParquetStar, silver: DataFrame) -> DataFrame:
    """Filter silver to sales, cast amounts to the store's money type and add the period column."""
    money_columns = {
        name: col(name).try_cast(store.money) for name in ("unit_price", "total_amount")
    }
    return silver.filter(is_sale()).withColumns(
        {**money_columns, PERIOD: store.period_start()}
    )


def resolve_dimension_keys(store: ParquetStar, sales: DataFrame) -> DataFrame:
    """Insert missing dimension members and add surrogate keys to ``prepare_incoming_sales`` output."""
    store.add_all_members(sales)
    return lookup_keys(sales, DIMENSIONS, store.read_dimensions(), "order_id")


def repair_star(star: StarSchema, target: ParquetStar) -> dict[str, int]:
    """Write a repaired copy of a star schema corrupted by retried loads; return its row counts.

    A member with multiple surrogate keys keeps the smallest. A fact whose foreign key is null,
    orphaned or references a member with an incomplete natural key is mapped to the unknown member.
    ``target`` must not be the location that ``star`` is read from.
    """
    key_mappings = run_concurrently(
        target.spark, lambda d: _build_key_mapping(star[d.name], d), DIMENSIONS
    )
    repaired_dimensions = {}
    fact = star[FACT_TABLE].distinct()
    hot_keys = HotKeys(star[FACT_TABLE], *([dimension.key] for dimension in DIMENSIONS))
    for dimension, key_mapping in zip(DIMENSIONS, key_mappings):
        key = dimension.key
        canonical_key = col("kept_key")
        unknown_member = target.spark.range(UNKNOWN_KEY, UNKNOWN_KEY + 1).toDF(key)
        members = key_mapping.filter(col(key) == canonical_key).drop("kept_key")
        repaired_dimensions[dimension.name] = members.unionByName(
            unknown_member, allowMissingColumns=True
        )
        key_lookup = key_mapping.select(key, canonical_key)
        fact = lookup(fact, key_lookup, [key], spread_by="order_id", like=hot_keys)
        fact = fact.withColumn(key, coalesce(canonical_key, lit(UNKNOWN_KEY))).drop(
            "kept_key"
        )
    row_counts = target.publish(
        {**repaired_dimensions, FACT_TABLE: fact}, rebalance=True
    )
    enforce(target.read(), SPECS, [check_unique, check_references])
    return row_counts


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add silver's new customers to a copy of the dimension; return current and previous keys per ID."""
    existing_customers = read_table(spark, data_dir, "wh_dim_customer")
    store = ParquetStar(spark, scratch.new_folder(spark, "star"), MONEY)
    store.replace(CUSTOMER.name, existing_customers)
    store.add_members(CUSTOMER, read_table(spark, data_dir, "silver_orders"))
    current_keys = min_key_per_member(
        store.read_table(CUSTOMER.name), CUSTOMER
    ).dropna()
    previous_keys = min_key_per_member(existing_customers, CUSTOMER).withColumnRenamed(
        CUSTOMER.key, "previous_key"
    )
    joined = current_keys.join(previous_keys, "customer_id", "left")
    return joined.withColumn("is_new", isnull("previous_key"))


def upsert_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver into a copy of the warehouse; return its sales with an ``action`` column."""
    store = ParquetStar(spark, scratch.new_folder(spark, "star"), MONEY)
    warehouse = read_warehouse(spark, data_dir)
    store.publish(
        {**warehouse, FACT_TABLE: warehouse[FACT_TABLE].distinct()}, rebalance=True
    )
    changes = upsert_sales(store, read_table(spark, data_dir, "silver_orders"))
    star = store.read()
    sales = denormalize_facts(star[FACT_TABLE], star).select(
        "order_id", *SALE_VALUE_COLUMNS
    )
    return with_action(
        sales, changes, ["order_id"], replaced="updated", untouched="unchanged"
    )


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired copy of the warehouse and return its fact table."""
    target = ParquetStar(
        spark, scratch.new_folder(spark, "star"), MONEY, period="month"
    )
    repair_star(read_warehouse(spark, data_dir), target)
    return target.read_table(FACT_TABLE)


def _has_changed(incoming: Column, stored: Column) -> Column:
    return ~all_of(
        incoming[name].eqNullSafe(stored[name]) for name in SALE_VALUE_COLUMNS
    )


def _build_key_mapping(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return members with a complete natural key, adding its smallest surrogate key as ``kept_key``."""
    natural_key = list(dimension.identity)
    complete_members = members.filter(all_of(isnotnull(name) for name in natural_key))
    canonical_keys = min_key_per_member(complete_members, dimension).withColumnRenamed(
        dimension.key, "kept_key"
    )
    return scratch.materialize(
        join_on(complete_members.distinct(), canonical_keys, natural_key), "redirects"
    )
