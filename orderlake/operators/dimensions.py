"""Build dimension tables and add their surrogate keys to fact rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    raise_error,
    row_number,
    when,
)

from orderlake import scratch
from orderlake.functions.keys import KEYS_PER_HASH, key_block_start, surrogate_key
from orderlake.operators.frames import join_on
from orderlake.operators.inspection import layer_counts
from orderlake.operators.skew import HotKeys, lookup
from orderlake.session import run_concurrently

# Maximum number of dimension members that ``derive_keys`` will broadcast.
_MAX_BROADCAST_MEMBERS = 100_000


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table built from source rows.

    ``identity`` maps each natural key column to its source column. ``attributes`` returns
    additional columns derived from the natural key.
    """

    name: str
    key: str
    identity: Mapping[str, str]
    attributes: Callable[[], Mapping[str, Column]] = dict

    @property
    def sources(self) -> list[str]:
        """The source columns that make up the natural key."""
        return list(self.identity.values())


def distinct_members(
    rows: DataFrame, dimension: Dimension, per: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct natural keys in each ``per`` group. Nulls are kept and NaN equals NaN."""
    return (
        rows.select(*per, *dimension.sources).toDF(*per, *dimension.identity).distinct()
    )


def build_dimension(
    rows: DataFrame, dimension: Dimension, per: Sequence[str] = ()
) -> DataFrame:
    """Return one row per member with a unique, deterministic surrogate key.

    Members and keys are computed independently for each group of the ``per`` columns.
    """
    members = distinct_members(rows, dimension, per).withColumns(
        {"_block": surrogate_key(*dimension.identity), "_taken": lit(0)}
    )
    return _assign_keys(members, dimension, per)


def build_dimensions(
    rows: DataFrame, dimensions: Sequence[Dimension]
) -> tuple[dict[str, DataFrame], bool]:
    """Build several dimensions from one scan of ``rows`` and materialize them in scratch space.

    Returns the tables by name, and whether any table has a hash collision.
    """
    # Replicate each row per dimension, with nulls in the other dimensions' columns. The hash skips
    # nulls, so the keys are the same as if each dimension were built separately.
    stacked = rows.withColumn("_table", explode(lit(list(range(len(dimensions))))))
    columns = {
        f"_{index}_{name}": when(col("_table") == index, col(source))
        for index, dimension in enumerate(dimensions)
        for name, source in dimension.identity.items()
    }
    combined = Dimension("members", "member_key", {name: name for name in columns})
    members, metrics = scratch.materialize_with_metrics(
        build_dimension(stacked.withColumns(columns), combined, per=["_table"]),
        combined.name,
        displaced=count_if(_has_key_collision(combined)),
    )

    def materialize_dimension(index: int) -> tuple[str, DataFrame]:
        dimension = dimensions[index]
        key = col(combined.key).alias(dimension.key)
        natural_key = (
            col(f"_{index}_{name}").alias(name) for name in dimension.identity
        )
        dim_df = members.filter(col("_table") == index).select(key, *natural_key)
        dim_df = dim_df.withColumns(dict(dimension.attributes()))
        return dimension.name, scratch.materialize(dim_df, "dimension")

    tables = dict(
        run_concurrently(
            rows.sparkSession, materialize_dimension, range(len(dimensions))
        )
    )
    return tables, metrics["displaced"] > 0


def missing_members(
    rows: DataFrame, dimension: Dimension, dim_df: DataFrame
) -> DataFrame:
    """Return the members in ``rows`` that are missing from ``dim_df``, with unused surrogate keys.

    The dimension is first semi-joined to the incoming members. When there are few, as in a
    micro-batch, Spark broadcasts them and the dimension table is not shuffled.
    """
    natural_key = list(dimension.identity)
    key = col(dimension.key)
    incoming = distinct_members(rows, dimension).withColumn(
        "_block", surrogate_key(*natural_key)
    )
    incoming = scratch.materialize(incoming, "members")
    existing = join_on(
        dim_df.select(*natural_key).distinct(), incoming, natural_key, "left_semi"
    )
    used_slots = (
        dim_df.groupBy(key_block_start(key).alias("_block"))
        .agg(F.max(key - key_block_start(key) + 1).alias("_taken"))
        .join(incoming, "_block", "left_semi")
    )
    new_members = join_on(incoming, existing, natural_key, "left_anti").join(
        used_slots, "_block", "left"
    )
    return _assign_keys(new_members.fillna({"_taken": 0}), dimension)


def derive_keys(
    rows: DataFrame, dimensions: Sequence[Dimension], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add surrogate keys to ``rows``. All keys in ``tables`` must come from this module.

    Keys are computed from each row, which avoids a shuffle. Only members with a hash collision
    (about one in a billion-row dimension) need a lookup.
    """
    collisions = {
        d.name: tables[d.name].filter(_has_key_collision(d)) for d in dimensions
    }
    collision_counts = dict(layer_counts(collisions).collect())
    for dimension in dimensions:
        key = surrogate_key(*dimension.sources)
        if collision_count := collision_counts[dimension.name]:
            key_overrides = _keys_by_source(collisions[dimension.name], dimension)
            if collision_count <= _MAX_BROADCAST_MEMBERS:
                key_overrides = broadcast(key_overrides)
            rows = join_on(rows, key_overrides, dimension.sources, "left")
            key = coalesce(dimension.key, key)
        rows = rows.withColumn(dimension.key, key)
    return rows


def lookup_keys(
    rows: DataFrame,
    dimensions: Sequence[Dimension],
    tables: Mapping[str, DataFrame],
    row_id: str,
) -> DataFrame:
    """Add surrogate keys by joining to ``tables``, whose keys may have been assigned externally.

    The smallest key is used if a member has several, and unmatched rows are dropped. The
    ``row_id`` column identifies each row and is used to salt hot keys.
    """
    keyed_df = rows
    hot_keys = HotKeys(rows, *(dimension.sources for dimension in dimensions))
    for dimension in dimensions:
        keys = _keys_by_source(
            min_key_per_member(tables[dimension.name], dimension), dimension
        )
        keyed_df = lookup(
            keyed_df, keys, dimension.sources, "inner", spread_by=row_id, like=hot_keys
        )
    return keyed_df


def min_key_per_member(dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the smallest surrogate key per natural key, for tables with duplicate members."""
    return dim_df.groupBy(*dimension.identity).agg(
        F.min(dimension.key).alias(dimension.key)
    )


def _keys_by_source(dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    return dim_df.select(dimension.key, *dimension.identity).toDF(
        dimension.key, *dimension.sources
    )


def _has_key_collision(dimension: Dimension) -> Column:
    """Flag members whose key differs from their hash because of a collision."""
    return col(dimension.key) != key_block_start(col(dimension.key))


def _assign_keys(
    members: DataFrame, dimension: Dimension, per: Sequence[str] = ()
) -> DataFrame:
    """Assign sequential keys within each ``_block``, starting after its ``_taken`` slots."""
    block_window = Window.partitionBy(*per, "_block").orderBy(*dimension.identity)
    numbered = members.withColumn(
        "_slot", col("_taken") + row_number().over(block_window) - 1
    )
    key = when(col("_slot") < KEYS_PER_HASH, col("_block") + col("_slot")).otherwise(
        raise_error(f"a new {dimension.key} would collide with another")
    )
    keyed_df = numbered.select(*per, key.alias(dimension.key), *dimension.identity)
    return keyed_df.withColumns(dict(dimension.attributes()))
