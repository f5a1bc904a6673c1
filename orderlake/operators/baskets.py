"""Exact frequent itemset mining over baskets.

Itemsets are built level by level, extending only frequent ones (Apriori). Enumerating a basket's
itemsets is at least quadratic in its size, so it is limited to small baskets, where the work per
item is bounded. Large baskets stay as ``(basket, item)`` rows and are counted with joins, following
Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (SIGMOD 2018).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_prepend,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
)

from orderlake import scratch
from orderlake.functions.bitmaps import bit_in_word, word_index
from orderlake.functions.counts import ceil_div
from orderlake.operators.frames import union_all
from orderlake.operators.inspection import observe_row_count
from orderlake.operators.ordered import with_running_values
from orderlake.operators.skew import lookup, tiled_join

# Baskets with more items than this are treated as large.
SMALL_BASKET_ITEMS = 32
# An item in more large baskets than this is common; the others are rare.
RARE_ITEM_BASKETS = 16
# Maximum number of large baskets in a signature, the join key used to pair rare items.
_SIGNATURE_BASKETS = 3


class Baskets:
    """Distinct ``item`` values grouped by the ``basket`` columns. Values must be non-null.

    ``count`` is the number of baskets. ``items`` holds each ``item`` and its ``baskets`` count.
    """

    def __init__(self, rows: DataFrame, basket: Sequence[str], item: str):
        basket_items = rows.select(*basket, item).distinct()
        self._members = scratch.materialize(
            basket_items.select(
                struct(*basket).alias("basket"), col(item).alias("item")
            ),
            "members",
        )
        basket_sizes, get_basket_count = observe_row_count(
            self._members.groupBy("basket").count()
        )
        large_df = basket_sizes.filter(col("count") > SMALL_BASKET_ITEMS)
        self._large, self._large_count = scratch.materialize_with_count(
            large_df, "large-baskets"
        )
        self.count = get_basket_count()
        self.items = scratch.materialize(_count_baskets(self._members, "item"), "items")

    def frequent_sets(self, min_support: int, max_size: int) -> DataFrame:
        """Return frequent itemsets of 2 to ``max_size`` sorted ``items`` with basket counts."""
        small_df, large_df = self._split(min_support)
        prefixes = _init_combinations(small_df)
        bitmaps = (
            self._bitmaps(large_df) if large_df is not None and max_size > 2 else None
        )
        levels: list[DataFrame] = []
        for size in range(2, max_size + 1):
            prefixes = _extend_combinations(prefixes)
            counts = _count_baskets(prefixes, "items")
            if large_df is not None:
                if size == 2:
                    counts = scratch.materialize(counts, "small-basket-pairs")
                    large_counts = _count_large_basket_pairs(
                        large_df, counts.select("items"), min_support
                    )
                else:
                    large_counts = _count_large_basket_itemsets(
                        bitmaps, _generate_candidate_itemsets(levels[-1], size), size
                    )
                grouped = counts.unionByName(large_counts).groupBy("items")
                counts = grouped.agg(F.sum("baskets").alias("baskets"))
            frequent, frequent_count = scratch.materialize_with_count(
                counts.filter(col("baskets") >= min_support), "frequent-sets"
            )
            levels.append(frequent)
            # A frequent itemset at the next level needs size + 1 frequent subsets at this level.
            if frequent_count <= size:
                break
            prefixes = prefixes.join(frequent, "items", "left_semi")
        return union_all(levels)

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return frequent pairs ``item_a < item_b`` with shared and per-item basket counts."""
        return self._with_own_baskets(self.frequent_sets(min_support, 2))

    def strong_pairs(self, min_support: int, max_ratio: int) -> DataFrame:
        """Return ``frequent_pairs`` with confidence at least ``1 / max_ratio`` in both directions.

        Candidates are pruned before counting large baskets. Both items must have similar support,
        and a pair with no small basket in common must meet the threshold on large baskets alone.
        """
        small_df, large_df = self._split(min_support)
        counts = _count_baskets(
            _extend_combinations(_init_combinations(small_df)), "items"
        )
        max_item_support = greatest("baskets_a", "baskets_b")
        if large_df is not None:
            counts = scratch.materialize(counts, "small-basket-pairs")
            candidates = self._with_own_baskets(counts)
            candidates = candidates.filter(
                least("baskets_a", "baskets_b") * max_ratio >= max_item_support
            )
            candidates = candidates.select(array("item_a", "item_b").alias("items"))

            threshold = greatest(ceil_div(col("baskets"), max_ratio), lit(min_support))
            large_item_counts = (
                large_df.groupBy("item").count().join(self.items, "item")
            )
            eligible_df = large_item_counts.filter(col("count") >= threshold)
            eligible_df = scratch.materialize(
                large_df.join(eligible_df, "item", "left_semi"), "reliant"
            )
            large_pair_counts = _count_large_basket_pairs(
                eligible_df, candidates.limit(0), min_support
            )
            partial_counts = [
                counts,
                _count_large_basket_itemsets(self._bitmaps(large_df), candidates, 2),
                large_pair_counts.join(counts, "items", "left_anti"),
            ]
            counts = (
                union_all(partial_counts)
                .groupBy("items")
                .agg(F.sum("baskets").alias("baskets"))
            )
        pairs = self._with_own_baskets(counts.filter(col("baskets") >= min_support))
        return pairs.filter(col("baskets") * max_ratio >= max_item_support)

    def _with_own_baskets(self, counts: DataFrame) -> DataFrame:
        pairs = counts.select(*_pair_columns(), "baskets")
        for side in "ab":
            pairs = pairs.join(
                self.items.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
            )
        return pairs

    def _split(self, min_support: int) -> tuple[DataFrame, DataFrame | None]:
        """Split frequent items into small-basket arrays and large-basket rows (if any)."""
        frequent = self.items.filter(col("baskets") >= min_support)
        basket_items = lookup(
            self._members, frequent, ["item"], "left_semi", spread_by="basket"
        )
        large_df = None
        if self._large_count:
            with_sizes = lookup(
                basket_items,
                self._large,
                ["basket"],
                spread_by="item",
                like=self._members,
            )
            large_df = scratch.materialize(
                with_sizes.filter(isnotnull("count")).drop("count"), "large"
            )
            basket_items = with_sizes.filter(isnull("count"))
        item_arrays = basket_items.groupBy("basket").agg(
            sort_array(collect_list("item")).alias("rest")
        )
        return (
            scratch.materialize(
                item_arrays.filter(F.size("rest") > 1).select("rest"), "small"
            ),
            large_df,
        )

    def _bitmaps(self, basket_items: DataFrame) -> DataFrame:
        """Build a bitmap of large baskets per ``item``, stored as ``bits`` by ``word`` index."""
        numbered = with_running_values(
            self._large, [], ["basket"], sums={"number": lit(1)}
        )
        indexed_items = lookup(basket_items, numbered, ["basket"], spread_by="item")
        basket_number = col("number")
        words = indexed_items.groupBy("item", word_index(basket_number).alias("word"))
        return scratch.materialize(
            words.agg(bit_or(bit_in_word(basket_number)).alias("bits")), "bits"
        )


def _count_baskets(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(count("*").alias("baskets"))


def _pair_columns() -> list[Column]:
    return [col("items")[0].alias("item_a"), col("items")[1].alias("item_b")]


def _init_combinations(rows: DataFrame) -> DataFrame:
    """Generate the one-element combinations of each row's sorted ``rest`` array."""
    return _extend_combinations(rows.withColumn("items", F.slice("rest", 1, 0)))


def _extend_combinations(rows: DataFrame) -> DataFrame:
    """Extend each ``items`` combination with each remaining element in ``rest``."""
    exploded = rows.select("*", posexplode("rest").alias("_position", "_next"))
    extended_cols = {
        "items": array_append("items", col("_next")),
        "rest": F.slice("rest", col("_position") + 2, F.size("rest")),
    }
    return exploded.withColumns(extended_cols).select(*rows.columns)


def _count_large_basket_pairs(
    basket_items: DataFrame, known_pairs: DataFrame, min_support: int
) -> DataFrame:
    """Count large-basket support for ``known_pairs`` and pairs frequent in large baskets alone."""
    item_counts = _count_baskets(basket_items, "item")
    common_df = scratch.materialize(
        item_counts.filter(col("baskets") > RARE_ITEM_BASKETS), "common"
    )
    flagged_df = basket_items.join(common_df, "item", "left").select(
        "basket", "item", isnotnull("baskets").alias("is_common")
    )
    rare_df = flagged_df.filter(~col("is_common"))
    return _count_common_pairs(flagged_df).unionByName(
        _count_rare_pairs(rare_df, known_pairs, min_support)
    )


def _count_common_pairs(basket_items: DataFrame) -> DataFrame:
    """Count pairs containing a common item using a self-join on ``basket``."""
    common_df = basket_items.filter("is_common").select(
        "basket", col("item").alias("visitor")
    )
    joined = tiled_join(common_df, basket_items, "basket")
    deduplicated = joined.filter(~col("is_common") | (col("visitor") < col("item")))
    pair = array(least("visitor", "item"), greatest("visitor", "item"))
    return _count_baskets(deduplicated.select(pair.alias("items")), "items")


def _count_rare_pairs(
    basket_items: DataFrame, known_pairs: DataFrame, min_support: int
) -> DataFrame:
    """Count pairs of rare items by intersecting their short basket lists.

    Apart from ``known_pairs``, items are compared only if they share a signature (a combination of
    baskets). This avoids pairing items just because they appear in the same huge basket.
    """
    basket_lists = basket_items.groupBy("item").agg(
        sort_array(collect_list("basket")).alias("rest")
    )
    basket_lists = scratch.materialize(basket_lists, "basket-lists")
    signatures = _init_combinations(basket_lists.filter(F.size("rest") >= min_support))
    for _ in range(min(min_support, _SIGNATURE_BASKETS) - 1):
        signatures = _extend_combinations(signatures)
    sides = [
        signatures.select("items", col("item").alias(f"item_{side}")) for side in "ab"
    ]
    candidates = (
        tiled_join(*sides, "items").filter(col("item_a") < col("item_b")).drop("items")
    )
    pairs = candidates.unionByName(known_pairs.select(*_pair_columns())).distinct()
    for side in "ab":
        pairs = pairs.join(
            basket_lists.toDF(f"item_{side}", f"list_{side}"), f"item_{side}"
        )
    support = F.size(array_intersect("list_a", "list_b"))
    return pairs.select(
        array("item_a", "item_b").alias("items"), support.alias("baskets")
    )


def _generate_candidate_itemsets(frequent: DataFrame, size: int) -> DataFrame:
    """Generate itemsets of ``size`` items whose ``size - 1`` subsets are all in ``frequent``."""
    items = col("items")
    by_suffix = frequent.select(
        F.slice(items, 2, size).alias("overlap"), items[0].alias("first")
    )
    by_prefix = frequent.select(F.slice(items, 1, size - 2).alias("overlap"), items)
    joined = tiled_join(by_suffix, by_prefix, "overlap")
    candidates = joined.select(array_prepend(items, col("first")).alias("items"))
    subsets = frequent.select(items.alias("subset"))
    for omitted in range(1, size - 1):
        subset = array(
            *(items[position] for position in range(size) if position != omitted)
        )
        candidates = candidates.join(subsets, subset == col("subset"), "left_semi")
    return candidates


def _count_large_basket_itemsets(
    bitmaps: DataFrame, candidates: DataFrame, size: int
) -> DataFrame:
    """Count each candidate's support by intersecting its items' bitmaps, 64 baskets at a time."""
    by_first_item = candidates.withColumn("item", col("items")[0])
    intersections = tiled_join(by_first_item, bitmaps, "item").withColumnRenamed(
        "bits", "shared"
    )
    for position in range(1, size):
        probes = intersections.withColumn("item", col("items")[position])
        shared_bits = col("shared").bitwiseAND(col("bits"))
        matched = probes.join(bitmaps, ["word", "item"]).filter(shared_bits != 0)
        intersections = matched.select("items", "word", shared_bits.alias("shared"))
    return intersections.groupBy("items").agg(
        F.sum(bit_count("shared")).alias("baskets")
    )
