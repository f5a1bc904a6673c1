"""Bloom filter pruning that avoids shuffling large rows when only a few of them match a join."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, isnull, lit

from orderlake.functions.bitmaps import bit_in_word
from orderlake.functions.keys import hash_bucket
from orderlake.llm.batches import materialize_and_clean_shuffle

# Maximum filter size in 64-bit words, enough for about 20 million keys. More keys only raise the
# false positive rate, until the filter no longer prunes any rows.
FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``keys`` may be in ``lookup_df`` and definite non-matches.

    Uses a broadcast Bloom filter of bounded size, so ``rows`` is not shuffled.
    """
    word_idx = hash_bucket(FILTER_WORDS, *keys)
    bit_positions = (hash_bucket(64, lit(seed), *keys) for seed in range(_BITS_PER_KEY))
    mask = reduce(lambda a, b: a.bitwiseOR(b), map(bit_in_word, bit_positions))
    bloom_filter = materialize_and_clean_shuffle(
        lookup_df.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits")),
        "filter",
    )
    might_contain = (word_idx == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return tuple(
        rows.join(broadcast(bloom_filter), might_contain, how)
        for how in ("left_semi", "left_anti")
    )


def keep_representatives(rows: DataFrame, roles: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is not in ``roles``, plus one row per key where ``leads`` is true."""
    roles = materialize_and_clean_shuffle(roles.distinct(), "roles")
    candidates, unmatched = split_by_bloom_filter(rows, roles, key)
    candidates = candidates.join(roles.hint("merge"), key, "left")
    representatives = candidates.filter("leads").dropDuplicates([key])
    deduplicated = candidates.filter(isnull("leads")).unionByName(representatives)
    return deduplicated.unionByName(unmatched, allowMissingColumns=True)
