"""Identifiers, surrogate keys and deterministic hash bucketing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

# A surrogate key is a hash with its low bits reserved. Dimension members that share a hash get
# consecutive keys from that block, so a hash collision never produces a duplicate key.
KEYS_PER_HASH = 16


def surrogate_key(*columns: Column | str) -> Column:
    """Hash a natural key to the first key of its block. Deterministic and non-negative."""
    return key_block_start(shiftrightunsigned(xxhash64(*columns), 1))


def key_block_start(key: Column) -> Column:
    """Return the first key of the block that contains ``key``."""
    return key.bitwiseAND(-KEYS_PER_HASH)


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a uniformly distributed bucket from 0 to ``num_buckets - 1``.

    Unlike ``rand``, the result is stable across task retries and changes in row order.
    """
    return pmod(xxhash64(*columns), lit(num_buckets))


def format_customer_id(number: Column) -> Column:
    """Format a customer id as ``C`` plus the number, zero-padded to at least four digits."""
    return when(number.isNotNull(), format_string("C%04d", number))
