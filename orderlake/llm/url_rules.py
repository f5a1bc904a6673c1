"""Classify URLs against allow and block rules using a sort-merge range join.

A URL's join key is its host with the labels reversed, then its path: ``org.example.www./a``. Keys
that match a rule have the rule's key as a prefix and so form an interval, and any two intervals are
either nested or disjoint. URLs and rules are sorted together, and a single sweep tracks the open
intervals on a stack. Rules with a path also match subdomains, so a URL gets an extra entry for each
parent domain at the same depth as such a rule's host. The rules are never broadcast or collected.
"""

import string
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from orderlake.llm.batches import materialize_and_clean_shuffle
from orderlake.session import get_shuffle_partitions

_SAMPLED_KEYS_PER_RANGE = 100
_MAX_SAMPLED_KEYS = 1_000_000
# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased,
    and the path follows it up to ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any
    subdomain by path prefix; an empty or null host or path is a wildcard. The longest match takes
    precedence, with ties broken by the longer host, then ``block`` over ``allow``. Unmatched URLs
    get a null rule and the ``default`` verdict. Rules with a null verdict are ignored. Every row is
    classified, including duplicates and rows with a null id; other columns are ignored.
    """
    urls = pages.select(monotonically_increasing_id().alias("row"), "page_id", "url")
    urls = materialize_and_clean_shuffle(
        urls.withColumns(_parse_url(col("url"))), "urls"
    )
    intervals = materialize_and_clean_shuffle(_build_rule_intervals(rules), "intervals")

    depths = [
        depth
        for [depth] in intervals.filter("has_path").select("depth").distinct().collect()
    ]
    parents = [
        when(size("labels") > depth, F.slice("labels", 1, depth)) for depth in depths
    ]
    entries = urls.withColumn("labels", _reversed_host_labels(col("host"))).select(
        "row", "path", explode(array_compact(array("labels", *parents))).alias("labels")
    )
    # Salt the key to spread duplicate URLs across range partitions. No rule can contain the salt.
    salted_path = concat("path", lit("#"), F.hex(xxhash64("row").bitwiseAND(0xFFFFF)))
    entries = entries.select(_key(col("labels"), salted_path).alias("key"), "row")

    max_keys = urls.count() * (1 + len(depths)) + intervals.count()
    matches = _range_join(entries, intervals.select("key", "rule"), max_keys)
    best_matches = matches.groupBy("row").agg(F.max("rule").alias("best"))
    return urls.join(best_matches, "row", "left").select(
        *["page_id", "url", "host", "path"],
        col("best.name").alias("rule"),
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Drop the rows that ``classify_urls`` blocks, preserving all columns."""
    key = struct("page_id", "url").alias("key")
    blocked = (
        classify_urls(pages, rules, default)
        .filter(col("verdict") == "block")
        .select(key)
    )
    keyed = pages.select(key, struct("*").alias("page"))
    return keyed.join(
        materialize_and_clean_shuffle(blocked.distinct(), "blocked"), "key", "left_anti"
    ).select("page.*")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_url(url: Column) -> dict[str, Column]:
    url = coalesce(url, lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return {"host": _lower_ascii(host), "path": path}


def _reversed_host_labels(host: Column) -> Column:
    return when(host != "", reverse(split(host, r"\."))).otherwise(array())


def _key(labels: Column, path: Column) -> Column:
    return concat_ws(".", labels, path).cast("binary")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return the join ``key`` of each valid rule and a ``rule`` struct that sorts by precedence."""
    host = _lower_ascii(coalesce("host", lit("")))
    path = coalesce("path", lit(""))
    name = concat(host, path)
    rule = struct(
        length(name).alias("length"),
        length(host).alias("host_length"),
        "verdict",
        name.alias("name"),
    )
    is_valid = (
        isnotnull("verdict") & ~host.rlike("[/?#]") & path.rlike(r"\A(/[^?#]*)?\z")
    )
    intervals = rules.filter(is_valid).select(
        _key(_reversed_host_labels(host), path).alias("key"),
        rule.alias("rule"),
        size(_reversed_host_labels(host)).alias("depth"),
        (path != "").alias("has_path"),
    )
    return intervals.distinct()


def _range_join(entries: DataFrame, intervals: DataFrame, max_keys: int) -> DataFrame:
    """Return the ``row`` and highest-precedence ``rule`` for each entry inside an interval.

    Keys are range-partitioned at sampled bounds. Each interval is replicated to every partition
    that it overlaps.
    """
    num_partitions = get_shuffle_partitions(entries.sparkSession)
    keys = entries.select("key").unionByName(intervals.select("key"))
    sample_size = min(_SAMPLED_KEYS_PER_RANGE * num_partitions, _MAX_SAMPLED_KEYS)
    fraction = sample_size / max(max_keys, sample_size)
    sample = sorted(
        bytes(key) for [key] in keys.sample(fraction=fraction, seed=0).collect()
    )
    bounds = [
        sample[len(sample) * n // num_partitions]
        for n in range(1, num_partitions)
        if sample
    ]

    def find_range(batch: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(bounds, key) for key in batch.to_pylist()], pa.int32()
        )

    range_udf = arrow_udf(find_range, "int")
    range_ids = sequence(
        range_udf("key"), range_udf(concat("key", lit(_UPPER_BOUND_SENTINEL)))
    )
    events = entries.withColumn("range", range_udf("key")).unionByName(
        intervals.withColumn("range", explode(range_ids)), allowMissingColumns=True
    )
    sorted_events = events.repartitionById(
        num_partitions, "range"
    ).sortWithinPartitions("key")
    rule_type = intervals.schema["rule"].dataType.simpleString()
    return sorted_events.mapInArrow(_sweep_intervals, f"row long, rule {rule_type}")


def _sweep_intervals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sweep sorted keys with a stack of open intervals, tracking the best rule at each depth."""
    stack = []
    for batch in batches:
        rows, best_rules = [], []
        for key, row, rule in zip(
            *(batch[name].to_pylist() for name in ("key", "row", "rule"))
        ):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule:
                stack.append(
                    (key, max(tuple(rule.values()), stack[-1][1] if stack else ()))
                )
            elif stack:
                rows.append(row)
                best_rules.append(stack[-1][1])
        yield pa.record_batch(
            {
                "row": pa.array(rows, pa.int64()),
                "rule": pa.array(best_rules, batch["rule"].type),
            }
        )
