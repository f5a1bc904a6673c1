"""Test the generic operators against brute-force results on skewed data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    lit,
    spark_partition_id,
)

from orderlake.operators import baskets, graph, skew
from orderlake.operators.ordered import (
    exact_percentiles,
    with_running_values,
    value_frequencies,
)
from orderlake.operators.sampling import stratified_sample
from orderlake.operators.sessions import summarise_sessions
from tests.support import NOON, get_executed_plan, create_df, settings, values
from tests.work import measured_work


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    """Lower the minimum slice size so test data splits into as many slices as a large table."""
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 1)


@pytest.fixture(scope="module")
def skewed():
    """Return (key, position, value) rows: a third with one hot key, a quarter with a null key."""
    rng = random.Random(1)
    keys = (
        ["hot"] * 4000 + [None] * 3000 + [f"k{rng.randrange(900)}" for _ in range(5000)]
    )
    rows = [
        (key, pos, rng.choice([None, 7, 7, rng.randrange(-500, 9000)]))
        for pos, key in enumerate(keys)
    ]
    rng.shuffle(rows)
    return rows


def collect_groups(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def test_hot_groups_are_split_into_ordered_slices(spark, skewed):
    df = create_df(spark, "key string, at int, value int", skewed)
    non_hot_df, hot_df = skew.slice_hot_groups(df, ["key"], ["at"])
    assert (non_hot_df.count(), hot_df.count()) == (5000, 7000)
    slices_df = hot_df.groupBy("key", skew.SLICE).agg(
        F.min("at"), F.max("at"), count("*")
    )
    for slices in collect_groups(values(slices_df)).values():
        assert len(slices) > 8 and max(size for *_, size in slices) < 700
        assert all(
            previous[2] < current[1] for previous, current in zip(slices, slices[1:])
        )


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "global"])
def test_running_sums_and_lag_values(spark, skewed, keys):
    df = create_df(spark, "key string, at int, value int", skewed)
    sums = {"number": lit(1), "total": coalesce("value", lit(0))}
    result_df = with_running_values(
        df, keys, ["at"], sums=sums, previous={"last_value": "value"}
    )
    expected = []
    for group in collect_groups(
        (key if keys else 0, pos, value) for key, pos, value in skewed
    ).values():
        total, previous_value = 0, None
        for row_number, (pos, value) in enumerate(sorted(group), 1):
            total += value or 0
            expected.append((pos, row_number, total, previous_value))
            previous_value = value
    assert values(result_df, "at", "number", "total", "last_value") == sorted(expected)


def test_exact_percentiles(spark, skewed):
    rows = [(key, value if pos % 3 == 0 else pos) for key, pos, value in skewed]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    frequencies_df = value_frequencies(
        create_df(spark, "key string, value int", rows), ["key"], "value"
    )
    result_df = exact_percentiles(frequencies_df, ["key"], "value", percentiles)
    expected = set()
    for key, group in collect_groups(row for row in rows if row[1] is not None).items():
        ordered = sorted(value for (value,) in group)
        quantiles = (
            ordered[(p * len(ordered) + 99) // 100 - 1] for p in percentiles.values()
        )
        expected.add((key, len(ordered), *quantiles))
    assert Counter(values(result_df)) == Counter(expected)


def test_sessionises_hot_and_non_hot_keys(spark, skewed):
    rng = random.Random(2)
    gap = timedelta(minutes=30)
    microsecond = timedelta(microseconds=1)
    events, expected = [("hot", None, 1)], []
    for key, group in collect_groups(skewed).items():
        ts, sessions = NOON, []
        for _, value in group:
            interval = rng.choice(
                [timedelta(0), gap / 7, gap / 7, gap, gap + microsecond]
            )
            ts += interval
            if interval > gap or not sessions:
                sessions.append([])
            sessions[-1].append((ts, value))
            events.append((key, ts, value))
        for session in sessions:
            distinct = {value for _, value in session} - {None}
            expected.append(
                (key, session[0][0], session[-1][0], len(session), len(distinct))
            )
    df = create_df(spark, "key string, time timestamp_ntz, value int", events)
    result_df = summarise_sessions(
        df, ["key"], "time", gap, count("*"), count_distinct("value")
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


@pytest.fixture
def unaided(spark):
    """Disable automatic broadcast joins and AQE so only the library handles skew."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf):
        yield


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_table_lookup_distributes_hot_keys_across_partitions(
    spark, unaided, skewed, how
):
    labels = {
        key: f"label of {key}" for key in ["hot", None, *(f"k{n}" for n in range(800))]
    }
    df = create_df(spark, "key string, at int, value int", skewed)
    lookup_df = create_df(spark, "key string, label string", labels.items())
    joined_df = skew.lookup(df, lookup_df, ["key"], how, spread_by="at")
    actual = values(
        joined_df.withColumn("task", spark_partition_id()), "at", "label", "task"
    )
    expected = [
        (pos, labels.get(key))
        for key, pos, _ in skewed
        if how == "left" or key in labels
    ]
    assert [(pos, label) for pos, label, _ in actual] == sorted(expected)
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(skewed) / 5
    )


def test_lookup_distributes_duplicate_rows_across_partitions(spark, unaided):
    duplicates_df = spark.range(6400, numPartitions=64).select(lit("hot").alias("key"))
    lookup_df = create_df(spark, "key string, label string", [("hot", "found")])
    joined_df = skew.lookup(duplicates_df, lookup_df, ["key"], spread_by="key")
    counts = Counter(
        values(joined_df.withColumn("task", spark_partition_id()), "label", "task")
    )
    assert {label for label, _ in counts} == {"found"}
    assert counts.total() == 6400 and max(counts.values()) < 6400 / 3


def test_small_table_lookup_avoids_shuffle(spark, skewed):
    df = create_df(spark, "key string, at int, value int", skewed)
    lookup_df = create_df(spark, "key string, label string", [("hot", "found")])
    joined_df = skew.lookup(df, lookup_df, ["key"], spread_by="at")
    assert "hashpartitioning" not in get_executed_plan(joined_df)


def test_tiled_join_finds_every_match_once(spark):
    sizes = {"crowded": 9, "small": 2, "alone": 1}
    left = [(key, n) for key, size in sizes.items() for n in range(size)]
    right = [
        (key, n)
        for key, size in {"crowded": 50, "small": 3}.items()
        for n in range(size)
    ]
    dfs = create_df(spark, "key string, a int", left), create_df(
        spark, "key string, b int", right
    )
    expected = [
        (key, a, b) for key, a in left for right_key, b in right if key == right_key
    ]
    assert values(skew.tiled_join(*dfs, "key", tile_rows=4)) == sorted(expected)


def test_heavy_hitters_are_exact_on_long_tailed_data(spark):
    column = ["heavy"] * 60 + [""] * 50 + ["just short"] * 49 + [None] * 841
    column += [f"rare {n}" for n in range(4000)]
    random.Random(3).shuffle(column)
    df = create_df(spark, "a string, b string", [(value, "always") for value in column])
    result_df = skew.heavy_hitters(df.repartition(5), ["a", "b"], 0.01)
    assert values(result_df) == [
        ("a", "", 50),
        ("a", "heavy", 60),
        ("b", "always", 5000),
    ]


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark, skewed):
    df = create_df(spark, "key string, at int, value int", skewed)
    sample = values(
        stratified_sample(df, ["key"], "at", 50, seed=1), "key", "at", "weight"
    )
    sizes = Counter(key for key, *_ in skewed)
    sampled = collect_groups(sample)
    assert {key: len(group) for key, group in sampled.items()} == {
        key: (size + 49) // 50 for key, size in sizes.items()
    }
    assert all(
        sum(w for _, w in sampled[key]) == pytest.approx(size)
        for key, size in sizes.items()
    )
    assert np.mean([pos for pos, _ in sampled["hot"]]) == pytest.approx(2000, abs=400)

    def resample(seed):
        shuffled_df = df.orderBy("value").repartition(3)
        return values(
            stratified_sample(shuffled_df, ["key"], "at", 50, seed),
            "key",
            "at",
            "weight",
        )

    assert resample(1) == sample != resample(2)


def mine_itemsets(spark, transactions, min_baskets, max_size):
    basket_items = [
        (basket, item) for basket, items in enumerate(transactions) for item in items
    ]
    miner = baskets.Baskets(
        create_df(spark, "id int, thing int", basket_items * 2), ["id"], "thing"
    )
    assert miner.count == len(transactions)
    rows = miner.frequent_sets(min_baskets, max_size).collect()
    return sorted((tuple(row["items"]), row.baskets) for row in rows)


@pytest.mark.parametrize("min_baskets, max_size", [(2, 2), (3, 4), (6, 4)])
def test_frequent_itemsets_over_small_and_large_baskets(
    spark, monkeypatch, min_baskets, max_size
):
    monkeypatch.setattr(baskets, "SMALL_BASKET_ITEMS", 5)
    monkeypatch.setattr(baskets, "RARE_ITEM_BASKETS", 7)
    rng = random.Random(min_baskets)
    weights = [1 / (item + 2) for item in range(40)]
    sizes = [rng.choice([1, 2, 3, 5, 5, 16]) for _ in range(150)]
    transactions = [
        sorted(set(rng.choices(range(40), weights, k=size))) for size in sizes
    ]
    counts = Counter(
        itemset
        for items in transactions
        for size in range(2, max_size + 1)
        for itemset in combinations(items, size)
    )
    expected = sorted((itemset, n) for itemset, n in counts.items() if n >= min_baskets)
    assert max(len(itemset) for itemset, _ in expected) == max_size
    assert mine_itemsets(spark, transactions, min_baskets, max_size) == expected


def test_frequent_itemsets_when_large_baskets_span_multiple_bitset_words(
    spark, monkeypatch
):
    monkeypatch.setattr(baskets, "SMALL_BASKET_ITEMS", 3)
    rng = random.Random(6)
    transactions = [sorted(rng.sample(range(9), rng.randint(2, 6))) for _ in range(300)]
    counts = Counter(
        s
        for items in transactions
        for size in (2, 3)
        for s in combinations(items, size)
    )
    assert mine_itemsets(spark, transactions, 25, 3) == sorted(
        (s, n) for s, n in counts.items() if n >= 25
    )


def test_huge_baskets_are_counted_without_enumerating_pairs(spark):
    all_items = list(range(60_000))
    transactions = [all_items, all_items, [1, 2, 3], *([item] for item in all_items)]
    expected = [((1, 2), 3), ((1, 2, 3), 3), ((1, 3), 3), ((2, 3), 3)]
    assert mine_itemsets(spark, transactions, 3, 4) == expected


def strong_pairs(spark, transactions):
    df = create_df(
        spark,
        "basket int, item int",
        [(n, item) for n, items in enumerate(transactions) for item in items],
    )
    pairs_df = baskets.Baskets(df, ["basket"], "item").strong_pairs(2, 5)
    return values(pairs_df, "item_a", "item_b", "baskets")


def test_strong_pairs_over_small_and_large_baskets(spark, monkeypatch):
    monkeypatch.setattr(baskets, "SMALL_BASKET_ITEMS", 4)
    monkeypatch.setattr(baskets, "RARE_ITEM_BASKETS", 5)
    rng = random.Random(8)
    weights = [1 / (item + 1) ** 1.5 for item in range(50)]
    transactions = [
        sorted(set(rng.choices(range(50), weights, k=4))) for _ in range(300)
    ]
    transactions += [sorted(rng.sample(range(50), 15)) for _ in range(18)]
    item_counts = Counter(item for items in transactions for item in items)
    pair_counts = Counter(
        pair for items in transactions for pair in combinations(items, 2)
    )
    expected = [
        (*p, n)
        for p, n in pair_counts.items()
        if n >= 2 and 5 * n >= max(map(item_counts.get, p))
    ]
    assert strong_pairs(spark, transactions) == sorted(expected) and len(expected) > 100


def test_shuffle_scales_linearly_with_basket_size_when_no_pairs_qualify(
    spark, tmp_path
):
    rows_shuffled = []
    for size in (250, 500):
        transactions = [range(size)] * 20 + [[item] for item in range(size)] * 81
        with measured_work(spark, tmp_path) as metrics:
            assert strong_pairs(spark, transactions) == []
        rows_shuffled.append(metrics["rows_shuffled"])
    assert rows_shuffled[1] < 2.1 * rows_shuffled[0]


def test_connected_components_of_chain_star_and_isolated_nodes(spark):
    chain = list(range(100, 700))
    random.Random(4).shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(800, 999))]
    edges += [(1, 2), (2, 1), (1, 2), (3, 3)]
    nodes = [
        (node,) for node in {0, *(endpoint for edge in edges for endpoint in edge)}
    ]
    result_df = graph.connected_components(
        create_df(spark, "n int", nodes), create_df(spark, "x int, y int", edges)
    )
    components = [[0], [1, 2], [3], range(100, 700), range(800, 1000)]
    assert values(result_df) == [
        (node, component[0], len(component))
        for component in components
        for node in component
    ]


@pytest.mark.parametrize("limit", [1000, 0], ids=["broadcast", "shuffled"])
def test_page_rank_is_within_tolerance_of_exact_solution(spark, monkeypatch, limit):
    monkeypatch.setattr(graph, "BROADCAST_SCORES", limit)
    monkeypatch.setattr(graph, "EDGES_PER_LANE", 4)
    rng, size = random.Random(5), 60
    weights = {(0, node): 1 for node in range(1, 40)} | {
        (50, 51): 2,
        (51, 50): 1,
        (3, 50): 1,
    }
    weights |= {
        (rng.randrange(30), rng.randrange(45)): rng.randint(1, 9) for _ in range(90)
    }
    transition_matrix = np.zeros((size, size))
    for (source, target), weight in weights.items():
        transition_matrix[source, target] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix.T, np.full(size, 0.15 / size)
    )

    nodes_df = create_df(spark, "n int", [(node,) for node in range(size)])
    weighted_edges = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_df(spark, "source int, target int, weight long", weighted_edges)
    scores = [score for _, score in values(graph.page_rank(nodes_df, edges_df))]
    assert scores == pytest.approx(exact, rel=1e-3)
    assert sum(scores) == pytest.approx(1, abs=1e-12)
