"""Iterative, join-based graph algorithms. State is materialized regularly to truncate lineage."""

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderlake import scratch
from orderlake.functions.counts import ceil_div
from orderlake.functions.keys import hash_bucket
from orderlake.operators.frames import stack_rows
from orderlake.operators.skew import lookup
from orderlake.session import get_shuffle_partitions

# A node's outgoing edges are salted into buckets (lanes) of roughly this size.
EDGES_PER_LANE = 10_000
_MIN_EDGES_PER_TASK = 50_000
# Maximum number of scores to broadcast per iteration; above this, a shuffle join is used.
BROADCAST_SCORES = 100_000
_STEPS_PER_CHECK = 4


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (smallest node ID) and the component's ``size``.

    ``nodes`` has one column of distinct IDs and ``links`` two columns of undirected edges. Graph
    contraction takes an expected logarithmic number of rounds regardless of diameter (Łącki,
    Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    """
    contractions = []
    links, edge_count = _symmetrize_edges(links.toDF("a", "b"))
    while edge_count or not contractions:
        leaders = _choose_leaders(links, seed=len(contractions))
        contractions.append(leaders)
        relabelled = links
        for endpoint, other_endpoint in ("ab", "ba"):
            endpoint_leaders = leaders.toDF(endpoint, f"leader_{endpoint}")
            relabelled = lookup(
                relabelled,
                endpoint_leaders,
                [endpoint],
                spread_by=other_endpoint,
                like=links,
            )
        links, edge_count = _symmetrize_edges(
            relabelled.select("leader_a", "leader_b").toDF("a", "b")
        )

    roots = contractions.pop()
    for leaders in reversed(contractions):
        joined = leaders.join(roots.toDF("leader", "root"), "leader", "left")
        roots = joined.select("node", coalesce("root", "leader").alias("leader"))
    roots = scratch.materialize(roots, "roots")
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    components = scratch.materialize(components, "components")
    connected_nodes = lookup(roots, components, ["leader"], spread_by="node")
    labelled = nodes.toDF("node").join(connected_nodes, "node", "left")
    return labelled.select(
        "node",
        coalesce("component", "node").alias("component"),
        coalesce("size", lit(1)).alias("size"),
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within a relative ``tolerance``.

    ``nodes`` has one column of distinct IDs; ``edges`` has one row per ``source`` and ``target``
    with a ``weight``. Dangling nodes (no outgoing edges) teleport uniformly.
    """
    edges, edge_count = scratch.materialize_with_count(edges, "edges")
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing"),
        ceil_div(count("*"), EDGES_PER_LANE).alias("lanes"),
    )
    vertices = (
        nodes.toDF("node")
        .join(out_weights, "node", "left")
        .withColumn("score", lit(1.0))
    )
    state, metrics = scratch.materialize_with_metrics(
        vertices, "vertices", **_score_mass_aggregates()
    )
    node_count = metrics["total"]
    if not node_count:
        return state.select("node", "score")

    transitions = _build_transitions(state, edges, edge_count).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    should_broadcast = node_count + edge_count / EDGES_PER_LANE <= BROADCAST_SCORES
    max_delta = F.max(F.abs(col("score") - col("previous")))
    try:
        while True:
            # Any positive teleport term yields a multiple of PageRank; this one preserves the sum.
            teleport = (metrics["total"] - damping * metrics["leaving"]) / node_count
            for _ in range(_STEPS_PER_CHECK):
                scores = _replicate_by_salt(state)
                scores = broadcast(scores) if should_broadcast else scores
                state = _page_rank_step(scores, transitions, damping, teleport)
            state, metrics = scratch.materialize_with_metrics(
                state, "scores", change=max_delta, **_score_mass_aggregates()
            )
            # change / teleport bounds the relative error of each score and of the total.
            error_bound = metrics["change"] / teleport
            if 2 * error_bound <= tolerance * (1 - error_bound):
                return state.select(
                    "node", (col("score") / metrics["total"]).alias("score")
                )
    finally:
        transitions.unpersist()


def _symmetrize_edges(links: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the distinct edges in both directions, excluding self-loops."""
    a, b = col("a"), col("b")
    directed = links.filter(a != b).select(
        stack_rows([{"a": a, "b": b}, {"a": b, "b": a}])
    )
    return scratch.materialize_with_count(directed.distinct(), "links")


def _choose_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Pick each linked node's leader: the node within two hops with the lowest seeded hash."""

    def rank_key(node: str) -> Column:
        return struct(xxhash64(lit(seed), node).alias("rank"), col(node).alias("node"))

    one_hop_min = links.groupBy("b").agg(
        F.min(least(rank_key("a"), rank_key("b"))).alias("offer")
    )
    candidates = lookup(links, one_hop_min, ["b"], spread_by="a")
    leaders = candidates.groupBy(col("a").alias("node")).agg(
        F.min("offer")["node"].alias("leader")
    )
    return scratch.materialize(leaders, "leaders")


def _score_mass_aggregates() -> dict[str, Column]:
    """Return aggregates that sum the scores of all nodes and of nodes with outgoing edges."""
    outgoing_score = when(isnotnull("lanes"), col("score")).otherwise(0.0)
    return {"total": F.sum("score"), "leaving": F.sum(outgoing_score)}


def _build_transitions(
    vertices: DataFrame, edges: DataFrame, edge_count: int
) -> DataFrame:
    """Key edges by ``node`` and ``lane``, with their ``target`` and normalized weight (``share``).

    Each node also gets a self-loop with a null share, so nodes without incoming edges are retained.
    The edges are partitioned and sorted once, so each iteration shuffles only the scores.
    """
    sources = vertices.select(col("node").alias("source"), "outgoing", "lanes")
    targets = vertices.select(
        col("node").alias("target"), col("lanes").alias("target_lanes")
    )
    links = lookup(edges, sources, ["source"], "inner", spread_by="target").select(
        col("source").alias("node"),
        hash_bucket(col("lanes"), "target").alias("lane"),
        "target",
        (col("weight") / col("outgoing")).alias("share"),
    )
    self_loops = targets.withColumns({"node": col("target"), "lane": lit(0)})
    links = lookup(links, targets, ["target"], "inner", spread_by="node", like=edges)
    transitions = links.unionByName(self_loops, allowMissingColumns=True)
    desired_partitions = max(math.ceil(edge_count / _MIN_EDGES_PER_TASK), 2)
    num_partitions = min(desired_partitions, get_shuffle_partitions(edges.sparkSession))
    return transitions.repartition(num_partitions, "node", "lane").sortWithinPartitions(
        "node", "lane"
    )


def _replicate_by_salt(state: DataFrame) -> DataFrame:
    """Replicate each node's ``score`` once per salt value (``lane``)."""
    salts = sequence(lit(0), coalesce("lanes", lit(1)) - 1)
    return state.select("node", "score", explode(salts).alias("lane"))


def _page_rank_step(
    scores: DataFrame, transitions: DataFrame, damping: float, teleport: float
) -> DataFrame:
    """Run one iteration, returning ``node``, ``lanes``, ``previous`` and the updated ``score``."""
    contributions = transitions.join(scores, ["node", "lane"])
    score, share = col("score"), col("share")
    return contributions.groupBy(
        col("target").alias("node"), col("target_lanes").alias("lanes")
    ).agg(
        F.max(when(share.isNull(), score)).alias("previous"),
        F.sum(coalesce(damping * share * score, lit(teleport))).alias("score"),
    )
