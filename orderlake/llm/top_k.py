"""Exact top-k maximum inner product search, with vectors bucketed by norm.

This follows Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix
Product", 2015. An inner product is the product of two norms and a cosine. Once a query has k
scores, its k-th score and a bucket's maximum norm give the *local cosine threshold* that a vector
in that bucket must meet. Above 1 the bucket is skipped. Near 1, coordinate-based pruning removes
most of it; otherwise only low-norm vectors are pruned. The remaining candidates are scored exactly.

The highest-norm vectors seed a lower bound on each query's k-th score. Query blocks are then sent
only to the vector shards whose norms are large enough to meet that bound.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    inline,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    row_number,
    sequence,
    sqrt,
    struct,
)
from pyspark.sql.types import IntegralType

from orderlake.functions.counts import ceil_div
from orderlake.functions.keys import hash_bucket
from orderlake.llm.arrays import parent_indices, concat_ranges
from orderlake.llm.batches import materialize_and_clean_shuffle

_SEED_ROWS = 1024
_BUCKET_ROWS = 1024
_QUERY_BATCH_SIZE = 512
# Norms within a shard differ by at most this factor, which keeps the number of norm classes small.
_BUCKET_NORM_RATIO = 1.25
_FOCUS_COORDINATES = 4
_COORDINATE_PRUNING_THRESHOLD = 0.9
# Relative tolerance applied to bounds, so that rounding errors cannot prune a true result.
_TOLERANCE = 1e-6


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an ``embedding``; other columns are ignored. Ties are broken
    by ascending id. Rows with a null id, a null vector, or a null or non-finite component are
    dropped. Vectors with fewer dimensions are zero-padded. Neither queries nor vectors are
    deduplicated. If both inputs hold integers, scores are exact longs, clamped to that type's
    range; otherwise they are doubles. A task holds about ``shard_rows`` vectors and ``block_rows``
    queries; neither setting affects the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    integers = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    dtype = "long" if integers else "double"
    queries, vectors = _prepare_vectors(queries, dtype, "queries"), _prepare_vectors(
        vectors, dtype, "vectors"
    )

    length_class = coalesce(floor(log(_BUCKET_NORM_RATIO, "norm")), lit(-(1 << 31)))
    vectors = vectors.withColumn("length_class", length_class)
    class_stats = vectors.groupBy("length_class").agg(
        F.max("norm").alias("longest"),
        ceil_div(F.count("*"), shard_rows).alias("shards"),
    )
    class_stats = materialize_and_clean_shuffle(class_stats, "length-classes")
    num_blocks = max(-(-queries.count() // block_rows), 1)

    replicated_vectors = vectors.join(broadcast(class_stats), "length_class").select(
        "length_class",
        hash_bucket(col("shards"), "row").alias("shard"),
        explode(_index_sequence(lit(num_blocks))).alias("block"),
        *["vec_id", "embedding", "norm"],
    )
    all_classes = class_stats.select(collect_list(struct("*"))).scalar()
    bounded_queries = _with_score_lower_bounds(
        queries, vectors, k, exclude_own_id
    ).withColumn("classes", all_classes)
    threshold = col("floor") - _TOLERANCE * F.abs("floor")
    candidates = F.filter(
        "classes", lambda c: ~(c["longest"] * col("norm") < threshold)
    )
    routed_queries = (
        bounded_queries.select(
            "row", "vec_id", "embedding", "norm", "floor", inline(candidates)
        )
        .withColumn("shard", explode(_index_sequence(col("shards"))))
        .withColumn("block", hash_bucket(num_blocks, "row"))
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_own_id, integers)

    group_keys = ["length_class", "shard", "block"]
    hits = routed_queries.groupBy(*group_keys).cogroup(
        replicated_vectors.groupBy(*group_keys)
    )
    hits = hits.applyInArrow(
        search, f"row long, query_id long, vec_id long, score {dtype}"
    )
    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "vec_id"))
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are non-null and finite."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")).eqNullSafe(
        True
    )


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)


def _prepare_vectors(df: DataFrame, dtype: str, label: str) -> DataFrame:
    """Drop invalid rows, add a ``norm`` and a unique ``row`` id, and materialize the result."""
    df = df.filter(isnotnull("vec_id") & is_finite_vector(col("embedding")))
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    prepared = df.select(
        monotonically_increasing_id().alias("row"),
        col("vec_id").cast("long"),
        col("embedding").cast(f"array<{dtype}>"),
        sqrt(squared_norm).alias("norm"),
    )
    return materialize_and_clean_shuffle(prepared, label)


def _with_score_lower_bounds(
    queries: DataFrame, vectors: DataFrame, k: int, exclude_own_id: bool
) -> DataFrame:
    """Add ``floor``, a lower bound on each query's k-th score, using the highest-norm vectors."""
    seed_vectors = vectors.orderBy(desc("norm")).limit(max(_SEED_ROWS, k + 1))
    seeds = queries.sparkSession.sparkContext.broadcast(seed_vectors.toArrow())

    def compute_lower_bounds(
        ids: pa.Array, embeddings: pa.Array, norms: pa.Array
    ) -> pa.Array:
        block = {
            "row": np.arange(len(ids)),
            "vec_id": ids,
            "embedding": embeddings,
            "norm": norms,
        }
        block = pa.table(block | {"floor": np.full(len(ids), -np.inf)})
        top_k = _search_shard(block, seeds.value, k, exclude_own_id, integers=False)
        query_idx = top_k["row"].to_numpy()
        lower_bounds = np.full(len(ids), np.inf)
        np.minimum.at(lower_bounds, query_idx, top_k["score"].to_numpy())
        lower_bounds[np.bincount(query_idx, minlength=len(ids)) < k] = -np.inf
        # An inner product may round differently when it is recomputed in another matrix.
        upper_bounds = norms.to_numpy() * seeds.value["norm"].to_numpy().max(initial=0)
        return pa.array(lower_bounds - _TOLERANCE * upper_bounds)

    lower_bound_udf = arrow_udf(compute_lower_bounds, "double").asNondeterministic()
    return queries.withColumn("floor", lower_bound_udf("vec_id", "embedding", "norm"))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool, integers: bool
) -> pa.Table:
    """Return each query's top ``k`` among the shard's vectors that meet its score lower bound."""
    shard = shard.sort_by([("norm", "descending")])
    upper_bound = np.prod(
        [table["norm"].to_numpy().max(initial=0) for table in (block, shard)]
    )
    # Doubles represent integers exactly up to 2 ** 53; beyond that, fall back to Python integers.
    queries, vectors = _to_matrices(
        block, shard, object if integers and upper_bound > 2**52 else float
    )
    search = partial(
        _find_top_k, vectors, shard["vec_id"].to_numpy(), shard["norm"].to_numpy(), k
    )
    query_ids, norms, floors = (
        block[name].to_numpy() for name in ("vec_id", "norm", "floor")
    )

    hits = []
    for start in range(0, max(len(block), 1), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        excluded = query_ids[batch] if exclude_own_id else None
        query_idx, vec_id, score = search(
            queries[batch], norms[batch], floors[batch].copy(), excluded
        )
        hits.append((query_idx + start, vec_id, score))
    query_idx, vec_id, score = map(np.concatenate, zip(*hits))
    if integers:
        score = np.clip(score, -(2**63), 2**63 - 1).astype(np.int64)
    query_keys = block.select(["row", "vec_id"]).take(query_idx)
    return pa.table(
        [*query_keys.columns, vec_id, score], ["row", "query_id", "vec_id", "score"]
    )


def _to_matrices(block: pa.Table, shard: pa.Table, dtype: type) -> list[np.ndarray]:
    """Convert the embeddings of both tables to matrices, zero-padded to the same width."""
    columns = [table["embedding"].combine_chunks() for table in (block, shard)]
    dimensions = [column.value_lengths().to_numpy() for column in columns]
    width = max(row_dims.max(initial=1) for row_dims in dimensions)
    matrices = [np.zeros((len(column), width), dtype) for column in columns]
    for matrix, column, row_dims in zip(matrices, columns, dimensions):
        matrix[parent_indices(row_dims), concat_ranges(0, row_dims)] = (
            column.flatten().to_numpy()
        )
    return matrices


def _find_top_k(
    vectors: np.ndarray,
    ids: np.ndarray,
    lengths: np.ndarray,
    k: int,
    queries: np.ndarray,
    norms: np.ndarray,
    floors: np.ndarray,
    excluded: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan buckets for top-k query indices, vector ids and scores; tighten ``floors`` in place."""
    top_k = [np.empty(0, int), np.empty(0, np.int64), np.empty(0, vectors.dtype)]
    for start in range(0, len(vectors), _BUCKET_ROWS):
        bucket = slice(start, start + _BUCKET_ROWS)
        thresholds = floors - _TOLERANCE * np.abs(floors)
        query_idx, vec_idx, score = _scan_bucket(
            queries, norms, thresholds, vectors[bucket], lengths[bucket]
        )
        vec_id = ids[bucket][vec_idx]
        mask = slice(None) if excluded is None else vec_id != excluded[query_idx]
        top_k = [
            np.append(old, new[mask])
            for old, new in zip(top_k, (query_idx, vec_id, score))
        ]
        query_idx, vec_id, score = top_k
        order = np.lexsort((vec_id, -score, query_idx))
        rank = concat_ranges(0, np.bincount(query_idx))
        floors[query_idx[order[rank == k - 1]]] = score[order[rank == k - 1]]
        top_k = [column[order[rank < k]] for column in top_k]
    return tuple(top_k)


def _scan_bucket(
    queries: np.ndarray,
    norms: np.ndarray,
    thresholds: np.ndarray,
    vectors: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the query indices, vector indices and scores of pairs that meet ``thresholds``."""
    upper_bounds = norms * lengths[0]
    is_candidate = ~(upper_bounds < thresholds)
    use_coord_pruning = is_candidate & (
        thresholds > _COORDINATE_PRUNING_THRESHOLD * upper_bounds
    )

    dense_idx = np.flatnonzero(is_candidate & ~use_coord_pruning)
    vec_idx = np.flatnonzero(
        ~(np.outer(norms[dense_idx], lengths) < thresholds[dense_idx, None]).all(axis=0)
    )
    scores = queries[dense_idx] @ vectors[vec_idx].T
    row, column = np.nonzero(scores >= thresholds[dense_idx, None])
    hits = [(dense_idx[row], vec_idx[column], scores[row, column])]

    for query_idx in np.flatnonzero(use_coord_pruning):
        coord_bounds = _coordinate_bounds(
            queries[query_idx].astype(float), vectors, lengths
        )
        candidates = np.flatnonzero(coord_bounds >= thresholds[query_idx])
        scores = vectors[candidates] @ queries[query_idx]
        is_hit = scores >= thresholds[query_idx]
        hits.append(
            (np.full(is_hit.sum(), query_idx), candidates[is_hit], scores[is_hit])
        )
    return tuple(map(np.concatenate, zip(*hits)))


def _coordinate_bounds(
    query: np.ndarray, vectors: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Upper-bound the scores: exact on the query's largest coordinates, else Cauchy-Schwarz."""
    focus_dims, other_dims = np.split(np.argsort(-np.abs(query)), [_FOCUS_COORDINATES])
    focus_values = vectors[:, focus_dims].astype(float)
    residual_norms = np.sqrt(np.maximum(lengths**2 - (focus_values**2).sum(axis=1), 0))
    return focus_values @ query[focus_dims] + residual_norms * np.linalg.norm(
        query[other_dims]
    )
