"""Near-duplicate detection and removal using a MinHash LSH self-join on word n-grams.

Exact duplicates are collapsed first. Texts that share a band hash are candidates, but candidate
pairs are never enumerated, since their number is quadratic in the cluster size. Instead, each text
is assigned to a size-bounded *block* of texts that are likely to be similar. For two blocks, the
texts with a candidate in the other block form a *tile*, and one matrix product verifies the tile's
pairs on their full n-gram sets. Each pair belongs to one tile, and each tile produces link counts
and a spanning forest.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    md5,
    sequence,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)

from orderlake.functions.counts import ceil_div
from orderlake.llm.arrays import (
    changes,
    offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)
from orderlake.llm.batches import (
    Columns,
    to_list_array,
    map_text_groups,
    map_texts,
    materialize_and_clean_shuffle,
    encode_utf8,
)
from orderlake.llm.sifting import keep_representatives, split_by_bloom_filter
from orderlake.llm.words import LOWER_CASE, ngram_hashes, split_words
from orderlake.operators.frames import union_all
from orderlake.operators.graph import connected_components
from orderlake.operators.ordered import with_running_values
from orderlake.operators.skew import lookup
from orderlake.session import get_shuffle_partitions

_MIN_BLOCK_TEXTS, _MAX_BLOCK_TEXTS = 64, 1024
_CROWD_TEXTS = 8 * _MAX_BLOCK_TEXTS
_MATRIX_COLUMNS = 4096
_TILE_KEYS = ["low", "high"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH recall settings for near-duplicate detection.

    Two texts are linked if their sets of ``gram_words``-word n-grams have a Jaccard similarity of
    at least ``threshold``. Words are split on ASCII whitespace, and A to Z are lower-cased. A text
    with fewer than ``gram_words`` words is a single n-gram. A pair exactly at the threshold is
    found with probability ``recall``, and more similar pairs with higher probability. A block
    holds about ``block_grams`` n-grams.
    """

    threshold: float = 0.8
    gram_words: int = 5
    recall: float = 0.9999
    max_hashes: int = 192
    block_grams: int = 1 << 19

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, rows) that reaches ``recall`` within ``max_hashes``."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, cluster (``class_id``) and linked row count (``n_links``).

    A cluster is a connected component of linked rows, identified by its smallest id. Identical
    texts are linked, including duplicate rows. Rows with a null id, a null text or no words have no
    links. Other columns are ignored. The cost of exact link counts is quadratic in the number of
    *distinct* texts in a near-duplicate cluster, and is distributed over size-bounded tasks.
    """
    doc_keys, clusters = _cluster_documents(documents, similarity, count_links=True)
    labelled = lookup(doc_keys, clusters, ["digest"], spread_by="doc_id")
    return labelled.select(
        "doc_id",
        coalesce("component.doc_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id from each ``cluster_near_duplicates`` cluster.

    All columns and all unlinked rows are preserved. Because links are not counted, the cost of a
    large cluster is proportional to its size times the number of external blocks sharing its buckets.
    """
    doc_keys, clusters = _cluster_documents(documents, similarity, count_links=False)
    linked = lookup(doc_keys, clusters, ["digest"], "inner", spread_by="doc_id")
    representative_flags = linked.select(
        "node", (col("node") == col("component")).alias("leads")
    )
    keyed_docs = documents.select(_node_id().alias("node"), struct("*").alias("row"))
    return keep_representatives(keyed_docs, representative_flags, "node").select(
        "row.*"
    )


def _node_id() -> Column:
    """Build a row's (doc_id, digest) key. Identical texts are represented by their smallest node."""
    digest = unhex(md5(encode_utf8(col("text"))))
    return struct(col("doc_id").cast("long").alias("doc_id"), digest.alias("digest"))


def _cluster_documents(
    documents: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each row's keys (null ``digest`` if ineligible) and each linked digest's cluster.

    Unless ``count_links`` is set, large candidate regions are first connected through adjacent
    blocks, and pairs already in the same cluster are then skipped.
    """
    contents = documents.select(
        _node_id().alias("node"), encode_utf8(col("text")).alias("text")
    )
    sketches = map_texts(
        contents,
        partial(_compute_minhash_bands, similarity.gram_words, *similarity.banding()),
        "node struct<doc_id: long, digest: binary>, grams long, buckets array<long>",
    )
    is_eligible = isnotnull("node.doc_id") & (col("grams") > 0)
    sketches = materialize_and_clean_shuffle(sketches, "sketches").withColumns(
        {"doc_id": col("node.doc_id"), "digest": when(is_eligible, col("node.digest"))}
    )
    unique_texts = (
        sketches.filter(is_eligible)
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            count("*").alias("copies"),
            first("grams").alias("grams"),
            first("buckets").alias("buckets"),
        )
    )
    # The 64-bit tag is only used to assign texts to blocks, so hash collisions are harmless.
    unique_texts = materialize_and_clean_shuffle(
        unique_texts.withColumn("tag", xxhash64("digest")).drop("digest"), "texts"
    )

    members, bucket_entries = _find_candidates(unique_texts)
    verify = partial(_verify, contents, similarity)
    large_regions = members.filter(col("size") > _CROWD_TEXTS)
    pass_results = []
    if not count_links and not large_regions.isEmpty():
        adjacent_blocks = sequence(col("block") - 1, col("block") + 1)
        pass_results.append(
            verify(
                _assign_blocks(large_regions, similarity).withColumn(
                    "partners", adjacent_blocks
                )
            )
        )
        members = _with_known_clusters(members, pass_results[0])
    pass_results.append(
        verify(
            _with_candidate_blocks(_assign_blocks(members, similarity), bucket_entries)
        )
    )

    verified = union_all(pass_results)
    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        link_counts.select("node"), verified.select("node", "root")
    )
    clusters = unique_texts.join(
        link_counts.join(components, "node"), "node", "left"
    ).select(
        col("node.digest").alias("digest"),
        coalesce("component", "node").alias("component"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    clusters = materialize_and_clean_shuffle(
        clusters.filter(col("n_links") > 0), "classes"
    )
    return sketches.select("doc_id", "digest", "node"), clusters


def _find_candidates(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the texts that share an LSH bucket, and their (``tag``, ``bucket``) entries.

    Each text includes its ``home`` (the smallest tag in its buckets), its ``region`` (connected
    component of candidates) and that region's ``size``.
    """
    bucket_entries = texts.select("tag", explode("buckets").alias("bucket"))
    shared_buckets = bucket_entries.groupBy("bucket").agg(
        F.min("tag").alias("home"), count("*").alias("size")
    )
    shared_buckets = materialize_and_clean_shuffle(
        shared_buckets.filter(col("size") > 1).drop("size"), "buckets"
    )
    bucket_entries = materialize_and_clean_shuffle(
        lookup(bucket_entries, shared_buckets, ["bucket"], "inner", spread_by="tag"),
        "candidates",
    )

    # Near-duplicates tend to share the same minimum tag (home), so sorting by it co-locates them.
    min_tags = bucket_entries.groupBy("tag").agg(F.min("home").alias("home"))
    min_tags = materialize_and_clean_shuffle(
        min_tags.join(texts.drop("buckets"), "tag"), "homes"
    )
    regions = connected_components(
        min_tags.select("tag"), bucket_entries.select("tag", "home")
    )
    members = materialize_and_clean_shuffle(
        min_tags.join(regions.toDF("tag", "region", "size"), "tag"), "regions"
    )
    return members.withColumn("known", lit(None).cast("long")), bucket_entries.drop(
        "home"
    )


def _with_known_clusters(members: DataFrame, links: DataFrame) -> DataFrame:
    """Set ``known`` to a cluster hash for texts that ``links`` already place in a large cluster."""
    clusters = connected_components(
        members.select("node"), links.select("node", "root")
    )
    known_cluster = when(col("size") > _MIN_BLOCK_TEXTS, xxhash64("component")).alias(
        "known"
    )
    return materialize_and_clean_shuffle(
        members.drop("known").join(clusters.select("node", known_cluster), "node"),
        "known",
    )


def _assign_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Sort each region by known cluster and ``home``, then split it into consecutive blocks.

    Larger blocks reduce text replication, so blocks are only as small as needed to give a region
    two tiles per task.
    """
    target_size = ceil_div(
        col("size"), math.isqrt(4 * get_shuffle_partitions(members.sparkSession))
    )
    texts_per_block = least(
        greatest(target_size, lit(_MIN_BLOCK_TEXTS)), lit(_MAX_BLOCK_TEXTS)
    )
    weight = greatest("grams", ceil(similarity.block_grams / texts_per_block))
    running_totals = with_running_values(
        members, [], ["region", "known", "home", "node"], sums={"through": weight}
    )
    block_id = shiftright("region", 1) + ceil_div(
        col("through"), similarity.block_grams
    )
    return materialize_and_clean_shuffle(
        running_totals.select(
            "tag", "node", "copies", "known", block_id.alias("block")
        ),
        "blocks",
    )


def _with_candidate_blocks(members: DataFrame, bucket_entries: DataFrame) -> DataFrame:
    """Add ``partners``: the blocks with a candidate not known to be in the member's cluster.

    Members without any are dropped. Blocks are listed per bucket and known cluster, so texts in a
    large cluster are never paired with that cluster's own blocks, which would take quadratic work.
    """

    def is_outside_known_cluster(other: Column) -> Column:
        return ~(other["known"] == col("known")).eqNullSafe(True)

    bucket_entries = materialize_and_clean_shuffle(
        bucket_entries.join(members.select("tag", "block", "known"), "tag"), "entries"
    )
    buckets = bucket_entries.groupBy("bucket").agg(
        collect_set(struct("block", "known")).alias("all")
    )
    by_cluster = buckets.withColumn("known", explode(array_distinct("all.known")))
    blocks = array_distinct(F.filter("all", is_outside_known_cluster)["block"]).alias(
        "blocks"
    )
    candidate_blocks = by_cluster.select("bucket", "known", blocks).filter(
        F.size("blocks") > 0
    )
    candidate_blocks = materialize_and_clean_shuffle(candidate_blocks, "bucket-blocks")

    matched_entries = lookup(
        bucket_entries, candidate_blocks, ["bucket", "known"], "inner", spread_by="tag"
    )
    partner_blocks = array_distinct(flatten(collect_list("blocks"))).alias("partners")
    return materialize_and_clean_shuffle(
        members.join(matched_entries.groupBy("tag").agg(partner_blocks), "tag"),
        "members",
    )


def _verify(
    contents: DataFrame, similarity: SimilarityConfig, members: DataFrame
) -> DataFrame:
    """Replicate each member's text to one tile per block in ``partners``, then verify each tile."""
    texts = split_by_bloom_filter(contents, members, "node.doc_id")[0].join(
        members.hint("merge"), "node"
    )
    replicated = texts.dropDuplicates(["node"]).withColumn(
        "partners", explode("partners")
    )
    tile_cols = {
        "low": least("block", "partners"),
        "high": greatest("block", "partners"),
    }
    replicated = replicated.withColumns(tile_cols).repartition(
        get_shuffle_partitions(texts.sparkSession), *_TILE_KEYS
    )
    node_type = texts.schema["node"].dataType.simpleString()
    result_schema = f"node {node_type}, root {node_type}, links long"
    return materialize_and_clean_shuffle(
        map_text_groups(
            replicated, _TILE_KEYS, partial(_verify_tile, similarity), result_schema
        ),
        "links",
    )


def _hash_text_ngrams(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-gram hashes in order, and the n-gram count of each text."""
    words = split_words(texts, LOWER_CASE)
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    starts = offsets(padded_lengths)
    hashes = np.zeros(starts[-1], np.uint64)
    hashes[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    counts = np.maximum(padded_lengths - width + 1, 0)
    return ngram_hashes(hashes, width)[concat_ranges(starts[:-1], counts)], counts


def _compute_minhash_bands(
    width: int, bands: int, rows: int, documents: pa.RecordBatch
) -> Columns:
    """Compute each text's n-gram count and the band hashes of its MinHash signature."""
    grams, counts = _hash_text_ngrams(documents["text"], width)
    starts = offsets(counts[counts > 0])[:-1]
    # Multiplying by an odd factor permutes the odd integers modulo 2**32.
    values = splitmix64(grams).astype(np.uint32) | np.uint32(1)
    factors = splitmix64(np.arange(bands * rows)).astype(np.uint32) | np.uint32(1)
    signatures = np.array(
        [np.minimum.reduceat(values * factor, starts) for factor in factors]
    )
    buckets = splitmix64(np.arange(bands))[:, None]
    for row in signatures.reshape(rows, bands, len(starts)):
        buckets = splitmix64(buckets ^ row)
    return {
        "node": documents["node"],
        "grams": counts,
        "buckets": to_list_array(
            buckets.T.ravel().view(np.int64), bands * (counts > 0)
        ),
    }


def _verify_tile(similarity: SimilarityConfig, tile: pa.RecordBatch) -> Columns:
    """Return the linked row count and component ``root`` of each text with links in the tile."""
    block_ids = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tile[key][0].as_py()) for key in _TILE_KEYS
    )
    set_sizes, intersections = _count_shared_ngrams(
        *_hash_text_ngrams(tile["text"], similarity.gram_words), left, right
    )
    a, b = np.nonzero(
        intersections / (set_sizes[left, None] + set_sizes[right] - intersections)
        >= similarity.threshold
    )
    a, b = left[a], right[b]
    is_unique_pair = (a < b) | (block_ids[a] != block_ids[b])
    a, b = a[is_unique_pair], b[is_unique_pair]

    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(a, copies[b], len(tile)) + np.bincount(
        b, copies[a], len(tile)
    )
    linked_indices = np.flatnonzero(link_counts)
    return {
        "node": tile["node"].take(linked_indices),
        "root": tile["node"].take(
            _find_component_roots(a, b, len(tile))[linked_indices]
        ),
        "links": link_counts[linked_indices].astype(np.int64),
    }


def _count_shared_ngrams(
    grams: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram set size and the intersection sizes for pairs of different texts."""
    gram_ids = pa.array(grams).dictionary_encode().indices.to_numpy().astype(np.int64)
    flat_indices = np.sort(gram_ids * len(counts) + parent_indices(counts))
    gram_ids, text_indices = np.divmod(flat_indices[changes(flat_indices)], len(counts))
    set_sizes = np.bincount(text_indices, minlength=len(counts))

    is_shared = np.bincount(gram_ids)[gram_ids] > 1
    text_indices = text_indices[is_shared]
    col_indices = np.cumsum(changes(gram_ids[is_shared])) - 1
    intersections = np.zeros((len(left), len(right)))
    for first_col in range(0, col_indices.max(initial=-1) + 1, _MATRIX_COLUMNS):
        start, end = np.searchsorted(
            col_indices, [first_col, first_col + _MATRIX_COLUMNS]
        )
        incidence = np.zeros(
            (len(counts), col_indices[end - 1] + 1 - first_col), np.float32
        )
        incidence[text_indices[start:end], col_indices[start:end] - first_col] = 1
        intersections += incidence[left] @ incidence[right].T
    return set_sizes, intersections


def _find_component_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Map each of ``size`` vertices to the smallest vertex in its component, given edges ``a, b``."""
    roots = np.arange(size)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        for _ in range(math.ceil(math.log2(size))):
            roots = roots[roots]
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots
