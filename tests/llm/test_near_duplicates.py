"""Test the n-gram Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from orderlake.llm import near_duplicates
from orderlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from orderlake.llm.queries import near_duplicate_classes
from tests.llm.support import (
    NO_BROADCAST_CONF,
    SMALL_ARROW_BATCH_CONF,
    documents,
    read_table_rows,
    generate_words,
    text,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import create_df, settings

BASE_WORDS = generate_words(1, 104)
LONG_DOC_WORDS = generate_words(2, 25_000)
EDGE_CASE_ROWS = [
    (1, text(BASE_WORDS)),
    (2, text(BASE_WORDS[:84])),
    (3, text(BASE_WORDS[:83])),
    (4, text(BASE_WORDS[:50])),
    (5, "\n".join(BASE_WORDS).replace("a", "A")),
    (6, text(BASE_WORDS)),
    (6, text(BASE_WORDS)),
    (7, "two words"),
    (8, "two  words"),
    (9, "two words more"),
    (9, text(generate_words(3, 30))),
    (10, text(LONG_DOC_WORDS)),
    (-11, text(LONG_DOC_WORDS[:12_000], ["changed"], LONG_DOC_WORDS[12_500:])),
    (12, text(["same"] * 9)),
    (13, text(["same"] * 900)),
    (None, text(BASE_WORDS)),
    (14, None),
    (15, ""),
    (16, " "),
]


def brute_force_near_duplicates(rows, threshold=0.8, ngram_size=5):
    def hash_ngrams(doc_id, body):
        words = (body or "").encode().lower().split() if doc_id is not None else []
        starts = range(max(len(words) - ngram_size + 1, 1) if words else 0)
        return {hash(tuple(words[start : start + ngram_size])) for start in starts}

    ngram_sets = [hash_ngrams(*row) for row in rows]
    clusters, degrees = [{n} for n in range(len(rows))], [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted([len(ngram_sets[a]), len(ngram_sets[b])])
        if not min_size or min_size / max_size < threshold:
            continue
        overlap = len(ngram_sets[a] & ngram_sets[b])
        if overlap / (min_size + max_size - overlap) >= threshold:
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if clusters[a] is not clusters[b]:
                merged = clusters[a] | clusters[b]
                clusters = [
                    merged if n in merged else cluster
                    for n, cluster in enumerate(clusters)
                ]
    return [
        (row[0], min(rows[n][0] for n in members), degree)
        for row, members, degree in zip(rows, clusters, degrees)
    ]


def apply_random_edits(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
    return text(words)


def test_handles_edge_case_rows_and_pair_at_exact_threshold(spark):
    corpus = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "node digest class_id block grams"
    )
    actual = sort_rows(cluster_near_duplicates(corpus).collect())
    assert actual == sort_rows(brute_force_near_duplicates(EDGE_CASE_ROWS))
    assert {(2, 1, 5), (3, 1, 1), (4, 4, 0), (15, 15, 0), (None, None, 0)} <= set(
        actual
    )


def test_finds_all_pairs_in_cluster_spanning_many_blocks(spark):
    dense_rows = [(n, apply_random_edits(BASE_WORDS, n, n % 4)) for n in range(300)]
    chain_rows = [(1000 + n, text(LONG_DOC_WORDS[6 * n :][:104])) for n in range(60)]
    with settings(spark, NO_BROADCAST_CONF | SMALL_ARROW_BATCH_CONF):
        clusters = cluster_near_duplicates(
            documents(spark, dense_rows + chain_rows),
            SimilarityConfig(block_grams=9000),
        )
        assert sort_rows(clusters.collect()) == sort_rows(
            brute_force_near_duplicates(dense_rows + chain_rows)
        )


def test_custom_threshold_and_ngram_size(spark):
    rows = [
        (n, apply_random_edits(generate_words(n % 9, 40), n, n % 11))
        for n in range(120)
    ]
    clusters = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(0.5, 2, recall=0.999999)
    )
    assert sort_rows(clusters.collect()) == sort_rows(
        brute_force_near_duplicates(rows, 0.5, 2)
    )


def test_matches_brute_force_on_sample_documents(spark, tables):
    expected = brute_force_near_duplicates(
        read_table_rows(tables, "documents", "doc_id", "text")
    )
    assert sort_rows(near_duplicate_classes(spark, tables).collect()) == sort_rows(
        expected
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    corpus = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "node row")
    deduplicated = drop_near_duplicates(corpus)
    assert deduplicated.columns == corpus.columns
    expected_ids = [1, 4, 7, 9, 9, -11, 12, None, 14, 15, 16]
    assert sort_rows(deduplicated.select("doc_id").collect()) == sort_rows(
        zip(expected_ids)
    )


def test_large_cluster_dedup_is_linear_and_preserves_all_clusters(spark, monkeypatch):
    for name, limit in {
        "_MIN_BLOCK_TEXTS": 8,
        "_MAX_BLOCK_TEXTS": 8,
        "_CROWD_TEXTS": 64,
    }.items():
        monkeypatch.setattr(near_duplicates, name, limit)
    original_verify = near_duplicates._verify
    replica_counts = []

    def counting_verify(contents, similarity, members):
        replica_counts.append(members.select(F.sum(size("partners"))).first()[0])
        return original_verify(contents, similarity, members)

    monkeypatch.setattr(near_duplicates, "_verify", counting_verify)
    rows = [
        (n, apply_random_edits(BASE_WORDS, n, 1 if n % 25 else 2 + n % 3))
        for n in range(400)
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert {row.doc_id for row in deduplicated} == {
        cluster_id for _, cluster_id, _ in brute_force_near_duplicates(rows)
    }
    assert 1 < len(deduplicated) < 17 and sum(replica_counts) < 8 * len(rows)


def test_candidate_blocks_exclude_members_of_same_cluster(spark, monkeypatch):
    original_lookup = near_duplicates.lookup
    block_counts = []

    def counting_lookup(*args, **kwargs):
        joined = original_lookup(*args, **kwargs)
        block_counts.append(joined.select(F.sum(size("blocks"))).first()[0])
        return joined

    monkeypatch.setattr(near_duplicates, "lookup", counting_lookup)
    # One block per text. Only text 0 is outside the known cluster, and it shares an LSH bucket
    # with the even-numbered texts.
    members = [(n, n, 7 if n else None) for n in range(1000)]
    bucket_entries = [
        (n, bucket) for n in range(1000) for bucket in ((n % 2, 2) if n else (0,))
    ]
    candidates = near_duplicates._with_candidate_blocks(
        create_df(spark, "tag long, block long, known long", members),
        create_df(spark, "tag long, bucket long", bucket_entries),
    )
    even_ids = list(range(0, 1000, 2))
    expected = dict.fromkeys(even_ids, [0]) | {0: even_ids}
    assert {row.tag: sorted(row.partners) for row in candidates.collect()} == expected
    assert sum(block_counts) < len(members)


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_banding_meets_recall_with_minimum_bands(threshold):
    bands, rows_per_band = SimilarityConfig(threshold).banding()
    band_miss_prob = 1 - threshold**rows_per_band
    assert (
        band_miss_prob**bands <= 1e-4 < band_miss_prob ** (bands - 1)
        and bands * rows_per_band <= 192
    )


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="recall"):
        SimilarityConfig(threshold=0.01).banding()
