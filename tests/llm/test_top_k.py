"""Test top-k search against brute-force inner products."""

import math

import numpy as np
import pytest

from orderlake.llm import top_k
from orderlake.llm.queries import nearest_embeddings
from orderlake.llm.top_k import top_k_search
from tests.llm.support import sort_rows, with_conflicting_columns
from tests.support import create_df


def vectors(spark, rows, element_type="long"):
    return create_df(
        spark, f"vec_id long, embedding array<{element_type}>", rows
    ).repartition(3)


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        candidates = (row for row in rows if row[0] != query_id)
        scores = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )
        for rank, (score, vec_id) in enumerate(scores[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(("width", "spread"), [(3, 0.0), (8, 1.0), (24, 0.02)])
def test_all_pruning_strategies_match_brute_force(spark, width, spread):
    rng = np.random.default_rng(width)
    matrix = rng.normal(size=(40, width))[rng.integers(40, size=5000)]
    matrix += rng.normal(scale=0.1, size=matrix.shape)
    matrix *= (
        40
        * rng.lognormal(0, spread, (5000, 1))
        / np.linalg.norm(matrix, axis=1)[:, None]
    )
    matrix[::3] = matrix[0]
    rows = list(enumerate(np.floor(matrix).astype(int).tolist()))
    queries = rows[::100]
    result_df = top_k_search(
        vectors(spark, queries), vectors(spark, rows), 7, shard_rows=3000, block_rows=20
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_top_k(queries, rows, 7)
    )


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_rows = [
        (1, [1.0, 0.5]),
        (2, [-2.0]),
        (3, [0.0, 0.0]),
        (4, []),
        (5, [1.0, 0.5, 9.0]),
    ]
    valid_rows += [(6, [-1.0, -1.0])] * 2
    invalid_rows = [
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan]),
        (10, [-math.inf]),
        (None, [5.0]),
    ]
    df = with_conflicting_columns(
        vectors(spark, valid_rows + invalid_rows, "float"), "row norm score rank floor"
    )
    for k in (2, 20):
        actual = [
            (*row[:3], row.score + 0.0) for row in top_k_search(df, df, k).collect()
        ]
        expected = [
            (*row[:3], row[3] + 0.0)
            for row in brute_force_top_k(valid_rows, valid_rows, k)
        ]
        assert sort_rows(actual) == sort_rows(expected)


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3]), (4, [2**40, 0])]
    result_df = top_k_search(
        vectors(spark, rows[:1]), vectors(spark, rows), 3, exclude_own_id=False
    )
    assert sort_rows(result_df.collect()) == [
        (1, 1, 4, 2**63 - 1),
        (1, 2, 3, 2**60 + 3),
        (1, 3, 2, 2**60 + 2),
    ]


def test_quantization_rounds_down_and_handles_overflow(spark, tmp_path):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.999, 1.0]),
        (2, [1e30, 0.0]),
        (3, [math.inf, 0.0]),
    ]
    vectors(spark, rows, "float").write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = sort_rows(nearest_embeddings(spark, str(tmp_path)).collect())
    assert actual == [(0, 1, 2, 2**63 - 1), (0, 2, 1, 64 * 63 - 64)]


def test_empty_tables(spark):
    empty_df = vectors(spark, [])
    one_row_df = vectors(spark, [(1, [1])])
    for queries, candidates in (
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ):
        assert top_k_search(queries, candidates, 3).collect() == []


def test_coordinate_bounds_are_valid_and_prune_most_vectors():
    matrix = np.random.default_rng(0).normal(size=(1000, 8))
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    bounds = top_k._coordinate_bounds(matrix[0], matrix, np.ones(1000))
    assert (bounds >= matrix @ matrix[0] - 1e-9).all() and (bounds >= 0.9).mean() < 0.05
