"""Test exact top-k vector search against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest

from forecourt.llm.vector_search import (
    VectorBlock,
    quantize,
    prune_pairs,
    top_k_inner_product,
)
from forecourt.session import settings
from tests.llm import corpus
from tests.support import LARGE_INPUT_CONF, assert_same_rows, collect_tuples, values


def create_vectors(spark, rows):
    return corpus.table(spark, rows, "vec_id long, vector array<long>")


def brute_force_top_k(queries, candidates, k):
    def compute_score(left, right):
        return max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(left, right))))

    for query_id, query in queries:
        ranked = sorted(
            (-compute_score(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        )


@pytest.mark.parametrize(("width", "spread"), [(1, 3), (7, 1), (50, 100)])
def test_top_k_matches_brute_force_with_ties_and_duplicate_vectors(
    spark, width, spread
):
    matrix = np.random.default_rng(width).integers(-spread, spread + 1, (900, width))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist(), start=-100))
    queries_df = create_vectors(spark, rows[::20])
    candidates_df = create_vectors(spark, rows)
    with settings(spark, LARGE_INPUT_CONF if width > 1 else {}):
        actual = collect_tuples(top_k_inner_product(queries_df, candidates_df, 5))
    assert_same_rows(actual, list(brute_force_top_k(rows[::20], rows, 5)))


def test_top_k_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2, 3]),
        (2, [-5]),
        (3, []),
        (4, [2**62, 0, 0, 9]),
        (5, [-(2**40) - 1, 1]),
    ]
    invalid_rows = [(1, [1, 2, 3]), (2, [-6]), (None, [1]), (6, None), (7, [1, None])]
    vectors_df = corpus.with_conflicting_columns(
        create_vectors(spark, valid_rows + invalid_rows)
    )
    for k in (2, 9):
        actual = collect_tuples(top_k_inner_product(vectors_df, vectors_df, k))
        assert_same_rows(actual, list(brute_force_top_k(valid_rows, valid_rows, k)))
    assert top_k_inner_product(vectors_df.limit(0), vectors_df, 5).isEmpty()
    assert top_k_inner_product(vectors_df, vectors_df.limit(0), 5).isEmpty()
    single_vector_df = create_vectors(spark, valid_rows[:1])
    assert top_k_inner_product(single_vector_df, single_vector_df, 5).isEmpty()


def test_bounds_prune_most_smooth_vectors_and_retain_top_k():
    random_walks = np.random.default_rng(1).integers(-9, 10, (2000, 64)).cumsum(axis=1)
    vectors = VectorBlock.of(np.arange(2000), random_walks)
    queries, candidates = vectors[:20], vectors[20:]
    scores = queries.values @ candidates.values.T
    thresholds = np.sort(scores)[:, -5]
    retained_mask = np.zeros(scores.shape, bool)
    retained_mask[prune_pairs(queries, candidates, thresholds)] = True
    assert (
        retained_mask[scores >= thresholds[:, None]].all()
        and retained_mask.mean() < 0.01
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [1.0, None], [float("nan")], [float("-inf")], None, []]
    vectors_df = corpus.table(
        spark, [(vector,) for vector in vectors], "x array<float>"
    )
    quantized = values(vectors_df.select(quantize("x", 256).alias("x")), "x")
    assert quantized == [[128, -1], None, None, None, None, []]
