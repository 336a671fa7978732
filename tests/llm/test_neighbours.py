"""Test approximate nearest-neighbour search against a brute-force inner product baseline."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import sorted_rows
from tillhouse.llm import neighbours, queries
from tillhouse.llm.neighbours import CollisionIndex, nearest_by_inner_product


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def compute_recall(result, matrix, query_ids, k):
    retrieved = defaultdict(list)
    for query_id, rank, vec_id, score in sorted_rows(result):
        retrieved[query_id].append((-score, vec_id))
        assert rank == len(retrieved[query_id]) and vec_id != query_id
        assert score == pytest.approx(
            matrix[query_id] @ matrix[vec_id], rel=1e-12, abs=1e-12
        )
    hits = 0
    for query_id in query_ids:
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-(matrix @ matrix[query_id]), kind="stable")
            if vec_id != query_id
        ]
        assert len(retrieved[query_id]) == k and retrieved[query_id] == sorted(
            retrieved[query_id]
        )
        hits += len(
            {vec_id for _, vec_id in retrieved[query_id]} & set(exact_ranking[:k])
        )
    return hits / k / len(query_ids)


def test_recall_on_sample_embeddings(spark, large_sample_tables):
    embeddings = (
        queries.load(spark, large_sample_tables, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    matrix = np.array([row.embedding for row in embeddings])
    result = queries.nearest_embeddings(spark, large_sample_tables)
    assert compute_recall(result, matrix, range(0, len(matrix), 20), 20) > 0.97


@pytest.mark.parametrize("length", [3, 24, 300])
def test_recall_across_shards_with_unequal_norms(spark, length):
    rng = np.random.default_rng(length)
    matrix = (
        (rng.normal(size=(1500, length)) * rng.lognormal(size=(1500, 1)))
        .astype(np.float32)
        .astype(float)
    )
    vectors = create_vectors_df(spark, list(enumerate(matrix.tolist())))
    result = nearest_by_inner_product(
        vectors, vectors.filter("vec_id % 10 = 0"), 10, shard_rows=400
    )
    assert compute_recall(result, matrix, range(0, 1500, 10), 10) > 0.95


def test_search_prunes_most_vectors_before_verification(monkeypatch):
    matrix = np.random.default_rng(0).normal(size=(20_000, 32))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    verified_ids = set()
    original_best = neighbours._best
    monkeypatch.setattr(
        neighbours,
        "_best",
        lambda ids, *args: verified_ids.update(ids) or original_best(ids, *args),
    )
    CollisionIndex(
        np.arange(20_000), matrix, 10, neighbours.PROJECTIONS, 1.5, 0
    ).search(matrix[0], 0)
    assert 10 <= len(verified_ids) < 0.05 * len(matrix)


@pytest.mark.parametrize("n_sets", [1, 2, 3, 100, 128, 300])
def test_positional_popcount_is_exact(n_sets):
    bits = np.random.default_rng(0).random((n_sets, 128)) < np.linspace(0, 1, 128)
    counts = neighbours._positional_popcount(np.packbits(bits, axis=1).view(np.uint64))
    assert counts.tolist() == bits.sum(axis=0).tolist()


def test_handles_ties_invalid_vectors_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (5, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (4, [1.0, 0.0]),
        (4, [1.0, 0.0]),
        (6, [-2.0, 1.0]),
        (7, [1.0, 0.0, 0.0]),
    ]
    vectors = create_vectors_df(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 100)]
    )
    result = nearest_by_inner_product(
        vectors, vectors.filter("vec_id IN (4, 7) OR vec_id >= 100"), 20
    )
    assert sorted_rows(result) == [(4, 1, 3, 1.0), (4, 2, 5, 1.0), (4, 3, 6, -2.0)]


def test_ties_are_broken_by_smallest_id(spark):
    vectors = create_vectors_df(
        spark, [(index, [0.1, 0.7, 0.3]) for index in range(600)]
    )
    result = nearest_by_inner_product(
        vectors, vectors.filter("vec_id = 1"), 3, shard_rows=100
    )
    assert sorted_rows(result, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_empty_input_returns_no_rows(spark):
    assert nearest_by_inner_product(
        create_vectors_df(spark, []), create_vectors_df(spark, [(1, [1.0])]), 5
    ).isEmpty()
