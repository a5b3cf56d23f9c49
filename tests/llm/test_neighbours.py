"""Tests for cross-polytope LSH search, checked against brute-force nearest neighbours."""

import math
from collections import defaultdict

import numpy as np

from reelwise.llm import queries
from reelwise.llm.kernels import cross_polytope
from reelwise.llm.neighbours import CrossPolytopeIndex, find_nearest_neighbours
from reelwise.runtime import create_local_table
from tests.llm.support import read_sample_rows, with_clashing_columns
from tests.support.sessions import settings


def make_embeddings(spark, rows):
    records = [(i, None if vector is None else list(vector)) for i, vector in rows]
    df = create_local_table(spark, records, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    return with_clashing_columns(df)


def brute_force(rows, query_ids, k):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], float)
    neighbours = {}
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[ids == query_id], axis=1)[:, -1]
        top_indices = [n for n in np.lexsort((ids, -scores)) if ids[n] != query_id][:k]
        neighbours[query_id] = [(ids[n], scores[n]) for n in top_indices]
    return neighbours


def collect_neighbours(df):
    neighbours = defaultdict(list)
    for row in df.orderBy("query_id", "rank").collect():
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def recall(actual, expected):
    assert {query: len(top_k) for query, top_k in actual.items()} == {
        q: len(expected[q]) for q in expected
    }
    return np.mean(
        [
            len(set(actual[query]) & set(top_k)) / len(top_k)
            for query, top_k in expected.items()
        ]
    )


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    columns = np.random.default_rng(0).normal(size=(16, 3))
    np.testing.assert_allclose(cross_polytope.hadamard(columns), matrix @ columns)


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force(rows, [i for i, _ in rows if i % 20 == 0], 20)
    assert (
        recall(
            collect_neighbours(queries.nearest_embeddings(spark, sample_dir)), expected
        )
        >= 0.9
    )


def test_clusters_with_varying_norms_need_few_probes_for_held_out_queries(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(np.repeat(rng.normal(size=(100, 24)), 30, axis=0), 0.2)
    vectors *= rng.uniform(0.8, 1, (3000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    rows = list(enumerate(vectors.tolist()))
    df = make_embeddings(spark, rows)
    index = CrossPolytopeIndex.build(df, k=10)
    probes = index.probes_for(df.filter("vec_id % 10 = 1"), recall=0.97)
    actual = collect_neighbours(index.search(df.filter("vec_id % 10 = 0"), probes))
    assert probes < index.hashes.buckets / 10
    assert recall(actual, brute_force(rows, range(0, 3000, 10), 10)) >= 0.9


def test_probing_all_buckets_is_exact_with_ties_and_skew(spark):
    rng = np.random.default_rng(2)
    dense_cluster = np.ones((150, 6)) + rng.normal(0, 1e-3, (150, 6))
    rows = list(
        enumerate(
            [*rng.choice([-1.0, 1, 2], (200, 6)), *np.ones((100, 6)), *dense_cluster]
        )
    )
    df = make_embeddings(spark, rows)
    with settings(spark, {"spark.reelwise.vectors_per_cell": "50"}):
        index = CrossPolytopeIndex.build(df, k=5, tables=2)
        actual = collect_neighbours(
            index.search(df.filter("vec_id % 3 = 0"), index.hashes.buckets)
        )
    assert actual == brute_force(rows, range(0, 450, 3), 5)


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [-3.0, 1.0]), (3, [2.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_rows[:2],
        valid_rows[0],
        (3, [2.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = make_embeddings(spark, rows)
    assert collect_neighbours(find_nearest_neighbours(df, df)) == brute_force(
        valid_rows, [1, 2, 3], 20
    )


def test_handles_empty_inputs(spark):
    assert find_nearest_neighbours(
        make_embeddings(spark, [(1, [1.0])]), make_embeddings(spark, [])
    ).isEmpty()
    assert find_nearest_neighbours(
        make_embeddings(spark, []), make_embeddings(spark, [(1, [1.0])])
    ).isEmpty()
