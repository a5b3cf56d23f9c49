"""Tests for exact and approximate top-k search against brute-force scoring."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelwise.kernels.angles import Fan
from reelwise.kernels.arrays import lists, to_norms_and_directions
from reelwise.operators.nearest import VectorIndex
from reelwise.operators.shortlists import RecallTarget, approximate_search
from reelwise.plans import recommendations
from reelwise.runtime import create_local_table
from tests.support import brute_force
from tests.support.sessions import settings


def make_vector_table(spark, vectors):
    rows = [(key, vector.tolist()) for key, vector in vectors.items()]
    return create_local_table(spark, rows, "id BIGINT, features ARRAY<DOUBLE>")


def make_pair_table(spark, pairs):
    return create_local_table(spark, list(pairs), "query BIGINT, candidate BIGINT")


def random_vectors(seed, count, rank=4):
    integer_vectors = np.random.default_rng(seed).normal(2, 8, (count, rank)).round()
    return dict(enumerate(integer_vectors / 8))


def test_search_is_exact_when_candidates_exceed_broadcast_limit(spark):
    queries, candidates = random_vectors(1, 150), random_vectors(2, 1200)
    candidates |= dict.fromkeys(range(0, 1200, 3), np.ones(4)) | {5: np.zeros(4)}
    queries |= {0: np.zeros(4), 1: np.ones(4), 2: -np.ones(4)}
    excluded = {(query, candidate) for query in (0, 1) for candidate in range(900)}
    excluded |= {(3, candidate) for candidate in candidates} | {
        (4, candidate) for candidate in range(3, 1200)
    }
    excluded |= {
        (query, match)
        for query, _, match, _ in brute_force.top_k(queries, candidates, 2)
    }

    conf = {
        "spark.reelwise.broadcast_vectors": "40",
        "spark.reelwise.vectors_per_cell": "60",
    }
    with settings(spark, conf):
        index = VectorIndex(make_vector_table(spark, candidates))
        result_df = index.search(
            make_vector_table(spark, queries),
            10,
            make_pair_table(spark, [*excluded] * 2),
        )
        brute_force.assert_same_ranking(
            result_df, brute_force.top_k(queries, candidates, 10, excluded)
        )


def test_search_works_without_exclusions_and_requires_positive_k(spark):
    queries = random_vectors(1, 5)
    candidates = random_vectors(2, 3)
    index = VectorIndex(make_vector_table(spark, candidates))
    result_df = index.search(make_vector_table(spark, queries), 10)
    brute_force.assert_same_ranking(
        result_df, brute_force.top_k(queries, candidates, 10)
    )
    with pytest.raises(ValueError, match="positive"):
        index.search(make_vector_table(spark, queries), 0)


def test_fraction_of_pairs_scored_decreases_with_index_size():
    scored_fractions = []
    for count in (250, 2000, 16_000):
        _, vectors = to_norms_and_directions(
            np.random.default_rng(count).normal(0.3, 1, (count, 12))
        )
        index = Fan(pa.table({"match_id": range(count), "vector": lists(vectors)}))
        query_columns = {
            "query_id": range(200),
            "vector": lists(vectors[:200]),
            "floor": [-np.inf] * 200,
        }
        match_ids = index.closest(pa.record_batch(query_columns), 10, None)[
            "match_ids"
        ].to_pylist()
        assert match_ids == np.argsort(-vectors[:200] @ vectors.T)[:, 1:11].tolist()
        scored_fractions.append(index.pairs_scored / (200 * count))
    assert (
        scored_fractions[0] > scored_fractions[1] > scored_fractions[2]
        and scored_fractions[2] < 0.5
    )


def check_and_measure_recall(result_df, queries, candidates, k, excluded):
    """Validate approximate search results and return recall@k for each query."""
    exact = defaultdict(list)
    approx = defaultdict(list)
    for query, _, _, score in brute_force.top_k(queries, candidates, k, excluded):
        exact[query].append(score)
    for query, position, match, score in sorted(map(tuple, result_df.collect())):
        assert (query, match) not in excluded
        assert score == queries[query] @ candidates[match]
        approx[query].append((-score, match))
        assert position == len(approx[query])
    assert {q: len(entries) for q, entries in approx.items()} == {
        q: len(exact[q]) for q in exact
    }
    assert all(entries == sorted(set(entries)) for entries in approx.values())
    return np.array(
        [np.mean([-s >= exact[q][-1] for s, _ in approx[q]]) for q in approx]
    )


def test_approximate_search_returns_full_lists_near_target_recall(spark):
    queries = random_vectors(3, 600, rank=8)
    candidates = random_vectors(4, 1500, rank=8)
    queries[0] = np.zeros(8)
    excluded = {(1, candidate) for candidate in range(1498)} | {
        (query, query) for query in queries
    }
    target = RecallTarget(recall=0.9)
    index = VectorIndex(make_vector_table(spark, candidates))
    queries_df = make_vector_table(spark, queries)
    result_df = approximate_search(
        index, queries_df, 4, make_pair_table(spark, excluded), target
    )
    assert (
        0.88
        < check_and_measure_recall(result_df, queries, candidates, 4, excluded).mean()
        < 1
    )


@pytest.mark.parametrize(
    "longest", ["16384", "200"], ids=["widened", "searched exactly"]
)
def test_meets_recall_target_when_initial_shortlist_is_too_short(spark, longest):
    queries = random_vectors(5, 500, rank=16)
    candidates = dict(
        enumerate(np.random.default_rng(6).choice([-1.0, 1.0], (1500, 16)))
    )
    with settings(spark, {"spark.reelwise.vectors_per_cell": longest}):
        index = VectorIndex(make_vector_table(spark, candidates))
        target = RecallTarget(depth=1)
        result_df = approximate_search(
            index, make_vector_table(spark, queries), 4, target=target
        )
        assert (
            check_and_measure_recall(result_df, queries, candidates, 4, set()).mean()
            >= 0.95
        )


@pytest.mark.parametrize("tables", ["sample_dir", "medium_dir"])
def test_approximate_recommendations_have_high_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    users, items = (
        brute_force.read_vectors(data_dir, side) for side in ("user", "item")
    )
    candidates = {
        item: items[item] for item in brute_force.eligible(data_dir) if item in items
    }
    rated_pairs = {
        (user, item) for user, item, _ in brute_force.read_valid_ratings(data_dir)
    }
    result_df = recommendations.approx_recommendations(spark, data_dir)
    recalls = check_and_measure_recall(result_df, users, candidates, 25, rated_pairs)
    assert recalls.mean() >= 0.95
    assert (recalls >= 0.5).mean() >= 0.99


def test_approximate_recommendations_are_empty_without_users(spark, empty_dir):
    assert recommendations.approx_recommendations(spark, empty_dir).isEmpty()
