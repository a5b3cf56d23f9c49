"""Tests for per-task linear algebra kernels against brute force, on generated inputs with many ties."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from reelwise.kernels.arrays import lists, to_matrix, to_norms_and_directions
from reelwise.kernels.directions import nearest_axes, promising_cones
from reelwise.kernels.least_squares import arrange, send_block, solve_block
from reelwise.kernels.scoring import best_matches, shelve
from tests.support import brute_force

rngs = st.integers(0, 2**32 - 1).map(np.random.default_rng)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)


def random_integer_vectors(rng, count, rank):
    """Generate vectors of small integers so that dot products are exact and often tie."""
    vectors = rng.integers(-3, 5, (count, rank)).astype(float)
    vectors[rng.random(count) < 0.1] = 0
    vectors[rng.random(count) < rng.choice([0, 0.5])] = 4
    return vectors


def matches(queries, ids, candidates, exclusions, k, decimals=None):
    index = shelve(pa.table({"match_id": ids, "vector": lists(candidates)}))
    query_batch = pa.record_batch(
        {
            "query_id": np.arange(len(queries)),
            "vector": lists(queries),
            "floor": np.full(len(queries), -np.inf),
            "skip": pa.array(exclusions, pa.list_(pa.int64())),
        }
    )
    result_rows = pa.Table.from_batches(
        best_matches(query_batch, index, k, decimals)
    ).to_pylist()
    return [
        (row["query_id"], position, *match)
        for row in result_rows
        for position, match in enumerate(zip(row["match_ids"], row["scores"]), start=1)
    ]


@deterministic_settings
@given(
    rngs,
    st.sampled_from([0, 1, 30, 3500]),
    st.integers(1, 6),
    st.sampled_from([1, 25, 1200]),
)
def test_best_matches_equal_brute_force_top_k(rng, size, rank, k):
    ids = rng.permutation(size) * 2**33 - 2**40
    queries = random_integer_vectors(rng, 12, rank)
    candidates = random_integer_vectors(rng, size, rank)
    exclusion_rates = rng.choice([0, 0.01, 0.9, 1], len(queries))
    exclusions = [
        list(ids[rng.random(size) < rate]) or None for rate in exclusion_rates
    ]
    excluded_pairs = {
        (query, candidate)
        for query, skip_ids in enumerate(exclusions)
        for candidate in skip_ids or []
    }
    expected = brute_force.top_k(
        dict(enumerate(queries)), dict(zip(ids, candidates)), k, excluded_pairs
    )
    assert matches(queries, ids, candidates, exclusions, k) == expected


@pytest.mark.parametrize("scale", [1e-60, 1, 1e60])
def test_ranks_scores_beyond_float32_precision_and_range(scale):
    ids = np.random.default_rng(0).permutation(3000)
    candidates = np.c_[1 + ids * 1e-12, np.zeros(3000)] * scale
    actual = matches(
        np.array([[scale, 0], [-scale, 0]]), ids, candidates, [None, None], 3
    )
    assert [match for _, _, match, _ in actual] == [2999, 2998, 2997, 0, 1, 2]


def test_scores_equal_after_rounding_are_tied():
    candidates = np.array(
        [[0.99999999996], [1.00000000004], [1.000000002], [0.999999998]]
    )
    actual = matches(np.ones((1, 1)), np.arange(4), candidates, [None], 3, decimals=9)
    assert [(match, score) for _, _, match, score in actual] == [
        (2, 1.000000002),
        (0, 0.99999999996),
        (1, 1.00000000004),
    ]


@deterministic_settings
@given(rngs, st.integers(1, 5))
def test_cone_pruning_keeps_all_candidates_meeting_score_threshold(rng, rank):
    queries = random_integer_vectors(rng, 20, rank)
    candidates = random_integer_vectors(rng, 200, rank)
    axes = to_norms_and_directions(candidates[:12])[1]
    candidate_columns = {
        "id": range(200),
        "vector": lists(candidates),
        "n_axes": rng.integers(6, 13, 200),
    }
    assignments = pa.Table.from_batches(
        nearest_axes(pa.record_batch(candidate_columns), axes)
    )
    cones = assignments.group_by("axis").aggregate(
        [("angle", "max"), ("length", "max"), ("id", "min")]
    )
    cones = cones.rename_columns(["axis", "width", "longest", "lowest"])
    scores = queries @ candidates.T
    thresholds = np.sort(scores)[:, -5]
    query_batch = pa.record_batch(
        {"vector": lists(queries), "floor": thresholds, "floor_id": [200] * 20}
    )
    (routed_batch,) = promising_cones(
        query_batch, axes, cones.append_column("cone", cones["axis"]), None
    )
    for query_scores, threshold, selected_cones in zip(
        scores, thresholds, routed_batch["cones"].to_pylist()
    ):
        assert set(np.asarray(assignments["axis"])[query_scores >= threshold]) <= set(
            selected_cones
        )


def make_single_block(ratings, hot_ids, other_hot_ids):
    """Build one block for an entire ALS side. Hot IDs keep only ratings whose counterpart is also hot."""
    local_ratings = [
        rating
        for rating in ratings
        if rating[0] not in hot_ids or rating[1] in other_hot_ids
    ]
    rows = [
        (own_id, other_id, other_id in other_hot_ids, 2, 2 * r, 2 * r * r)
        for own_id, other_id, r in local_ratings
    ]
    rows += [(own_id, 0, False, 0, 0.0, 0.0) for own_id in hot_ids]
    columns = (
        "id",
        "other_id",
        "other_heavy",
        "count",
        "total",
        "squares",
        "block",
        "other_block",
    )
    return arrange(
        pa.Table.from_pylist([dict(zip(columns, (*row, 0, 0))) for row in rows]), 1
    )


@deterministic_settings
@given(
    rngs, st.integers(1, 12), st.sets(st.integers(0, 6)), st.sets(st.integers(0, 29))
)
def test_solve_block_matches_ridge_solution_regardless_of_hot_keys(
    rng, rank, hot_users, hot_items
):
    item_factors = dict(enumerate(random_integer_vectors(rng, 30, rank) / 4))
    items_by_user = [
        rng.choice(30, size) for size in (1, 1, 2, rank, rank + 1, 25, 5000)
    ]
    ratings = [
        (user, item, float(rng.integers(1, 11)))
        for user in range(7)
        for item in items_by_user[user]
    ]
    user_block = make_single_block(ratings, hot_users, hot_items)
    item_block = make_single_block(
        [(item, user, r) for user, item, r in ratings], hot_items, hot_users
    )
    messages = send_block(
        item_block,
        pa.table({"id": list(item_factors), "features": list(item_factors.values())}),
    )
    actual = solve_block(user_block, messages, 0.1)

    expected = brute_force.solve_vectors(ratings * 2, item_factors)
    squared_error = np.square(
        brute_force.residuals(ratings * 2, expected, item_factors)
    ).sum()
    np.testing.assert_allclose(
        to_matrix(actual["features"]), list(expected.values()), atol=1e-10
    )
    assert np.asarray(actual["squared_error"]).sum() == pytest.approx(squared_error)
    assert actual["n_ratings"].to_pylist() == [
        2 * len(items) for items in items_by_user
    ]


def test_kernels_unpickle_without_package_installed():
    pickled_kernels = cloudpickle.dumps(
        [best_matches, shelve, promising_cones, arrange, solve_block]
    )
    script = "import pickle, sys; sys.modules['reelwise'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_kernels, check=True, timeout=120
    )
