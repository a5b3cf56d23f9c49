"""Single-machine reference implementations of ALS fitting and ranking.

Ratings are lists of (user, item, rating) tuples, and vectors are dictionaries keyed by id.
"""

from collections import defaultdict

import numpy as np
import pytest

from reelwise.plans import sql
from tests.support.comparison import fetch


def read_valid_ratings(data_dir, table="ratings"):
    return fetch(
        data_dir,
        f"SELECT user_id, item_id, rating FROM {table} WHERE {sql.IS_VALID_RATING}",
    )


def read_vectors(data_dir, entity):
    rows = fetch(data_dir, f"SELECT {entity}_id, features FROM {entity}_factors")
    return {key: np.array(features) for key, features in rows}


def eligible(data_dir):
    """Return the title and rating count of each movie eligible for recommendation, keyed by item id."""
    rows = fetch(
        data_dir,
        f"WITH {sql.ELIGIBLE} SELECT item_id, title, rating_count FROM eligible",
    )
    return {item: (title, count) for item, title, count in rows}


def read_latest_updates(data_dir):
    return fetch(
        data_dir, f"WITH {sql.LATEST} SELECT user_id, item_id, rating FROM latest"
    )


def collect_vectors(model):
    """Collect a fitted model's user and item vectors to the driver."""
    return tuple(
        {
            key: np.array(features)
            for key, features in factors_df.select(id_col, "features").collect()
        }
        for factors_df, id_col in ((model.users, "user_id"), (model.items, "item_id"))
    )


def transpose_ratings(ratings):
    return [(item, user, rating) for user, item, rating in ratings]


def solve_vectors(ratings, fixed_factors, regularisation=0.1):
    """Solve a ridge regression for each id in the first column of `ratings`."""
    grouped = defaultdict(list)
    for key, fixed_id, rating in ratings:
        if fixed_id in fixed_factors:
            grouped[key].append((fixed_factors[fixed_id], rating))
    solved = {}
    for key, rows in grouped.items():
        features, targets = (np.array(column) for column in zip(*rows))
        ridge = regularisation * len(rows) * np.eye(features.shape[1])
        solved[key] = np.linalg.solve(
            features.T @ features + ridge, features.T @ targets
        )
    return solved


def run_als(ratings, items, iterations, regularisation=0.1):
    """Yield user and item vectors after each ALS iteration, ignoring items without an initial vector."""
    ratings = [rating for rating in ratings if rating[1] in items]
    for _ in range(iterations):
        users = solve_vectors(ratings, items, regularisation)
        items = solve_vectors(transpose_ratings(ratings), users, regularisation)
        yield users, items


def fit(ratings, rank, regularisation=0.1):
    rng = np.random.default_rng(1)
    item_ids = sorted({item for _, item, _ in ratings})
    initial_factors = {item: rng.normal(size=rank) / rank**0.5 for item in item_ids}
    *_, final_factors = run_als(ratings, initial_factors, 10, regularisation)
    return final_factors


def residuals(ratings, users, items):
    return np.array(
        [r - users[u] @ items[i] for u, i, r in ratings if u in users and i in items]
    )


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def top_k(queries, candidates, k, excluded=frozenset(), decimals=12):
    """Score all non-excluded pairs and return the top k (query, position, candidate, score) rows per query."""
    rows = []
    for query, vector in queries.items():
        scores = {
            c: float(vector @ v)
            for c, v in candidates.items()
            if (query, c) not in excluded
        }
        top_matches = sorted(
            scores.items(), key=lambda kv: (-round(kv[1], decimals), kv[0])
        )[:k]
        rows += [
            (query, position, *match)
            for position, match in enumerate(top_matches, start=1)
        ]
    return rows


def assert_same_ranking(df, expected):
    actual, expected = sorted(map(tuple, df.collect())), sorted(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-8
    )


def assert_same_vectors(actual, expected, tolerance):
    assert actual.keys() == expected.keys()
    assert (
        max(np.abs(actual[key] - expected[key]).max() for key in expected) < tolerance
    )


def assert_fitted_to(model, ratings, regularisation=0.1):
    """Assert that the user or item factors, whichever were solved last, are optimal for exactly these ratings."""
    users, items = collect_vectors(model)
    assert users.keys() == {user for user, _, _ in ratings}
    assert items.keys() == {item for _, item, _ in ratings}
    max_errors = [
        max(np.abs(factors[key] - vector).max() for key, vector in optimal.items())
        for factors, optimal in (
            (users, solve_vectors(ratings, items, regularisation)),
            (items, solve_vectors(transpose_ratings(ratings), users, regularisation)),
        )
    ]
    assert min(max_errors) < 1e-4


def assert_lists_match_model(recommendations, model, data_dir, ratings, user_ids):
    """Assert that each user's recommendations are the model's top eligible movies, excluding pairs in `ratings`."""
    (users, items), eligible_items = collect_vectors(model), eligible(data_dir)
    expected = top_k(
        {user: users[user] for user in user_ids},
        {item: items[item] for item in eligible_items},
        25,
        {(user, item) for user, item, _ in ratings},
    )
    assert expected
    assert_same_ranking(
        recommendations.select("user_id", "position", "item_id", "prediction"), expected
    )
    assert all(
        (row.title, row.rating_count) == eligible_items[row.item_id]
        for row in recommendations.collect()
    )
