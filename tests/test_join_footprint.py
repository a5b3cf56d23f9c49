"""Tests for shuffles in recommendations, searches and statistics with auto-broadcast joins disabled."""

import gzip
import json
import re

import numpy as np
import pytest
from reelwise.kernels.arrays import to_norms_and_directions
from reelwise.operators.nearest import find_cosine_neighbours
from reelwise.operators.recommend import Recommender, get_rated_pairs
from reelwise.operators.requests import answer_list_requests
from reelwise.operators.statistics import compute_user_stats
from reelwise.plans.recommendations import export_recommendations_json
from reelwise.runtime import create_local_table
from tests.support.comparison import row_multiset
from tests.support.sessions import physical_plan, settings, shuffles_left


@pytest.fixture(autouse=True)
def large_tables(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(
    "limit", ["100", "10"], ids=["few movies", "few listed movies"]
)
def test_title_join_does_not_shuffle_recommendations(spark, limit):
    movies_df = spark.range(50).selectExpr(
        "id item_id", "string(id) title", "array(id / 2) features"
    )
    recommender = Recommender(movies_df, movies_df.drop("features"))
    ranked_df = spark.range(200).selectExpr("id AS user_id", "id % 5 AS item_id")
    with settings(spark, {"spark.reelwise.broadcast_vectors": limit}):
        enriched_df = recommender.describe(ranked_df, "title")
    assert "hashpartitioning" not in physical_plan(enriched_df)
    assert sorted(row_multiset(enriched_df, "user_id", "title")) == [
        (n, str(n % 5)) for n in range(200)
    ]


@pytest.fixture
def searched(spark):
    """Return search queries (each digit plus an unmatched term) and 20,000 titles of 32 hex digits."""
    searches_df = spark.range(11).selectExpr(
        "id user_id", "if(id < 10, string(id), 'z') search_text"
    )
    return searches_df, spark.range(20_000).selectExpr(
        "id AS item_id", "md5(string(id)) AS title"
    )


@pytest.mark.parametrize("limit", ["1000", "250"], ids=["broadcast", "in cells"])
def test_cosine_neighbours_are_exact_and_cogroup_only_above_broadcast_limit(
    spark, limit
):
    _, vectors = to_norms_and_directions(
        np.random.default_rng(0).normal(0.3, 1, (600, 12))
    )
    vectors_df = create_local_table(
        spark, list(enumerate(vectors.tolist())), "id BIGINT, v ARRAY<DOUBLE>"
    )
    with settings(spark, {"spark.reelwise.broadcast_vectors": limit}):
        neighbours_df = find_cosine_neighbours(vectors_df, vectors_df, 3)
    assert ("CoGroups" in physical_plan(neighbours_df)) == (limit == "250")
    matches = [
        match
        for *_, match in sorted(
            row_multiset(neighbours_df, "query_id", "position", "match_id")
        )
    ]
    assert matches == np.argsort(-vectors @ vectors.T)[:, 1:4].ravel().tolist()


def test_serving_does_not_shuffle_unrequested_recommendations(spark):
    recommendations_df = spark.range(200_000).selectExpr(
        "id DIV 2 AS user_id", "xxhash64(id) AS item_id"
    )
    requests_df = spark.range(10).selectExpr(
        "id AS request_id", "int(nullif(id % 5, 0)) AS user_id"
    )
    with shuffles_left(spark) as remaining_shuffles:
        responses_df = answer_list_requests(requests_df, recommendations_df)
        assert len(responses_df.collect()) == 16
    assert sum(remaining_shuffles.values()) < 20_000


def test_user_stats_partition_count_scales_with_input_size(spark, monkeypatch):
    ratings_df = spark.range(2000).selectExpr(
        "if(id < 1000, -1, id DIV 4) AS user_id",
        "id % 2 AS item_id",
        "id % 2 + 1D AS rating",
    )
    monkeypatch.setattr("reelwise.operators.statistics._PAIRS_PER_TASK", 100)
    with settings(spark, {"spark.reelwise.hot_key_rows": "40"}):
        stats_df = compute_user_stats(ratings_df)
    assert stats_df.rdd.getNumPartitions() >= 20
    expected = [
        (-1, 1000, 2, 1.5, 1.5),
        *((user, 4, 2, 1.5, 1.5) for user in range(250, 500)),
    ]
    assert sorted(map(tuple, stats_df.collect())) == expected


def test_get_rated_pairs_does_not_shuffle_full_history(spark):
    history_df = spark.range(200_000).selectExpr(
        "id DIV 2 AS user_id", "xxhash64(id) AS item_id"
    )
    with shuffles_left(spark) as remaining_shuffles:
        rated_df = get_rated_pairs(spark.range(10).toDF("user_id"), history_df)
        assert sorted(rated_df.collect()) == sorted(
            history_df.filter("user_id < 10").collect()
        )
    assert sum(remaining_shuffles.values()) < 20_000
