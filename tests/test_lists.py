"""Tests for recommendation lists: rated item exclusion, cold start and JSON export."""

import json
from collections import defaultdict
from pathlib import Path

import pytest
from reelwise.jobs import layout, retraining
from reelwise.operators.recommend import recommend_top_rated
from reelwise.plans import recommendations
from reelwise.plans.inputs import SiteData
from tests.support.comparison import row_multiset, fetch
from tests.support.sessions import physical_plan
from tests.support.tables import RATES_EVERYTHING


def test_excludes_rated_items_only_when_history_is_provided(spark, odd_dir):
    data = SiteData(spark, odd_dir)
    user_df = data.user_vectors.filter(f"user_id = {RATES_EVERYTHING}")
    assert data.recommender.recommend(user_df).count() == 25
    assert data.recommender.recommend(user_df, data.history).isEmpty()


def test_cold_start_recommendations_use_no_python_udfs(spark, odd_dir):
    plan = physical_plan(recommendations.cold_start_recommendations(spark, odd_dir))
    assert "Arrow" not in plan and "Python" not in plan


def test_cold_start_returns_unrated_items_when_nearly_all_are_rated(spark):
    eligible_df = spark.range(3000).selectExpr(
        "id AS item_id",
        "'' AS title",
        "5D - id DIV 2 / 1000 AS avg_rating",
        "25L AS rating_count",
    )
    rated_df = eligible_df.filter("item_id % 700 <> 699").selectExpr(
        "7L AS user_id", "item_id"
    )
    result_df = recommend_top_rated(
        rated_df.select("user_id").distinct(), eligible_df, rated_df, k=3
    )
    assert sorted(row_multiset(result_df, "position", "item_id")) == [
        (1, 699),
        (2, 1399),
        (3, 2099),
    ]


def test_json_export_round_trips_recommendations(spark, odd_dir, store):
    expected = defaultdict(list)
    fields = ("item_id", "title", "prediction", "rating_count")
    ordered_sql = f"{recommendations.RECOMMEND_ALL_USERS_SQL} ORDER BY position"
    for user, _, *entry in fetch(odd_dir, ordered_sql):
        expected[user].append(dict(zip(fields, entry)))

    rows = recommendations.export_recommendations_json(
        spark, odd_dir, store.root
    ).collect()
    assert {row.user_id: json.loads(row.payload) for row in rows} == expected
    for row in rows:
        titles = [entry["title"] for entry in expected[row.user_id]]
        assert row.n_items == len(titles)
        assert row.shown_titles == [
            title and title.removeprefix('"') for title in titles[:10]
        ]

    (output_dir,) = store.latest().folders(layout.RECOMMENDATION_DOCUMENTS)
    json_bytes = b"".join(file.read_bytes() for file in Path(output_dir).glob("*.json"))
    documents = [json.loads(line) for line in json_bytes.splitlines()]
    assert {doc["user_id"]: doc["recommendations"] for doc in documents} == expected
