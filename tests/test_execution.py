"""Tests for predicate pushdown, column pruning, shuffles and join strategies in physical plans."""

import re

import pytest

from reelwise.jobs import layout, updates
from reelwise.plans import ratings, recommendations, requests, scoring, statistics
from reelwise.plans.inputs import SiteData
from tests.support.sessions import physical_plan, settings


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", physical_plan(df), re.MULTILINE))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = physical_plan(requests.lookup_titles(spark, odd_dir))
    assert "EqualTo(route,title)" in plan
    assert "struct<request_id:bigint,route:string,id_text:string>" in plan
    assert "rated_at" not in physical_plan(statistics.item_stats(spark, odd_dir))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (ratings.split_ratings, 0),
        (ratings.append_ratings, 0),
        (scoring.prediction_errors, 0),
        (scoring.model_rmse, 1),
        (statistics.eligible_items, 1),
    ],
)
def test_queries_avoid_unnecessary_shuffles(spark, odd_dir, query, expected):
    assert count_shuffles(query(spark, odd_dir)) == expected


@pytest.mark.parametrize(
    "query",
    [recommendations.recommendation_exposure],
)
def test_matching_and_ranking_use_only_equi_joins(spark, odd_dir, query):
    assert not re.search("Cartesian|NestedLoop", physical_plan(query(spark, odd_dir)))


def test_reading_history_after_upsert_uses_broadcast_anti_join(spark, odd_dir, store):
    data = SiteData(spark, odd_dir)
    with store.publish() as draft:
        updates.initialize_table(draft, layout.RATING_HISTORY, data.history)
        updates.upsert(draft, layout.RATING_HISTORY, data.updates.filter("seq < 5"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "3k"}):
        plan = physical_plan(store.latest().read(layout.RATING_HISTORY))
    assert "BroadcastHashJoin LeftAnti" in plan
    assert "SortMergeJoin" not in plan
