"""Tests that batch updates are idempotent and order-independent, and record rejected rows."""

from collections import Counter

import pytest

from reelwise.jobs import layout, updates
from reelwise.operators.ratings import explode_profiles
from reelwise.plans import ratings, requests, sql
from reelwise.plans.inputs import SiteData
from tests.support.comparison import assert_matches_sql, row_multiset

UPDATE_REJECTION_REASONS = [
    "no_item_id",
    "no_rating",
    "no_user_id",
    "rating_not_finite",
]


@pytest.fixture
def data(spark, odd_dir):
    return SiteData(spark, odd_dir)


def read_rejection_reasons(store, table):
    return sorted(row.reason for row in store.latest().read(table).collect())


def test_history_merge_handles_overlapping_out_of_order_batches(store, data, odd_dir):
    for predicate in ("seq >= 250", "seq < 150", "seq >= 100"):
        merged_df = updates.merge_into_history(
            store, data.history, data.updates.filter(predicate)
        )
    assert_matches_sql(merged_df, odd_dir, ratings.UPSERT_RATINGS_SQL)
    assert (
        read_rejection_reasons(store, layout.REJECTED_UPDATES)
        == UPDATE_REJECTION_REASONS
    )


def test_upsert_profiles_is_idempotent(spark, store, odd_dir):
    first_df = ratings.upsert_profiles(spark, odd_dir, store.root)
    second_df = ratings.upsert_profiles(spark, odd_dir, store.root)
    assert set(row_multiset(first_df, "outcome")) == {
        ("added",),
        ("changed",),
        ("kept",),
    }
    assert set(row_multiset(second_df, "outcome")) == {("kept",)}
    columns = "user_id", "item_id", "rating", "seq"
    assert row_multiset(first_df, *columns) == row_multiset(second_df, *columns)


def test_apply_rate_requests_is_idempotent(spark, store, odd_dir):
    for _ in range(2):
        profiles_df = requests.apply_rate_requests(spark, odd_dir, store.root)
    assert_matches_sql(profiles_df, odd_dir, requests.APPLY_RATE_REQUESTS_SQL)
    rejected_sql = f"""
        SELECT request_id, user_id, id_text, rating_text, CASE
            WHEN user_id IS NULL THEN 'no_user_id'
            WHEN {sql.leading_integer("id_text")} IS NULL THEN 'no_item_id'
            WHEN {sql.leading_integer("rating_text")} IS NULL THEN 'no_rating' END AS reason
        FROM api_requests WHERE route = 'rate' AND reason IS NOT NULL"""
    assert_matches_sql(
        store.latest().read(layout.REJECTED_REQUESTS), odd_dir, rejected_sql
    )


def test_item_stats_do_not_double_count_updates(store, data, odd_dir):
    for predicate in ("seq >= 200", "seq < 20", "seq < 300"):
        updates.refresh_item_stats(store, data.history, data.updates.filter(predicate))
    expected_sql = f"""
        WITH {sql.MERGED} SELECT item_id, count(*) AS rating_count, avg(rating) AS avg_rating
        FROM merged GROUP BY item_id"""
    assert_matches_sql(store.latest().read(layout.ITEM_STATS), odd_dir, expected_sql)


def test_conformed_and_rejected_counts_sum_to_input_count(spark, store, data, odd_dir):
    conformed_df = ratings.conform_ratings_schema(spark, odd_dir, store.root)
    rejection_counts = Counter(read_rejection_reasons(store, layout.REJECTED_RATINGS))
    assert sorted(rejection_counts) == ["id_out_of_range", *UPDATE_REJECTION_REASONS]
    assert (
        conformed_df.count() + rejection_counts.total() == data.table("ratings").count()
    )


def test_explode_profiles_converts_ratings_to_history_scale(data):
    scaled_df = explode_profiles(data.table("user_profiles"), scale=0.5).filter(
        "item_id = 20"
    )
    assert sorted(row_multiset(scaled_df)) == [(1004, 20, 1.5), (1004, 20, 4.5)]
