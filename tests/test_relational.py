"""Tests for joins and rankings on skewed data, where one key accounts for a third of the rows."""

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from reelwise.operators.relational import (
    find_hot_keys,
    skew_aware_join,
    top_k_overall,
    top_k_per_group,
)
from reelwise.runtime import create_local_table
from tests.support.comparison import row_multiset
from tests.support.sessions import physical_plan, settings


@pytest.fixture
def events(spark):
    """Return skewed events where key 1 and the null key each account for a third of the rows."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return spark.range(0, 6000, 1, 24).selectExpr("id", key_expr)


@pytest.fixture
def names(spark):
    """Return a lookup table with a narrower join key type and two rows for the hot key."""
    rows = [
        (1, "again"),
        (None, "nobody"),
        *((key, f"name {key}") for key in range(250)),
    ]
    return create_local_table(spark, rows, "key INT, name STRING")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster_shaped, events, names, how):
    salted_df = skew_aware_join(events, names, "key", how)
    assert "_salt" in physical_plan(salted_df)
    assert row_multiset(salted_df) == row_multiset(events.join(names, "key", how))


def test_salted_join_spreads_hot_keys_across_partitions(
    spark, cluster_shaped, events, names
):
    def get_max_partition_fraction(joined_df):
        partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
        return partition_sizes_df.selectExpr("max(count) / sum(count)").first()[0]

    no_aqe_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_aqe_conf):
        assert get_max_partition_fraction(events.join(names, "key", "left")) > 0.45
        assert (
            get_max_partition_fraction(skew_aware_join(events, names, "key", "left"))
            < 0.15
        )


def test_small_tables_are_broadcast_without_salting(spark, events, names):
    with settings(spark, {"spark.reelwise.hot_key_rows": "40"}):
        plan = physical_plan(skew_aware_join(events, names, "key"))
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_find_hot_keys_returns_only_keys_above_threshold(spark, events):
    assert find_hot_keys(events, ["key"]) == []
    with settings(spark, {"spark.reelwise.hot_key_rows": "1000"}):
        assert len(find_hot_keys(events, ["key"])) == 2
        assert find_hot_keys(events, ["key", "id"]) == []


def test_skew_aware_join_rejects_full_outer_join(events, names):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(events, names, "key", "full")


def test_top_k_per_group_applies_partial_limit_before_shuffle(events):
    top_k_df = top_k_per_group(events, "key", [desc("id")], 2)
    assert "row_number(), 2, Partial" in physical_plan(top_k_df)
    assert sorted(row_multiset(top_k_df.filter("key = 1"), "position", "id")) == [
        (1, 5997),
        (2, 5994),
    ]


def test_top_k_overall_avoids_global_sort(events):
    top_k_df = top_k_overall(events.select("id"), [desc("id")], 2)
    assert "TakeOrderedAndProject" in physical_plan(top_k_df)
    assert sorted(row_multiset(top_k_df)) == [(1, 5999), (2, 5998)]
