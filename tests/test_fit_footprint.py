"""Tests for shuffle volume and shuffle file cleanup during ALS training."""

import threading

import numpy as np
import pyarrow as pa
import pytest
from reelwise.kernels.least_squares import (
    Block,
    unpack_rating_chunks,
    random_vectors,
    wrap_parcels,
)
from reelwise.operators import alternating
from reelwise.operators.blocks import RatingBlocks
from reelwise.scratch import RollingScratchTables, shuffles_released
from tests.support import brute_force
from tests.support.sessions import physical_plan, settings, shuffles_left

# One shuffle to count the ratings, plus three per side: two to build the blocks and one to cache them.
SETUP_SHUFFLES = 7


@pytest.fixture
def ratings(spark):
    """Return ten ratings for each of 2,000 users, spread across 20 movies."""
    return spark.range(20_000).selectExpr(
        "id DIV 10 AS user_id",
        "pmod(xxhash64(id), 20) AS item_id",
        "id % 7 / 2 + 1 AS rating",
    )


@pytest.fixture
def items(spark):
    return spark.range(20).selectExpr("id AS item_id", "array(1D, id / 20) AS features")


def test_fit_cleans_up_iteration_shuffles(spark, ratings, items):
    with RatingBlocks(ratings) as blocks, shuffles_left(spark) as remaining_shuffles:
        alternating.ALSSolver(2, 0.1).fit(
            blocks, alternating.build_initial_messages(blocks, items), 3
        )
        spark.range(1).collect()
    assert not remaining_shuffles


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    first_context = shuffles_released(spark)
    first_context.__enter__()
    with shuffles_released(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key) == "false"


def test_hot_items_receive_partial_sums_instead_of_user_factors(spark, ratings):
    with settings(spark, {"spark.reelwise.ratings_per_block": "5000"}):
        blocks = RatingBlocks(ratings)
    messages_df = alternating.ALSSolver(8, 0.1).relay(
        blocks.users, alternating.build_random_messages(blocks, 8, 5)
    )
    user_factor_bytes = np.zeros((2000, 8)).nbytes
    assert messages_df.toArrow().nbytes < user_factor_bytes / 2


def test_rating_chunks_round_trip_values_that_cannot_be_downcast():
    narrow_batch = pa.record_batch({"block": [0], "id": [-3], "total": [0.5]})
    wide_batch = pa.record_batch(
        {"block": [0, 0], "id": [2**40, 200], "total": [0.1, 1e300]}
    )
    chunks = pa.Table.from_batches(
        [*wrap_parcels(narrow_batch), *wrap_parcels(wide_batch)]
    )
    assert (
        unpack_rating_chunks(chunks).to_pylist()
        == narrow_batch.to_pylist() + wide_batch.to_pylist()
    )


def test_block_partitioning_preserves_double_precision(spark, ratings, items):
    baseline_model = alternating.fit_from_item_factors(ratings, items, iterations=2)
    with settings(spark, {"spark.reelwise.ratings_per_block": "5000"}):
        partitioned_model = alternating.fit_from_item_factors(
            ratings, items, iterations=2
        )
    for factor_pair in zip(
        brute_force.collect_vectors(partitioned_model),
        brute_force.collect_vectors(baseline_model),
    ):
        brute_force.assert_same_vectors(*factor_pair, 1e-12)


def test_warm_start_cleans_up_join_and_iteration_shuffles(spark, ratings, items):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with shuffles_left(spark) as remaining_shuffles:
            alternating.fit_from_item_factors(
                ratings, items, iterations=3
            ).items.collect()
    assert len(remaining_shuffles) <= SETUP_SHUFFLES


def test_extra_shuffle_partitions_do_not_increase_block_count(spark, ratings):
    conf = {
        "spark.sql.shuffle.partitions": "200",
        "spark.reelwise.ratings_per_block": "10000",
    }
    with settings(spark, conf):
        assert (
            RatingBlocks(ratings).users.n_blocks
            == spark.sparkContext.defaultParallelism
        )


def test_fit_until_converged_cleans_up_iteration_shuffles(spark, ratings, items):
    with shuffles_left(spark) as remaining_shuffles:
        model, _ = alternating.fit_until_converged(
            ratings, items, tolerance=0, max_iterations=3
        )
        model.items.collect()
    assert len(remaining_shuffles) <= SETUP_SHUFFLES


def test_large_fit_checkpoints_every_iteration_without_changing_factors(
    spark, ratings, items, monkeypatch
):
    plans = []
    original_save = RollingScratchTables.save

    def save_spy(tables, df):
        plans.append(physical_plan(df).partition("\n\n")[0])
        return original_save(tables, df)

    solver = alternating.ALSSolver(2, 0.1)
    conf = {"spark.reelwise.ratings_per_block": "5000"}
    with settings(spark, conf), RatingBlocks(ratings) as blocks:
        small_model = solver.fit(
            blocks, alternating.build_initial_messages(blocks, items), 3
        )
        monkeypatch.setattr(RollingScratchTables, "save", save_spy)
        blocks.n_ratings = 50_000_000
        large_model = solver.fit(
            blocks, alternating.build_initial_messages(blocks, items), 3
        )
    assert [plan.count("FlatMapCoGroupsInArrow") for plan in plans] == [3, 2]
    for factor_pair in zip(
        brute_force.collect_vectors(large_model),
        brute_force.collect_vectors(small_model),
    ):
        brute_force.assert_same_vectors(*factor_pair, 1e-15)


def test_building_blocks_shuffles_ratings_once(spark, ratings):
    with settings(spark, {"spark.reelwise.ratings_per_block": "5000"}):
        packed_df = RatingBlocks(ratings).users.packed
    with shuffles_left(spark) as remaining_shuffles:
        assert sorted(row.block for row in packed_df.collect()) == [0, 1, 2, 3]
    assert len(remaining_shuffles) == 1


def test_item_block_count_excludes_preaggregated_ratings(spark):
    ratings_df = spark.range(20_000).selectExpr(
        "id DIV 10 AS user_id",
        "if(id % 10 < 6, id % 10, id) AS item_id",
        "id % 7 / 2 AS rating",
    )
    with settings(spark, {"spark.reelwise.ratings_per_block": "5000"}):
        blocks = RatingBlocks(ratings_df)
    assert (blocks.users.n_blocks, blocks.items.n_blocks) == (4, 2)
    packed = blocks.items.packed.toArrow()
    block_sizes = [
        Block.load(packed[row : row + 1]).held.sizes.sum() for row in range(len(packed))
    ]
    assert sum(block_sizes) == 8000 and max(block_sizes) <= 5000


def test_random_initial_factors_are_generated_in_consuming_tasks(spark):
    ratings_df = spark.range(5000).selectExpr(
        "id % 50 user_id", "id - 9 item_id", "id / 999 rating"
    )
    blocks = RatingBlocks(ratings_df)
    ids = np.arange(5000) - 9
    messages_df = alternating.build_random_messages(blocks, 8, 5)
    initial_factors = random_vectors(ids, 8, 5)
    assert messages_df.toArrow().nbytes < initial_factors.nbytes / 8
    factor_rows = (
        alternating.ALSSolver(8, 0.1).solve(blocks.users, messages_df).collect()
    )
    expected = brute_force.solve_vectors(
        ratings_df.collect(), dict(zip(ids.tolist(), initial_factors))
    )
    brute_force.assert_same_vectors(
        {row.id: row.features for row in factor_rows}, expected, 1e-10
    )
