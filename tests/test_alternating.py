"""Tests for ALS fold-in, warm starts and convergence against a single-node reference implementation."""

import numpy as np
import pytest
from reelwise.kernels.least_squares import Block
from reelwise.operators.alternating import (
    ALSSolver,
    fit_until_converged,
    build_initial_messages,
    fold_in,
    fit_from_item_factors,
)
from reelwise.operators.blocks import RatingBlocks
from reelwise.plans.inputs import SiteData
from tests.support import brute_force
from tests.support.sessions import physical_plan


def expected_losses(ratings, initial_factors, iterations):
    training_ratings = [rating for rating in ratings if rating[1] in initial_factors]
    for users, items in brute_force.run_als(
        training_ratings, initial_factors, iterations
    ):
        residuals = brute_force.residuals(training_ratings, users, items)
        l2_penalty = sum(
            users[user] @ users[user] + items[item] @ items[item]
            for user, item, _ in training_ratings
        )
        yield residuals @ residuals + 0.1 * l2_penalty, brute_force.rmse(residuals)


def test_splitting_hot_keys_preserves_factors_and_loss(spark, odd_dir, cluster_shaped):
    ratings = brute_force.read_valid_ratings(odd_dir)
    initial_factors = brute_force.read_vectors(odd_dir, "item")
    data = SiteData(spark, odd_dir)
    model, loss_df = fit_until_converged(
        data.history, data.item_vectors, max_iterations=2
    )
    *_, expected_factors = brute_force.run_als(ratings, initial_factors, 2)
    for actual, expected in zip(brute_force.collect_vectors(model), expected_factors):
        brute_force.assert_same_vectors(actual, expected, 1e-9)
    np.testing.assert_allclose(
        np.array(loss_df.collect())[:, 1:],
        list(expected_losses(ratings, initial_factors, 2)),
    )


def test_block_sizes_stay_bounded_under_skew(spark, cluster_shaped):
    ratings_df = spark.range(12_000).selectExpr(
        "if(id % 6 < 3, 0, id) AS user_id",
        "if(id % 6 BETWEEN 1 AND 3, 0, id) AS item_id",
        "3D AS rating",
    )
    blocks = RatingBlocks(ratings_df)
    packed_tables = (side.packed.toArrow() for side in (blocks.users, blocks.items))
    blocks_by_side = [
        [Block.load(table[row : row + 1]) for row in range(len(table))]
        for table in packed_tables
    ]
    for side_blocks, other_blocks in (blocks_by_side, blocks_by_side[::-1]):
        assert max(block.held.sizes.sum() for block in side_blocks) < 2 * 500
        preaggregated_count = sum(block.lent.counts.sum() for block in other_blocks)
        assert (
            sum(block.held.counts.sum() for block in side_blocks) + preaggregated_count
            == 12_000
        )


def test_als_step_does_not_shuffle_ratings(spark, odd_dir):
    data = SiteData(spark, odd_dir)
    with RatingBlocks(
        data.history.join(data.item_vectors, "item_id", "left_semi")
    ) as blocks:
        messages_df = build_initial_messages(blocks, data.item_vectors).checkpoint()
        plan = physical_plan(ALSSolver(12, 0.1).relay(blocks.users, messages_df))
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


def test_fit_is_correct_after_cache_is_cleared(spark, odd_dir):
    data = SiteData(spark, odd_dir)
    with RatingBlocks(
        data.history.join(data.item_vectors, "item_id", "left_semi")
    ) as blocks:
        spark.catalog.clearCache()
        model = ALSSolver(12, 0.1).fit(
            blocks, build_initial_messages(blocks, data.item_vectors), iterations=1
        )
    ratings = brute_force.read_valid_ratings(odd_dir)
    initial_factors = brute_force.read_vectors(odd_dir, "item")
    ((_, expected_item_factors),) = brute_force.run_als(ratings, initial_factors, 1)
    brute_force.assert_same_vectors(
        brute_force.collect_vectors(model)[1], expected_item_factors, 1e-9
    )


def test_rejects_invalid_hyperparameters(spark, empty_dir):
    data = SiteData(spark, empty_dir)
    with pytest.raises(ValueError, match="regularisation"):
        fold_in(data.history, data.item_vectors, regularisation=0)
    with pytest.raises(ValueError, match="iteration"):
        fit_from_item_factors(data.history, data.item_vectors, iterations=0)
