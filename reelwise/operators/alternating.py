"""Alternating least squares (ALS) from initial factors: training, warm starts and fold-in.

Spark's built-in ALS cannot start from stored factors or report its loss, requires 32-bit ids, and
collects all ratings of a user or item in one task. Here the ratings are partitioned once into
bounded blocks, and each step cogroups them with messages from the other side's blocks. Messages
carry the factors that a block needs, plus pre-aggregated sums for ids with very many ratings. The
partitioning affects the result only through floating-point rounding.

The objective follows Zhou et al. (AAIM 2008): squared error, plus each factor vector's squared norm
weighted by its number of ratings.
"""

import logging
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelwise import defaults
from reelwise.kernels.least_squares import (
    keep_block,
    relay_block,
    restore_bundles,
    seed_blocks,
    send_block,
    solve_block,
)
from reelwise.kernels.workers import freeze_worker_gc
from reelwise.operators.blocks import RatingBlocks, BlockedSide, get_block_id
from reelwise.operators.model import FactorModel, get_vector_dimension
from reelwise.operators.relational import skew_aware_join
from reelwise.runtime import fits_broadcast, create_local_table, map_batches
from reelwise.scratch import RollingScratchTables, materialize, shuffles_released

_MESSAGE_SCHEMA = (
    "block INT, source INT, rank INT, seed BIGINT, "
    "ids BINARY, vectors BINARY, heavy_ids BINARY, sums BINARY"
)
_BLOCK_STATE_SCHEMA = "vectors BINARY, outline BINARY"
_SOLUTION_SCHEMA = "id BIGINT, n_ratings BIGINT, features ARRAY<DOUBLE>, squared_error DOUBLE, loss DOUBLE"

# At most this many iterations are recomputed after losing an executor.
_CHECKPOINT_INTERVAL = 3

# Shuffle files are retained until the next checkpoint, so checkpoint before they exceed this size.
_CHECKPOINT_BYTES = 64 * 2**20

_log = logging.getLogger(__name__)


def fold_in(
    ratings: DataFrame,
    item_factors: DataFrame,
    regularisation: float = defaults.REGULARISATION,
) -> DataFrame:
    """Solve for user factors given fixed item factors: `user_id`, `n_ratings` and `features`.

    Ratings of items without factors are ignored.
    """
    solver = ALSSolver(get_vector_dimension(item_factors), regularisation)
    blocks = RatingBlocks(_filter_ratings_by_items(ratings, item_factors))
    return _vectors(
        solver.solve(blocks.users, build_initial_messages(blocks, item_factors)), "user"
    )


def fit_from_item_factors(
    ratings: DataFrame,
    item_factors: DataFrame,
    iterations: int = defaults.ITERATIONS,
    regularisation: float = defaults.REGULARISATION,
) -> FactorModel:
    """Fit a model from initial item factors. Each iteration solves for all users, then all items.

    Ratings of items without initial factors are ignored.
    """
    solver = ALSSolver(get_vector_dimension(item_factors), regularisation)
    with RatingBlocks(_filter_ratings_by_items(ratings, item_factors)) as blocks:
        return solver.fit(
            blocks, build_initial_messages(blocks, item_factors), iterations
        )


def fit_until_converged(
    ratings: DataFrame,
    item_factors: DataFrame,
    tolerance: float = 1e-4,
    max_iterations: int = 30,
    regularisation: float = defaults.REGULARISATION,
) -> tuple[FactorModel, DataFrame]:
    """Like `fit_from_item_factors`, but stop once the relative drop in loss is at most `tolerance`.

    Also returns the training history: `iteration`, `loss` and `rmse`.
    """
    _validate_iterations(max_iterations)
    solver = ALSSolver(get_vector_dimension(item_factors), regularisation)
    checkpoints = RollingScratchTables(keep=2)
    history, previous_loss = [], None
    spark = ratings.sparkSession
    with RatingBlocks(
        _filter_ratings_by_items(ratings, item_factors)
    ) as blocks, shuffles_released(spark):
        for iteration in range(1, max_iterations + 1):
            messages_to_users = build_initial_messages(blocks, item_factors)
            solution = solver.solve(
                blocks.items, solver.relay(blocks.users, messages_to_users)
            )
            item_factors = checkpoints.save(solution.withColumnRenamed("id", "item_id"))
            metrics = item_factors.selectExpr(
                "sum(loss)", "sqrt(sum(squared_error) / sum(n_ratings))"
            )
            loss, rmse = metrics.first()
            if loss is None:
                break
            _log.info("Iteration %d leaves a loss of %.8g", iteration, loss)
            history.append((iteration, loss, rmse))
            if (
                previous_loss is not None
                and previous_loss - loss <= tolerance * previous_loss
            ):
                break
            previous_loss = loss
    user_factors = _vectors(solver.solve(blocks.users, messages_to_users), "user")
    history_df = create_local_table(
        spark, history, "iteration INT, loss DOUBLE, rmse DOUBLE"
    )
    return (
        FactorModel(
            user_factors,
            item_factors.select("item_id", "n_ratings", "features"),
            solver.rank,
        ),
        history_df,
    )


def build_initial_messages(blocks: RatingBlocks, item_factors: DataFrame) -> DataFrame:
    """Build messages for the user blocks from item factors, which must cover every rated item."""
    return _send_factors(blocks.items, item_factors, "item_id")


def build_random_messages(blocks: RatingBlocks, rank: int, seed: int) -> DataFrame:
    """Like `build_initial_messages`, with random factors that depend only on the seed and item."""
    return map_batches(
        blocks.items.packed, partial(seed_blocks, rank=rank, seed=seed), _MESSAGE_SCHEMA
    )


def max_iterations_on_disk(blocks: RatingBlocks, rank: int) -> int:
    """Estimate how many iterations of shuffle files can be kept, assuming one vector per rating."""
    return max(_CHECKPOINT_BYTES // max(8 * rank * blocks.n_ratings, 1), 1)


class ALSSolver:
    """Runs ALS steps for a fixed rank and regularisation."""

    def __init__(self, rank: int, regularisation: float):
        if regularisation <= 0:
            raise ValueError(
                "Without positive regularisation the vectors are not unique"
            )
        self.rank = rank
        self.regularisation = regularisation

    def fit(
        self, blocks: RatingBlocks, messages_to_users: DataFrame, iterations: int
    ) -> FactorModel:
        """Run ALS iterations, starting from the initial messages.

        Intermediate checkpoints save only the item factors and release the earlier shuffle files.
        Large fits checkpoint on every iteration.
        """
        _validate_iterations(iterations)
        checkpoints = RollingScratchTables(keep=1)
        checkpoint_kernel = partial(keep_block, regularisation=self.regularisation)
        interval = min(max_iterations_on_disk(blocks, self.rank), _CHECKPOINT_INTERVAL)
        with shuffles_released(blocks.users.packed.sparkSession):
            for iteration in range(1, iterations):
                messages_to_items = self.relay(blocks.users, messages_to_users)
                if iteration % interval:
                    messages_to_users = self.relay(blocks.items, messages_to_items)
                else:
                    state = checkpoints.save(
                        _apply_block_kernel(
                            blocks.items,
                            messages_to_items,
                            checkpoint_kernel,
                            _BLOCK_STATE_SCHEMA,
                        )
                    )
                    messages_to_users = map_batches(
                        state, restore_bundles, _MESSAGE_SCHEMA
                    )
            user_factors = materialize(
                _vectors(self.solve(blocks.users, messages_to_users), "user")
            )
            checkpoints.clear()
            item_solution = self.solve(
                blocks.items, _send_factors(blocks.users, user_factors, "user_id")
            )
            return FactorModel(
                user_factors, materialize(_vectors(item_solution, "item")), self.rank
            )

    def solve(self, side: BlockedSide, messages: DataFrame) -> DataFrame:
        """Solve for one side's factors, given the messages from the other side."""
        kernel = partial(solve_block, regularisation=self.regularisation)
        return _apply_block_kernel(side, messages, kernel, _SOLUTION_SCHEMA)

    def relay(self, side: BlockedSide, messages: DataFrame) -> DataFrame:
        """Like `solve`, but return the messages for the other side."""
        kernel = partial(relay_block, regularisation=self.regularisation)
        return _apply_block_kernel(side, messages, kernel, _MESSAGE_SCHEMA)


def _send_factors(side: BlockedSide, factors: DataFrame, id_column: str) -> DataFrame:
    block_id = get_block_id(id_column, side.n_blocks).alias("block")
    with_block_ids = factors.select(
        block_id, col(id_column).cast("bigint").alias("id"), "features"
    )
    return _apply_block_kernel(side, with_block_ids, send_block, _MESSAGE_SCHEMA)


def _apply_block_kernel(
    side: BlockedSide,
    inputs: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    def run_kernel(packed: pa.Table, block_inputs: pa.Table) -> pa.Table:
        freeze_worker_gc()
        return kernel(packed, block_inputs) if len(packed) else pa.table({})

    # Co-partition the inputs with the ratings so that only the inputs are shuffled.
    partitioned_inputs = inputs.repartitionById(side.partitions, "block")
    cogrouped = side.packed.groupBy("block").cogroup(
        partitioned_inputs.groupBy("block")
    )
    return cogrouped.applyInArrow(run_kernel, schema)


def _filter_ratings_by_items(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the ratings of `items`. A shuffle join is materialized, as building blocks rereads it."""
    item_ids = items.select("item_id")
    filtered = skew_aware_join(
        ratings.select("user_id", "item_id", "rating"), item_ids, "item_id", "left_semi"
    )
    if fits_broadcast(item_ids):
        return filtered
    with shuffles_released(ratings.sparkSession):
        return materialize(filtered)


def _vectors(solution: DataFrame, side: str) -> DataFrame:
    return solution.selectExpr(f"id AS {side}_id", "n_ratings", "features")


def _validate_iterations(iterations: int) -> None:
    if iterations < 1:
        raise ValueError(f"A fit needs at least one iteration, not {iterations}")
