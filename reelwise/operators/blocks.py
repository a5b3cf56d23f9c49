"""Partitioning of ratings into bounded blocks, once by user and once by item, for ALS steps.

Ids are assigned to blocks by hash. A hot key, or an item with many ratings per user block, is
*heavy*: its ratings stay distributed over the other side's blocks instead of being grouped in one.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, lit, pmod, xxhash64

from reelwise.kernels.least_squares import arrange, unpack_rating_chunks, wrap_parcels
from reelwise.limits import Limits
from reelwise.runtime import run_concurrently, map_batches, shuffle_partitions
from reelwise.scratch import materialize

_OTHER_SIDE = {"user": "item", "item": "user"}

# To increase parallelism on small inputs, blocks can shrink to this fraction of the full size.
_MIN_BLOCK_FRACTION = 0.01

# Above this many ratings per user block, an item's partial sums are smaller than its users' factors.
_PREAGGREGATION_THRESHOLD = 8

# Up to this many blocks get one task each, even if the session has fewer shuffle partitions.
_OWN_TASKS = 1024


@dataclass(frozen=True)
class BlockedSide:
    """The user or item blocks. `packed` has one row per `block` and is partitioned by it."""

    packed: DataFrame
    n_blocks: int
    partitions: int


class RatingBlocks:
    """The user blocks, item blocks and row count for a set of valid ratings.

    When used as a context manager, it caches both sides for reuse across steps.
    """

    def __init__(self, ratings: DataFrame):
        spark = ratings.sparkSession
        self.n_ratings = ratings.count()

        # Round the block count up to full task waves so that no core idles during the last wave.
        # Any more blocks would only increase the replication of each vector.
        full_blocks = self.n_ratings / Limits.of(spark).ratings_per_block
        cores = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        parallelism = min(int(full_blocks / _MIN_BLOCK_FRACTION) + 1, cores)
        n_blocks = parallelism * max(math.ceil(full_blocks / parallelism), 1)
        heavy_ids, n_offloaded = (
            _find_heavy_ids(ratings, n_blocks) if n_blocks > 1 else ({}, 0)
        )
        # Item blocks have the same target size as user blocks, so offloading ratings saves blocks.
        n_item_blocks = n_blocks - n_blocks * n_offloaded // max(self.n_ratings, 1)
        self.users = _partition_into_blocks(
            _build_block_entries(ratings, heavy_ids, "user"),
            n_blocks,
            n_item_blocks,
            parallelism,
        )
        self.items = _partition_into_blocks(
            _build_block_entries(ratings, heavy_ids, "item"),
            n_item_blocks,
            n_blocks,
            parallelism,
        )

    def __enter__(self) -> "RatingBlocks":
        tables = self.users.packed.persist(), self.items.packed.persist()
        # Spark reuses a cache's partitioning to skip a shuffle only once the cache is populated.
        run_concurrently(tables[0].sparkSession, *(table.count for table in tables))
        return self

    def __exit__(self, *exc_info) -> None:
        self.users.packed.unpersist()
        self.items.packed.unpersist()


def get_block_id(id_column: str, n_blocks: int) -> Column:
    """Hash a user or item id to its block id."""
    return pmod(xxhash64(col(id_column).cast("bigint")), lit(n_blocks)).cast("int")


def _count_ratings(ratings: DataFrame) -> DataFrame:
    """Compute `n_ratings` per `side` ('user' or 'item') and `id` in a single pass."""
    stacked_ids = ratings.selectExpr(
        "stack(2, 'user', bigint(user_id), 'item', bigint(item_id)) AS (side, id)"
    )
    return stacked_ids.groupBy("side", "id").agg(count("*").alias("n_ratings"))


def _find_heavy_ids(
    ratings: DataFrame, n_blocks: int
) -> tuple[dict[str, DataFrame], int]:
    """Find each heavy `id`, for the sides that have any. There are far fewer than ratings per block.

    Also returns a lower bound on the ratings offloaded from the item blocks: those of heavy items,
    minus the equivalent size of the partial sums that replace them, minus any from heavy users.
    """
    limits = Limits.of(ratings.sparkSession)
    hot_threshold = min(
        limits.ratings_per_block // 2,
        max(limits.hot_key_rows, _PREAGGREGATION_THRESHOLD * n_blocks),
    )
    is_popular_item = (
        f"side = 'item' AND n_ratings > {_PREAGGREGATION_THRESHOLD * n_blocks}"
    )
    heavy_counts = materialize(
        _count_ratings(ratings).filter(
            f"n_ratings > {hot_threshold} OR {is_popular_item}"
        )
    )
    totals = heavy_counts.groupBy("side").agg(count("*"), F.sum("n_ratings")).collect()
    stats_by_side = {side: stats for side, *stats in totals}
    (n_users, n_user_ratings), (n_items, n_item_ratings) = (
        stats_by_side.get(side, (0, 0)) for side in _OTHER_SIDE
    )
    n_retained = n_items * _PREAGGREGATION_THRESHOLD * n_blocks + min(
        n_user_ratings, n_users * n_items
    )
    heavy_ids = {
        side: heavy_counts.filter(col("side") == side).select("id")
        for side in stats_by_side
    }
    return heavy_ids, max(n_item_ratings - n_retained, 0)


def _build_block_entries(
    ratings: DataFrame, heavy_ids: dict[str, DataFrame], side: str
) -> DataFrame:
    """Build one side's block entries: ratings keyed by `id` and the other side's `other_id`."""
    other_side = _OTHER_SIDE[side]
    id_columns = f"bigint({side}_id) AS id", f"bigint({other_side}_id) AS other_id"
    measures = (
        "1L AS count",
        "double(rating) AS total",
        "double(rating) * rating AS squares",
    )
    columns = *id_columns, f"{other_side}_heavy IS NOT NULL AS other_heavy", *measures

    flagged = ratings
    for name in _OTHER_SIDE:
        if name in heavy_ids:
            flags = heavy_ids[name].selectExpr(f"id AS {name}_id", f"1 AS {name}_heavy")
            flagged = flagged.join(broadcast(flags), f"{name}_id", "left")
        else:
            flagged = flagged.withColumn(f"{name}_heavy", lit(None))
    entries = flagged.filter(f"{side}_heavy IS NULL").selectExpr(*columns)
    if side not in heavy_ids:
        return entries
    if other_side in heavy_ids:
        # Pre-aggregate pairs of two heavy ids, the only pairs that can have very many duplicates.
        entries = entries.union(
            flagged.filter("user_heavy = item_heavy")
            .selectExpr(*columns)
            .groupBy("id", "other_id", "other_heavy")
            .sum("count", "total", "squares")
        )
    placeholders = heavy_ids[side].selectExpr("id", "0L", "false", "0L", "0D", "0D")
    return entries.union(placeholders)


def _partition_into_blocks(
    entries: DataFrame, n_blocks: int, n_other_blocks: int, parallelism: int
) -> BlockedSide:
    """Partition one side into `n_blocks` blocks that send to the other side's `n_other_blocks`."""
    # Use at least two partitions: with only one, Spark would reshuffle the ratings in every step.
    n_partitions = max(min(n_blocks, max(parallelism, _OWN_TASKS)), 2)
    block_columns = {
        "block": get_block_id("id", n_blocks),
        "other_block": get_block_id("other_id", n_other_blocks),
    }
    with_block_ids = entries.withColumns(block_columns)

    # Unlike `applyInArrow`, an aggregate preserves the partitioning, so blocks are not reshuffled.
    @arrow_udf("binary")
    def pack(chunks: pa.Array) -> bytes:
        return arrange(
            unpack_rating_chunks(pa.table({"parcel": chunks})), n_other_blocks
        )["content"][0].as_py()

    packed = (
        map_batches(
            with_block_ids, wrap_parcels, "block INT, parcel BINARY", merged=True
        )
        .repartitionById(n_partitions, "block")
        .groupBy("block")
        .agg(pack("parcel").alias("content"))
    )
    return BlockedSide(packed, n_blocks, n_partitions)
