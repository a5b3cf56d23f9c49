"""Streaming jobs that monitor a fixed model and catalog eligibility as ratings arrive.

Each micro-batch is reduced to a partial aggregate that can be merged with earlier ones in any
order. This runs in regular batch queries, which pre-aggregate hot keys and split skewed joins.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    collect_list,
    count,
    flatten,
    get,
    lit,
    sort_array,
)
from pyspark.sql.streaming import StreamingQuery

from reelwise import defaults
from reelwise.functions.dates import utc_month
from reelwise.jobs import layout
from reelwise.operators.evaluation import error_summary, pooled_errors
from reelwise.operators.model import FactorModel
from reelwise.operators.ratings import filter_valid_ratings
from reelwise.operators.relational import top_k_per_group
from reelwise.operators.statistics import eligible_items
from reelwise.runtime import fits_broadcast
from reelwise.sources.store import DraftVersion, Store, Table, merge_by_aggregation
from reelwise.streaming.sink import publish_batches, unlogged

MONTHLY_ERRORS = Table(
    "monthly_errors",
    "month_start DATE, n_ratings BIGINT, n_scored BIGINT, rmse DOUBLE",
    merge=merge_by_aggregation(
        lambda df: df.groupBy("month_start").agg(*pooled_errors())
    ),
)
SCORED_UPDATES = Table(
    "scored_updates",
    "seq BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, prediction DOUBLE",
    max_parts=layout.LARGE_TABLE_MAX_PARTS,
)
ELIGIBLE_ITEMS = Table(
    "eligible_items",
    "item_id BIGINT, title STRING, rating_count BIGINT, eligible_at TIMESTAMP",
    key=("item_id",),
)


def track_monthly_error(
    ratings: DataFrame, store: Store, model: FactorModel, interval: str | None = None
) -> StreamingQuery:
    """Maintain model coverage and RMSE per UTC month of `rated_at` in `MONTHLY_ERRORS`."""

    def apply_batch(draft: DraftVersion, batch: DataFrame) -> None:
        draft.add(MONTHLY_ERRORS, error_summary(model, batch, "month_start"))

    valid_ratings = filter_valid_ratings(ratings).filter("rated_at IS NOT NULL")
    ratings_with_month = valid_ratings.withColumn("month_start", utc_month("rated_at"))
    return publish_batches(
        ratings_with_month, store, "monthly_errors", apply_batch, interval
    )


def log_scored_updates(
    updates: DataFrame, store: Store, model: FactorModel, interval: str | None = None
) -> StreamingQuery:
    """Append each valid update to `SCORED_UPDATES` exactly once, with the model's prediction."""

    def apply_batch(draft: DraftVersion, batch: DataFrame) -> None:
        new_updates = unlogged(batch, draft, SCORED_UPDATES)
        draft.add(SCORED_UPDATES, model.predict(new_updates, keep_unscored=True))

    return publish_batches(updates, store, "scored_updates", apply_batch, interval)


def track_eligible_items(
    ratings: DataFrame,
    store: Store,
    catalog: DataFrame,
    interval: str | None = None,
    min_ratings: int = defaults.MIN_RATINGS,
) -> StreamingQuery:
    """Upsert movies that reach `min_ratings` into `ELIGIBLE_ITEMS`, with their eligibility time.

    State per movie is bounded: its rating count and its earliest `min_ratings` timestamps.
    """

    def aggregate_support(support: DataFrame, *extra_aggs: Column) -> DataFrame:
        timestamps = sort_array(flatten(collect_list("earliest")))
        return support.groupBy("item_id").agg(
            F.sum("rating_count").alias("rating_count"),
            F.slice(timestamps, 1, min_ratings).alias("earliest"),
            *extra_aggs,
        )

    item_support = Table("item_support", merge=merge_by_aggregation(aggregate_support))

    def update_support(draft: DraftVersion, summary: DataFrame) -> DataFrame:
        """Store a batch's summary and return the cumulative state of the movies in that batch."""
        if not draft.has(item_support):
            return draft.add(item_support, summary)
        existing = draft.read(replace(item_support, merge=None))
        added = draft.add(item_support, summary)
        # The semi join only reduces shuffling if broadcast. Otherwise, rely on the `touched` flag.
        if fits_broadcast(item_ids := added.select("item_id")):
            existing = existing.join(item_ids, "item_id", "left_semi")
        flagged = added.withColumn("touched", lit(True))
        combined = existing.unionByName(flagged, allowMissingColumns=True)
        return (
            aggregate_support(combined, bool_or("touched").alias("touched"))
            .filter("touched")
            .drop("touched")
        )

    def apply_batch(draft: DraftVersion, batch: DataFrame) -> None:
        counts = batch.groupBy("item_id").agg(count("*").alias("rating_count"))
        first_k = top_k_per_group(
            batch, "item_id", [asc_nulls_last("rated_at")], min_ratings
        )
        earliest = sort_array(collect_list("rated_at")).alias("earliest")
        timestamps = first_k.groupBy("item_id").agg(earliest)
        support = update_support(draft, counts.join(timestamps, "item_id"))
        stats = support.withColumn("eligible_at", get("earliest", min_ratings - 1))
        draft.add(
            ELIGIBLE_ITEMS, eligible_items(stats.drop("earliest"), catalog, min_ratings)
        )

    rating_events = filter_valid_ratings(ratings).select("item_id", "rated_at")
    return publish_batches(
        rating_events, store, "eligible_items", apply_batch, interval
    )
