"""Streaming jobs that maintain rating tables from incoming updates and files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelwise.jobs import layout
from reelwise.jobs.ingest import RATINGS_INGEST_SPEC
from reelwise.jobs.updates import initialize_table, upsert
from reelwise.operators.ratings import latest_ratings
from reelwise.sources.store import DraftVersion, Store, Table, merge_by_aggregation
from reelwise.streaming.sink import publish_batches


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("dataset", "item_id").agg(
        F.sum("rating_count").alias("rating_count"),
        (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating"),
        F.sum("rating_sum").alias("rating_sum"),
    )


DELIVERED_STATS = Table(
    "delivered_stats",
    "dataset STRING, item_id BIGINT, rating_count BIGINT, avg_rating DOUBLE, rating_sum DOUBLE",
    merge=merge_by_aggregation(_aggregate_totals),
)


def track_latest_ratings(
    updates: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest rating for each user-item pair in `LATEST_RATINGS`.

    The state store holds one rating per pair, and each micro-batch writes only the updated pairs.
    """

    def apply_batch(draft: DraftVersion, batch: DataFrame) -> None:
        draft.add(layout.LATEST_RATINGS, batch)

    latest = latest_ratings(updates)
    return publish_batches(
        latest, store, "latest_ratings", apply_batch, interval, "update"
    )


def merge_into_history(
    updates: DataFrame, store: Store, ratings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert updates into `RATING_HISTORY`, initializing it from the valid `ratings` if missing.

    Each micro-batch writes only its own rows, regardless of the size of the history.
    """
    if not store.latest().has(layout.RATING_HISTORY):
        with store.publish() as initial_draft:
            initialize_table(initial_draft, layout.RATING_HISTORY, ratings)

    def apply_batch(draft: DraftVersion, batch: DataFrame) -> None:
        upsert(draft, layout.RATING_HISTORY, batch)

    return publish_batches(updates, store, "history", apply_batch, interval)


def load_rating_files(
    lines: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append incoming files to `INGESTED_RATINGS` and update `DELIVERED_STATS`.

    `lines` comes from `stream_lines` and `label_datasets`. Malformed lines are quarantined.
    """

    def apply_batch(draft: DraftVersion, batch: DataFrame) -> None:
        accepted = RATINGS_INGEST_SPEC.load(batch, draft.add)
        row_totals = accepted.selectExpr(
            "*", "1L AS rating_count", "rating AS rating_sum"
        )
        draft.add(DELIVERED_STATS, _aggregate_totals(row_totals))

    return publish_batches(lines, store, "rating_files", apply_batch, interval)
