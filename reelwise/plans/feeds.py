"""Predefined streaming queries over an `inbox` directory that receives fully written files.

Ratings and rating updates arrive as Parquet files. `data_dir` holds the tables that are static
while a stream runs, and `interval` is the trigger interval between micro-batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelwise.plans.inputs import DATASETS, SiteData
from reelwise.sources.files import label_datasets, stream_lines
from reelwise.sources.store import Store
from reelwise.sources.tables import stream_table
from reelwise.streaming import monitoring, ratings, recommendations, words


def latest_ratings(
    store: Store, inbox: str, data_dir: str, interval: str | None
) -> StreamingQuery:
    """Track the latest rating for each user-item pair as updates arrive."""
    return ratings.track_latest_ratings(
        _read_update_stream(store, inbox), store, interval
    )


def upsert_ratings(
    store: Store, inbox: str, data_dir: str, interval: str | None
) -> StreamingQuery:
    """Upsert incoming updates into the stored rating history."""
    history = SiteData(store.spark, data_dir).history
    return ratings.merge_into_history(
        _read_update_stream(store, inbox), store, history, interval
    )


def retrain(
    store: Store, inbox: str, data_dir: str, interval: str | None
) -> StreamingQuery:
    """Retrain after each micro-batch, and republish recommendations for users who sent updates."""
    data = SiteData(store.spark, data_dir)
    updates = _read_update_stream(store, inbox)
    return recommendations.retrain_on_updates(updates, store, data.basis, interval)


def rate_responses(
    store: Store, inbox: str, data_dir: str, interval: str | None
) -> StreamingQuery:
    """Respond to each update with the user's recommendations after retraining; log responses."""
    data = SiteData(store.spark, data_dir)
    updates = _read_update_stream(store, inbox)
    return recommendations.answer_updates(updates, store, data.basis, interval)


def fold_in(
    store: Store, inbox: str, data_dir: str, interval: str | None
) -> StreamingQuery:
    """Refresh updated users' recommendations from the stored item vectors, without retraining."""
    data = SiteData(store.spark, data_dir)
    static_inputs = data.basis, data.item_vectors
    index = recommendations.FoldInIndex(*static_inputs)
    return recommendations.fold_in_updates(
        _read_update_stream(store, inbox), store, index, interval
    )


def score_updates(
    store: Store, inbox: str, data_dir: str, interval: str | None
) -> StreamingQuery:
    """Log each incoming update once, with the stored model's prediction."""
    model = SiteData(store.spark, data_dir).model
    return monitoring.log_scored_updates(
        _read_update_stream(store, inbox), store, model, interval
    )


def monthly_rmse(
    store: Store, inbox: str, data_dir: str, interval: str | None
) -> StreamingQuery:
    """Track the stored model's RMSE and coverage by month as ratings arrive."""
    model = SiteData(store.spark, data_dir).model
    return monitoring.track_monthly_error(
        _read_rating_stream(store, inbox), store, model, interval
    )


def eligible_items(
    store: Store, inbox: str, data_dir: str, interval: str | None
) -> StreamingQuery:
    """Track which movies have enough ratings to be recommended, and when they became eligible."""
    catalog = SiteData(store.spark, data_dir).catalog
    return monitoring.track_eligible_items(
        _read_rating_stream(store, inbox), store, catalog, interval
    )


def rating_files(
    store: Store, inbox: str, data_dir: str, interval: str | None
) -> StreamingQuery:
    """Ingest CSV files from `small` and `complete` under `inbox`, and maintain movie statistics."""
    lines = {name: stream_lines(store.spark, f"{inbox}/{name}") for name in DATASETS}
    return ratings.load_rating_files(label_datasets(lines), store, interval)


def word_counts(
    store: Store, inbox: str, data_dir: str, interval: str | None
) -> StreamingQuery:
    """Maintain running word counts as text files arrive."""
    return words.track_word_counts(stream_lines(store.spark, inbox), store, interval)


def _read_update_stream(store: Store, inbox: str) -> DataFrame:
    return stream_table(store.spark, inbox, "rating_updates")


def _read_rating_stream(store: Store, inbox: str) -> DataFrame:
    return stream_table(store.spark, inbox, "ratings")
