"""Definitions of the store tables shared by batch and streaming jobs."""

from pyspark.sql import DataFrame

from reelwise.operators.profiles import newest_per_source
from reelwise.operators.ratings import merge_ratings
from reelwise.sources.store import Table, merge_by_aggregation

_RATING_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE"
_SEQUENCED_RATING_SCHEMA = f"{_RATING_SCHEMA}, seq BIGINT"
_REJECTED_LINE_SCHEMA = (
    "dataset STRING, file_name STRING, line_text STRING, reason STRING"
)
_RECOMMENDATION_SCHEMA = (
    "item_id BIGINT, title STRING, prediction DOUBLE, rating_count BIGINT"
)

# Large tables are compacted only after this many appends.
LARGE_TABLE_MAX_PARTS = 1024

# Ingestion output: typed rows, and the lines that failed to parse.
INGESTED_RATINGS = Table(
    "delivered_ratings",
    f"dataset STRING, {_RATING_SCHEMA}",
    max_parts=LARGE_TABLE_MAX_PARTS,
)
INGESTED_TITLES = Table(
    "delivered_titles", "dataset STRING, item_id BIGINT, title STRING"
)
REJECTED_RATING_LINES = Table("rejected_rating_lines", _REJECTED_LINE_SCHEMA)
REJECTED_CATALOG_LINES = Table("rejected_catalog_lines", _REJECTED_LINE_SCHEMA)

# Ratings with ids downcast to 32 bits. Rows that do not fit are quarantined with all their columns.
CONFORMED_RATINGS = Table("narrow_ratings", "user_id INT, item_id INT, rating DOUBLE")
REJECTED_RATINGS = Table("rejected_ratings")

# Ratings with the `seq` of the update that set them, and rejected updates.
RATING_HISTORY = Table(
    "history",
    _SEQUENCED_RATING_SCHEMA,
    merge=merge_ratings,
    max_parts=LARGE_TABLE_MAX_PARTS,
)
LATEST_RATINGS = Table("latest_ratings", _SEQUENCED_RATING_SCHEMA, merge=merge_ratings)
REJECTED_UPDATES = Table(
    "rejected_updates",
    f"{_SEQUENCED_RATING_SCHEMA}, reason STRING",
    merge=merge_by_aggregation(DataFrame.distinct),
)
REJECTED_REQUESTS = Table(
    "rejected_requests",
    "request_id BIGINT, user_id BIGINT, id_text STRING, rating_text STRING, reason STRING",
    merge=merge_by_aggregation(DataFrame.distinct),
)

# The latest update per profile entry and source. Ratings are stored as entered, without scaling.
PROFILES = Table(
    "profiles",
    f"{_SEQUENCED_RATING_SCHEMA}, received_at TIMESTAMP, source STRING",
    merge=merge_by_aggregation(newest_per_source),
)

# One row per movie.
CATALOG = Table("catalog", "item_id BIGINT, title STRING")
ITEM_STATS = Table(
    "item_stats",
    "item_id BIGINT, rating_count BIGINT, avg_rating DOUBLE",
    key=("item_id",),
)

# Model factors in their original precision, and the tuning and holdout metrics.
USER_FACTORS = Table("user_factors")
ITEM_FACTORS = Table("item_factors")
RANK_SCORES = Table("rank_scores")
HOLDOUT_SCORE = Table("holdout_score")

# Per-user recommendations, as rows and as JSON documents. `model_version` is the store version
# whose model generated them, or null if that model is stored externally.
RECOMMENDATIONS = Table(
    "lists",
    f"user_id BIGINT, position INT, {_RECOMMENDATION_SCHEMA}, model_version BIGINT",
    key=("user_id",),
)
RECOMMENDATION_DOCUMENTS = Table(
    "list_documents",
    f"user_id BIGINT, shown_titles ARRAY<STRING>, recommendations ARRAY<STRUCT<{_RECOMMENDATION_SCHEMA}>>",
    format="json",
)
