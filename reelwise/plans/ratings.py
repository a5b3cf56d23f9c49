"""Queries that prepare ratings for training and apply rating updates."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import ingest, profiles, updates
from reelwise.operators.ratings import RATING_COLUMNS, append_profiles, explode_profiles
from reelwise.operators.splits import holdout_label, tuning_label
from reelwise.plans import sql
from reelwise.plans.inputs import SiteData
from reelwise.sources.store import Store


def conform_ratings_schema(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the ratings with 32-bit ids, and quarantine nonconforming rows."""
    ratings = SiteData(spark, data_dir).table("ratings")
    return ingest.conform_ratings(Store(spark, store_dir), ratings)


CONFORM_RATINGS_SCHEMA_SQL = f"""
SELECT * FROM (
    SELECT TRY_CAST(user_id AS INT) AS user_id, TRY_CAST(item_id AS INT) AS item_id, rating
    FROM ratings
) WHERE {sql.IS_VALID_RATING}
"""


def profile_to_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode user profiles into one rating row per entry."""
    return explode_profiles(SiteData(spark, data_dir).table("user_profiles"))


PROFILE_TO_RATINGS_SQL = f"""
SELECT * FROM (SELECT user_id, unnest(entries, recursive := true) FROM user_profiles)
WHERE {sql.IS_VALID_RATING}
"""


def append_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rating history and new users' profiles into a training set, keeping duplicates."""
    data = SiteData(spark, data_dir)
    return append_profiles(data.history, data.newcomers)


APPEND_RATINGS_SQL = f"""
WITH {sql.HISTORY}, {sql.NEWCOMERS}
SELECT user_id, item_id, rating, false AS from_profile FROM history
UNION ALL SELECT user_id, item_id, rating, true FROM newcomers
"""


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating with its tuning split and holdout split assignments."""
    ratings = SiteData(spark, data_dir).history.select(RATING_COLUMNS)
    return ratings.withColumns(
        {"tuning_split": tuning_label(), "holdout_split": holdout_label()}
    )


def upsert_ratings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the latest update for each user-item pair into the stored rating history."""
    data = SiteData(spark, data_dir)
    return updates.merge_into_history(
        Store(spark, store_dir), data.history, data.updates
    )


UPSERT_RATINGS_SQL = f"WITH {sql.MERGED} SELECT * FROM merged"


def upsert_profiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert rating updates into the stored profiles, and report the outcome for each entry."""
    data = SiteData(spark, data_dir)
    return profiles.update_profiles(
        Store(spark, store_dir), data.newcomers, data.updates
    )


UPSERT_PROFILES_SQL = f"""
WITH {sql.NEWCOMERS}, {sql.LATEST}
SELECT user_id, item_id, n.rating AS old_rating, coalesce(l.rating, n.rating) AS rating, seq,
    CASE WHEN n.rating IS NULL THEN 'added' WHEN l.rating <> n.rating THEN 'changed' ELSE 'kept' END
        AS outcome
FROM newcomers n FULL JOIN latest l USING (user_id, item_id)
"""


def refresh_item_stats(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh stored statistics for movies with updated ratings, and flag newly eligible ones."""
    data = SiteData(spark, data_dir)
    return updates.refresh_item_stats(
        Store(spark, store_dir), data.history, data.updates
    )


REFRESH_ITEM_STATS_SQL = f"""
WITH {sql.MERGED},
earlier AS (SELECT item_id, count(*) AS n, avg(rating) AS mean FROM history GROUP BY item_id),
later AS (SELECT item_id, count(*) AS n, avg(rating) AS mean FROM merged GROUP BY item_id)
SELECT item_id, coalesce(earlier.n, 0) AS old_count, later.n AS new_count,
    earlier.mean AS old_avg, later.mean AS new_avg,
    old_count < 25 AND new_count >= 25 AS newly_eligible
FROM later SEMI JOIN latest USING (item_id) LEFT JOIN earlier USING (item_id)
"""
