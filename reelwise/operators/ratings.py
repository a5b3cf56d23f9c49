"""Validate, combine and upsert ratings tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    when,
)

from reelwise import defaults
from reelwise.functions.numbers import is_finite
from reelwise.operators.relational import skew_aware_join
from reelwise.runtime import create_local_table
from reelwise.scratch import materialize

PAIR = ["user_id", "item_id"]
RATING_COLUMNS = [*PAIR, "rating"]

# Ratings schema for consumers that store ids as 32-bit integers.
NARROW_SCHEMA = {"user_id": "int", "item_id": "int", "rating": "double"}


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with both ids and a finite rating, including duplicates and out-of-range values."""
    return ratings.filter("user_id IS NOT NULL AND item_id IS NOT NULL").filter(
        is_finite("rating")
    )


def rejection_reason() -> Column:
    """Return the reason a row fails validation, or null if it is valid."""
    return (
        when(isnull("user_id"), "no_user_id")
        .when(isnull("item_id"), "no_item_id")
        .when(isnull("rating"), "no_rating")
        .when(~is_finite("rating"), "rating_not_finite")
    )


def filter_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows that `filter_valid_ratings` drops, each with its rejection `reason`."""
    return ratings.withColumn("reason", rejection_reason()).filter("reason IS NOT NULL")


def downcast_ids(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ratings into rows cast to `NARROW_SCHEMA` and rejected rows with a `reason`.

    A row is rejected if an id does not fit in 32 bits, since overflow would attribute the rating
    to another user or movie.
    """
    id_overflows = (least(*PAIR) < -(2**31)) | (greatest(*PAIR) >= 2**31)
    reason = coalesce(rejection_reason(), when(id_overflows, "id_out_of_range"))
    validated = ratings.withColumn("reason", reason)
    columns = [col(name).cast(dtype) for name, dtype in NARROW_SCHEMA.items()]
    return validated.filter("reason IS NULL").select(columns), validated.filter(
        "reason IS NOT NULL"
    )


def explode_profiles(profiles: DataFrame, scale: float = 1.0) -> DataFrame:
    """Explode each user's `entries` array into one rating per valid entry.

    Profiles are entered in 1 to 10 stars; a `scale` of 0.5 maps them to the historical range.
    """
    entries = filter_valid_ratings(profiles.select("user_id", inline("entries")))
    return entries.withColumn("rating", col("rating") * scale)


def create_profile_ratings(
    spark: SparkSession, user_id: int, item_ratings: Mapping[int, float]
) -> DataFrame:
    """Create one user's ratings table from a mapping of movie id to star rating."""
    rows = [
        (user_id, item_id, float(rating)) for item_id, rating in item_ratings.items()
    ]
    return create_local_table(
        spark, rows, "user_id BIGINT, item_id BIGINT, rating DOUBLE"
    )


def create_starter_profile(spark: SparkSession) -> DataFrame:
    """Create the initial ratings for the anonymous account."""
    return create_profile_ratings(
        spark, defaults.ANONYMOUS_USER_ID, defaults.STARTER_PROFILE
    )


def append_profiles(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Union both tables without deduplicating, recording each row's source in `from_profile`."""
    return history.select(*RATING_COLUMNS, lit(False).alias("from_profile")).union(
        profiles.select(*RATING_COLUMNS, lit(True))
    )


def with_null_seq(ratings: DataFrame) -> DataFrame:
    """Return the ratings with a null `seq`, which marks them as older than any update."""
    return ratings.select(*RATING_COLUMNS, lit(None).cast("bigint").alias("seq"))


def latest_ratings(updates: DataFrame) -> DataFrame:
    """Return the valid update with the highest `seq` per (user, item). Supports streaming input."""
    latest_aggs = max_by("rating", "seq").alias("rating"), F.max("seq").alias("seq")
    return filter_valid_ratings(updates).groupBy(PAIR).agg(*latest_aggs)


def merge_ratings(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge valid changes into stored ratings, keeping the highest `seq` per (user, item) pair.

    A pair without changes keeps all its rows. Those are the bulk of the table; they are only
    filtered, and are not shuffled as long as the change set is small.
    """
    changed_keys = changes.select(PAIR).distinct()
    unchanged = skew_aware_join(stored, changed_keys, PAIR, "left_anti")
    matched = stored.filter("seq IS NOT NULL").join(changed_keys, PAIR, "left_semi")
    return unchanged.unionByName(latest_ratings(matched.unionByName(changes)))


def apply_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert raw updates, possibly out of order or duplicated, into ratings with a `seq` column."""
    return merge_ratings(stored, materialize(latest_ratings(updates)))


def diff_profiles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every entry of `after` with its `old_rating` and `outcome`: added, changed or kept."""
    old_ratings = before.select(*PAIR, col("rating").alias("old_rating"))
    outcome = (
        when(isnull("old_rating"), "added")
        .when(col("rating") != col("old_rating"), "changed")
        .otherwise("kept")
    )
    joined = after.join(old_ratings, PAIR, "left")
    return joined.select(*PAIR, "old_rating", "rating", "seq", outcome.alias("outcome"))
