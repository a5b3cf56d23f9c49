"""Reports on movies, users and the data quality of the rating history."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import statistics
from reelwise.operators.ratings import PAIR, append_profiles, filter_valid_ratings
from reelwise.plans import sql
from reelwise.plans.inputs import SiteData


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and average rating for each movie."""
    return SiteData(spark, data_dir).stats


ITEM_STATS_SQL = f"WITH {sql.STATS} SELECT * FROM stats"


def eligible_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog movies that meet the 25-rating minimum for recommendation."""
    return SiteData(spark, data_dir).eligible.select("item_id", "title", "rating_count")


ELIGIBLE_ITEMS_SQL = (
    f"WITH {sql.ELIGIBLE} SELECT item_id, title, rating_count FROM eligible"
)


def top_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 eligible movies, ranked by average rating."""
    return statistics.get_top_rated(SiteData(spark, data_dir).eligible)


TOP_RATED_ITEMS_SQL = f"""
WITH {sql.ELIGIBLE}
SELECT (row_number() OVER (ORDER BY round(avg_rating, 9) DESC, item_id))::INT AS position,
    item_id, title, avg_rating, rating_count
FROM eligible QUALIFY position <= 25
"""


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count and average, and the overall average for the same movies."""
    return statistics.compute_user_stats(SiteData(spark, data_dir).history)


USER_STATS_SQL = f"""
WITH {sql.STATS}
SELECT user_id, count(*) AS rating_count, count(DISTINCT item_id) AS n_items,
    avg(rating) AS avg_rating, avg(stats.avg_rating) AS avg_item_rating
FROM history JOIN stats USING (item_id) GROUP BY user_id
"""


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, off-scale ratings, duplicates and ratings of uncatalogued movies."""
    data = SiteData(spark, data_dir)
    return statistics.build_quality_report(data.table("ratings"), data.catalog)


RATINGS_QUALITY_REPORT_SQL = f"""
WITH {sql.HISTORY},
pairs AS (SELECT count(DISTINCT rating) AS n_values FROM history GROUP BY user_id, item_id)
SELECT (SELECT count(*) FROM ratings) AS n_rows,
    (SELECT count(*) FROM ratings WHERE user_id IS NULL OR item_id IS NULL) AS n_null_id,
    (SELECT count(*) FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
        AND isfinite(rating) IS NOT TRUE) AS n_no_rating,
    (SELECT count(*) FROM history) AS n_usable,
    (SELECT count(*) FROM history WHERE rating NOT BETWEEN 0.5 AND 5 OR rating % 0.5 <> 0)
        AS n_off_scale,
    (SELECT count(*) FROM history) - (SELECT count(*) FROM pairs) AS n_repeats,
    (SELECT count(*) FROM pairs WHERE n_values > 1) AS n_conflicting_pairs,
    (SELECT count(*) FROM history ANTI JOIN movies USING (item_id)) AS n_uncatalogued
"""


def approx_item_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per movie to detect rating counts inflated by duplicates."""
    data = SiteData(spark, data_dir)
    pairs = data.history.select(PAIR).union(
        filter_valid_ratings(data.updates).select(PAIR)
    )
    return statistics.estimate_raters(pairs)


def candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recommendation candidates per user to identify users who cannot get a full list."""
    data = SiteData(spark, data_dir)
    scorable_items = data.eligible.join(data.item_vectors, "item_id", "left_semi")
    ratings = append_profiles(data.history, data.newcomers)
    return statistics.count_candidates(ratings, scorable_items, data.user_vectors)


CANDIDATE_COUNTS_SQL = f"""
WITH {sql.ELIGIBLE}, {sql.NEWCOMERS},
offered AS (SELECT item_id FROM eligible SEMI JOIN item_factors USING (item_id)),
rated AS (SELECT user_id, item_id FROM history UNION SELECT user_id, item_id FROM newcomers),
users AS (SELECT user_id FROM rated UNION SELECT user_id FROM user_factors),
counts AS (
    SELECT user_id, count(r.item_id) AS n_rated, count(o.item_id) AS n_excluded,
        (SELECT count(*) FROM offered) - count(o.item_id) AS n_candidates,
        user_id IN (SELECT user_id FROM user_factors) AS has_vector
    FROM users LEFT JOIN rated r USING (user_id) LEFT JOIN offered o ON o.item_id = r.item_id
    GROUP BY user_id)
SELECT *, has_vector AND n_candidates >= 25 AS full_list FROM counts
"""


def profile_scale_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new users' ratings, both unscaled and halved, with historical movie averages."""
    data = SiteData(spark, data_dir)
    return statistics.compare_profile_scales(data.newcomers, data.stats)


PROFILE_SCALE_GAP_SQL = f"""
WITH {sql.STATS}, {sql.NEWCOMERS}, scales(scale) AS (VALUES (1.0::DOUBLE), (0.5))
SELECT scale, count(rating) AS n_compared, avg(rating * scale - avg_rating) AS mean_gap,
    sqrt(avg(pow(rating * scale - avg_rating, 2))) AS rms_gap
FROM scales LEFT JOIN (newcomers JOIN stats USING (item_id)) ON true GROUP BY scale
"""
