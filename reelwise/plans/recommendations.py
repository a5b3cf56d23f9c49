"""Queries that generate and report on recommendations from the stored or a retrained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, to_json

from reelwise.jobs import lists, retraining
from reelwise.operators import evaluation, recommend
from reelwise.operators.ratings import (
    append_profiles,
    latest_ratings,
    create_starter_profile,
    filter_valid_ratings,
)
from reelwise.operators.relational import skew_aware_join
from reelwise.plans import sql
from reelwise.plans.inputs import SiteData
from reelwise.scratch import materialize
from reelwise.sources.store import Store

# Minimum rating, out of ten stars, for a movie to count as liked.
LIKED_STARS = 8


def recommend_all_users(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the top 25 unrated eligible movies for every user in the stored model."""
    return lists.publish_lists(Store(spark, store_dir), SiteData(spark, data_dir).lists)


RECOMMEND_ALL_USERS_SQL = f"WITH {sql.LISTS} SELECT * FROM lists"


def approx_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate approximate recommendations by scoring only a shortlist for each known user."""
    data = SiteData(spark, data_dir)
    return data.recommender.rank_approximately(data.user_vectors, data.history)


def retrain_and_publish(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Retrain on the full rating history, and publish the model and all users' recommendations."""
    return retraining.retrain_and_publish(
        Store(spark, store_dir), SiteData(spark, data_dir).basis
    )


def recommend_new_users(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Retrain with new users' profiles added, and publish the model and their recommendations."""
    data = SiteData(spark, data_dir)
    store = Store(spark, store_dir)
    return retraining.recommend_new_users(store, data.basis, data.newcomers)


def recommend_starter_profile(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Retrain with the anonymous account's starter profile, and publish visitor recommendations."""
    data = SiteData(spark, data_dir)
    store = Store(spark, store_dir)
    return retraining.recommend_new_users(
        store, data.basis, create_starter_profile(spark)
    )


def rate_and_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply rating updates to the profiles, retrain, and republish those users' recommendations."""
    data = SiteData(spark, data_dir)
    store = Store(spark, store_dir)
    return retraining.rate_and_refresh(store, data.basis, data.newcomers, data.updates)


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend top-rated movies to users with no factor vector, excluding movies they rated."""
    data = SiteData(spark, data_dir)
    all_ratings = append_profiles(data.history, data.newcomers)
    cold_start_ratings = skew_aware_join(
        all_ratings, data.user_vectors.select("user_id"), "user_id", "left_anti"
    )
    return recommend.recommend_top_rated(
        cold_start_ratings.select("user_id").distinct(),
        data.eligible,
        cold_start_ratings,
    )


COLD_START_RECOMMENDATIONS_SQL = f"""
WITH {sql.ELIGIBLE}, {sql.NEWCOMERS},
rated AS (SELECT user_id, item_id FROM history UNION SELECT user_id, item_id FROM newcomers),
cold AS (SELECT user_id FROM rated EXCEPT SELECT user_id FROM user_factors)
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY round(avg_rating, 9) DESC, item_id))::INT
        AS position,
    item_id, title, avg_rating, rating_count
FROM (SELECT * FROM cold, eligible) ANTI JOIN rated USING (user_id, item_id)
QUALIFY position <= 25
"""


def export_recommendations_json(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export one JSON document per user; read back the recommendations and ten displayed titles."""
    data = SiteData(spark, data_dir)
    documents = lists.export_lists(
        Store(spark, store_dir),
        data.lists,
        data.user_vectors.count(),
        made_by=data.recommender,
    )
    return documents.select(
        "user_id",
        size("recommendations").alias("n_items"),
        "shown_titles",
        to_json("recommendations", {"ignoreNullFields": "false"}).alias("payload"),
    )


def recommendation_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Remove newly rated movies from the published recommendations, and report position changes.

    If the store has no recommendations yet, it is first initialized from the stored model.
    """
    data = SiteData(spark, data_dir)
    store = Store(spark, store_dir)
    if not lists.has_lists(store):
        lists.publish_lists(store, data.lists)
    new_ratings = filter_valid_ratings(data.updates)
    return lists.drop_freshly_rated(
        store, data.recommender, data.user_vectors, data.history, new_ratings
    )


RECOMMENDATION_CHANGES_SQL = f"""
WITH {sql.LISTS}, {sql.LATEST}, refilled AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id))::INT
        AS position
    FROM candidates ANTI JOIN latest USING (user_id, item_id) QUALIFY position <= 25)
SELECT user_id, item_id, lists.position AS old_position, refilled.position AS new_position
FROM lists FULL JOIN refilled USING (user_id, item_id)
WHERE old_position IS DISTINCT FROM new_position
"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each recommendable movie is recommended, including zero counts."""
    data = SiteData(spark, data_dir)
    ranked = data.recommender.rank(data.user_vectors, data.history)
    return recommend.compute_exposure(ranked, data.recommender.items)


RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {sql.LISTS}
SELECT item_id, rating_count, count(position) AS n_listed,
    count(*) FILTER (position <= 10) AS n_shown, avg(position) AS avg_position
FROM eligible SEMI JOIN item_factors USING (item_id) LEFT JOIN ranked USING (item_id)
GROUP BY item_id, rating_count
"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and hit rate at 10 and 25 against movies users later liked."""
    data = SiteData(spark, data_dir)
    liked = materialize(
        latest_ratings(data.updates).filter(col("rating") >= LIKED_STARS)
    )
    users = materialize(
        data.user_vectors.join(liked.select("user_id").distinct(), "user_id")
    )
    ranked = data.recommender.rank(
        users, recommend.get_rated_pairs(users, data.history)
    )
    return evaluation.ranking_quality(ranked, recommend.get_rated_pairs(users, liked))


RANKING_QUALITY_SQL = f"""
WITH {sql.LISTS}, {sql.LATEST}, cutoffs(k) AS (VALUES (10), (25)), per_user AS (
    SELECT k, user_id, count(*) AS liked, count(*) FILTER (position <= k) AS hits
    FROM latest SEMI JOIN user_factors USING (user_id) LEFT JOIN ranked USING (user_id, item_id),
        cutoffs
    WHERE rating >= 8 GROUP BY k, user_id)
SELECT k, count(user_id) AS n_users, avg(hits / k) AS mean_precision,
    avg(hits / liked) AS mean_recall, avg((hits > 0)::INT) AS hit_rate
FROM cutoffs LEFT JOIN per_user USING (k) GROUP BY k
"""


def item_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each eligible movie's top 25 users by predicted rating, excluding users who rated it."""
    data = SiteData(spark, data_dir)
    items = data.item_vectors.join(data.eligible, "item_id", "left_semi")
    return recommend.find_audiences(items, data.user_vectors, data.history)


ITEM_AUDIENCES_SQL = f"""
WITH {sql.LISTS}
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY prediction DESC, user_id))::INT AS position,
    user_id, prediction
FROM candidates QUALIFY position <= 25
"""


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each catalog movie, find the ten nearest eligible movies by cosine similarity."""
    data = SiteData(spark, data_dir)
    items = data.item_vectors.join(data.catalog, "item_id", "left_semi")
    return recommend.find_similar_items(items, data.eligible)


SIMILAR_ITEMS_SQL = f"""
WITH {sql.ELIGIBLE}, sources AS (
    SELECT item_id, features::DOUBLE[] AS v FROM item_factors SEMI JOIN movies USING (item_id)
    WHERE list_dot_product(v, v) > 0
), compared AS (
    SELECT a.item_id, b.item_id AS similar_item_id, list_cosine_similarity(a.v, b.v) AS similarity
    FROM sources a JOIN (SELECT * FROM sources SEMI JOIN eligible USING (item_id)) b
        ON a.item_id <> b.item_id)
SELECT item_id,
    (row_number() OVER (
        PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_item_id))::INT AS position,
    similar_item_id, similarity
FROM compared QUALIFY position <= 10
"""
