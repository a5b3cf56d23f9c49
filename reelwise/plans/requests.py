"""Queries that process the API request log by route."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import lists, profiles
from reelwise.operators import requests
from reelwise.plans import sql
from reelwise.plans.inputs import SiteData
from reelwise.sources.store import Store


def lookup_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the movie title for each title request, dropping malformed and unknown ids."""
    data = SiteData(spark, data_dir)
    return requests.answer_title_requests(data.requests("title"), data.catalog)


LOOKUP_TITLES_SQL = rf"""
SELECT request_id, item_id, title
FROM api_requests JOIN movies ON item_id = {sql.leading_integer("id_text")}
WHERE route = 'title' AND regexp_full_match(id_text, '[\t-\r ]*[+-]?[0-9]+[\t-\r ]*')
"""


def predict_requested_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating for the user and movie in each prediction request."""
    data = SiteData(spark, data_dir)
    return requests.answer_prediction_requests(data.requests("predict"), data.model)


PREDICT_REQUESTED_RATINGS_SQL = f"""
SELECT request_id, user_id, item_id, {sql.DOT} AS prediction
FROM api_requests JOIN user_factors u USING (user_id)
JOIN item_factors i ON item_id = {sql.leading_integer("id_text")}
WHERE route = 'predict'
"""


def apply_rate_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the rating requests into the stored profiles, and quarantine malformed ones."""
    rate_requests = SiteData(spark, data_dir).requests("rate")
    return profiles.apply_rate_requests(Store(spark, store_dir), rate_requests)


APPLY_RATE_REQUESTS_SQL = f"""
SELECT user_id, item_id, arg_max(rating, request_id) AS rating, max(request_id) AS request_id
FROM (
    SELECT request_id, user_id, {sql.leading_integer("id_text")} AS item_id,
        {sql.leading_integer("rating_text")}::DOUBLE AS rating
    FROM api_requests WHERE route = 'rate'
) WHERE {sql.IS_VALID_RATING} GROUP BY user_id, item_id
"""


def serve_recommendation_snapshot(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the stored model's recommendations, and serve `top25` requests from that snapshot."""
    data = SiteData(spark, data_dir)
    snapshot = lists.publish_lists(Store(spark, store_dir), data.lists)
    return requests.answer_list_requests(data.requests("top25"), snapshot)


SERVE_RECOMMENDATION_SNAPSHOT_SQL = f"""
WITH {sql.LISTS}
SELECT request_id, lists.* FROM api_requests JOIN lists USING (user_id) WHERE route = 'top25'
"""


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by route and outcome: `ok`, or the reason they cannot be served."""
    data = SiteData(spark, data_dir)
    return requests.count_request_outcomes(
        data.table("api_requests"), data.catalog, data.model
    )


REQUEST_OUTCOMES_SQL = rf"""
WITH asked AS (SELECT *, {sql.leading_integer("id_text")} AS id FROM api_requests)
SELECT route, CASE
    WHEN route IN ('title', 'predict', 'rate') AND id IS NULL
        OR route = 'title' AND NOT regexp_full_match(id_text, '[\t-\r ]*[+-]?[0-9]+[\t-\r ]*')
        OR route = 'rate' AND {sql.leading_integer("rating_text")} IS NULL
        OR route = 'search' AND search_text IS NULL THEN 'malformed'
    WHEN route IN ('predict', 'rate', 'top25') AND user_id IS NULL THEN 'no_sender'
    WHEN route IN ('predict', 'top25') AND user_id NOT IN (SELECT user_id FROM user_factors)
        THEN 'user_without_vector'
    WHEN route = 'predict' AND id NOT IN (SELECT item_id FROM item_factors)
        THEN 'item_without_vector'
    WHEN route = 'title' AND id NOT IN (SELECT item_id FROM movies) THEN 'item_not_in_catalog'
    ELSE 'ok' END AS outcome, count(*) AS n_requests
FROM asked GROUP BY route, outcome
"""
