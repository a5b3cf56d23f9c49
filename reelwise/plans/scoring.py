"""Queries that score with the stored model and evaluate it on the rating history."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import evaluation
from reelwise.operators.ratings import PAIR, RATING_COLUMNS
from reelwise.plans import sql
from reelwise.plans.inputs import SiteData


def predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each distinct user-item pair in the rating updates."""
    data = SiteData(spark, data_dir)
    return data.model.predict(data.updates.select(PAIR).distinct())


PREDICT_PAIRS_SQL = f"""
SELECT DISTINCT user_id, item_id, {sql.DOT} AS prediction
FROM rating_updates JOIN user_factors u USING (user_id) JOIN item_factors i USING (item_id)
"""


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction and squared error for each rating that the model can score."""
    data = SiteData(spark, data_dir)
    return evaluation.prediction_errors(data.model, data.history.select(RATING_COLUMNS))


PREDICTION_ERRORS_SQL = f"""
WITH {sql.SCORED}
SELECT user_id, item_id, rating, prediction, squared_error FROM scored WHERE prediction IS NOT NULL
"""


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's RMSE and coverage on the rating history."""
    data = SiteData(spark, data_dir)
    return evaluation.error_summary(data.model, data.history)


MODEL_RMSE_SQL = f"""
WITH {sql.SCORED}
SELECT count(*) AS n_ratings, count(prediction) AS n_scored, sqrt(avg(squared_error)) AS rmse
FROM scored
"""


def rmse_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE for movies bucketed by rating count, to evaluate the eligibility threshold."""
    data = SiteData(spark, data_dir)
    return evaluation.error_by_support(data.model, data.history)


RMSE_BY_SUPPORT_SQL = f"""
WITH {sql.SCORED}
SELECT CASE WHEN n >= 1000 THEN 1000 WHEN n >= 100 THEN 100 WHEN n >= 25 THEN 25
        WHEN n >= 5 THEN 5 ELSE 1 END AS min_support,
    count(DISTINCT item_id) AS n_items, count(*) AS n_ratings, count(prediction) AS n_scored,
    sqrt(avg(squared_error)) AS rmse
FROM (SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM scored) GROUP BY min_support
"""


def best_stored_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the model to ranks 4, 8 and 12 without refitting, and flag the lowest RMSE."""
    data = SiteData(spark, data_dir)
    return evaluation.error_by_truncation(data.model, data.history)


BEST_STORED_RANK_SQL = f"""
WITH {sql.HISTORY}, scores AS (
    SELECT model_rank, count(*) AS n_scored, sqrt(avg(pow(rating - list_dot_product(
        u.features[:model_rank]::DOUBLE[], i.features[:model_rank]::DOUBLE[]), 2))) AS rmse
    FROM history JOIN user_factors u USING (user_id) JOIN item_factors i USING (item_id),
        (VALUES (4), (8), (12)) ranks(model_rank)
    GROUP BY model_rank)
SELECT *, row_number() OVER (ORDER BY rmse, model_rank) = 1 AS is_best FROM scores
"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the model's absolute errors."""
    data = SiteData(spark, data_dir)
    return evaluation.error_quantiles(data.model, data.history)
