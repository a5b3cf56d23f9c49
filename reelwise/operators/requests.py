"""Batch processing of logged requests. Request arguments are raw strings, exactly as sent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, when

from reelwise.functions.numbers import leading_integer, whole_integer
from reelwise.operators.model import FactorModel
from reelwise.operators.relational import skew_aware_join
from reelwise.operators.sieve import sieve
from reelwise.runtime import fits_broadcast


def answer_title_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up the title for each request whose entire `id_text` parses as a catalog movie id."""
    parsed = requests.select("request_id", whole_integer("id_text").alias("item_id"))
    return skew_aware_join(parsed, catalog, "item_id").select(
        "request_id", "item_id", "title"
    )


def answer_prediction_requests(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Predict the requesting user's rating of the movie whose id is the prefix of `id_text`."""
    parsed = requests.select(
        "request_id", "user_id", leading_integer("id_text").alias("item_id")
    )
    return model.predict(parsed)


def answer_list_requests(requests: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Join each request to its user's recommendations, shuffling few rows of other users."""
    request_users = requests.select("request_id", "user_id")
    prefiltered = (
        recommendations
        if fits_broadcast(request_users)
        else sieve(recommendations, request_users, "user_id")
    )
    responses = skew_aware_join(request_users, prefiltered, "user_id")
    return responses.select("request_id", *recommendations.columns)


def parse_rating_requests(requests: DataFrame) -> DataFrame:
    """Parse rating requests into whole-star updates, using the request id as the sequence number.

    The raw text columns are kept so that a rejected request can be shown as it was sent.
    """
    return requests.select(
        col("request_id").alias("seq"),
        "user_id",
        leading_integer("id_text").alias("item_id"),
        leading_integer("rating_text").cast("double").alias("rating"),
        col("requested_at").alias("received_at"),
        "request_id",
        "id_text",
        "rating_text",
    )


def count_request_outcomes(
    requests: DataFrame, catalog: DataFrame, model: FactorModel
) -> DataFrame:
    """Count requests by route and outcome, which is the first failed check or 'ok'."""
    route = col("route")
    item_id = when(route == "title", whole_integer("id_text")).when(
        route.isin("predict", "rate"), leading_integer("id_text")
    )
    is_malformed = (
        (route.isin("title", "predict", "rate") & isnull("item_id"))
        | ((route == "rate") & leading_integer("rating_text").isNull())
        | ((route == "search") & isnull("search_text"))
    )
    parsed = requests.withColumn("item_id", item_id).withColumn(
        "malformed", is_malformed
    )
    flagged = parsed
    for flag, lookup, key in (
        ("catalogued", catalog, "item_id"),
        ("item_known", model.items, "item_id"),
        ("user_known", model.users, "user_id"),
    ):
        flagged = skew_aware_join(
            flagged, lookup.selectExpr(key, f"true AS {flag}"), key, "left", parsed
        )
    outcome = (
        when(col("malformed"), "malformed")
        .when(route.isin("predict", "rate", "top25") & isnull("user_id"), "no_sender")
        .when(
            route.isin("predict", "top25") & isnull("user_known"), "user_without_vector"
        )
        .when((route == "predict") & isnull("item_known"), "item_without_vector")
        .when((route == "title") & isnull("catalogued"), "item_not_in_catalog")
        .otherwise("ok")
    )
    return flagged.groupBy("route", outcome.alias("outcome")).agg(
        count("*").alias("n_requests")
    )
