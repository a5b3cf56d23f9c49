"""Serving layer for the site's five request types, backed by a store from any retraining job.

Requests are handled one at a time, and each read pushes its filter down to the Parquet scan. To
process a request log in batch, see `reelwise.operators.requests` and `reelwise.operators.search`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from reelwise import defaults
from reelwise.functions.numbers import leading_integer, whole_integer
from reelwise.functions.text import shown_title
from reelwise.jobs import layout
from reelwise.jobs.lists import read_lists
from reelwise.jobs.models import load_model
from reelwise.jobs.retraining import Basis, refresh_profiles
from reelwise.operators.profiles import DIRECT
from reelwise.operators.ratings import PAIR, filter_invalid_ratings
from reelwise.operators.relational import top_k_overall
from reelwise.sources.store import Store


class RecommendationService:
    """Serves requests from a store's latest complete version. Movie ids and stars are strings."""

    def __init__(self, store: Store):
        self.store = store

    def top(self, user_id: int = defaults.ANONYMOUS_USER_ID) -> DataFrame:
        """Return a user's published recommendations without rescoring."""
        recommendations = read_lists(self.store.latest())
        return recommendations.filter(col("user_id") == user_id).orderBy("position")

    def search(self, text: str, k: int = defaults.MAX_SEARCH_RESULTS) -> DataFrame:
        """Return the first `k` movies, ordered by id, whose title contains `text`."""
        matches = (
            self.store.latest().read(layout.CATALOG).filter(col("title").contains(text))
        )
        return top_k_overall(matches, ["item_id"], k).withColumn(
            "shown_title", shown_title("title")
        )

    def title(self, id_text: str) -> DataFrame:
        """Return a movie's catalog row, or no rows if the id is malformed or unknown."""
        catalog = self.store.latest().read(layout.CATALOG)
        return catalog.filter(col("item_id") == whole_integer(lit(id_text)))

    def predict(
        self, id_text: str, user_id: int = defaults.ANONYMOUS_USER_ID
    ) -> DataFrame:
        """Predict a user's rating of a movie, or return no rows if either is not in the model.

        Uses the model that generated the user's recommendations, or the latest model if the user
        has none. If that model is not in the store, only recommended movies have a prediction.
        """
        version = self.store.latest()
        pair = self._pair(user_id, id_text)
        user_recs = version.read(layout.RECOMMENDATIONS, missing_ok=True).filter(
            col("user_id") == user_id
        )
        if first_rec := user_recs.select("model_version").first():
            if first_rec.model_version is None:
                return pair.join(user_recs, PAIR).select(*PAIR, "prediction")
            version = self.store.version(first_rec.model_version)
        return load_model(version).predict(pair)

    def rate(
        self, id_text: str, stars: str, user_id: int = defaults.ANONYMOUS_USER_ID
    ) -> DataFrame:
        """Upsert one profile rating, retrain, publish and return the user's new recommendations."""
        update = self._pair(user_id, id_text)
        update = update.withColumn("rating", leading_integer(lit(stars)).cast("double"))
        if rejected := filter_invalid_ratings(update).first():
            raise ValueError(
                f"Cannot rate movie {id_text!r} with {stars!r}: {rejected.reason}"
            )
        with self.store.publish() as draft:
            ordering_cols = {
                "seq": lit(draft.number),
                "received_at": current_timestamp(),
            }
            refresh_profiles(
                draft, Basis.of(draft), update.withColumns(ordering_cols), DIRECT
            )
        return self.top(user_id)

    def _pair(self, user_id: int, id_text: str) -> DataFrame:
        return self.store.spark.range(1).select(
            lit(user_id).cast("bigint").alias("user_id"),
            leading_integer(lit(id_text)).alias("item_id"),
        )
