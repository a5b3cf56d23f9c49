"""Jobs that retrain from scratch and publish the model together with its recommendations.

Only the rating history counts towards a movie's minimum number of ratings: profiles are used for
training, but never make a movie eligible. A retrain replaces the recommendations of its target
users and leaves those of all other users unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from reelwise.jobs import layout
from reelwise.jobs.lists import replace_lists, replace_most_lists
from reelwise.jobs.models import fit_settings, write_model
from reelwise.jobs.profiles import (
    add_changes,
    add_signups,
    on_history_scale,
    read_profiles,
)
from reelwise.operators.model import FactorModel
from reelwise.operators.profiles import FEED
from reelwise.operators.ratings import append_profiles, filter_valid_ratings
from reelwise.operators.recommend import Recommender, get_rated_pairs
from reelwise.operators.statistics import eligible_items
from reelwise.operators.training import fit
from reelwise.runtime import run_concurrently
from reelwise.scratch import materialize, scratch_scope, shuffles_released
from reelwise.sources.filesystem import qualify_path
from reelwise.sources.store import DraftVersion, Store, Version
from reelwise.sources.tables import read_table


@dataclass(frozen=True)
class Basis:
    """Input data for recommendations: the valid rating history and the catalog.

    `data_dir` is the table directory that the history is read from, if any.
    """

    history: DataFrame
    catalog: DataFrame
    data_dir: str | None = None

    @classmethod
    def of(cls, version: Version) -> "Basis":
        """Load the inputs of a version's last retrain, from its `data_dir` or ingested ratings."""
        if data_dir := version.notes.get("data_dir"):
            history = filter_valid_ratings(
                read_table(version.store.spark, data_dir, "ratings")
            )
        else:
            ingested_ratings = version.read(layout.INGESTED_RATINGS)
            history = ingested_ratings.filter("dataset = 'complete'").drop("dataset")
        return cls(history, version.read(layout.CATALOG), data_dir)

    def record(self, draft: DraftVersion) -> None:
        """Write the serving inputs to a draft. The history is large, so only its path is saved."""
        draft.write(layout.CATALOG, self.catalog)
        draft.notes["data_dir"] = self.data_dir and qualify_path(
            draft.store.spark, self.data_dir
        )


def retrain_with_profiles(
    draft: DraftVersion, basis: Basis, profiles: DataFrame
) -> DataFrame:
    """Fit on history and profiles; write the model and profile users' recommendations to a draft."""
    training_ratings = append_profiles(basis.history, on_history_scale(draft, profiles))
    spark = draft.store.spark
    profile_users = profiles.select("user_id").distinct()

    def fit_and_store() -> FactorModel:
        with scratch_scope(spark):
            return write_model(draft, fit(training_ratings, fit_settings(draft)))

    with shuffles_released(spark):
        model, rated_pairs = run_concurrently(
            spark,
            fit_and_store,
            lambda: materialize(get_rated_pairs(profile_users, training_ratings)),
        )
    # Reuse the per-movie rating counts from training to avoid another scan of the history.
    rating_counts = model.items.join(
        profiles.groupBy("item_id").count(), "item_id", "left"
    ).select("item_id", (col("n_ratings") - zeroifnull("count")).alias("rating_count"))
    user_factors = model.users.join(profile_users, "user_id", "left_semi")
    with scratch_scope(spark), shuffles_released(spark):
        recommender = Recommender(
            model.items, eligible_items(rating_counts, basis.catalog)
        )
        return replace_lists(
            draft,
            profile_users,
            recommender.recommend(user_factors, rated_pairs),
            draft.number,
        )


def refresh_profiles(
    draft: DraftVersion, basis: Basis, updates: DataFrame, source: str = FEED
) -> DataFrame:
    """Upsert updates into a draft's profiles, then retrain with all of its profiles."""
    with shuffles_released(draft.store.spark):
        add_changes(draft, updates, source)
        profiles = materialize(read_profiles(draft))
    return retrain_with_profiles(draft, basis, profiles)


def retrain_and_publish(store: Store, basis: Basis) -> DataFrame:
    """Run the periodic retrain on the full history and publish recommendations for all its users."""
    with store.publish() as draft:
        basis.record(draft)
        model = write_model(draft, fit(basis.history, fit_settings(draft)))
        rating_counts = model.items.selectExpr("item_id", "n_ratings AS rating_count")
        recommender = Recommender(
            model.items, eligible_items(rating_counts, basis.catalog)
        )
        recommendations = recommender.recommend(model.users, basis.history)
        return replace_most_lists(draft, model.users, recommendations, draft.number)


def recommend_new_users(store: Store, basis: Basis, profiles: DataFrame) -> DataFrame:
    """Retrain with new users' profiles, and publish the profiles, model and recommendations."""
    with store.publish() as draft:
        *_, recommendations = run_concurrently(
            store.spark,
            lambda: basis.record(draft),
            lambda: add_signups(draft, profiles),
            lambda: retrain_with_profiles(draft, basis, profiles),
        )
        return recommendations


def rate_and_refresh(
    store: Store, basis: Basis, signup_ratings: DataFrame, updates: DataFrame
) -> DataFrame:
    """Apply profile updates, retrain, and atomically publish profiles, model and recommendations.

    `signup_ratings` holds the initial ratings that users submitted at signup.
    """
    with store.publish() as draft:
        run_concurrently(
            store.spark,
            lambda: basis.record(draft),
            lambda: add_signups(draft, signup_ratings),
        )
        return refresh_profiles(draft, basis, updates)
