"""Shared inputs for the predefined queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelwise.jobs.retraining import Basis
from reelwise.operators.model import FactorModel
from reelwise.operators.ratings import filter_valid_ratings
from reelwise.operators.recommend import Recommender
from reelwise.operators.statistics import eligible_items, compute_item_stats
from reelwise.sources.tables import read_table

# Datasets in a file delivery: one for tuning the model rank, and one for serving.
DATASETS = ("small", "complete")


class SiteData:
    """Provides the tables in a data directory and the standard views derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        return read_table(self._spark, self._data_dir, name)

    def requests(self, route: str) -> DataFrame:
        """Return the logged API requests for `route`."""
        return self.table("api_requests").filter(col("route") == route)

    @cached_property
    def history(self) -> DataFrame:
        """The valid rows of the rating history."""
        return filter_valid_ratings(self.table("ratings"))

    @cached_property
    def newcomers(self) -> DataFrame:
        """The valid ratings from new users' profiles."""
        return filter_valid_ratings(self.table("newcomer_ratings"))

    @cached_property
    def updates(self) -> DataFrame:
        """The rating updates, including invalid rows."""
        return self.table("rating_updates")

    @cached_property
    def catalog(self) -> DataFrame:
        """One row per movie, with its title."""
        return self.table("movies")

    @cached_property
    def basis(self) -> Basis:
        """The rating history and catalog used for retraining."""
        return Basis(self.history, self.catalog, self._data_dir)

    @cached_property
    def stats(self) -> DataFrame:
        """The rating count and mean rating per movie in the history."""
        return compute_item_stats(self.history)

    @cached_property
    def eligible(self) -> DataFrame:
        """The catalog movies with enough ratings to be recommended."""
        return eligible_items(self.stats, self.catalog)

    @cached_property
    def user_vectors(self) -> DataFrame:
        """The stored model's user factor vectors."""
        return self.table("user_factors")

    @cached_property
    def item_vectors(self) -> DataFrame:
        """The stored model's item factor vectors."""
        return self.table("item_factors")

    @cached_property
    def model(self) -> FactorModel:
        """The stored model."""
        return FactorModel.from_tables(self.user_vectors, self.item_vectors)

    @cached_property
    def recommender(self) -> Recommender:
        """A recommender that ranks eligible movies using the stored model."""
        return Recommender(self.item_vectors, self.eligible)

    @cached_property
    def lists(self) -> DataFrame:
        """The recommendations for every user in the stored model."""
        return self.recommender.recommend(self.user_vectors, self.history)
