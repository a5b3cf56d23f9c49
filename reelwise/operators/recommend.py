"""Top-k recommendations: movies for users, users for movies, and similar movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from reelwise import defaults
from reelwise.functions.text import shown_title
from reelwise.functions.vectors import divide_vector, dot
from reelwise.limits import Limits
from reelwise.operators.model import get_vector_dimension
from reelwise.operators.nearest import VectorIndex, find_cosine_neighbours
from reelwise.operators.ratings import PAIR
from reelwise.operators.relational import skew_aware_join, top_k_per_group
from reelwise.operators.running import with_preceding_totals
from reelwise.operators.shortlists import RecallTarget, approximate_search
from reelwise.operators.sieve import sieve
from reelwise.operators.statistics import MEAN_DECIMALS
from reelwise.runtime import estimated_bytes, fits_broadcast
from reelwise.scratch import materialize

RANKED_COLUMNS = ["user_id", "position", "item_id", "prediction"]
LIST_COLUMNS = ["user_id", "position", "item_id", "title", "prediction", "rating_count"]

_SIMILARITY_DECIMALS = 9
_POSITIONS_PER_BUCKET = 1000

# Broadcast movie details up to this stored size, since the recommendation lists are far larger.
_MAX_DETAIL_BYTES = 16 * 2**20


class Recommender:
    """Ranks the `eligible` movies that have a vector in `item_vectors`, for any set of users.

    In all methods `users` has `user_id` and `features`, and the pairs in `rated` are excluded.
    Ineligible and rated movies are removed before ranking, so they do not count toward `k`.
    """

    def __init__(self, item_vectors: DataFrame, eligible: DataFrame):
        vectors = item_vectors.select("item_id", "features")
        self.items = materialize(eligible.join(vectors, "item_id"))
        self._index = VectorIndex(self.items.select("item_id", "features"))

    def rank(
        self,
        users: DataFrame,
        rated: DataFrame | None = None,
        k: int = defaults.NUM_RECOMMENDATIONS,
        decimals: int | None = None,
    ) -> DataFrame:
        """Return each user's top `k` predictions; ties (to `decimals`, if given) go to the lower id."""
        vectors = users.select("user_id", "features")
        return self._index.search(vectors, k, _pairs(rated), decimals).toDF(
            *RANKED_COLUMNS
        )

    def rank_approximately(
        self,
        users: DataFrame,
        rated: DataFrame | None = None,
        k: int = defaults.NUM_RECOMMENDATIONS,
        target: RecallTarget = RecallTarget(),
    ) -> DataFrame:
        """Approximate `rank` by scoring only a candidate shortlist shared among similar users."""
        vectors = users.select("user_id", "features")
        matches = approximate_search(self._index, vectors, k, _pairs(rated), target)
        return matches.toDF(*RANKED_COLUMNS)

    def recommend(
        self,
        users: DataFrame,
        rated: DataFrame | None = None,
        k: int = defaults.NUM_RECOMMENDATIONS,
        decimals: int | None = None,
    ) -> DataFrame:
        """Return the result of `rank` enriched with each movie's title and rating count."""
        ranked = self.rank(users, rated, k, decimals)
        return self.describe(ranked, "title", "rating_count").select(LIST_COLUMNS)

    def describe(self, ranked: DataFrame, *columns: str) -> DataFrame:
        """Join the given columns of the eligible movies onto the result of `rank`.

        Partitions stay sorted by user, so that reading one stored list skips most of each file.
        Lists overlap heavily, and are shuffled only if their distinct movies cannot be broadcast.
        """
        details = self.items.select("item_id", *columns)
        if fits_broadcast(details):
            return ranked.join(details, "item_id")
        if not _within_size_limits(details):
            ranked = materialize(ranked)
            ranked_item_ids = ranked.select("item_id").distinct()
            details = materialize(details.join(ranked_item_ids, "item_id", "left_semi"))
            if not _within_size_limits(details):
                return skew_aware_join(ranked, details, "item_id").sortWithinPartitions(
                    "user_id"
                )
        return ranked.join(broadcast(details), "item_id")

    def deal_by_user(
        self, recommendations: DataFrame, num_partitions: int
    ) -> DataFrame:
        """Repartition the result of `recommend` by user.

        Titles account for most of the data size, so they are joined after the shuffle if they
        are small enough to broadcast.
        """
        details = self.items.select("item_id", "title", "rating_count")
        broadcast_limit = Limits.of(recommendations.sparkSession).broadcast_vectors
        if (
            estimated_bytes(details) > _MAX_DETAIL_BYTES
            or self._index.size > broadcast_limit
        ):
            return recommendations.repartition(num_partitions, "user_id")
        ranked = recommendations.select(RANKED_COLUMNS).repartition(
            num_partitions, "user_id"
        )
        return ranked.join(broadcast(details), "item_id").select(LIST_COLUMNS)


def get_rated_pairs(users: DataFrame, *rating_tables: DataFrame) -> DataFrame:
    """Return the given users' rated pairs from all tables, shuffling few rows of other users."""
    pairs = rating_tables[0].select(PAIR)
    for table in rating_tables[1:]:
        pairs = pairs.union(table.select(PAIR))
    user_ids = users.select("user_id")
    prefiltered = (
        pairs if fits_broadcast(user_ids) else sieve(pairs, user_ids, "user_id")
    )
    return skew_aware_join(
        prefiltered, user_ids, "user_id", "left_semi", skewed_like=pairs
    )


def recommend_top_rated(
    users: DataFrame,
    eligible: DataFrame,
    rated: DataFrame,
    k: int = defaults.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend to users without a vector the `k` top-rated eligible movies they have not rated.

    All users share one global ranking. For a user who has rated `n` of its movies, the top `k`
    unrated ones are within the first `k + n` positions, so cost scales with the number of ratings.
    """
    negated_rating = -F.round("avg_rating", MEAN_DECIMALS)
    movies = materialize(eligible).withColumns(
        {"badness": negated_rating, "one": lit(1)}
    )
    numbered = with_preceding_totals(
        movies, "one", ["badness", "item_id"], {"place": "one"}
    )
    ranking = materialize(numbered)
    rated_with_rank = skew_aware_join(
        rated.select(PAIR), ranking.select("item_id", "place"), "item_id"
    )
    rated_positions = materialize(rated_with_rank.select("user_id", "place").distinct())

    user_counts = users.select("user_id").join(
        rated_positions.groupBy("user_id").count(), "user_id", "left"
    )
    # Split positions into buckets to spread a user with very many ratings across several tasks.
    buckets = (
        user_counts.selectExpr("user_id", f"zeroifnull(count) + {k - 1} AS last")
        .selectExpr(
            "*", f"explode(sequence(0L, last, {_POSITIONS_PER_BUCKET}L)) AS first"
        )
        .repartition("user_id", "first")
    )
    positions_expr = f"explode(sequence(first, least(first + {_POSITIONS_PER_BUCKET - 1}, last))) AS place"
    unrated = buckets.selectExpr("user_id", positions_expr).join(
        rated_positions, ["user_id", "place"], "left_anti"
    )
    enriched = skew_aware_join(
        top_k_per_group(unrated, "user_id", ["place"], k), ranking, "place"
    )
    return enriched.select(
        "user_id", "position", "item_id", "title", "avg_rating", "rating_count"
    )


def find_audiences(
    items: DataFrame,
    users: DataFrame,
    rated: DataFrame,
    k: int = defaults.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """For each movie, return the `k` users with the highest prediction who have not rated it."""
    index = VectorIndex(users.select("user_id", "features"))
    matches = index.search(
        items.select("item_id", "features"), k, rated.select("item_id", "user_id")
    )
    return matches.toDF("item_id", "position", "user_id", "prediction")


def find_similar_items(
    items: DataFrame,
    eligible: DataFrame,
    k: int = defaults.NUM_DISPLAYED_RECOMMENDATIONS,
) -> DataFrame:
    """Return the top `k` other eligible movies by cosine for each movie with a non-zero vector."""
    dimension = get_vector_dimension(items)
    unit_vectors = (
        items.withColumn("length", sqrt(dot("features", "features", dimension)))
        .filter("length > 0")
        .select(
            "item_id", divide_vector("features", "length", dimension).alias("direction")
        )
    )
    # Identical unit vectors tie and the lower id wins, so only the first k + 1 can be returned.
    candidates = unit_vectors.join(eligible, "item_id", "left_semi")
    candidates = top_k_per_group(candidates, "direction", ["item_id"], k + 1).drop(
        "position"
    )
    matches = find_cosine_neighbours(
        unit_vectors, materialize(candidates), k, _SIMILARITY_DECIMALS
    )
    return matches.toDF("item_id", "position", "similar_item_id", "similarity")


def compute_exposure(
    recommendations: DataFrame,
    items: DataFrame,
    num_displayed: int = defaults.NUM_DISPLAYED_RECOMMENDATIONS,
) -> DataFrame:
    """Compute how many lists contain each movie, how many display it, and its mean position."""
    counts = recommendations.groupBy("item_id").agg(
        count("*").alias("n_listed"),
        count_if(col("position") <= num_displayed).alias("n_shown"),
        avg("position").alias("avg_position"),
    )
    joined = items.select("item_id", "rating_count").join(counts, "item_id", "left")
    return joined.fillna({"n_listed": 0, "n_shown": 0})


def diff_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the entries added, removed or moved between two sets of recommendation lists."""
    before = old.selectExpr(*PAIR, "position AS old_position")
    after = new.selectExpr(*PAIR, "position AS new_position")
    return before.join(after, PAIR, "full").filter(
        "old_position IS DISTINCT FROM new_position"
    )


def build_list_documents(
    recommendations: DataFrame,
    num_displayed: int = defaults.NUM_DISPLAYED_RECOMMENDATIONS,
) -> DataFrame:
    """Build one row per user with the full ordered list and the titles displayed on the page."""
    fields = "item_id", "title", "prediction", "rating_count"
    entries = sort_array(collect_list(struct("position", *fields)))
    by_user = recommendations.groupBy("user_id").agg(entries.alias("entries"))
    return by_user.select(
        "user_id",
        transform(F.slice("entries.title", 1, num_displayed), shown_title).alias(
            "shown_titles"
        ),
        arrays_zip(*(f"entries.{name}" for name in fields)).alias("recommendations"),
    )


def _within_size_limits(details: DataFrame) -> bool:
    broadcast_limit = Limits.of(details.sparkSession).broadcast_vectors
    return (
        estimated_bytes(details) <= _MAX_DETAIL_BYTES
        and details.count() <= broadcast_limit
    )


def _pairs(rated: DataFrame | None) -> DataFrame | None:
    return None if rated is None else rated.select(PAIR)
