"""Aggregate statistics over ratings.

Every aggregation here uses map-side partial aggregation before the shuffle, so a hot key (a
popular movie or a very active user) produces one row per task. Functions expect valid ratings
unless stated otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    least,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from reelwise import defaults
from reelwise.operators.ratings import PAIR, rejection_reason
from reelwise.operators.relational import has_hot_key, skew_aware_join, top_k_overall
from reelwise.runtime import shuffle_partitions
from reelwise.scratch import materialize

# Scale of the historical ratings: 0.5 to 5 in steps of 0.5.
RATING_SCALE = [step / 2 for step in range(1, 11)]

# Scale factors for profile ratings, which are entered as 1 to 10 stars: unscaled or halved.
PROFILE_SCALES = (1.0, 0.5)

# Round means to this many decimals so floating-point summation order cannot affect the ranking.
MEAN_DECIMALS = 9

# Target ratings per task for distinct counts, since each task holds all of its pairs in memory.
_PAIRS_PER_TASK = 250_000


def compute_item_stats(ratings: DataFrame) -> DataFrame:
    """Compute the row count (`rating_count`) and mean rating (`avg_rating`) per movie."""
    return ratings.groupBy("item_id").agg(
        count("*").alias("rating_count"), avg("rating").alias("avg_rating")
    )


def eligible_items(
    stats: DataFrame, catalog: DataFrame, min_ratings: int = defaults.MIN_RATINGS
) -> DataFrame:
    """Return the title and statistics of catalog movies with at least `min_ratings` ratings."""
    eligible_stats = stats.filter(col("rating_count") >= min_ratings)
    return catalog.select("item_id", "title").join(eligible_stats, "item_id")


def get_top_rated(
    eligible: DataFrame, k: int = defaults.NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the top `k` eligible movies by mean rating, breaking ties by lowest id."""
    top_k = top_k_overall(
        eligible, [F.round("avg_rating", MEAN_DECIMALS).desc(), "item_id"], k
    )
    return top_k.select("position", "item_id", "title", "avg_rating", "rating_count")


def compute_user_stats(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating counts, mean rating, and the all-user mean for the same movies.

    Duplicate user-item pairs are rare, so partial aggregation by pair would only waste memory.
    Ratings are instead repartitioned by user into partitions of bounded size. Only hot users, who
    are too large for a single task, are pre-aggregated by pair.
    """
    stats = materialize(compute_item_stats(ratings))
    n_ratings = stats.agg(F.sum("rating_count")).first()[0] or 0
    n_partitions = max(
        n_ratings // _PAIRS_PER_TASK, shuffle_partitions(ratings.sparkSession)
    )
    item_means = stats.selectExpr("item_id", "avg_rating AS item_mean")
    joined = skew_aware_join(ratings, item_means, "item_id", hashed=True)
    is_hot = has_hot_key(ratings, ["user_id"])
    regular_user_stats, hot_user_stats = (
        df.groupBy("user_id").agg(
            count("*").alias("rating_count"),
            count_distinct("item_id").alias("n_items"),
            avg("rating").alias("avg_rating"),
            avg("item_mean").alias("avg_item_rating"),
        )
        for df in (
            joined.filter(~is_hot).repartition(n_partitions, "user_id"),
            joined.filter(is_hot),
        )
    )
    return regular_user_stats.union(hot_user_stats)


def estimate_raters(ratings: DataFrame, precision: int = 13) -> DataFrame:
    """Return the exact row count and a HyperLogLog estimate of distinct raters per movie.

    The default `precision` gives a standard error near 1% and at most 4 KB of state per movie.
    """
    approx_raters = hll_sketch_estimate(hll_sketch_agg("user_id", precision))
    return ratings.groupBy("item_id").agg(
        count("*").alias("n_rows"),
        least(approx_raters, count("*")).alias("approx_raters"),
    )


def diff_item_stats(
    old_stats: DataFrame, new_stats: DataFrame, min_ratings: int = defaults.MIN_RATINGS
) -> DataFrame:
    """Return old and new statistics for each movie in `new_stats`, flagging newly eligible ones."""
    before = old_stats.selectExpr(
        "item_id", "rating_count AS old_count", "avg_rating AS old_avg"
    )
    after = new_stats.selectExpr(
        "item_id", "rating_count AS new_count", "avg_rating AS new_avg"
    )
    is_newly_eligible = (col("old_count") < min_ratings) & (
        col("new_count") >= min_ratings
    )
    return (
        after.join(before, "item_id", "left")
        .fillna({"old_count": 0})
        .select("item_id", "old_count", "new_count", "old_avg", "new_avg")
        .withColumn("newly_eligible", is_newly_eligible)
    )


def build_quality_report(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a one-row data quality report from a single scan of the raw ratings.

    Rows are aggregated by user-item pair and then by movie, so the catalog is joined to one row
    per movie.
    """
    flagged = ratings.select(
        *PAIR,
        (isnull("user_id") | isnull("item_id")).alias("null_id"),
        when(rejection_reason().isNull(), col("rating")).alias("rating"),
    )
    pair_counts = flagged.groupBy(PAIR).agg(
        count("*").alias("n_rows"),
        count_if("null_id").alias("n_null_id"),
        (count("*") - count_if("null_id") - count("rating")).alias("n_no_rating"),
        count("rating").alias("n_usable"),
        count_if(~col("rating").isin(RATING_SCALE)).alias("n_off_scale"),
        greatest(count("rating") - 1, lit(0)).alias("n_repeats"),
        (F.min("rating") != F.max("rating"))
        .cast("bigint")
        .alias("n_conflicting_pairs"),
    )
    item_counts = (
        pair_counts.groupBy("item_id")
        .agg(*(F.sum(name).alias(name) for name in pair_counts.drop(*PAIR).columns))
        .join(catalog.selectExpr("item_id", "true AS catalogued"), "item_id", "left")
        .withColumn("n_uncatalogued", when(isnull("catalogued"), col("n_usable")))
        .drop("item_id", "catalogued")
    )
    return item_counts.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in item_counts.columns)
    )


def count_candidates(
    ratings: DataFrame,
    eligible: DataFrame,
    known_users: DataFrame,
    k: int = defaults.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Count each user's unrated eligible movies, and flag users who can get `k` recommendations.

    Counts are derived by subtraction, so candidate pairs are never generated.
    """
    eligible_ids = materialize(eligible.selectExpr("item_id", "true AS eligible"))
    pairs = skew_aware_join(
        ratings.select(PAIR).distinct(),
        eligible_ids,
        "item_id",
        "left",
        skewed_like=ratings,
    )
    known_user_ids = known_users.selectExpr("user_id", "true AS known")
    counts = (
        pairs.unionByName(known_user_ids, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            count("item_id").alias("n_rated"),
            count("eligible").alias("n_excluded"),
            (eligible_ids.count() - count("eligible")).alias("n_candidates"),
            (count("known") > 0).alias("has_vector"),
        )
    )
    return counts.withColumn(
        "full_list", col("has_vector") & (col("n_candidates") >= k)
    )


def compare_profile_scales(
    profiles: DataFrame, stats: DataFrame, scales: Sequence[float] = PROFILE_SCALES
) -> DataFrame:
    """Compute the mean and RMS deviation of scaled profile ratings from movie means, per scale."""
    joined = skew_aware_join(profiles, stats.select("item_id", "avg_rating"), "item_id")

    def build_scale_metrics(scale: float) -> Column:
        deviation = col("rating") * scale - col("avg_rating")
        return struct(
            lit(float(scale)).alias("scale"),
            count("*").alias("n_compared"),
            avg(deviation).alias("mean_gap"),
            sqrt(avg(deviation * deviation)).alias("rms_gap"),
        )

    metrics = joined.agg(
        array([build_scale_metrics(scale) for scale in scales]).alias("rows")
    )
    return metrics.select(inline("rows"))


def find_catalog_gaps(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Find movies in each `dataset` that have ratings but no title, or have multiple titles."""
    keys = ["dataset", "item_id"]
    rating_counts = ratings.groupBy(keys).agg(count("*").alias("rating_count"))
    title_counts = titles.groupBy(keys).agg(count_distinct("title").alias("n_titles"))
    return (
        title_counts.join(rating_counts, keys, "full").fillna(0).filter("n_titles <> 1")
    )
