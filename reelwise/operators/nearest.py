"""Exact top-k maximum inner product search between two vector tables, without a cross join.

A high dot product requires a large norm, so the highest-norm candidates, up to a fixed limit, are
broadcast as the *head*. Each query scans the head until the remaining norms are too small to reach
its top k. A small table fits entirely in the head. Any other candidates stay distributed in a
`ConeIndex`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, desc, floor, lit, log2

from reelwise.functions.numbers import random_fraction
from reelwise.functions.vectors import dot
from reelwise.kernels.angles import Fan, scan_by_angle
from reelwise.kernels.scoring import (
    NUM_TIE_BREAKERS,
    SortedCandidates,
    best_matches,
    shelve,
)
from reelwise.limits import Limits
from reelwise.operators.cones import (
    SEARCH_RESULT_SCHEMA,
    NO_MIN_SCORE,
    ConeIndex,
    explode_matches,
)
from reelwise.operators.model import get_vector_dimension
from reelwise.operators.relational import find_hot_keys
from reelwise.runtime import create_local_table, map_batches, shuffle_partitions
from reelwise.scratch import materialize

# Norms are bucketed in steps of about 1%, so the range of a double spans at most about 70,000 bands.
_BANDS_PER_DOUBLING = 32


class VectorIndex:
    """A reusable search index over candidates given as (unique id, vector).

    The candidates are read more than once, so pass a stored or materialized table.
    """

    def __init__(self, candidates: DataFrame):
        spark = candidates.sparkSession
        broadcast_limit = Limits.of(spark).broadcast_vectors
        self.candidates = as_vectors(candidates, "match_id")
        self.size = self.candidates.count()
        head, self._tail = self.candidates, None
        if self.size > broadcast_limit:
            ranked = _with_norm_rank(self.candidates)
            head = materialize(_select_head_candidates(ranked, broadcast_limit))
            tail = ranked.join(
                broadcast(head.select("match_id")), "match_id", "left_anti"
            )
            self._tail = ConeIndex(tail, self.size - broadcast_limit)
        self._head_ids = broadcast(head.select("match_id"))
        # Broadcast a plain tuple so that executors can unpickle it without this package.
        self._shelf = spark.sparkContext.broadcast(tuple(shelve(head.toArrow())))

    def search(
        self,
        queries: DataFrame,
        k: int,
        exclusions: DataFrame | None = None,
        decimals: int | None = None,
    ) -> DataFrame:
        """Return each query's top `k` candidates as `query_id`, `position`, `match_id`, `score`.

        `queries` is (unique id, vector) and `exclusions` is (query id, candidate id). Excluded
        candidates do not count toward `k`. Ties, after rounding scores to `decimals` if given,
        are broken by the lower candidate id.
        """
        if k < 1:
            raise ValueError(f"k must be positive, not {k}")
        head_bc = self._shelf
        num_partitions = shuffle_partitions(queries.sparkSession)
        queries = as_vectors(queries, "query_id").withColumn("floor", lit(NO_MIN_SCORE))
        exclusions = as_exclusions(exclusions, queries)
        prepared = (
            queries.repartition(num_partitions, "query_id")
            .join(self._head_skips(exclusions, num_partitions), "query_id", "left")
            .sortWithinPartitions("query_id")
        )
        matches = map_batches(
            prepared,
            lambda batch: best_matches(
                batch, SortedCandidates(*head_bc.value), k, decimals
            ),
            SEARCH_RESULT_SCHEMA,
        )
        if not self._tail:
            return explode_matches(matches)
        head_matches = matches.withColumn("cell", lit(None).cast("bigint"))
        return self._tail.improve(head_matches, exclusions, k, decimals)

    def _head_skips(self, exclusions: DataFrame, num_partitions: int) -> DataFrame:
        """Collect each query's exclusions into `skip`, restricted to the head to bound its size."""
        head_exclusions = exclusions.join(self._head_ids, "match_id", "left_semi")
        if find_hot_keys(exclusions, ["query_id"]):
            head_exclusions = head_exclusions.distinct()
        by_query = head_exclusions.repartition(num_partitions, "query_id").groupBy(
            "query_id"
        )
        return by_query.agg(collect_set("match_id").alias("skip"))


def find_cosine_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, decimals: int | None = None
) -> DataFrame:
    """Search like `VectorIndex.search`, but between unit vectors and excluding self-matches.

    There is no head because all norms are equal. Up to `Limits.broadcast_vectors` candidates are
    broadcast. Larger tables are partitioned into cells of that size: a query gets a minimum score
    from its nearest cell, then scans only the cones whose angular bound can beat it. Wide cones
    prune little, so cells are few and large, and the narrow cones within them do most of the pruning.
    """
    spark = queries.sparkSession
    queries = as_vectors(queries, "query_id")
    candidates = as_vectors(candidates, "match_id")
    if not (size := candidates.count()):
        return explode_matches(create_local_table(spark, [], SEARCH_RESULT_SCHEMA))
    if size <= (broadcast_limit := Limits.of(spark).broadcast_vectors):
        index_bc = spark.sparkContext.broadcast(vars(Fan(candidates.toArrow())))
        repartitioned = queries.repartition(shuffle_partitions(spark))
        matches = map_batches(
            repartitioned.withColumn("floor", lit(NO_MIN_SCORE)),
            lambda batch: Fan.restored(index_bc.value).scan(batch, k, decimals),
            SEARCH_RESULT_SCHEMA,
        )
        return explode_matches(matches)
    index = ConeIndex(
        candidates.withColumn("place", lit(size)), size, scan_by_angle, broadcast_limit
    )
    no_exclusions = as_exclusions(None, queries)
    return index.improve(
        index.search_nearby(queries, no_exclusions, k, decimals),
        no_exclusions,
        k,
        decimals,
    )


def as_vectors(df: DataFrame, id_col: str) -> DataFrame:
    """Convert an (id, vector) table to the schema that searches expect."""
    return df.toDF(id_col, "vector").selectExpr(f"bigint({id_col})", "vector")


def as_exclusions(exclusions: DataFrame | None, queries: DataFrame) -> DataFrame:
    """Rename (query id, candidate id) to `query_id` and `match_id`; None gives an empty table."""
    if exclusions is None:
        exclusions = queries.select("query_id", "query_id").limit(0)
    return exclusions.toDF("query_id", "match_id")


def _with_norm_rank(candidates: DataFrame) -> DataFrame:
    """Add `place`, the approximate rank by descending norm, using a histogram to avoid a sort."""
    squared_norm = dot("vector", "vector", get_vector_dimension(candidates, "vector"))
    band = floor(log2(squared_norm + 1e-300) * _BANDS_PER_DOUBLING)
    banded = candidates.withColumn("band", band)
    cumulative_count = F.sum("count").over(Window.orderBy(desc("band")))
    histogram = materialize(
        banded.groupBy("band").count().withColumn("end", cumulative_count)
    )
    approx_rank = col("end") - col("count") * random_fraction(0, "place", "match_id")
    joined = banded.join(broadcast(histogram), "band")
    return joined.select("match_id", "vector", approx_rank.alias("place"))


def _select_head_candidates(ranked: DataFrame, limit: int) -> DataFrame:
    """Select at most `limit` candidates: the lowest ids, which win ties, and the largest norms."""
    num_lowest = min(NUM_TIE_BREAKERS, limit // 2)
    lowest_ids = ranked.orderBy("match_id").limit(num_lowest)
    largest_norms = ranked.filter(col("place") <= 0.95 * (limit - num_lowest)).limit(
        limit - num_lowest
    )
    return lowest_ids.union(largest_norms).drop("place").dropDuplicates(["match_id"])
