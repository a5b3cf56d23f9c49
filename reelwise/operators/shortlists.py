"""Approximate top-k by dot product, at a per-query cost nearly independent of the candidate count.

Queries with similar directions share most of their top candidates, so queries are clustered into
cells by direction. A few sampled queries per cell, the *probes*, get an exact search with a larger
k, and their results form the shortlist that all queries in the cell score. Each cell uses the
search depth needed for every probe's top matches to appear in the other probes' results.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelwise.limits import Limits
from reelwise.operators.cones import (
    NO_MIN_SCORE,
    assign_axes,
    explode_matches,
    sample_axes,
    search_cells,
)
from reelwise.operators.nearest import VectorIndex, as_exclusions, as_vectors
from reelwise.operators.relational import skew_aware_join, top_k_per_group
from reelwise.runtime import repartition_if_small
from reelwise.scratch import materialize

# Cell id for zero vectors, which have no direction and for which all candidates tie.
_ZERO_VECTOR_CELL = -1

# A cell that misses the recall target is retried with its search depth multiplied by this factor.
_DEPTH_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class RecallTarget:
    """Configuration for building shortlists.

    Each cell has up to `probes` probes, each initially retrieving `depth * k` results.
    `recall` is the fraction of each probe's top `k` that the other probes' results should contain.
    """

    recall: float = 0.98
    probes: int = 24
    depth: int = 6


def approximate_search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    exclusions: DataFrame | None = None,
    target: RecallTarget = RecallTarget(),
) -> DataFrame:
    """Approximate `VectorIndex.search`: exact scores and full lists, but top matches may be missed.

    The number of probes grows with the square root of the query count. Any other query falls back
    to exact search only if its exclusions exhaust its shortlist, or if its cell cannot meet the
    recall target with a shortlist that fits in one task.
    """
    queries = as_vectors(queries, "query_id")
    exclusions = as_exclusions(exclusions, queries)
    num_queries = max(queries.count(), 1)
    num_cells = min(
        math.ceil(math.sqrt(num_queries) / 2), Limits.of(queries.sparkSession).max_axes
    )
    axes = sample_axes(queries, "query_id", num_cells, num_queries)
    cell = (
        when(col("length") > 0, col("axis")).otherwise(_ZERO_VECTOR_CELL).alias("cell")
    )
    assigned = assign_axes(repartition_if_small(queries), axes, lit(len(axes)))
    clustered = materialize(assigned.select("query_id", "vector", cell))
    return _search_shortlists(
        index, _build_shortlists(index, clustered, k, target), clustered, k, exclusions
    )


def _build_shortlists(
    index: VectorIndex, queries: DataFrame, k: int, target: RecallTarget
) -> DataFrame:
    """Return the shortlisted `match_id`s of each `cell` that meets the target within the size limit."""
    max_shortlist_size = Limits.of(queries.sparkSession).vectors_per_cell
    hash_order = [xxhash64("query_id"), "query_id"]
    probes = materialize(top_k_per_group(queries, "cell", hash_order, target.probes))
    depth, shortlists = k * target.depth, []
    while True:
        cells = materialize(
            _build_shortlists_at_depth(index, probes, k, depth, target.recall)
        )
        shortlists.append(cells.select("cell", explode("shortlist").alias("match_id")))
        pending_cells = cells.filter("shortlist IS NULL")
        depth = depth * _DEPTH_GROWTH_FACTOR
        if depth * target.probes > max_shortlist_size or pending_cells.isEmpty():
            return reduce(DataFrame.union, shortlists)
        probes = probes.join(pending_cells, "cell", "left_semi")


def _build_shortlists_at_depth(
    index: VectorIndex, probes: DataFrame, k: int, depth: int, recall: float
) -> DataFrame:
    """Return each `cell` with its `shortlist`, which is null if `depth` is too low for `recall`."""
    probe_matches = index.search(probes.select("query_id", "vector"), depth)
    match_ranks = (
        probe_matches.join(broadcast(probes.select("query_id", "cell")), "query_id")
        .repartition("cell")
        .groupBy("cell", "match_id")
        .agg(sort_array(collect_list("position")).alias("places"))
    )
    # Leave-one-out recall: a probe's match is recalled at the best rank any other probe gives it.
    # That is the second-best rank for the probe that ranks it highest, and at most `k` for the rest.
    top_k_count = size(F.filter("places", lambda rank: rank <= k))
    recall_depth = when(top_k_count > 0, coalesce(get("places", 1), lit(depth + 1)))
    allowed_misses = floor(F.sum(top_k_count) * (1 - recall)).cast("int")
    required_depth = get(
        sort_array(collect_list(recall_depth), asc=False), allowed_misses
    )
    cells = match_ranks.groupBy("cell").agg(
        greatest(required_depth, lit(k)).alias("needed"),
        collect_list(struct("match_id", col("places")[0].alias("best"))).alias(
            "matches"
        ),
    )
    shortlist = F.filter("matches", lambda match: match["best"] <= col("needed"))[
        "match_id"
    ]
    return cells.select(
        "cell", when(col("needed") <= depth, shortlist).alias("shortlist")
    )


def _search_shortlists(
    index: VectorIndex,
    shortlists: DataFrame,
    queries: DataFrame,
    k: int,
    exclusions: DataFrame,
) -> DataFrame:
    candidates = shortlists.join(index.candidates, "match_id")
    cell_queries = queries.select(
        "cell", "query_id", "vector", lit(NO_MIN_SCORE).alias("floor")
    )
    prefiltered = skew_aware_join(
        exclusions, shortlists.select("match_id").distinct(), "match_id", "left_semi"
    )
    with_cell = skew_aware_join(
        prefiltered,
        queries.select("query_id", "cell"),
        "query_id",
        skewed_like=exclusions,
    )
    cell_exclusions = skew_aware_join(
        with_cell, shortlists, ["cell", "match_id"], "left_semi"
    )
    matches = materialize(
        search_cells(cell_queries, candidates, cell_exclusions, k, None)
    )
    is_complete = size("match_ids") == k
    incomplete = materialize(matches.filter(~is_complete).select("query_id", "vector"))
    complete = explode_matches(matches.filter(is_complete))
    return (
        complete
        if incomplete.isEmpty()
        else complete.union(_exact_search_subset(index, incomplete, k, exclusions))
    )


def _exact_search_subset(
    index: VectorIndex, queries: DataFrame, k: int, exclusions: DataFrame
) -> DataFrame:
    """Run an exact search for a subset of queries without shuffling other queries' exclusions."""
    query_exclusions = skew_aware_join(
        exclusions, queries.select("query_id"), "query_id", "left_semi"
    )
    return index.search(queries.select("query_id", "vector"), k, query_exclusions)
