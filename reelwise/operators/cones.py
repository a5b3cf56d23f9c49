"""Top-k maximum inner product search where both queries and candidates stay distributed.

Candidates are bucketed by norm into rings, and within a ring by direction into cones. A query is
shuffled only to the cones whose angle and norm bounds could improve its current top k. The
bounds follow LEMP (Teflioudi et al., SIGMOD 2015) and cone trees (Ram and Gray, KDD 2012).
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    lit,
    log,
    pmod,
    xxhash64,
    zeroifnull,
)

from reelwise.functions.numbers import random_fraction
from reelwise.kernels.arrays import to_matrix, to_norms_and_directions
from reelwise.kernels.directions import nearest_axes, promising_cones
from reelwise.kernels.scoring import scan_by_length
from reelwise.limits import Limits
from reelwise.operators.relational import (
    explode_range,
    skew_aware_join,
    top_k_per_group,
)
from reelwise.runtime import map_batches, shuffle_partitions
from reelwise.scratch import materialize

# One row per query, with its matches sorted by descending score.
SEARCH_RESULT_SCHEMA = "query_id BIGINT, vector ARRAY<DOUBLE>, match_ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>"
NO_MIN_SCORE = float("-inf")

# Each ring holds about this many times as many candidates as the previous, higher-norm ring.
_RING_GROWTH = 4
_MAX_RINGS = 32


class ConeIndex:
    """An index of `size` candidates: `match_id`, `vector` and `place` (rough descending norm rank).

    `scan_kernel` searches a single cell. Each cell holds up to about `cell_size` candidates,
    which defaults to `Limits.vectors_per_cell`.
    """

    def __init__(
        self,
        candidates: DataFrame,
        size: int,
        scan_kernel: Callable = scan_by_length,
        cell_size: int | None = None,
    ):
        self._scan = scan_kernel
        self._limits = limits = Limits.of(candidates.sparkSession)
        self._cell_size = cell_size = cell_size or limits.vectors_per_cell
        n_axes = min(math.ceil(2 * size / cell_size), limits.max_axes)
        self._axes = sample_axes(candidates, "match_id", n_axes, size)

        scaled_rank = greatest(col("place") / limits.broadcast_vectors, lit(1.0))
        ring = floor(log(float(_RING_GROWTH), scaled_rank))
        ring_end = limits.broadcast_vectors * F.pow(lit(_RING_GROWTH), ring + 1)
        with_rings = candidates.withColumn("ring", ring)
        with_cones = materialize(
            assign_axes(with_rings, self._axes, ceil(2 * ring_end / cell_size))
        ).withColumn("cone", col("ring") * limits.max_axes + col("axis"))

        # There are at most `_MAX_RINGS` times `max_axes` cones.
        cones = materialize(
            with_cones.groupBy("cone", "axis").agg(
                F.max("angle").alias("width"),
                F.max("length").alias("longest"),
                F.min("match_id").alias("lowest"),
                ceil(count("*") / cell_size).alias("cells"),
            )
        )
        self._bounds = cones.toArrow()
        self._cell_counts = broadcast(cones.select("cone", "cells"))
        cell = self._cell(pmod(xxhash64("match_id"), "cells"))
        self._members = with_cones.join(self._cell_counts, "cone").select(
            cell, "match_id", "vector"
        )

    def search_nearby(
        self, queries: DataFrame, exclusions: DataFrame, k: int, decimals: int | None
    ) -> DataFrame:
        """Find each query's top matches in one `cell` of its nearest axis, as input to `improve`."""
        sorted_bounds = self._bounds.sort_by("cone")
        used_axes, first_indices = np.unique(sorted_bounds["axis"], return_index=True)
        initial_cones = sorted_bounds.select(["cone", "cells"]).take(first_indices)
        initial_cones = initial_cones.append_column(
            "axis", pa.array(range(len(used_axes)))
        )
        probes = materialize(
            assign_axes(queries, self._axes[used_axes], lit(len(used_axes)))
            .join(
                broadcast(queries.sparkSession.createDataFrame(initial_cones)), "axis"
            )
            .select(
                self._cell(pmod(xxhash64("query_id"), "cells")), "query_id", "vector"
            )
        ).withColumn("floor", lit(NO_MIN_SCORE))
        return self._search(probes, probes, exclusions, k, decimals)

    def improve(
        self, results: DataFrame, exclusions: DataFrame, k: int, decimals: int | None
    ) -> DataFrame:
        """Merge `results` with any better matches in this index, in `explode_matches` format.

        `results` also holds the `cell` that each query has already probed, if any.
        """
        with_thresholds = results.withColumns(
            {
                "floor": coalesce(get("scores", k - 1), lit(NO_MIN_SCORE)),
                "floor_id": zeroifnull(get("match_ids", k - 1)),
            }
        )
        route = partial(
            promising_cones, axes=self._axes, cones=self._bounds, decimals=decimals
        )
        schema = f"{SEARCH_RESULT_SCHEMA}, cell BIGINT, floor DOUBLE, floor_id BIGINT, cones ARRAY<BIGINT>"
        routed = materialize(map_batches(with_thresholds, route, schema))
        completed = routed.filter("size(cones) = 0")
        pending = routed.filter("size(cones) > 0")

        probes = (
            pending.selectExpr(
                "query_id", "vector", "floor", "cell", "explode(cones) AS cone"
            )
            .join(self._cell_counts, "cone")
            .withColumn("piece", explode_range(col("cells")))
            .filter(~self._cell(col("piece")).eqNullSafe(col("cell")))
            .select(self._cell(col("piece")), "query_id", "vector", "floor")
        )
        new_results = self._search(probes, pending, exclusions, k, decimals)

        candidate_matches = explode_matches(pending).union(explode_matches(new_results))
        score = col("score") if decimals is None else F.round("score", decimals)
        merged = top_k_per_group(
            candidate_matches, "query_id", [score.desc(), "match_id"], k
        )
        return explode_matches(completed).unionByName(merged)

    def _search(
        self,
        probes: DataFrame,
        queries: DataFrame,
        exclusions: DataFrame,
        k: int,
        decimals: int | None,
    ) -> DataFrame:
        query_exclusions = skew_aware_join(
            exclusions, queries.select("query_id"), "query_id", "left_semi"
        )
        cell_exclusions = skew_aware_join(
            query_exclusions,
            self._members.drop("vector"),
            "match_id",
            skewed_like=exclusions,
        )
        return search_cells(
            probes,
            self._members,
            cell_exclusions,
            k,
            decimals,
            self._scan,
            self._cell_size,
        )

    def _cell(self, shard: Column) -> Column:
        return (col("cone") + shard * (_MAX_RINGS * self._limits.max_axes)).alias(
            "cell"
        )


def search_cells(
    probes: DataFrame,
    candidates: DataFrame,
    exclusions: DataFrame,
    k: int,
    decimals: int | None,
    scan_kernel: Callable = scan_by_length,
    probes_per_replica: int | None = None,
) -> DataFrame:
    """Find each query's top matches among the candidates in the `cell` that it probes.

    Cells must be bounded in size. A hot cell is replicated once per `probes_per_replica` probes
    (by default `Limits.vectors_per_cell`), so both inputs of every task are bounded.
    """
    spark = probes.sparkSession
    join_keys = ["query_id", "cell"]
    probes_per_replica = probes_per_replica or Limits.of(spark).vectors_per_cell
    n_replicas = ceil(count("*") / probes_per_replica).alias("copies")
    replica_counts = materialize(probes.groupBy("cell").agg(n_replicas))
    excluded_ids = (
        exclusions.distinct()
        .join(probes, join_keys, "left_semi")
        .groupBy(join_keys)
        .agg(collect_list("match_id").alias("skip"))
    )
    salted_probes = (
        skew_aware_join(probes, replica_counts, "cell")
        .join(excluded_ids, join_keys, "left")
        .withColumn("copy", pmod(xxhash64("query_id"), "copies"))
    )
    replicated_candidates = candidates.join(replica_counts, "cell").withColumn(
        "copy", explode_range(col("copies"))
    )

    def scan_cell(cell_queries: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        if not len(cell_queries):
            return pa.table({})
        results = pa.Table.from_batches(
            scan_kernel(cell_queries, cell_candidates, k, decimals)
        )
        return results.append_column("cell", cell_queries["cell"])

    # The scan is compute-heavy relative to its input size, so the partitions must not be coalesced.
    salted_probes, replicated_candidates = (
        side.repartition(shuffle_partitions(spark), "cell", "copy").groupBy(
            "cell", "copy"
        )
        for side in (salted_probes.drop("copies"), replicated_candidates.drop("copies"))
    )
    return salted_probes.cogroup(replicated_candidates).applyInArrow(
        scan_cell, f"{SEARCH_RESULT_SCHEMA}, cell BIGINT"
    )


def explode_matches(results: DataFrame) -> DataFrame:
    """Explode per-query results into rows of `query_id`, `position`, `match_id` and `score`."""
    exploded = results.selectExpr(
        "query_id", "scores", "posexplode(match_ids) AS (pos, match_id)"
    )
    return exploded.selectExpr(
        "query_id", "pos + 1 AS position", "match_id", "scores[pos] AS score"
    )


def draw(
    df: DataFrame, id_column: str, n: int, total_rows: int, salt: str
) -> DataFrame:
    """Deterministically sample up to `n` rows from a DataFrame with at least `total_rows` rows."""
    random_value = random_fraction(0, salt, id_column)
    return (
        df.filter(random_value < (2 * n + 50) / total_rows)
        .orderBy(random_value, id_column)
        .limit(n)
    )


def sample_axes(
    vectors: DataFrame, id_column: str, n: int, total_rows: int
) -> np.ndarray:
    """Sample the directions of up to `n` vectors, so that the axes follow the data distribution."""
    sample = draw(vectors.select(id_column, "vector"), id_column, n, total_rows, "axes")
    return to_norms_and_directions(to_matrix(sample.toArrow()["vector"]))[1]


def assign_axes(vectors: DataFrame, axes: np.ndarray, n_axes: Column) -> DataFrame:
    """Add each vector's nearest `axis` among the first `n_axes`, its `angle` and its `length`."""
    with_n_axes = vectors.withColumn("n_axes", n_axes)
    schema = f"{with_n_axes.schema.toDDL()}, axis BIGINT, angle DOUBLE, length DOUBLE"
    return map_batches(with_n_axes, partial(nearest_axes, axes=axes), schema).drop(
        "n_axes"
    )
