"""Approximate nearest neighbour search by inner product, using cross-polytope LSH.

Each hash table rotates a vector with fast Hadamard transforms and buckets it by its nearest signed
axes. A query probes its own bucket and the next most likely ones in every table (multi-probe LSH),
and the candidates are reranked by exact score. The number of probes needed depends on the data, so
it is calibrated against brute-force results for a bounded sample of queries.

Buckets are packed into cells of bounded size, and each cell is matched against a bounded batch of
queries at a time, which spreads skewed buckets across tasks. Candidate pairs are never
materialized as rows.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    lit,
    pmod,
    size,
    sqrt,
    xxhash64,
)

from reelwise.limits import Limits
from reelwise.llm.kernels import cross_polytope as kernels
from reelwise.llm.kernels.segments import sizes_to_offsets
from reelwise.operators.relational import (
    explode_range,
    skew_aware_join,
    top_k_per_group,
)
from reelwise.runtime import map_batches, shuffle_partitions
from reelwise.scratch import materialize

_MATCHES_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"

# A hash table has about 8 * sqrt(n) buckets for n vectors, capped at 2 ** 18. The cap bounds the
# array of bucket sizes, which is the only part of the index that is not distributed.
_MAX_BITS = 18

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """An LSH index of vectors and their buckets, for `k`-nearest-neighbour queries.

    Input DataFrames need the columns `vec_id` and `embedding`; others are ignored. Rows with a null
    id are dropped, as are vectors that are null, zero, or have a null or non-finite component.
    Rows are deduplicated by id, keeping the lexicographically greatest vector. Short vectors are
    zero-padded. An empty index or query set returns no rows.
    """

    entries: DataFrame
    hashes: kernels.Hashes
    cells: kernels.CellLayout
    k: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, k: int = 20, tables: int = 4, seed: int = 0
    ) -> "CrossPolytopeIndex":
        """Build an index by hashing every valid vector into `tables` hash tables."""
        # Ties are broken by smallest id, so only the first k + 1 identical vectors can be returned.
        vectors = materialize(
            top_k_per_group(
                _filter_valid_embeddings(embeddings), "vector", ["id"], k + 1
            ).drop("position")
        )
        n_vectors, dimensions, max_norm = vectors.agg(
            count("*"), F.max(size("vector")), F.max(sqrt(_squared_norm("vector")))
        ).first()
        bits = min(round(math.log2(n_vectors + 1) / 2) + 3, _MAX_BITS)
        hashes = kernels.Hashes.draw(
            dimensions or 1, max_norm or 1.0, tables, bits, seed
        )
        assign_buckets = partial(kernels.bucket_lists, hashes)

        @arrow_udf("array<int>")
        def cross_polytope_buckets(column: pa.Array) -> pa.Array:
            return assign_buckets(column)

        entries = materialize(
            vectors.withColumn("buckets", cross_polytope_buckets("vector"))
        )
        bucket_counts = (
            entries.select(explode("buckets").alias("bucket")).groupBy("bucket").count()
        )
        bucket_ids, counts = map(np.asarray, bucket_counts.toArrow().columns)
        sizes = np.zeros(tables * hashes.buckets, np.int64)
        sizes[bucket_ids] = counts
        cell_size = Limits.of(embeddings.sparkSession).vectors_per_cell
        return cls(
            entries, hashes, kernels.CellLayout(sizes_to_offsets(sizes), cell_size), k
        )

    def probes_for(
        self, queries: DataFrame, recall: float, sample_size: int = 200
    ) -> int:
        """Estimate the probes per table needed to reach `recall`, using `sample_size` queries."""
        dimensions = self.hashes.dimensions
        sample = (
            self._queries(queries).orderBy(xxhash64("id")).limit(sample_size).toArrow()
        )
        scan = partial(kernels.scan, dimensions, self.k, sample)
        ground_truth = _select_top_k(
            map_batches(self.entries.drop("buckets"), scan, _MATCHES_SCHEMA), self.k
        )
        neighbours = self.entries.join(
            broadcast(ground_truth), col("id") == col("vec_id")
        )
        neighbours = neighbours.select("query_id", "vector").toArrow()
        if not len(neighbours):
            return 1
        query_ids = np.asarray(neighbours["query_id"])
        vectors = kernels.to_padded_matrix(neighbours["vector"], dimensions)
        sampled_queries = zip(
            np.asarray(sample["id"]),
            kernels.to_padded_matrix(sample["vector"], dimensions),
        )
        required_probes = np.concatenate(
            [
                kernels.count_required_probes(self.hashes, v, vectors[query_ids == i])
                for i, v in sampled_queries
            ]
        )
        probes = int(np.quantile(required_probes, recall, method="higher"))
        _log.info(
            "%d probes reach a recall of %.3f",
            probes,
            np.mean(required_probes <= probes),
        )
        return probes

    def search(self, queries: DataFrame, probes: int) -> DataFrame:
        """Return each query's top `k` matches: `query_id`, `rank`, `vec_id` and the exact `score`.

        A query never matches its own id, and gets fewer than `k` rows only if there are too few
        vectors. Ties are broken by smallest id.
        """
        cells, spark = self.cells, queries.sparkSession
        valid_queries = self._queries(queries).repartition(shuffle_partitions(spark))
        plan_probes = partial(kernels.visits, self.hashes, cells, probes, self.k)
        schema = f"{valid_queries.schema.toDDL()}, cell BIGINT, buckets ARRAY<INT>"
        cell_probes = materialize(map_batches(valid_queries, plan_probes, schema))

        @arrow_udf("long")
        def assign_cell(buckets: pa.Array, ids: pa.Array) -> pa.Array:
            return pa.array(cells.holding(np.asarray(buckets), np.asarray(ids)))

        indexed = self.entries.select(
            "id", "vector", explode("buckets").alias("bucket")
        )
        indexed = indexed.withColumn(
            "cell", assign_cell.asNondeterministic()("bucket", "id")
        )
        # Salt hot cells: replicate each once per `cells.size` queries, with `shift` as the salt.
        salt_counts = materialize(
            cell_probes.groupBy("cell").agg(
                ceil(count("*") / cells.size).alias("shifts")
            )
        )
        query_side = skew_aware_join(cell_probes, salt_counts, "cell").withColumn(
            "shift", pmod(xxhash64("id"), "shifts")
        )
        index_side = indexed.join(salt_counts, "cell").withColumn(
            "shift", explode_range(col("shifts"))
        )
        cogrouped = _group_for_cogroup(query_side, "buckets").cogroup(
            _group_for_cogroup(index_side, "bucket")
        )
        rerank = partial(kernels.rerank, self.hashes.dimensions, self.k)
        return _select_top_k(
            cogrouped.applyInArrow(lambda a, b: rerank(a, b), _MATCHES_SCHEMA), self.k
        )

    def _queries(self, queries: DataFrame) -> DataFrame:
        """Return the valid queries, truncated to the dimensionality of the index."""
        return _filter_valid_embeddings(queries).withColumn(
            "vector", F.slice("vector", 1, self.hashes.dimensions)
        )


def find_nearest_neighbours(
    queries: DataFrame, embeddings: DataFrame, k: int = 20, recall: float = 0.97
) -> DataFrame:
    """Index `embeddings` and search it with enough probes to reach the target `recall`."""
    index = CrossPolytopeIndex.build(embeddings, k)
    return index.search(queries, index.probes_for(queries, recall))


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one valid `vector` per `id`. Null or non-finite components fail the norm check."""
    squared_norm = _squared_norm("embedding")
    return (
        embeddings.filter(
            col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
        )
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.max("embedding").alias("vector"))
    )


def _group_for_cogroup(df: DataFrame, bucket_col: str) -> GroupedData:
    """Group one side of the cogroup. Columns are re-aliased because both sides share lineage."""
    aliased = df.select(
        *(col(c).alias(c) for c in ("cell", "shift", "id", "vector", bucket_col))
    )
    n_partitions = shuffle_partitions(df.sparkSession)
    return aliased.repartition(n_partitions, "cell", "shift").groupBy("cell", "shift")


def _squared_norm(vector_col: str) -> Column:
    return aggregate(vector_col, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return the top `k` matches per query, deduplicating pairs found in several hash tables."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        matches.select(
            "query_id", dense_rank().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
        .distinct()
    )
