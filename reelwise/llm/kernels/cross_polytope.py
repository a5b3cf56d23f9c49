"""Multiprobe cross-polytope LSH (Andoni et al., 2015) with exact reranking."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.kernels.arrays import to_norms_and_directions
from reelwise.llm.kernels.hashing import mix64
from reelwise.llm.kernels.segments import expand_segments, sizes_to_offsets

# Maximum number of scores or probe costs a task holds in memory at once.
_MAX_MATRIX_ENTRIES = 2**21

# Rounding error allowed in matrix products, relative to the product of the two vector norms.
_ROUNDING_TOLERANCE = 1e-12


class Hashes(NamedTuple):
    """The hash functions for all LSH tables.

    `signs[table, function]` holds the three random diagonals of one pseudo-rotation. Each function
    uses the first `axes[function]` rotated coordinates. `radius` is an upper bound on vector norms.
    """

    dimensions: int
    radius: float
    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimensions: int, radius: float, n_tables: int, bits: int, seed: int
    ) -> "Hashes":
        """Sample random hash functions with `2 ** bits` buckets per table."""
        width_bits = dimensions.bit_length()
        n_full, extra_bits = divmod(bits, width_bits + 1)
        axes = (2**width_bits,) * n_full + (
            (2 ** (extra_bits - 1),) if extra_bits else ()
        )
        shape = n_tables, len(axes), 3, 2**width_bits, 1
        signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)
        return cls(dimensions, radius, signs, axes)

    @property
    def tables(self) -> int:
        """The number of hash tables."""
        return len(self.signs)

    @property
    def buckets(self) -> int:
        """The number of buckets per table."""
        return int(np.prod([2 * count for count in self.axes]))

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each indexed vector a bucket per table by its nearest signed axes after rotation.

        An extra coordinate first lifts all vectors to the unit sphere. It is zero for queries,
        which reduces maximum inner product search to angular nearest neighbour search.
        """
        scaled = vectors / self.radius
        extra_coord = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        buckets = np.zeros((self.tables, len(vectors)), np.int64)
        for table in range(self.tables):
            for projections in self._signed_axes(
                table, np.column_stack((scaled, extra_coord))
            ):
                buckets[table] = buckets[table] * projections.shape[
                    1
                ] + projections.argmax(axis=1)
        return buckets

    def probe_costs(self, table: int, queries: np.ndarray) -> np.ndarray:
        """Return the probe cost of each (query, bucket) pair. Lower costs are probed first."""
        costs = np.zeros((len(queries), 1), np.float32)
        _, unit_vectors = to_norms_and_directions(queries)
        for projections in self._signed_axes(table, unit_vectors):
            gaps = np.square(projections.max(axis=1, keepdims=True) - projections)
            costs = (costs[:, :, None] + gaps[:, None, :]).reshape(len(queries), -1)
        return costs

    def _signed_axes(
        self, table: int, unit_vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        for diagonals, count in zip(self.signs[table], self.axes):
            rotated = np.zeros((diagonals.shape[1], len(unit_vectors)), np.float32)
            rotated[: unit_vectors.shape[1]] = unit_vectors.T
            for diagonal in diagonals:
                rotated = hadamard(rotated * diagonal)
            yield np.concatenate((rotated[:count], -rotated[:count])).T


class CellLayout(NamedTuple):
    """The buckets of all tables, concatenated and partitioned into cells of about `size` vectors."""

    offsets: np.ndarray
    size: int

    def holding(self, buckets: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each vector's cell. Buckets that span several cells are hash-partitioned by ID."""
        sizes = np.maximum(self.offsets[buckets + 1] - self.offsets[buckets], 1)
        position = mix64(ids.astype(np.uint64)) % sizes.astype(np.uint64)
        return (self.offsets[buckets] + position.astype(np.int64)) // self.size

    def spanned(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand buckets into the cells they span, returning (indices into `buckets`, cell IDs)."""
        start = self.offsets[buckets]
        end = self.offsets[buckets + 1]
        first = start // self.size
        last = (end - 1) // self.size
        bucket_idx, offset = expand_segments(np.where(end > start, last - first + 1, 0))
        return bucket_idx, first[bucket_idx] + offset


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column."""
    size, count = columns.shape
    result = columns * columns.dtype.type(size**-0.5)
    for level in range(size.bit_length() - 1):
        halves = result.reshape(size >> level + 1, 2, count << level)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return result


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert a vector column to a float64 matrix, zero-padding short vectors."""
    matrix = np.zeros((len(vectors), dimensions))
    mask = np.arange(dimensions) < np.asarray(pc.list_value_length(vectors))[:, None]
    matrix[mask] = np.asarray(pc.list_flatten(vectors))
    return matrix


def bucket_lists(hashes: Hashes, vectors: pa.Array) -> pa.ListArray:
    """Return each vector's bucket IDs, offset to be unique across tables."""
    local_ids = hashes.homes(to_padded_matrix(vectors, hashes.dimensions)).T
    global_ids = (local_ids + np.arange(hashes.tables) * hashes.buckets).astype(
        np.int32
    )
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * hashes.tables
    return pa.ListArray.from_arrays(offsets, global_ids.ravel())


def count_required_probes(
    hashes: Hashes, query: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    """Return the number of probes per table the query needs to retrieve each neighbour."""
    probe_counts = []
    for table, buckets in enumerate(hashes.homes(neighbours)):
        costs = hashes.probe_costs(table, query[None])[0]
        probe_counts.append(np.searchsorted(np.sort(costs), costs[buckets]) + 1)
    return np.min(probe_counts, axis=0)


def visits(
    hashes: Hashes, cells: CellLayout, probes: int, k: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield one row per (query, cell) pair, listing the buckets to probe in that cell."""
    chunk_size = max(_MAX_MATRIX_ENTRIES // (hashes.buckets * hashes.tables), 1)
    for start in range(0, len(batch), chunk_size):
        queries = batch.slice(start, chunk_size)
        vectors = to_padded_matrix(queries["vector"], hashes.dimensions)
        probed = [
            _select_probe_buckets(hashes, cells, t, vectors, probes, k)
            for t in range(hashes.tables)
        ]
        query, bucket = np.nonzero(np.hstack(probed))
        probe_idx, cell = cells.spanned(bucket)
        query = query[probe_idx]
        bucket = bucket[probe_idx].astype(np.int32)
        starts = np.flatnonzero(np.diff(query, prepend=-1) | np.diff(cell, prepend=-1))
        lists = pa.ListArray.from_arrays(
            np.append(starts, len(cell)).astype(np.int32), bucket
        )
        routed = queries.take(query[starts])
        yield routed.append_column("cell", pa.array(cell[starts])).append_column(
            "buckets", lists
        )


def rerank(dimensions: int, k: int, visitors: pa.Table, members: pa.Table) -> pa.Table:
    """Return the top `k` members of the probed buckets for each query in `visitors`."""
    members = members.sort_by("bucket")
    member_buckets = np.asarray(members["bucket"])
    probed = np.asarray(pc.list_flatten(visitors["buckets"]))
    order = np.argsort(probed, kind="stable")
    query_rows = expand_segments(np.asarray(pc.list_value_length(visitors["buckets"])))[
        0
    ][order]
    buckets, counts = np.unique(probed, return_counts=True)
    blocks = zip(
        np.split(query_rows, sizes_to_offsets(counts)[1:-1]),
        map(
            slice,
            np.searchsorted(member_buckets, buckets),
            np.searchsorted(member_buckets, buckets, "right"),
        ),
    )
    return _score_top_k(dimensions, k, visitors, members, blocks)


def scan(
    dimensions: int, k: int, queries: pa.Table, batch: pa.RecordBatch
) -> list[pa.RecordBatch]:
    """Return each query's top `k` vectors in a batch using brute-force search."""
    full_block = np.arange(len(queries)), slice(0, len(batch))
    return _score_top_k(dimensions, k, queries, batch, [full_block]).to_batches()


def _select_probe_buckets(
    hashes: Hashes,
    cells: CellLayout,
    table: int,
    queries: np.ndarray,
    probes: int,
    k: int,
) -> np.ndarray:
    """Select the `probes` lowest-cost buckets, adding more until they hold `k` non-query vectors."""
    sizes = np.diff(cells.offsets[table * hashes.buckets :][: hashes.buckets + 1])
    costs = hashes.probe_costs(table, queries)
    probed = np.zeros(costs.shape, bool)
    pending = np.arange(len(queries))
    while len(pending) and probes < hashes.buckets:
        cutoff = np.partition(costs[pending], probes - 1, axis=1)[
            :, probes - 1 : probes
        ]
        probed[pending] = costs[pending] <= cutoff
        pending = pending[probed[pending] @ sizes <= k]
        probes = 2 * probes
    probed[pending] = True
    return probed


def _score_top_k(dimensions: int, k: int, queries, members, blocks) -> pa.Table:
    """Score each (query rows, member slice) block and keep the top `k` members per query."""
    query_ids = np.asarray(queries["id"])
    member_ids = np.asarray(members["id"])
    left = to_padded_matrix(queries["vector"], dimensions)
    right = to_padded_matrix(members["vector"], dimensions)
    tolerance = (
        _ROUNDING_TOLERANCE
        * np.linalg.norm(left, axis=1)
        * np.linalg.norm(right, axis=1).max(initial=0)
    )
    kth_score, candidates, n_pending = (
        np.full(len(left), -np.inf),
        [np.empty((2, 0), np.int64)],
        0,
    )

    def prune_candidates() -> tuple[np.ndarray, np.ndarray]:
        query, member = pairs = np.hstack(candidates)
        score = np.zeros(len(query))
        # Sum in a fixed order so a pair gets the same score in every block and partition.
        for axis in range(dimensions):
            score += left[query, axis] * right[member, axis]
        order = np.lexsort((member_ids[member], -score, query))
        sorted_queries = query[order]
        sorted_ids = member_ids[member[order]]
        order = order[
            (np.diff(sorted_queries, prepend=-1) != 0)
            | (sorted_ids != np.roll(sorted_ids, 1))
        ]
        rank = expand_segments(np.bincount(query[order], minlength=1))[1]
        kth_score[query[order[rank == k - 1]]] = score[order[rank == k - 1]]
        return pairs[:, order[rank < k]], score[order[rank < k]]

    for query_rows, bucket in blocks:
        size = bucket.stop - bucket.start
        for rows in np.array_split(
            query_rows, len(query_rows) * size // _MAX_MATRIX_ENTRIES + 1
        ):
            scores = left[rows] @ right[bucket].T
            cutoff = kth_score[rows]
            if size > k + 1:
                cutoff = np.maximum(
                    cutoff, np.partition(scores, -k - 1, axis=1)[:, -k - 1]
                )
            query, member = np.nonzero(scores >= (cutoff - tolerance[rows])[:, None])
            pairs = np.stack((rows[query], member + bucket.start))
            candidates.append(pairs[:, query_ids[pairs[0]] != member_ids[pairs[1]]])
            n_pending += len(query)
            if n_pending > 2 * k * len(left):
                candidates, n_pending = [prune_candidates()[0]], 0

    (query, member), score = prune_candidates()
    return pa.table(
        {"query_id": query_ids[query], "vec_id": member_ids[member], "score": score}
    )
