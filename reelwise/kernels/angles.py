"""Cosine nearest-neighbour search for a batch of unit vectors over a bounded candidate set.

Unit vectors cannot be pruned by norm, so candidates are clustered into narrow cones. A query probes
its nearest cones first, and further ones only if their angular bound could improve its top k.
Pairs are prefiltered in single precision, and only potential top-k matches are scored exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelwise.kernels.arrays import to_matrix, to_norms_and_directions
from reelwise.kernels.scoring import MARGIN, TopKMatches

_CANDIDATES_PER_CONE = 24
_CENTROID_ITERATIONS = 3

# Beyond this many cones, computing their bounds would cost more than scoring their members.
_MAX_CONES = 700

# Cumulative number of nearest cones considered per query after each round but the last.
_ROUNDS = (2, 12)

_QUERY_TILE_SIZE = 5000
_CANDIDATE_TILE_SIZE = 512

# Batch size for exact scoring of prefiltered pairs.
_EXACT_PAIRS_PER_BATCH = 2**18


class Fan:
    """Cone index of unit-length candidates (`match_id`, `vector`), clustered by nearest axis."""

    def __init__(self, candidates: pa.Table):
        ids = np.asarray(candidates["match_id"])
        vectors = to_matrix(candidates["vector"])
        id_order = np.argsort(ids)
        axes = vectors[id_order[:: max(_CANDIDATES_PER_CONE, len(ids) // _MAX_CONES)]]
        sample = vectors[
            id_order[:: max(len(ids) // (_CANDIDATES_PER_CONE * _MAX_CONES), 1)]
        ]
        for _ in range(_CENTROID_ITERATIONS):
            sums = np.zeros_like(axes)
            np.add.at(sums, _find_nearest_axes(sample, axes), sample)
            norms, centroids = to_norms_and_directions(sums)
            axes = np.where(norms[:, None] > 0, centroids, axes)
        used_axes, cone_ids = np.unique(
            _find_nearest_axes(vectors, axes), return_inverse=True
        )
        order = np.argsort(cone_ids, kind="stable")
        self._axes = axes[used_axes]
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._starts = np.searchsorted(cone_ids[order], np.arange(len(used_axes) + 1))
        angles = _cosines_to_angles(
            np.einsum("nr,nr->n", self._vectors, self._axes[cone_ids[order]])
        )
        widths = np.maximum.reduceat(angles, self._starts[:-1])
        bound_terms = (
            np.cos(widths),
            np.sin(widths),
            widths > np.pi / 2,
            np.ones(len(widths)),
        )
        chords = np.sqrt((2 - 2 * self._axes @ self._axes.T).clip(0)) + MARGIN
        self._rims = np.array(bound_terms, np.float32)
        self._chords = chords.astype(np.float32)
        self._rough = self._vectors.astype(np.float32)
        self.pairs_scored = 0

    @classmethod
    def restored(cls, state: dict) -> "Fan":
        """Restore an index from its `vars` dict, which can be unpickled without this package."""
        index = cls.__new__(cls)
        vars(index).update(state)
        return index

    def scan(
        self, queries: pa.RecordBatch, k: int, decimals: int | None
    ) -> Iterator[pa.RecordBatch]:
        """Run `closest` on any number of queries, one tile at a time."""
        for offset in range(0, queries.num_rows, _QUERY_TILE_SIZE):
            yield self.closest(queries.slice(offset, _QUERY_TILE_SIZE), k, decimals)

    def closest(
        self, queries: pa.RecordBatch, k: int, decimals: int | None
    ) -> pa.RecordBatch:
        """Return each query's `k` nearest candidates scoring at least `floor`, excluding itself."""
        vectors = to_matrix(queries["vector"])
        query_ids = np.asarray(queries["query_id"])
        vectors_f32 = vectors.astype(np.float32)
        cosines = vectors_f32 @ self._axes.T.astype(np.float32)
        tolerance = MARGIN + (0.0 if decimals is None else 10.0**-decimals)
        cosines_desc = np.sort(cosines, axis=1)[:, ::-1]
        bisector_dists = (cosines_desc[:, :1] - MARGIN - cosines) / self._chords[
            cosines.argmax(axis=1)
        ]
        top_k = TopKMatches(np.array(queries["floor"]), k, decimals)
        unvisited = cosines > -np.inf

        for n_probes in (*_ROUNDS, len(self._axes)):
            is_near = cosines >= cosines_desc[:, :n_probes][:, -1:]
            thresholds = top_k.bar - tolerance
            probe_mask = np.ascontiguousarray(
                (
                    unvisited
                    & is_near
                    & self._reaches(cosines, bisector_dists, thresholds)
                ).T
            )
            unvisited &= ~is_near
            for rows, candidate_rows in _rebatch_pairs(
                self._screen(vectors_f32, probe_mask, thresholds, k, tolerance)
            ):
                left = vectors.take(rows, axis=0)
                right = self._vectors.take(candidate_rows, axis=0)
                ids = self._ids[candidate_rows]
                scores = np.einsum("nr,nr->n", left, right)
                not_self = ids != query_ids[rows]
                top_k.enter(rows[not_self], ids[not_self], scores[not_self])
                top_k.settle()
        return top_k.report(queries)

    def _reaches(
        self, cosines: np.ndarray, bisector_dists: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the cones whose members could meet each query's cosine threshold.

        A member lies within its cone's width of the axis, and on its own side of the hyperplane
        bisecting that axis and the query's nearest axis. `bisector_dists` holds the query's
        distance to that hyperplane.
        """
        radius = _cosines_to_angles(thresholds)
        is_obtuse = radius > np.pi / 2
        sines = np.where(is_obtuse, np.inf, np.sin(radius)).astype(np.float32)
        # cos(radius + width), shifted below -1 to disable the bound if either angle is obtuse.
        terms = np.broadcast_arrays(
            np.cos(radius), -np.sin(radius), -3, -3 * is_obtuse - MARGIN
        )
        min_cosines = np.column_stack(terms).astype(np.float32) @ self._rims
        return (cosines >= min_cosines) & (bisector_dists <= sines[:, None])

    def _screen(
        self,
        vectors_f32: np.ndarray,
        probe_mask: np.ndarray,
        thresholds: np.ndarray,
        k: int,
        tolerance: float,
    ) -> Iterator[np.ndarray]:
        """Yield (query row, candidate row) pairs in probed cones that pass a float32 prefilter."""
        thresholds = thresholds.astype(np.float32)
        has_no_threshold = np.isneginf(thresholds)
        for cone in np.flatnonzero(probe_mask.any(axis=1)):
            rows, (first, end) = (
                np.flatnonzero(probe_mask[cone]),
                self._starts[cone : cone + 2].tolist(),
            )
            query_vectors = vectors_f32.take(rows, axis=0)
            for start in range(first, end, _CANDIDATE_TILE_SIZE):
                scores = (
                    query_vectors
                    @ self._rough[start : min(start + _CANDIDATE_TILE_SIZE, end)].T
                )
                self.pairs_scored += scores.size
                if scores.shape[1] > k and has_no_threshold[rows].any():
                    # Use the (k + 1)th best score to allow for a self-match.
                    cutoff = np.partition(scores, -k - 1, axis=1)[:, -k - 1]
                    thresholds[rows] = np.maximum(thresholds[rows], cutoff - tolerance)
                hits = np.flatnonzero(scores >= thresholds[rows, None])
                row, column = np.divmod(hits, scores.shape[1])
                yield np.array((rows[row], start + column))


def scan_by_angle(
    queries: pa.Table, candidates: pa.Table, k: int, decimals: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield the nearest candidates for all queries routed to one cell."""
    index = Fan(candidates)
    for batch in queries.combine_chunks().to_batches():
        yield from index.scan(batch, k, decimals)


def _rebatch_pairs(pairs: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Regroup pairs (one per column) into batches of at most `_EXACT_PAIRS_PER_BATCH`."""
    buffer, size = [], 0
    for chunk in pairs:
        buffer.append(chunk)
        size += chunk.shape[1]
        if size >= _EXACT_PAIRS_PER_BATCH:
            yield from np.array_split(
                np.hstack(buffer), size // _EXACT_PAIRS_PER_BATCH + 1, axis=1
            )
            buffer, size = [], 0
    if size:
        yield np.hstack(buffer)


def _find_nearest_axes(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    tiles = np.array_split(vectors, len(vectors) // _QUERY_TILE_SIZE + 1)
    return np.concatenate([(tile @ axes.T).argmax(axis=1) for tile in tiles])


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))
