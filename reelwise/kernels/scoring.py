"""Top-k dot product search for a batch of queries over a bounded set of candidates.

Candidates are scanned in descending order of norm, one tile at a time. Each tile is prefiltered in
single precision, and only the few pairs that could enter the top k are scored exactly.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.kernels.arrays import (
    flatten_lists,
    lists,
    to_matrix,
    to_norms_and_directions,
)

# Number of lowest ids to scan first. They break the tie for queries whose scores are all equal.
NUM_TIE_BREAKERS = 64

# Relative margin added to bounds, so that rounding errors never prune a true match.
MARGIN = 1e-4

_QUERY_TILE_SIZE = 512
_CANDIDATE_TILE_SIZE = 1024


def round_scores(scores: np.ndarray, decimals: int | None) -> np.ndarray:
    """Round scores half away from zero for comparison. No-op if `decimals` is None."""
    if decimals is None:
        return scores
    return np.trunc(scores * 10.0**decimals + np.copysign(0.5, scores)) / 10.0**decimals


def outranks(score, match_id, other_score, other_id) -> np.ndarray:
    """Return whether a match ranks at or above another, by higher score and then by lower id."""
    return (score > other_score) | ((score == other_score) & (match_id <= other_id))


class SortedCandidates(NamedTuple):
    """Candidates in scan order."""

    ids: np.ndarray
    vectors: np.ndarray
    # Suffix maximum of the norms and suffix minimum of the ids.
    longest: np.ndarray
    lowest: np.ndarray
    # Number of known duplicates: candidates with an identical vector and a lower id.
    twins: np.ndarray
    # Indices that sort the candidates by id.
    by_id: np.ndarray


def shelve(candidates: pa.Table) -> SortedCandidates:
    """Sort (`match_id`, `vector`) into scan order: tie breakers first, then by descending norm."""
    ids = np.asarray(candidates["match_id"])
    vectors = to_matrix(candidates["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    priority = norms.copy()
    priority[np.argsort(ids)[:NUM_TIE_BREAKERS]] = np.inf
    order = np.lexsort((ids, -priority))
    ids = ids[order]
    vectors = vectors[order]
    indices = np.arange(len(order))
    is_run_start = (vectors != np.roll(vectors, 1, axis=0)).any(axis=1) | (
        ids < np.roll(ids, 1)
    )
    return SortedCandidates(
        ids,
        vectors,
        longest=np.maximum.accumulate(norms[order][::-1])[::-1],
        lowest=np.minimum.accumulate(ids[::-1])[::-1],
        twins=indices - np.maximum.accumulate(indices * is_run_start),
        by_id=np.argsort(ids),
    )


def best_matches(
    queries: pa.RecordBatch, shelf: SortedCandidates, k: int, decimals: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` candidates scoring at least its `floor`, excluding `skip` ids."""
    for offset in range(0, queries.num_rows, _QUERY_TILE_SIZE):
        chunk = queries.slice(offset, _QUERY_TILE_SIZE)
        yield _scan(chunk, shelf, k, decimals).report(chunk)


def scan_by_length(
    queries: pa.Table, candidates: pa.Table, k: int, decimals: int | None
) -> Iterator[pa.RecordBatch]:
    """Run `best_matches` for all queries routed to one cell of candidates."""
    sorted_candidates = shelve(candidates)
    for batch in queries.to_batches():
        yield from best_matches(batch, sorted_candidates, k, decimals)


class TopKMatches:
    """The running top-k matches, with the per-query threshold (`bar`) a new match must meet."""

    def __init__(self, min_scores: np.ndarray, k: int, decimals: int | None):
        self.k, self.decimals = k, decimals
        self.rows = np.empty(0, int)
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)
        self.bar = round_scores(min_scores, decimals)
        self.bar_id = np.full(len(min_scores), np.iinfo(np.int64).max)

    def admits(self, rows, ids, scores: np.ndarray) -> np.ndarray:
        return outranks(
            round_scores(scores, self.decimals), ids, self.bar[rows], self.bar_id[rows]
        )

    def enter(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        meets_threshold = self.admits(rows, ids, scores)
        self.rows = np.append(self.rows, rows[meets_threshold])
        self.ids = np.append(self.ids, ids[meets_threshold])
        self.scores = np.append(self.scores, scores[meets_threshold])

    def is_crowded(self) -> bool:
        return len(self.rows) > 1.5 * self.k * len(self.bar)

    def settle(self) -> None:
        """Sort the matches, keep the top `k` per query and raise the thresholds."""
        rounded = round_scores(self.scores, self.decimals)
        # One integer key sorts several times faster than `lexsort` does with three.
        score_ranks, id_ranks = (
            np.unique(key, return_inverse=True)[1] for key in (-rounded, self.ids)
        )
        order = np.argsort(
            (self.rows * len(id_ranks) + score_ranks) * len(id_ranks) + id_ranks
        )
        sizes = np.bincount(self.rows)
        ranks = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        top_k = order[ranks < self.k]
        kth = order[ranks == self.k - 1]
        self.bar[self.rows[kth]], self.bar_id[self.rows[kth]] = (
            rounded[kth],
            self.ids[kth],
        )
        self.rows, self.ids, self.scores = (
            self.rows[top_k],
            self.ids[top_k],
            self.scores[top_k],
        )

    def report(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Return one row per query with its matches from best to worst. Call `settle` first."""
        sizes = np.bincount(self.rows, minlength=len(queries))
        return pa.record_batch(
            {
                "query_id": queries["query_id"],
                "vector": lists(to_matrix(queries["vector"])),
                "match_ids": lists(self.ids, sizes),
                "scores": lists(self.scores, sizes),
            }
        )


def _scan(
    queries: pa.RecordBatch, shelf: SortedCandidates, k: int, decimals: int | None
) -> TopKMatches:
    vectors = to_matrix(queries["vector"])
    norms, directions = to_norms_and_directions(vectors)
    directions = directions.astype(np.float32)
    skip_rows = np.asarray(pc.list_parent_indices(queries["skip"]))
    skip_indices = shelf.by_id[
        np.searchsorted(shelf.ids, flatten_lists(queries["skip"]), sorter=shelf.by_id)
    ]
    duplicate_limits = k + np.bincount(skip_rows, minlength=len(vectors))
    tolerance = 0.0 if decimals is None else 10.0**-decimals

    top_k = TopKMatches(np.array(queries["floor"]), k, decimals)
    for start in range(0, len(shelf.ids), _CANDIDATE_TILE_SIZE):
        tile = slice(start, start + _CANDIDATE_TILE_SIZE)
        upper_bounds = norms * shelf.longest[start]
        is_active = top_k.admits(
            slice(None), shelf.lowest[start], upper_bounds * (1 + MARGIN)
        )
        if not is_active.any():
            break
        is_active &= shelf.twins[tile].min() < duplicate_limits
        active_rows = np.flatnonzero(is_active)

        # Normalise scores by each query's upper bound, so they always fit in single precision.
        scaled_vectors = shelf.vectors[tile].T / (shelf.longest[start] or 1)
        scaled_scores = directions[active_rows] @ scaled_vectors.astype(np.float32)
        skip_mask = (
            is_active[skip_rows] & (skip_indices >= start) & (skip_indices < tile.stop)
        )
        scaled_scores[
            np.searchsorted(active_rows, skip_rows[skip_mask]),
            skip_indices[skip_mask] - start,
        ] = -np.inf
        scale = np.where(upper_bounds > 0, upper_bounds, 1)[active_rows]
        thresholds = top_k.bar[active_rows] / scale
        if start == 0 and scaled_scores.shape[1] > k:
            thresholds = np.maximum(
                thresholds, np.partition(scaled_scores, -k, axis=1)[:, -k]
            )
        thresholds = (
            (thresholds - tolerance / scale - MARGIN).clip(-2, 2).astype(np.float32)
        )

        row, column = np.divmod(
            np.flatnonzero(scaled_scores >= thresholds[:, None]), scaled_scores.shape[1]
        )
        within_limit = shelf.twins[start + column] < duplicate_limits[active_rows[row]]
        rows = active_rows[row[within_limit]]
        indices = start + column[within_limit]
        left = vectors.take(rows, axis=0)
        right = shelf.vectors.take(indices, axis=0)
        top_k.enter(rows, shelf.ids[indices], np.einsum("nr,nr->n", left, right))
        if start == 0 or top_k.is_crowded():
            top_k.settle()
    top_k.settle()
    return top_k
