"""Kernels that cluster vectors into cones by direction and prune whole cones per query."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelwise.kernels.arrays import lists, to_matrix, to_norms_and_directions
from reelwise.kernels.scoring import MARGIN, outranks, round_scores

# Maximum number of angles held in memory at a time.
_MAX_ANGLES_PER_CHUNK = 2**19


def nearest_axes(batch: pa.RecordBatch, axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add each vector's nearest `axis` among the first `n_axes`, its `angle` and its `length`."""
    for chunk in _split_batch(batch, len(axes)):
        norms, directions = to_norms_and_directions(to_matrix(chunk["vector"]))
        n_axes = np.asarray(chunk["n_axes"])
        cosines = directions @ axes[: n_axes.max()].T
        if n_axes.min() < cosines.shape[1]:
            cosines[np.arange(cosines.shape[1]) >= n_axes[:, None]] = -np.inf
        axis_ids = cosines.argmax(axis=1)
        angles = np.arccos(cosines[np.arange(len(axis_ids)), axis_ids].clip(-1, 1))
        chunk = chunk.append_column("axis", pa.array(axis_ids))
        chunk = chunk.append_column("angle", pa.array(np.where(norms > 0, angles, 0.0)))
        yield chunk.append_column("length", pa.array(norms))


def promising_cones(
    queries: pa.RecordBatch, axes: np.ndarray, cones: pa.Table, decimals: int | None
) -> Iterator[pa.RecordBatch]:
    """Add the `cones` that could contain a match outranking each query's `floor` and `floor_id`.

    A cone's `longest` bounds its members' norms, and its `width` bounds their angle to its `axis`.
    """
    cone_ids, axis_ids, widths, max_norms, min_ids = (
        np.asarray(cones[name])
        for name in ("cone", "axis", "width", "longest", "lowest")
    )
    for chunk in _split_batch(queries, len(cone_ids)):
        norms, directions = to_norms_and_directions(to_matrix(chunk["vector"]))
        floor = round_scores(np.asarray(chunk["floor"]), decimals)[:, None]
        floor_id = np.asarray(chunk["floor_id"])[:, None]
        norm_bounds = np.outer(norms, max_norms * (1 + MARGIN))
        unpruned = np.flatnonzero(
            (round_scores(norm_bounds, decimals) >= floor).any(axis=0)
        )
        min_angles = (
            np.arccos((directions @ axes[axis_ids[unpruned]].T).clip(-1, 1))
            - widths[unpruned]
            - MARGIN
        )
        upper_bounds = round_scores(
            norm_bounds[:, unpruned] * np.cos(min_angles.clip(0, np.pi / 2)), decimals
        )
        probe_mask = outranks(upper_bounds, min_ids[unpruned], floor, floor_id)
        selected_cones = cone_ids[unpruned][np.nonzero(probe_mask)[1]]
        yield chunk.append_column(
            "cones", lists(selected_cones, probe_mask.sum(axis=1))
        )


def _split_batch(
    batch: pa.RecordBatch, angles_per_row: int
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(_MAX_ANGLES_PER_CHUNK // max(angles_per_row, 1), 1)
    return (
        batch.slice(offset, chunk_size)
        for offset in range(0, batch.num_rows, chunk_size)
    )
