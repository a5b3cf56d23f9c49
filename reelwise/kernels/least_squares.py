"""Ridge regressions for one block of users or movies, given the other side's factor vectors.

For an id with `n` ratings `r`, whose counterparts have the vectors `Y`, the optimal vector solves
`(Y'Y + regularisation * n * I) x = Y'r`.

A *heavy* id is a hot key, with too many ratings to be worth collecting in one block. Its ratings
stay in its counterparts' blocks, which send it partial sums of `Y'Y` and `Y'r` instead of their
vectors. Its own block holds only its ratings with other heavy ids.

All other ids are *light*. A light id's vector is sent only to the blocks that hold one of its
ratings. Sender and receiver both know the routing, so these vectors are sent in id order and the
ids are omitted.
"""

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelwise.kernels.arrays import lists, to_matrix

# Number of vectors gathered per batch, small enough to fit in the CPU cache.
_GATHER_BATCH_SIZE = 4096


class GroupedRatings(NamedTuple):
    """Ratings grouped by id. Each entry aggregates `counts` rows of one user-movie pair."""

    sizes: np.ndarray
    counterparts: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    def stacks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (group indices, rating indices) for small batches of equally sized groups."""
        order = np.argsort(self.sizes, kind="stable")
        offsets = np.cumsum(self.sizes) - self.sizes
        sizes, first_indices = np.unique(self.sizes[order], return_index=True)
        for size, groups in zip(sizes.tolist(), np.split(order, first_indices[1:])):
            batch_size = max(_GATHER_BATCH_SIZE // max(size, 1), 1)
            for start in range(0, len(groups), batch_size):
                batch = groups[start : start + batch_size]
                yield batch, offsets[batch, None] + np.arange(size)

    def gather(
        self, vectors: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the counterpart vectors, count-weighted vectors and rating totals for a batch."""
        factors = vectors.take(self.counterparts[indices], axis=0)
        return (
            factors,
            factors * self.counts[indices, None],
            self.totals[indices].astype(np.float64),
        )


class Block(NamedTuple):
    """One block's ids, their ratings, and the routing table to the other side's blocks."""

    number: int
    ids: np.ndarray
    is_heavy: np.ndarray
    # Per id, the row count and the sum of squared ratings within this block.
    tallies: np.ndarray
    # Counterparts are indexed in the order their vectors are received: light ones by block and id,
    # then the heavy ones, which are sent with their ids.
    n_light_others: int
    named_others: np.ndarray
    held: GroupedRatings
    # The same ratings regrouped by heavy counterpart, for computing partial sums.
    heavy_others: np.ndarray
    heavy_tallies: np.ndarray
    lent: GroupedRatings
    # Per target block, the indices of the vectors and of the heavy ids' partial sums to send.
    routes: dict[int, tuple[np.ndarray, np.ndarray]]

    def dump(self) -> bytes:
        """Serialise the block to compressed bytes, using only arrays and built-in types."""
        payload = pickle.dumps(
            tuple(self._replace(held=tuple(self.held), lent=tuple(self.lent))), 5
        )
        return _compress(payload)

    @classmethod
    def load(cls, packed: pa.Table | pa.RecordBatch) -> "Block":
        """Deserialise a block from a row produced by `arrange`."""
        block = cls(*pickle.loads(_decompress(packed["content"][0])))
        return block._replace(
            held=GroupedRatings(*block.held), lent=GroupedRatings(*block.lent)
        )


def wrap_parcels(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Pack the rows of each `block` into one compressed columnar chunk to reduce shuffle size."""
    block_ids = np.asarray(rows["block"])
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for indices in _split_by_block(
        block_ids, np.arange(len(rows)), block_ids.max(initial=0) + 1
    ):
        if len(indices):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write_batch(rows.take(indices))
            chunk = sink.getvalue().to_pybytes()
            yield pa.record_batch({"block": block_ids[indices[:1]], "parcel": [chunk]})


def unpack_rating_chunks(chunks: pa.Table) -> pa.Table:
    """Unpack one block's chunks from `wrap_parcels`, downcasting columns losslessly."""

    def read_chunk(chunk: pa.BinaryScalar) -> pa.Table:
        rows = pa.ipc.open_stream(chunk.as_buffer()).read_all()
        return pa.table(
            {name: _downcast(np.array(rows[name])) for name in rows.column_names}
        )

    # Arrow's pool retains memory from earlier tasks, which NumPy needs to sort the block.
    pa.default_memory_pool().release_unused()
    return pa.concat_tables(
        map(read_chunk, chunks["parcel"]), promote_options="permissive"
    )


def arrange(rows: pa.Table, n_blocks: int) -> pa.Table:
    """Sort one block's ratings once up front and serialise them into a single row.

    The other side has `n_blocks` blocks. A row with a `count` of zero only marks an id as heavy.
    """

    def read_column(name: str, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.concatenate([np.asarray(chunk) for chunk in rows[name].chunks])[
            indices
        ]

    ids, id_codes = _factorize(read_column("id"))
    is_rating = read_column("count") > 0
    is_heavy = np.bincount(id_codes[~is_rating], minlength=len(ids)) > 0
    order = np.flatnonzero(is_rating).astype(np.int32)
    other_ids, other_codes = _factorize(read_column("other_id", order))
    by_pair = np.lexsort(
        (
            read_column("total", order),
            id_codes[order].astype(np.int64) << 32 | other_codes,
        )
    )
    order = order[by_pair]
    other_codes = other_codes[by_pair]
    id_codes = id_codes[order]
    del by_pair

    representative_rows = np.empty(len(other_ids), np.int32)
    representative_rows[other_codes] = order
    other_blocks = read_column("other_block", representative_rows).astype(np.int32)
    is_other_heavy = read_column("other_heavy", representative_rows)
    vector_indices = np.empty(len(other_ids), np.int32)
    vector_indices[
        np.argsort(np.where(is_other_heavy, n_blocks, other_blocks), kind="stable")
    ] = np.arange(len(other_blocks))

    def group_ratings(
        indices: np.ndarray, groups: np.ndarray, n_groups: int, counterparts: np.ndarray
    ):
        counts, totals, squares = (
            read_column(name, indices) for name in ("count", "total", "squares")
        )
        stats = np.column_stack(
            [np.bincount(groups, weights, n_groups) for weights in (counts, squares)]
        )
        downcast_counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        sizes = np.bincount(groups, minlength=n_groups)
        return stats, GroupedRatings(
            sizes, counterparts, downcast_counts, _downcast(totals)
        )

    heavy_rows = np.flatnonzero(
        is_other_heavy[other_codes] & ~is_heavy[id_codes]
    ).astype(np.int32)
    heavy_rows = heavy_rows[np.argsort(other_codes[heavy_rows], kind="stable")]
    heavy_codes, heavy_groups = _factorize(other_codes[heavy_rows])
    has_light_other = ~is_other_heavy[other_codes]
    route_keys, _ = _factorize(
        other_blocks[other_codes[has_light_other]].astype(np.int64) * len(ids)
        + id_codes[has_light_other]
    )
    vector_routes = _split_by_block(
        route_keys // len(ids), route_keys % len(ids), n_blocks
    )
    sum_routes = _split_by_block(
        other_blocks[heavy_codes], np.arange(len(heavy_codes)), n_blocks
    )
    broadcast_indices = np.flatnonzero(is_heavy)
    routes = {
        target: (
            np.append(light_indices, broadcast_indices).astype(np.int32),
            sum_indices,
        )
        for target, (light_indices, sum_indices) in enumerate(
            zip(vector_routes, sum_routes)
        )
        if len(light_indices) or len(sum_indices) or len(broadcast_indices)
    }
    stats, local_ratings = group_ratings(
        order, id_codes, len(ids), vector_indices[other_codes]
    )
    counterpart_fields = int((~is_other_heavy).sum()), other_ids[is_other_heavy]
    heavy_fields = other_ids[heavy_codes], *group_ratings(
        order[heavy_rows], heavy_groups, len(heavy_codes), id_codes[heavy_rows]
    )
    block_id = rows["block"][0].as_py()
    block = Block(
        block_id,
        ids,
        is_heavy,
        stats,
        *counterpart_fields,
        local_ratings,
        *heavy_fields,
        routes,
    )
    return pa.table(
        {"block": pa.array([block_id], pa.int32()), "content": [block.dump()]}
    )


def solve_block(packed: pa.Table, bundles: pa.Table, regularisation: float) -> pa.Table:
    """Solve a block and return each id's vector with the squared error and loss of its ratings."""
    block = Block.load(packed)
    features, stats, moments, traces = _solve_ids(block, bundles, regularisation)
    n_ratings, sum_squares = stats.T
    # At the optimum, the error plus the vector's own penalty is r'r - x'Y'r.
    min_objective = sum_squares - np.einsum("nr,nr->n", features, moments)
    l2_penalty = n_ratings * np.einsum("nr,nr->n", features, features)
    return pa.table(
        {
            "id": block.ids,
            "n_ratings": n_ratings.astype(np.int64),
            "features": lists(features),
            "squared_error": (min_objective - regularisation * l2_penalty).clip(0),
            "loss": min_objective + regularisation * traces,
        }
    )


def relay_block(packed: pa.Table, bundles: pa.Table, regularisation: float) -> pa.Table:
    """Solve a block and return its factor messages for the other side."""
    block = Block.load(packed)
    return _build_factor_messages(block, _solve_ids(block, bundles, regularisation)[0])


def keep_block(packed: pa.Table, bundles: pa.Table, regularisation: float) -> pa.Table:
    """Like `relay_block`, but return a single row for storage, with the vectors deduplicated."""
    block = Block.load(packed)
    features = _solve_ids(block, bundles, regularisation)[0]
    templates = _build_factor_messages(
        block, features, np.arange(len(features), dtype=np.int64)
    )
    return pa.table(
        {
            "vectors": [_encode_byte_planes(features)],
            "outline": [pickle.dumps(templates, 5)],
        }
    )


def restore_bundles(kept: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rebuild the factor messages from rows produced by `keep_block`."""
    for row in range(len(kept)):
        templates = pickle.loads(kept["outline"][row].as_py())
        features = _decode_byte_planes(kept[row : row + 1], "vectors").reshape(
            -1, templates["rank"][0].as_py()
        )
        for message in templates.to_batches(max_chunksize=1):
            payload = _encode_byte_planes(
                features.take(
                    _decode_byte_planes(message, "vectors").view(np.int64), axis=0
                )
            )
            yield message.set_column(
                message.schema.get_field_index("vectors"), "vectors", [payload]
            )


def send_block(packed: pa.Table, vectors: pa.Table) -> pa.Table:
    """Build a block's factor messages for the other side from existing vectors."""
    block = Block.load(packed)
    ids = np.asarray(vectors["id"])
    return _build_factor_messages(
        block, to_matrix(vectors["features"])[_find_indices(block.ids, ids)]
    )


def seed_blocks(
    packed: pa.RecordBatch, rank: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Like `send_block`, for `random_vectors`. Only ids are sent; receivers regenerate vectors."""
    for row in range(len(packed)):
        block = Block.load(packed[row : row + 1])
        features = random_vectors(block.ids, rank, seed)
        yield from _build_factor_messages(block, features, block.ids, seed).to_batches()


def random_vectors(ids: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """Generate vectors of roughly unit norm that depend only on the seed and the id.

    Components are positive, so no iterations are spent converging on a sign for the mean.
    """
    state = ids.astype(np.uint64)[:, None]
    for key in np.random.default_rng(seed).integers(0, 2**64, (3, rank), np.uint64):
        state = (state ^ state >> 32) * (key | 1) + key
    return state / 2.0**64 * np.sqrt(3 / rank)


def _solve_ids(
    block: Block, bundles: pa.Table, regularisation: float
) -> tuple[np.ndarray, ...]:
    """Return each id's solved vector, rating statistics across all blocks, Y'r and trace of Y'Y."""
    rank = bundles["rank"][0].as_py()
    by_source = np.argsort(np.asarray(bundles["source"]))
    messages = [bundles[row : row + 1] for row in by_source.tolist()]
    vectors = _gather_counterpart_vectors(block, messages, rank)
    upper = np.triu_indices(rank)
    symmetric_indices = np.empty((rank, rank), int)
    n_upper = len(upper[0])
    symmetric_indices[upper] = symmetric_indices.T[upper] = np.arange(n_upper)

    heavy_indices = np.flatnonzero(block.is_heavy)
    stats = block.tallies.astype(np.float64)
    heavy_ids = block.ids[heavy_indices]
    sums = np.zeros((len(heavy_indices), n_upper + rank + 2))
    for message in messages:
        groups = heavy_ids.searchsorted(_ids(message, "heavy_ids"))
        sums[groups] += _decode_byte_planes(message, "sums").reshape(-1, sums.shape[1])
    stats[heavy_indices] += sums[:, -2:]

    features, moments = np.empty((2, len(block.ids), rank))
    traces = np.empty(len(block.ids))
    ridge = regularisation * stats[:, 0]
    for groups, indices in block.held.stacks():
        factors, weighted, targets = block.held.gather(vectors, indices)
        moments[groups], is_heavy = (
            _weighted_sum(targets, factors),
            block.is_heavy[groups],
        )
        if indices.shape[1] < rank and not is_heavy.any():
            # With fewer ratings than components, the dual system is the smaller one.
            system = weighted @ factors.swapaxes(1, 2)
            features[groups] = _weighted_sum(
                _solve_ridge(system, ridge[groups], targets), factors
            )
        else:
            system = weighted.swapaxes(1, 2) @ factors
            if is_heavy.any():
                remote_sums = sums[heavy_indices.searchsorted(groups[is_heavy])]
                system[is_heavy] += remote_sums[:, symmetric_indices]
                moments[groups[is_heavy]] += remote_sums[:, n_upper:-2]
            features[groups] = _solve_ridge(system, ridge[groups], moments[groups])
        traces[groups] = np.einsum("nii->n", system)
    return features, stats, moments, traces


def _gather_counterpart_vectors(
    block: Block, bundles: list[pa.Table], rank: int
) -> np.ndarray:
    """Assemble the vectors referenced by a block's ratings from messages sorted by source block."""
    vectors = np.empty((block.n_light_others + len(block.named_others), rank))
    ids = [_ids(message, "ids") for message in bundles]
    heavy_vectors = []
    offset = 0
    for message, heavy_ids in zip(bundles, ids):
        payload = _decode_byte_planes(message, "vectors")
        if (seed := message["seed"][0].as_py()) is not None:
            payload = random_vectors(payload.view(np.int64), rank, seed)
        payload = payload.reshape(-1, rank)
        n_light = len(payload) - len(heavy_ids)
        vectors[offset : offset + n_light] = payload[:n_light]
        heavy_vectors.append(payload[n_light:].copy())
        offset += n_light
    if offset != block.n_light_others:
        raise ValueError("The ratings changed between being read by user and by movie")
    vectors[offset:] = np.concatenate(heavy_vectors)[
        _find_indices(block.named_others, np.concatenate(ids))
    ]
    return vectors


def _build_factor_messages(
    block: Block,
    features: np.ndarray,
    placeholders: np.ndarray | None = None,
    seed: int | None = None,
) -> pa.Table:
    """Bundle vectors and partial sums into one message per target block, to shuffle fewer rows.

    `placeholders` holds one 64-bit integer per id, sent instead of its vector. If `seed` is given,
    these are the ids themselves.
    """
    rank = features.shape[1]
    payload = features if placeholders is None else placeholders
    rows, columns = np.triu_indices(rank)
    sums = np.hstack(
        (np.zeros((len(block.heavy_others), len(rows) + rank)), block.heavy_tallies)
    )
    for groups, indices in block.lent.stacks():
        for start in range(0, indices.shape[1], _GATHER_BATCH_SIZE):
            batch = indices[:, start : start + _GATHER_BATCH_SIZE]
            factors, weighted, targets = block.lent.gather(features, batch)
            sums[groups, : len(rows)] += (weighted.swapaxes(1, 2) @ factors)[
                :, rows, columns
            ]
            sums[groups, len(rows) : -2] += _weighted_sum(targets, factors)
    routes = block.routes.values()
    return pa.table(
        {
            "block": pa.array(list(block.routes), pa.int32()),
            "source": pa.array([block.number] * len(routes), pa.int32()),
            "rank": pa.array([rank] * len(routes), pa.int32()),
            "seed": pa.array([seed] * len(routes), pa.int64()),
            "ids": [block.ids[block.is_heavy].tobytes()] * len(routes),
            "vectors": [
                _encode_byte_planes(payload.take(vector_indices, axis=0))
                for vector_indices, _ in routes
            ],
            "heavy_ids": [
                block.heavy_others[sum_indices].tobytes() for _, sum_indices in routes
            ],
            "sums": [
                _encode_byte_planes(sums[sum_indices]) for _, sum_indices in routes
            ],
        }
    )


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and the inverse indices, using less memory than `np.unique`."""
    order = np.argsort(values)
    is_first = np.ones(len(values), bool)
    values = values[order]
    is_first[1:] = values[1:] != values[:-1]
    codes = np.empty(len(values), np.int32)
    codes[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return values[is_first].astype(np.int64), codes


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast to a smaller dtype if one represents every value exactly."""
    for dtype in {"i": (np.int8, np.int32), "f": (np.float32,)}.get(
        values.dtype.kind, ()
    ):
        with np.errstate(over="ignore"):
            converted = values.astype(dtype)
        if np.array_equal(converted, values):
            return converted
    return values


def _split_by_block(
    block_ids: np.ndarray, values: np.ndarray, n_blocks: int
) -> list[np.ndarray]:
    order = np.argsort(block_ids, kind="stable")
    return np.split(
        values[order], block_ids[order].searchsorted(np.arange(1, n_blocks))
    )


def _find_indices(lookup_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    order = np.argsort(ids)
    return order[ids[order].searchsorted(lookup_ids)]


def _ids(message: pa.Table, column: str) -> np.ndarray:
    return np.frombuffer(message[column][0].as_py(), np.int64)


def _encode_byte_planes(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit values; grouped sign and exponent bytes compress well."""
    return _compress(values.ravel().view(np.uint8).reshape(-1, 8).T.copy().tobytes())


def _decode_byte_planes(message: pa.Table, column: str) -> np.ndarray:
    """Losslessly decode the output of `_encode_byte_planes` into a flat float64 array."""
    planes = np.frombuffer(_decompress(message[column][0]), np.uint8).reshape(8, -1)
    return np.stack(planes, axis=1).ravel().view(np.float64)


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _decompress(value: pa.BinaryScalar) -> bytes:
    content = value.as_buffer()
    size = int.from_bytes(content[:8].to_pybytes(), "little")
    return pa.decompress(content[8:], size, "zstd", asbytes=True)


def _weighted_sum(weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ne,ner->nr", weights, vectors)


def _solve_ridge(
    systems: np.ndarray, ridge: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    # With an extremely large rating the ridge term would be lost to rounding, leaving the system
    # singular.
    ridge = np.maximum(ridge, 1e-13 * np.einsum("nii->n", systems))
    regularised = systems + ridge[:, None, None] * np.eye(systems.shape[1])
    return np.linalg.solve(regularised, targets[..., None])[..., 0]
