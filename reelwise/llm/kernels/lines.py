"""Line deduplication kernels: line hashing, duplicate detection and keep-bitmap encoding."""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelwise.llm.kernels.segments import expand_segments, sizes_to_offsets
from reelwise.llm.kernels.words import WHITESPACE, chunk_texts

_CHUNK_BYTES = 2**22
_RAW_DEFLATE = -15


def hash_lines(min_length: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield each text's line count, plus the position and 128-bit hash of each eligible line.

    A line is eligible if its trimmed, lowercased key has at least `min_length` code points.
    """
    for rows in chunk_texts(batch["text"], _CHUNK_BYTES):
        lines = pc.split_pattern(batch["text"][rows], "\n")
        counts = np.asarray(pc.list_value_length(lines))
        keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITESPACE))
        eligible = np.flatnonzero(np.asarray(pc.utf8_length(keys)) >= min_length)
        digests = map(
            xxhash.xxh3_128_digest, keys.take(eligible).cast(pa.binary()).to_pylist()
        )
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        position = expand_segments(counts)[1][eligible].astype(np.int32)
        hashed_lines = pa.ListArray.from_arrays(
            np.searchsorted(eligible, sizes_to_offsets(counts)).astype(np.int32),
            pa.StructArray.from_arrays(
                [high, low, position], ["high", "low", "position"]
            ),
        )
        yield pa.record_batch(
            [
                batch["doc_id"][rows],
                batch["text_hash"][rows],
                counts.astype(np.int64),
                hashed_lines,
            ],
            ["doc_id", "text_hash", "n_lines", "lines"],
        )


def later_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag duplicate lines as `later` in one range partition sorted by hash and document.

    A line is a duplicate unless it belongs to the first document with its hash. Non-duplicates
    are emitted only for the first and last hash of each batch, since only those hashes can also
    appear in other partitions.
    """
    last_hash, last_owner_id = None, 0
    for batch in filter(len, batches):
        high, low, doc_id = (
            np.asarray(batch[name]) for name in ("high", "low", "doc_id")
        )
        is_group_start = np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
        group_ids = np.cumsum(is_group_start) - 1
        owner_ids = doc_id[is_group_start]
        if (high[0], low[0]) == last_hash:
            owner_ids[0] = last_owner_id
        last_hash = (high[-1], low[-1])
        last_owner_id = owner_ids[-1]
        is_duplicate = doc_id != owner_ids[group_ids]
        is_boundary = (group_ids == 0) | (group_ids == group_ids[-1])
        yield batch.append_column("later", pa.array(is_duplicate)).filter(
            is_duplicate | is_boundary
        )


def encode_bitmaps(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    """Build DEFLATE-compressed bitmaps with one bit per line (LSB first), set for kept lines."""

    def encode(count: int, positions: list[int] | None) -> bytes:
        keep_mask = np.ones(count, bool)
        keep_mask[positions or []] = False
        return zlib.compress(
            np.packbits(keep_mask, bitorder="little"), wbits=_RAW_DEFLATE
        )

    keep_all = {count: encode(count, None) for count in n_lines.unique().to_pylist()}
    rows = zip(n_lines.to_pylist(), dropped.to_pylist())
    return pa.array(
        [encode(n, drops) if drops else keep_all[n] for n, drops in rows], pa.binary()
    )


def decode_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decode a bitmap into a boolean mask of the lines to keep."""
    packed = np.frombuffer(zlib.decompress(bitmap, _RAW_DEFLATE), np.uint8)
    return np.unpackbits(packed, count=n_lines, bitorder="little").view(bool)


def kept_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    """Filter the lines of each text by its keep bitmap."""
    results = [texts[:0]]
    for rows in chunk_texts(texts, _CHUNK_BYTES):
        lines = pc.split_pattern(texts[rows], "\n")
        counts = pc.list_value_length(lines).to_pylist()
        keep_mask = np.concatenate(
            list(map(decode_bitmap, bitmaps[rows].to_pylist(), counts))
        )
        offsets = sizes_to_offsets(keep_mask)[sizes_to_offsets(counts)].astype(np.int32)
        filtered_lines = pa.ListArray.from_arrays(
            offsets, lines.flatten().filter(keep_mask)
        )
        results.append(pc.binary_join(filtered_lines, pa.scalar("\n", texts.type)))
    return pa.concat_arrays(results)
