"""SimHash fingerprinting and near-duplicate detection within a cell."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelwise.llm.kernels.graphs import union_components
from reelwise.llm.kernels.hashing import xxh64
from reelwise.llm.kernels.segments import (
    expand_segments,
    sizes_to_offsets,
    split_segments,
    chunk_segments,
)
from reelwise.llm.kernels.words import SPACE, tokenize_whitespace

SEED = 42

_ONE_PER_BYTE = np.uint64(0x0101010101010101)
_PAIRS_PER_BATCH = 2**19


def simhash(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Return the SimHash fingerprint of each text as a signed 64-bit integer."""
    words = tokenize_whitespace(texts)
    keep_mask = words.data != SPACE
    keep_mask[words.ends] = True
    word_offsets = sizes_to_offsets(words.ends - words.starts + 1)

    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    text_idx, position = expand_segments(counts)
    first = words.first_word[text_idx] + position
    ends = word_offsets[first + lengths[text_idx]] - 1
    hashes = xxh64(words.data[keep_mask], word_offsets[first], ends, SEED)

    majority = 2 * _bit_counts(hashes, sizes_to_offsets(counts)) > counts[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def find_close_pairs(
    max_distance: int, masks: np.ndarray, fingerprints: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs with equal masked bits and a Hamming distance of at most `max_distance`.

    Rows with the same mask and masked bits form a shard. Each shard gets an inverted index from
    (position, byte) to rows, whose posting lists give the number of matching bytes per pair.
    Pairs within the distance limit match on at least `8 - max_distance` bytes, so only pairs that
    reach this count are verified.
    """
    order = np.lexsort((fingerprints & masks, masks))
    masks = masks[order]
    fingerprints = fingerprints[order]
    keys = fingerprints & masks
    shard = np.cumsum(np.r_[False, (masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1])])
    sizes = np.bincount(shard)
    offsets = sizes_to_offsets(sizes)
    values = _to_byte_matrix(fingerprints)
    is_masked = _to_byte_matrix(masks) == 0xFF

    for shards in chunk_segments(sizes * (sizes - 1) // 2, _PAIRS_PER_BATCH):
        rows = np.arange(offsets[shards.start], offsets[shards.stop])
        collisions = []
        rows = rows[sizes[shard[rows]] > 1]
        for position in range(8):
            # A fully masked byte is identical across the shard, so it needs no posting list.
            indexed = rows[~is_masked[rows, position]]
            left, right = _find_equal_term_pairs(
                shard[indexed] << 8 | values[indexed, position]
            )
            collisions.append(indexed[left] * len(order) + indexed[right])
        pairs, match_counts = np.unique(np.concatenate(collisions), return_counts=True)
        left, right = np.divmod(pairs, len(order))
        is_candidate = match_counts + is_masked[left].sum(axis=1) >= 8 - max_distance
        left = left[is_candidate]
        right = right[is_candidate]
        is_close = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield order[left[is_close]], order[right[is_close]]


def spanning_links(max_distance: int, cell: pa.Table) -> pa.Table:
    """Return an edge from each non-root fingerprint in a cell to its connected component's root."""
    masks, fingerprints = (
        np.asarray(cell[c]).view(np.uint64) for c in ("mask", "fingerprint")
    )
    nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(nodes))
    for left, right in find_close_pairs(max_distance, masks, fingerprints):
        root = union_components(root, row_to_node[left], row_to_node[right])
    non_root = root != np.arange(len(nodes))
    nodes = nodes.view(np.int64)
    return pa.table({"node": nodes[non_root], "neighbour": nodes[root[non_root]]})


def _bit_counts(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count set bits per segment and position. Each uint64 packs eight counters of up to 255."""
    segment, starts = split_segments(offsets, 255)
    sums = [np.add.reduceat(hashes >> bit & _ONE_PER_BYTE, starts) for bit in range(8)]
    partial = np.stack([_to_byte_matrix(packed) for packed in sums], axis=2).reshape(
        -1, 64
    )
    prefix_sums = np.vstack(
        (np.zeros(64, np.int64), partial.cumsum(axis=0, dtype=np.int64))
    )
    return np.diff(
        prefix_sums[np.searchsorted(segment, np.arange(len(offsets)))], axis=0
    )


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)


def _find_equal_term_pairs(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with i < j and equal terms."""
    order = np.argsort(terms, kind="stable")
    posting_ends = np.searchsorted(terms[order], terms[order], "right")
    left, offset = expand_segments(posting_ends - np.arange(len(terms)) - 1)
    return order[left], order[left + offset + 1]
