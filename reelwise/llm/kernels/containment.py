"""A size-partitioned MinHash index of short items, queried with windows of long texts."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelwise.llm.kernels.hashing import mix64
from reelwise.llm.kernels.segments import (
    expand_segments,
    to_struct_lists,
    sizes_to_offsets,
    split_segments,
)
from reelwise.llm.kernels.words import Words, tokenize_alphanumeric, chunk_texts

# Each odd multiplier defines one permutation of the shingle hashes.
_PERMUTATIONS = mix64(np.arange(1, 65, dtype=np.uint64)) | 1

# Probability of missing an item whose containment is exactly at the threshold.
_MAX_FALSE_NEGATIVE_RATE = 1e-6

_FILTER_BITS = 22


class SizePartition(NamedTuple):
    """Items with shingles of `length` words and a shingle count in `(window / 2, window]`.

    `minima` holds their sorted MinHash values, and `items` holds the item index of each value.
    `present` is a bitmap filter on the minima that lets most lookups skip the binary search.
    """

    length: int
    window: int
    minima: np.ndarray
    items: np.ndarray
    present: np.ndarray


class ContainmentIndex(NamedTuple):
    """Indexed items with size-partitioned signatures and per-item collision thresholds."""

    ids: np.ndarray
    texts: pa.Array
    partitions: list[SizePartition]
    min_shared: np.ndarray
    lengths: np.ndarray
    threshold: float

    @classmethod
    def build(
        cls, ids: np.ndarray, texts: pa.Array, shingle_words: int, threshold: float
    ) -> "ContainmentIndex":
        """Compute MinHash signatures for the items and build the index."""
        items = pa.record_batch({"item_id": ids, "text": texts})
        return cls.of_signed(
            pa.table(compute_signatures(items, shingle_words, threshold)), threshold
        )

    @classmethod
    def of_signed(cls, items: pa.Table, threshold: float) -> "ContainmentIndex":
        """Build the index from the output of `compute_signatures`."""
        ids, lengths, windows, min_shared = (
            np.asarray(items[name])
            for name in ("item_id", "length", "window", "min_shared")
        )
        values = np.asarray(items["signature"].combine_chunks().flatten())
        signatures = values.view(np.uint64).reshape(-1, len(_PERMUTATIONS))

        partitions = []
        for length, window in sorted(set(zip(lengths.tolist(), windows.tolist()))):
            rows = np.flatnonzero((lengths == length) & (windows == window))
            minima = signatures[rows].ravel()
            order = np.argsort(minima)
            bitmap = np.zeros(2**_FILTER_BITS, bool)
            bitmap[_filter_slots(minima)] = True
            item_idx = np.repeat(rows, len(_PERMUTATIONS)).astype(np.int32)
            partitions.append(
                SizePartition(length, window, minima[order], item_idx[order], bitmap)
            )
        return cls(
            ids,
            items["text"].combine_chunks(),
            partitions,
            min_shared,
            lengths,
            threshold,
        )

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return, for each text, the items whose shingle containment meets the threshold."""
        words, matches = tokenize_alphanumeric(texts), []
        for text_idx, items in self.candidates(words):
            lengths = self.lengths[items].tolist()
            text_shingles = {
                length: shingle_set(words, text_idx, length) for length in set(lengths)
            }
            item_words = tokenize_alphanumeric(self.texts.take(items))
            for i, (item, length) in enumerate(zip(items, lengths)):
                shingles = shingle_set(item_words, i, length)
                if (
                    containment := len(shingles & text_shingles[length]) / len(shingles)
                ) >= self.threshold:
                    matches.append((text_idx, item, containment))
        rows, items, containments = np.array(matches).reshape(-1, 3).T
        item_ids = self.ids[items.astype(np.int64)]
        return to_struct_lists(
            rows, len(texts), item_id=item_ids, containment=containments
        )

    def candidates(self, words: Words) -> Iterator[tuple[int, np.ndarray]]:
        """Return (text index, candidate item indices) for pairs with enough MinHash collisions."""
        size_classes = [
            (partition.length, partition.window) for partition in self.partitions
        ]
        collisions = [np.empty(0, np.int64)]
        for class_idx, text_idx, minima in window_minima(words, size_classes):
            partition = self.partitions[class_idx]
            filtered = np.flatnonzero(partition.present[_filter_slots(minima)])
            start = np.searchsorted(partition.minima, minima[filtered])
            stop = np.searchsorted(partition.minima, minima[filtered], "right")
            hit, offset = expand_segments(stop - start)
            pairs = (
                text_idx[filtered[hit]] * len(self.ids)
                + partition.items[start[hit] + offset]
            )
            collisions.append(np.unique(pairs))

        pairs, collision_counts = np.unique(
            np.concatenate(collisions), return_counts=True
        )
        texts, items = np.divmod(pairs, max(len(self.ids), 1))
        is_candidate = collision_counts >= self.min_shared[items]
        texts, start = np.unique(texts[is_candidate], return_index=True)
        return zip(texts.tolist(), np.split(items[is_candidate], start[1:]))


def compute_signatures(
    items: pa.RecordBatch, shingle_words: int, threshold: float
) -> pa.RecordBatch:
    """Add the shingle `length`, `window`, `min_shared` and MinHash `signature` columns.

    Items without words are dropped. An item shorter than a shingle is treated as a single shingle.
    """
    words = tokenize_alphanumeric(items["text"])
    lengths = np.minimum(words.counts, shingle_words)
    sizes = np.zeros(len(items), np.int64)
    signatures = np.zeros((len(items), len(_PERMUTATIONS)), np.uint64)
    for length in np.unique(lengths[lengths > 0]).tolist():
        shingles, offsets = shingle_hashes(words, length)
        mask, counts = lengths == length, np.diff(offsets)
        shingles, starts = (
            shingles[np.repeat(mask, counts)],
            sizes_to_offsets(counts[mask])[:-1],
        )
        sizes[mask] = [len(np.unique(part)) for part in np.split(shingles, starts[1:])]
        for column, multiplier in enumerate(_PERMUTATIONS):
            signatures[mask, column] = np.minimum.reduceat(
                shingles * multiplier, starts
            )
    windows = 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)

    # A matching text contains the item's minimum-hash shingle with probability >= `threshold`.
    # That shingle is also its window's minimum unless another shingle in the window hashes lower.
    probs, inverse = np.unique(
        threshold * sizes / (sizes + windows), return_inverse=True
    )
    min_shared = np.array([_collision_threshold(prob) for prob in probs], int)[inverse]
    bounds = np.arange(len(items) + 1, dtype=np.int32) * len(_PERMUTATIONS)
    return (
        items.append_column("length", pa.array(lengths))
        .append_column("window", pa.array(windows))
        .append_column("min_shared", pa.array(min_shared))
        .append_column(
            "signature", pa.ListArray.from_arrays(bounds, signatures.view("i8").ravel())
        )
        .filter(pa.array(sizes > 0))
    )


def probes(
    texts: pa.RecordBatch, size_classes: list[tuple[int, int]], bitmap: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield probe rows with the text `digest` and each window's `length`, `window` and `minimum`.

    `bitmap` is a filter packed into 64-bit words. Minima whose bit is unset cannot match any item
    and are skipped.
    """
    for rows in chunk_texts(texts["text"]):
        digests = texts["digest"][rows]
        words = tokenize_alphanumeric(texts["text"][rows])
        for class_idx, text_idx, minima in window_minima(words, size_classes):
            filtered = np.flatnonzero(
                bitmap[minima >> 6 & len(bitmap) - 1] >> (minima & 63) & 1
            )
            if len(filtered):
                yield pa.record_batch(
                    {
                        "digest": digests.take(text_idx[filtered]),
                        "length": np.full(len(filtered), size_classes[class_idx][0]),
                        "window": np.full(len(filtered), size_classes[class_idx][1]),
                        "minimum": minima[filtered].view(np.int64),
                    }
                )


def compute_containment(
    texts: pa.Array, items: pa.ListArray, shingle_words: int
) -> pa.ListArray:
    """Return, for each text, the fraction of each listed item's shingles that it contains."""
    containments = []
    for row in range(len(texts)):
        words, item_words = tokenize_alphanumeric(
            texts[row : row + 1]
        ), tokenize_alphanumeric(items[row].values)
        lengths = np.minimum(item_words.counts, shingle_words).tolist()
        text_shingles = {
            length: shingle_set(words, 0, length) for length in set(lengths)
        }
        item_shingles = (
            shingle_set(item_words, item, length) for item, length in enumerate(lengths)
        )
        containments.append(
            [
                len(item & text_shingles[n]) / len(item)
                for item, n in zip(item_shingles, lengths)
            ]
        )
    return pa.array(containments, pa.list_(pa.float64()))


def window_minima(
    words: Words, size_classes: list[tuple[int, int]]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (class index, window text indices, window MinHashes) per size class and permutation.

    Size classes are (shingle length, window size) pairs and must be sorted in ascending order.
    """
    for length in sorted({length for length, _ in size_classes}):
        shingles, offsets = shingle_hashes(words, length)
        # Each size class's windows are unions of the previous class's smaller windows.
        levels, prev_starts = [], np.arange(len(shingles))
        for class_idx, (class_length, window) in enumerate(size_classes):
            if class_length == length:
                text_idx, starts = split_segments(offsets, window)
                levels.append(
                    (class_idx, text_idx, np.searchsorted(prev_starts, starts))
                )
                prev_starts = starts

        for multiplier in _PERMUTATIONS:
            minima = shingles * multiplier
            for class_idx, text_idx, starts in levels:
                minima = np.minimum.reduceat(minima, starts)
                yield class_idx, text_idx, minima


def shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's `length`-word shingles and the per-text offsets."""
    hashes = words.hashes()
    counts = np.maximum(words.counts - length + 1, 0)
    combined = hashes
    for step in range(1, length):
        combined = mix64(combined[:-1]) + hashes[step:]
    text_idx, position = expand_segments(counts)
    return mix64(combined[words.first_word[text_idx] + position]), sizes_to_offsets(
        counts
    )


def shingle_set(words: Words, text_idx: int, length: int) -> set[tuple[bytes, ...]]:
    """Return the distinct `length`-word shingles of one text."""
    tokens = words.of_text(text_idx)
    return set(zip(*(tokens[step:] for step in range(length))))


def _filter_slots(minima: np.ndarray) -> np.ndarray:
    return minima.view(np.int64) & 2**_FILTER_BITS - 1


def _collision_threshold(prob: float) -> int:
    """Return the highest collision threshold within the false negative limit, and at least 1.

    `prob` is the collision probability per permutation.
    """
    trials, cdf = len(_PERMUTATIONS), 0.0
    for count in range(trials):
        cdf += math.comb(trials, count) * prob**count * (1 - prob) ** (trials - count)
        if cdf > _MAX_FALSE_NEGATIVE_RATE:
            return max(count, 1)
    return trials
