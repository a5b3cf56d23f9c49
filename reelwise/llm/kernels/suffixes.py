"""Find repeated substrings by sorting a sample of suffixes that covers every repeat.

A *window* is any `length` consecutive bytes of a text. Its *anchor* is its minimizer, the position
whose following bytes have the smallest hash, so identical windows have anchors at the same offset.
Adjacent windows usually share an anchor, and only suffixes that start at an anchor are sorted.
Each suffix is truncated at the end of its last window and stored with its *left context*: the
bytes from the start of its first window up to the anchor.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelwise.llm.kernels import sorted_runs
from reelwise.llm.kernels.hashing import read_lanes, xxh64
from reelwise.llm.kernels.segments import expand_segments, get_bytes_and_offsets
from reelwise.llm.kernels.words import chunk_texts

# Payload layout: left context, then document id, text hash and anchor position.
_LOCATION_FORMAT = "<qii"
_LOCATION_BYTES = struct.calcsize(_LOCATION_FORMAT)
_SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_hash", "<i4"), ("start", "<i4"), ("end", "<i4")]
)

# Suffixes are partitioned by a prefix of this length (the core), present in all their windows.
_CORE_BYTES = 24

_WINDOWS_PER_BATCH = 2**16
_POSITION_BITS = 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Anchors(NamedTuple):
    """Anchor positions, with the start offsets of each anchor's first and last window."""

    at: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, rows: np.ndarray) -> "Anchors":
        """Select anchors by index or boolean mask."""
        return Anchors(self.at[rows], self.first[rows], self.last[rows])


class Sampling(NamedTuple):
    """Suffix sampling settings: the minimum repeat length and hot keys too common for one task."""

    length: int
    hot: np.ndarray = np.empty(0, np.uint64)

    @property
    def core(self) -> int:
        """The minimum number of bytes from an anchor to the end of its window."""
        return min(_CORE_BYTES, self.length)

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Anchors]:
        """Yield anchors in bounded batches, skipping windows that cross a text boundary."""
        n_candidates = self.length - self.core + 1
        lanes = read_lanes(data)
        bounds = np.concatenate((offsets, offsets - self.length + 1))
        for start in range(0, len(data) - self.length + 1, _WINDOWS_PER_BATCH):
            count = min(_WINDOWS_PER_BATCH, len(data) - self.length + 1 - start)
            hashes = lanes[start : start + count + n_candidates - 1] << 8 * max(
                8 - self.core, 0
            )
            hashes *= _HASH_MULTIPLIER
            hashes &= ~np.uint64(2**_POSITION_BITS - 1)
            hashes |= np.arange(len(hashes), dtype=np.uint64)
            covered = 1
            while covered < n_candidates:
                step = min(covered, n_candidates - covered)
                hashes = np.minimum(hashes[:-step], hashes[step:])
                covered = covered + step

            is_group_start = np.r_[True, hashes[1:] != hashes[:-1]]
            is_group_start[
                bounds[(bounds >= start) & (bounds < start + count)] - start
            ] = True
            first = np.flatnonzero(is_group_start)
            positions = (hashes[first] & 2**_POSITION_BITS - 1).astype(np.int64)
            anchors = Anchors(
                positions + start,
                first + start,
                np.append(first[1:], count) - 1 + start,
            )
            text_end = offsets[np.searchsorted(offsets, anchors.first, "right")]
            yield anchors.take(anchors.first + self.length <= text_end)

    def routed(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[Anchors, np.ndarray]]:
        """Yield anchors with partition keys such that identical windows get the same key.

        The key is the hash of the core. To mitigate skew, the windows of a hot key are grouped by
        left context length, and each group is keyed by all the bytes its windows have in common.
        Groups are split further until they are no longer hot or contain a single window.
        """
        context_limit = self.length - self.core
        for anchors in self.anchors(data, offsets):
            width = 4 ** -(-context_limit.bit_length() // 2)
            while len(anchors.at):
                min_context = (anchors.at - anchors.last) // width * width
                max_context = np.minimum(min_context + width - 1, context_limit)
                ends = anchors.at - max_context + self.length
                keys = xxh64(data, anchors.at - min_context, ends, seed=width)
                is_hot = np.isin(keys, self.hot) & (width > 1)
                yield anchors.take(~is_hot), keys[~is_hot]
                width = max(width // 4, 1)
                anchors = _split_anchors(anchors.take(is_hot), width)


def route_keys(sampling: Sampling, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the partition `key` and `content` hash of every sampled suffix."""
    for rows in chunk_texts(batch["text"]):
        data, offsets = get_bytes_and_offsets(batch["text"][rows])
        for anchors, keys in sampling.routed(data, offsets):
            hashes = xxh64(data, anchors.first, anchors.last + sampling.length)
            yield pa.record_batch(
                {"key": keys.view(np.int64), "content": hashes.view(np.int64)}
            )


def form_runs(
    sampling: Sampling,
    dictionary: bytes,
    buckets: int,
    run_size: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sort about `run_size` suffixes at a time into one front-coded run per bucket."""
    codec = sorted_runs.RunCodec(dictionary)
    records = []
    bucket_ids = []
    for batch in batches:
        for rows in chunk_texts(batch["text"]):
            for new_records, keys in _build_suffix_records(sampling, batch[rows]):
                records += new_records
                bucket_ids.append(keys % buckets)
                if len(records) >= run_size:
                    yield _build_sorted_runs(
                        codec, records, np.concatenate(bucket_ids), buckets
                    )
                    records, bucket_ids = [], []
    if records:
        yield _build_sorted_runs(codec, records, np.concatenate(bucket_ids), buckets)


def merge_buckets(
    sampling: Sampling, dictionary: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each bucket's runs and yield the repeated spans. Input must be grouped by bucket."""
    codec = sorted_runs.RunCodec(dictionary)
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for _, bucket_rows in groupby(rows, itemgetter("bucket")):
        runs, spans = [], []
        for row in bucket_rows:
            if row["run"] is None:
                spans.append(np.frombuffer(row["spans"], _SPAN_DTYPE))
            else:
                runs.append(codec.decode(row["run"]))
        new_spans = np.array(_find_repeats_in_runs(sampling, runs), _SPAN_DTYPE)
        spans = np.concatenate((*spans, new_spans))
        yield pa.record_batch(
            {name: np.ascontiguousarray(spans[name]) for name in _SPAN_DTYPE.names}
        )


def _find_repeats_in_runs(
    sampling: Sampling, runs: list[Iterator[sorted_runs.Record]]
) -> list[tuple]:
    """Merge runs and find the repeated spans in each group of suffixes with the same core."""
    spans, group, core_length = [], [], sampling.core
    for record in sorted_runs.merge(runs):
        if record[0] < core_length:
            if len(group) > 1:
                spans += _find_repeated_spans(group, sampling.length)
            group = []
        group.append(record)
    return spans + _find_repeated_spans(group, sampling.length)


def _split_anchors(anchors: Anchors, width: int) -> Anchors:
    """Split each anchor's windows where the left context length crosses a multiple of `width`."""
    low = (anchors.at - anchors.last) // width
    high = (anchors.at - anchors.first) // width
    anchor_indices, step = expand_segments(high - low + 1)
    positions, first, last = anchors.take(anchor_indices)
    max_start = positions - (low[anchor_indices] + step) * width
    return Anchors(
        positions, np.maximum(first, max_start - width + 1), np.minimum(last, max_start)
    )


def _build_suffix_records(
    sampling: Sampling, batch: pa.RecordBatch
) -> Iterator[tuple[list, np.ndarray]]:
    """Yield lists of `(suffix, payload)` records along with their partition keys."""
    data, offsets = get_bytes_and_offsets(batch["text"])
    content = data.tobytes()
    length = sampling.length
    pack = struct.Struct(_LOCATION_FORMAT).pack
    doc_ids = np.asarray(batch["doc_id"])
    text_hashes = np.asarray(batch["text_hash"])
    for anchors, keys in sampling.routed(data, offsets):
        rows = np.searchsorted(offsets, anchors.at, "right") - 1
        columns = *anchors, doc_ids[rows], text_hashes[rows], anchors.at - offsets[rows]
        records = [
            (
                content[anchor : last + length],
                content[first:anchor] + pack(doc_id, text_hash, position),
            )
            for anchor, first, last, doc_id, text_hash, position in zip(
                *(c.tolist() for c in columns)
            )
        ]
        yield records, keys


def _build_sorted_runs(
    codec: sorted_runs.RunCodec, records: list, bucket_ids: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Build one sorted `run` row per `bucket`, plus a row of `spans` already known to repeat.

    Identical suffixes with identical left context are guaranteed repeats. They are deduplicated
    before the shuffle, so a run stores a text once no matter how many copies it has.
    """
    order = np.argsort(bucket_ids, kind="stable")
    unique_buckets, bucket_starts = np.unique(bucket_ids[order], return_index=True)
    runs, known_spans = [], []
    for indices in np.split(order, bucket_starts[1:]):
        suffixes, payloads = [], []
        for suffix, payload in sorted(map(records.__getitem__, indices.tolist())):
            if (
                suffixes
                and suffix == suffixes[-1]
                and _get_left_context(payload) == _get_left_context(payloads[-1])
            ):
                extent = len(payload) - _LOCATION_BYTES, len(suffix)
                known_spans += _decode_span(payload, *extent), _decode_span(
                    payloads[-1], *extent
                )
            else:
                suffixes.append(suffix)
                payloads.append(payload)
        runs.append(codec.front_code(suffixes, payloads))

    # Any bucket can forward the known spans. Vary the choice between runs to spread the load.
    spans_bucket = int(bucket_ids.sum()) % buckets
    return pa.record_batch(
        {
            "bucket": pa.array([*unique_buckets.tolist(), spans_bucket], pa.int32()),
            "run": pa.array([*runs, None], pa.binary()),
            "spans": pa.array(
                [*[None] * len(runs), _joined(known_spans).tobytes()], pa.binary()
            ),
        }
    )


def _find_repeated_spans(
    group: list[sorted_runs.Record], min_length: int
) -> list[tuple]:
    """Return the repeated span around each matching suffix in a sorted group.

    Two suffixes share a window if their longest common prefix (LCP) and the common suffix of
    their left contexts total at least `min_length`. Suffixes that share a prefix form an LCP
    interval. Intervals are processed bottom-up, and within each, only entries that are adjacent
    when sorted by reversed left context are compared.
    """
    left_lengths = {}
    right_lengths = {}
    open_intervals = []
    for i, (_, _, payload) in enumerate(group):
        members = [(_get_left_context(payload)[::-1], i)]
        next_lcp = group[i + 1][0] if i + 1 < len(group) else 0
        while open_intervals and open_intervals[-1][0] > next_lcp:
            lcp, prev_members = open_intervals.pop()
            members = sorted(
                m for m in prev_members + members if len(m[0]) + lcp >= min_length
            )
            for (context_a, index_a), (context_b, index_b) in pairwise(members):
                if (
                    left_lcp := sorted_runs.common_prefix(context_a, context_b)
                ) + lcp >= min_length:
                    for index in (index_a, index_b):
                        left_lengths[index] = max(left_lengths.get(index, 0), left_lcp)
                        right_lengths.setdefault(index, lcp)
        if open_intervals and open_intervals[-1][0] == next_lcp:
            open_intervals[-1][1].extend(members)
        else:
            open_intervals.append((next_lcp, members))
    return [
        _decode_span(group[i][2], left_lengths[i], right_lengths[i])
        for i in right_lengths
    ]


def _get_left_context(payload: bytes) -> bytes:
    return payload[:-_LOCATION_BYTES]


def _decode_span(payload: bytes, left_length: int, right_length: int) -> tuple:
    doc_id, text_hash, position = struct.unpack(
        _LOCATION_FORMAT, payload[-_LOCATION_BYTES:]
    )
    return doc_id, text_hash, position - left_length, position + right_length


def _joined(spans: list[tuple]) -> np.ndarray:
    """Merge overlapping or adjacent spans within each text."""
    merged = []
    for span in sorted(spans):
        if merged and merged[-1][:2] == span[:2] and span[2] <= merged[-1][3]:
            merged[-1] = *merged[-1][:3], max(merged[-1][3], span[3])
        else:
            merged.append(span)
    return np.array(merged, _SPAN_DTYPE)
