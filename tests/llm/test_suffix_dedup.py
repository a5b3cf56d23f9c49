"""Tests for the suffix merge sort and repeated-span detection, checked against brute-force window counts."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm import queries, suffix_dedup
from reelwise.llm.kernels import sorted_runs, suffixes
from tests.llm.support import (
    duplicate_byte_masks,
    make_documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
    normalize_rows,
)
from tests.support.comparison import row_multiset

DICTIONARY = sorted_runs.train_dictionary(
    [random_text(n, 100).encode() for n in range(300)]
)
CODER = sorted_runs.RunCodec()


def make_batch(texts, first_id=0):
    ids = np.arange(len(texts)) + first_id
    texts = pa.array(texts, pa.string())
    return pa.record_batch(
        {"doc_id": ids, "text_hash": ids.astype(np.int32), "text": texts}
    )


def collect_keys(sampling, texts):
    batches = suffixes.route_keys(sampling, make_batch(texts))
    return np.array(
        [key for batch in batches for key in batch["key"].to_pylist()], np.int64
    )


def expected_spans(rows, length):
    rows = normalize_rows(rows)
    texts = [text.encode() for _, text in rows]
    for (doc_id, _), text, mask in zip(
        rows, texts, duplicate_byte_masks(texts, length)
    ):
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        yield doc_id, len(text), spans, bytes(
            b for b, is_duplicate in zip(text, mask) if not is_duplicate
        )


@pytest.mark.parametrize("dictionary", [b"", DICTIONARY], ids=["plain", "dictionary"])
@settings(deadline=None)
@given(st.lists(st.lists(st.from_regex(b"\\A(a{9})?[ab\0]{0,4}\\Z")), max_size=9))
def test_loser_tree_merge_returns_sorted_strings_with_lcp_lengths(dictionary, runs):
    codec = sorted_runs.RunCodec(dictionary)
    encoded = [codec.front_code(sorted(r), [s[::-1] for s in sorted(r)]) for r in runs]
    sorted_strings = sorted(string for run in runs for string in run)
    lcp_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_strings], sorted_strings)
    ]
    merged = list(sorted_runs.merge(map(codec.decode, encoded)))
    assert merged == [
        (lcp, string, string[::-1]) for lcp, string in zip(lcp_lengths, sorted_strings)
    ]


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    rng = random.Random(0)
    common_prefix = sorted_runs.common_prefix
    matched_lengths = []
    runs = [sorted(b"p" * 500 + rng.randbytes(3) for _ in range(50)) for _ in range(7)]
    decoded = [list(CODER.decode(CODER.front_code(r, [b""] * 50))) for r in runs]

    def spy_common_prefix(a, b, known_lcp):
        matched_lengths.append(common_prefix(a, b, known_lcp) - known_lcp)
        return known_lcp + matched_lengths[-1]

    monkeypatch.setattr(sorted_runs, "common_prefix", spy_common_prefix)
    total_lcp = sum(lcp for lcp, _, _ in sorted_runs.merge(map(iter, decoded)))
    assert sum(matched_lengths) == total_lcp - sum(
        lcp for run in decoded for lcp, _, _ in run
    )


def test_dictionary_improves_compression_of_single_suffix_run():
    run = [random_text("unseen", 45).encode()], [b""]
    assert len(sorted_runs.RunCodec(DICTIONARY).front_code(*run)) < 0.9 * len(
        CODER.front_code(*run)
    )


@pytest.mark.parametrize("samples", [[], [b"a"], [b"a" * 500] * 3, [b"z" * 1024] * 500])
def test_runs_round_trip_with_dictionary_from_degenerate_samples(samples):
    codec = sorted_runs.RunCodec(sorted_runs.train_dictionary(samples))
    run = codec.front_code([b"ab", b"ac"], [b"1", b""])
    assert list(codec.decode(run)) == [(0, b"ab", b"1"), (1, b"ac", b"")]


@pytest.mark.parametrize("divisions", [0, 1, 4])
@pytest.mark.parametrize("length", [1, 5, 24, 25, 40, 90, 200])
def test_kernel_spans_match_reference_duplicate_masks(length, divisions):
    rng = random.Random(length)
    source_text = (
        "".join(rng.choices("abc", k=3 * length)) + "ab" * length + "z" * 2 * length
    )

    def join_random_substrings():
        starts = (rng.randrange(len(source_text)) for _ in range(rng.randrange(5)))
        return "".join(
            source_text[s : s + rng.randrange(length * 3 // 2 + 1)] for s in starts
        )

    texts = [join_random_substrings() for _ in range(60)]
    sampling = suffixes.Sampling(length)
    for _ in range(divisions):
        hot_keys = np.append(
            sampling.hot, collect_keys(sampling, texts)[::2].view(np.uint64)
        )
        sampling = sampling._replace(hot=hot_keys)
    batches = [make_batch(texts[start : start + 6], start) for start in range(0, 60, 6)]
    runs = pa.Table.from_batches(
        suffixes.form_runs(sampling, DICTIONARY, 3, 20, batches)
    )
    masks = [bytearray(len(text)) for text in texts]
    for spans in suffixes.merge_buckets(
        sampling, DICTIONARY, runs.sort_by("bucket").to_batches(7)
    ):
        for span in spans.to_pylist():
            doc_id, _, start, end = span.values()
            masks[doc_id][start:end] = b"\1" * (end - start)
    assert masks == duplicate_byte_masks([text.encode() for text in texts], length)


def test_splitting_hot_keys_reduces_skew_from_common_phrase():
    texts = [
        f"{random_text(n, 50)} {random_text('phrase', 20)} {random_text(n + 0.5, 50)}"
        for n in range(300)
    ]
    sampling = suffixes.Sampling(200)
    max_key_counts = []
    for _ in range(4):
        keys, counts = np.unique(collect_keys(sampling, texts), return_counts=True)
        sampling = sampling._replace(
            hot=np.append(sampling.hot, keys[counts > 20].view(np.uint64))
        )
        max_key_counts.append(counts.max())
    assert max_key_counts[0] > 100 and max_key_counts[-1] <= 20


@pytest.mark.parametrize("per_task", [100_000, 150], ids=["large tasks", "hot keys"])
def test_handles_edge_case_rows_and_repeats_at_length_threshold(
    spark, per_task, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "_OWN_TASKS", 1)
    passage = random_text("passage", 45)
    digits = "".join(random.Random(1).choices("0123456789", k=399))
    rows = [
        (n, f"{random_text(n, 30)} {passage} {random_text(n + 0.5, 30)}")
        for n in range(100)
    ]
    rows += [
        (200, f"a{digits[:200]}b{digits[200:]}c"),
        (201, f"d{digits[200:]}e{digits[:200]}f"),
    ]
    rows += enumerate(
        [digits[::-1][:150], digits[::-1][150:300], digits[::-1], "q" * 200], 202
    )
    rows += [
        (206, "é" + passage[::-1] + "é"),
        (207, "ĩ" + passage[::-1] + "è"),
        *edge_case_rows(),
    ]
    docs = make_documents(spark, rows)
    deduplicated_df = suffix_dedup.remove_spans(
        docs, suffix_dedup.repeated_spans(docs, 200, per_task)
    )
    actual = (
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in deduplicated_df.collect()
    )
    assert Counter(actual) == Counter(expected_spans(rows, 200))


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert suffix_dedup.remove_spans(docs, suffix_dedup.repeated_spans(docs)).isEmpty()


def test_report_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = expected_spans(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 200
    )
    assert row_multiset(queries.repeated_passages(spark, sample_dir)) == Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in rows
    )
