"""Tests for the tokenization and hashing kernels shared by several operators."""

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.llm.kernels import segments, words
from reelwise.llm.kernels.hashing import xxh64
from tests.llm import support


def test_xxh64_matches_xxhash_library_at_every_length():
    data = np.random.default_rng(0).integers(0, 256, 100).astype(np.uint8)
    starts, ends = np.triu_indices(len(data) + 1)
    expected = [
        xxhash.xxh64_intdigest(data[a:b].tobytes(), 42) for a, b in zip(starts, ends)
    ]
    assert xxh64(data, starts, ends, 42).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aB é\u00a0\t\n\r\x1c😀")))
def test_tokenize_whitespace_handles_sliced_array(texts):
    tokens = words.tokenize_whitespace(pa.array(["left out", *texts])[1:])
    for i, text in enumerate(texts):
        expected = support.split_on_whitespace(support.ascii_lower(text or ""))
        assert tokens.of_text(i) == [word.encode() for word in expected]


def test_tokenize_alphanumeric_drops_punctuation_and_preserves_code_point_offsets():
    text = "«Éa» İx—B2,\u00a0c\u3001漢"
    tokens = words.tokenize_alphanumeric(pa.array([text]))
    spans = zip(tokens.code_points(tokens.starts), tokens.code_points(tokens.ends))
    assert [text[start:end] for start, end in spans] == ["Éa", "İx", "B2", "c", "漢"]
    assert tokens.of_text(0)[0] == "éa".encode()


def test_chunks_cover_all_segments_and_isolate_oversized_segment():
    chunks = list(segments.chunk_segments(np.array([2, 2, 9, 0, 1, 3, 1]), 4))
    assert chunks == [slice(0, 2), slice(2, 3), slice(3, 6), slice(6, 7)]
