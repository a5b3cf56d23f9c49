"""Tests for Elias-Fano encoding and for round-tripping token ids through files."""

import math
import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelwise.llm import queries
from reelwise.llm.kernels.elias_fano import EliasFano, encode
from reelwise.llm.kernels.tokens import TokenEncoder
from reelwise.llm.token_files import read_tokens, write_tokens
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    random_text,
    read_sample_rows,
    normalize_rows,
)

# Synthetic texts that exercise a tokenizer's normalizer, pre-tokenizer and special tokens.
EDGE_CASE_TEXTS = [
    "It's 'S we'LL don 't '' x.'s A,b. 3.14, 12th",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>. <| endoftext |>",
    "e\u0301 \u0301e J\u030c ΟΔΟΣ ΟΔΟΣ. İ ß\u00a0x\u2028y\x1cz\x85w",
    "word word. word, Word WORD. word.. .word , . ...",
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_with_end_id(tokenizer, text, end_id):
    return (*tokenizer.encode(text, add_special_tokens=False).ids, end_id)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), min_size=1))
def test_elias_fano_round_trip(values):
    sequence = EliasFano(encode(np.array(sorted(values), np.uint64)))
    assert (
        list(sequence) == sequence.select(0, len(sequence)).tolist() == sorted(values)
    )


def test_elias_fano_is_near_optimal_in_size_and_supports_range_reads():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2000, 5000))
    encoded = encode(values)
    assert 8 * len(encoded) / len(values) < 2.2 + math.log2(values[-1] / len(values))
    for start, stop in [(0, 1), (255, 257), (256, 512), (700, 4000), (4999, 5000)]:
        assert (
            EliasFano(encoded).select(start, stop).tolist()
            == values[start:stop].tolist()
        )


def test_elias_fano_accepts_empty_input_and_rejects_unsorted_values():
    assert list(EliasFano(encode(np.array([])))) == []
    with pytest.raises(ValueError, match="ascending"):
        encode(np.array([2, 1]))


@pytest.fixture(scope="module")
def by_word():
    tokenizer_json = Path(tokenizer_file(queries.TOKENIZER_FILE)).read_text("utf-8")
    return TokenEncoder(tokenizer_json, "<u2", by_word=True), Tokenizer.from_str(
        tokenizer_json
    )


TEXT_FRAGMENTS = [
    *"aB'sé漢Σ1..,, \t\n\u0301\u00a0\x1c<>",
    "</w>",
    "<|endoftext|>",
    "word",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encoding_by_word_matches_full_text_encoding(by_word, texts):
    encoder, tokenizer = by_word
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [(*token_ids, 1) for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [encode_with_end_id(tokenizer, text, 1) for text in texts]


@pytest.mark.parametrize(
    ("name", "end_id"), [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70_000)]
)
def test_token_files_round_trip(spark, tmp_path, name, end_id):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *((n * 7, random_text(n, n)) for n in range(2, 150)),
        *edge_case_rows(),
    ]
    output_dir = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    write_tokens(
        make_documents(spark, rows),
        output_dir,
        tokenizer_file(name),
        end_id,
        block_bytes=5000,
    )

    token_rows = read_tokens(spark, output_dir).orderBy("start").collect()
    actual = Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist()))
        for row in token_rows
    )
    assert actual == Counter(
        (i, encode_with_end_id(tokenizer, text, end_id))
        for i, text in normalize_rows(rows)
    )
    assert [row.doc_id for row in token_rows] == sorted(
        row.doc_id for row in token_rows
    )
    assert [row.start for row in token_rows] == [
        0,
        *accumulate(row.n_tokens for row in token_rows[:-1]),
    ]
    for min_id, max_id in [(100, 500), (701, 702)]:
        range_rows = (
            read_tokens(spark, output_dir, min_id, max_id).orderBy("start").collect()
        )
        assert range_rows == [
            row for row in token_rows if min_id <= row.doc_id <= max_id
        ]


def test_encoding_by_word_raises_for_incompatible_tokenizer(spark, tmp_path):
    docs = make_documents(spark, [(1, "two words")])
    byte_bpe_path = tokenizer_file("byte_bpe_50k.json")
    with pytest.raises(Exception, match="by_word=False"):
        write_tokens(docs, str(tmp_path / "tokens"), byte_bpe_path, 1, by_word=True)


def test_handles_empty_input(spark):
    assert queries.token_round_trip(make_documents(spark, [])).isEmpty()


def test_report_matches_reference_on_sample_corpus(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER_FILE))
    start = 0
    report = queries.stored_tokens(spark, sample_dir).orderBy("doc_id").collect()
    docs = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    for row, (doc_id, text) in zip(report, docs, strict=True):
        ids = np.array(encode_with_end_id(tokenizer, text, 1), "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
