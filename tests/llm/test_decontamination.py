"""Tests for containment search, checked against a brute-force comparison of all item-document pairs."""

import numpy as np
import pyarrow as pa
import pytest

from reelwise.llm import queries
from reelwise.llm.decontamination import Benchmark
from reelwise.llm.kernels.containment import ContainmentIndex
from reelwise.llm.kernels.words import tokenize_alphanumeric
from reelwise.runtime import create_local_table
from tests.llm.support import (
    make_documents,
    find_contamination,
    edge_case_rows,
    random_text,
    read_sample_rows,
)
from tests.support.comparison import row_multiset
from tests.support.sessions import physical_plan

ITEMS = [
    (n, random_text(f"item {n}", size))
    for n, size in enumerate([5, 6, 9, 14, 24, 54, 130, 900])
]


def items(spark, rows):
    return create_local_table(spark, rows, "item_id BIGINT, text STRING")


def make_contaminated_docs():
    """Yield each item verbatim, reformatted, truncated to either side of the threshold, and split in two."""
    for _, text in ITEMS:
        words = text.split()
        min_words = 4 - (4 - len(words)) * 4 // 5
        middle = len(words) // 2
        yield text
        yield ",\n".join(words).upper()
        yield " ".join(words[:min_words])
        yield " ".join(words[: min_words - 1])
        yield " ".join([*words[middle:], random_text(text, 500), *words[: middle + 4]])


@pytest.mark.parametrize(
    "block_bytes", [2**28, 5000], ids=["one block", "several blocks"]
)
def test_finds_and_removes_only_contaminated_documents(spark, block_bytes):
    rows = [
        (n, f"{random_text(n, 300)} {text} {random_text(-n, n)}")
        for n, text in enumerate(make_contaminated_docs())
    ]
    rows += [
        *edge_case_rows(),
        rows[0],
        (None, ITEMS[3][1]),
        (99, f"{random_text(0, 30_000)} {ITEMS[2][1]}"),
    ]
    item_rows = [
        *ITEMS,
        ITEMS[1],
        (20, None),
        (21, ""),
        (22, "ba ke"),
        (None, random_text("twice", 60)),
    ]
    docs = make_documents(spark, rows)
    benchmark = Benchmark(items(spark, item_rows), block_bytes=block_bytes)
    assert row_multiset(benchmark.matches(docs)) == find_contamination(rows, item_rows)
    clean_rows = [row for row in rows if not find_contamination([row], item_rows)]
    assert row_multiset(benchmark.remove_from(docs)) == row_multiset(
        make_documents(spark, clean_rows)
    )


@pytest.mark.parametrize(
    "block_bytes", [2**28, 2000], ids=["one block", "several blocks"]
)
def test_items_shorter_than_shingle_match_when_fully_contained(spark, block_bytes):
    item_rows = [
        (1, "Quux"),
        (2, "red fox"),
        (3, "who is it?"),
        (4, "a b c d"),
        (5, "a b c d e"),
    ]
    rows = [(1, "QUUX"), (2, "the Red, fox"), (3, "who is it now"), (4, "a b c d e")]
    clean_rows = [
        (5, "fox red"),
        (6, "fox who is"),
        (7, "a b c x d quuxes"),
        (8, "?!"),
        (9, None),
    ]
    docs = make_documents(spark, rows + clean_rows)
    benchmark = Benchmark(
        items(spark, [*item_rows, (6, "?!")]), block_bytes=block_bytes
    )
    expected_pairs = [(1, 1), (2, 2), (3, 3), (4, 4), (4, 5)]
    assert row_multiset(benchmark.matches(docs)) == {
        (*pair, 1.0): 1 for pair in expected_pairs
    }
    assert row_multiset(benchmark.remove_from(docs)) == row_multiset(
        make_documents(spark, clean_rows)
    )


def test_large_benchmark_is_joined_without_collecting(
    spark, cluster_shaped, monkeypatch
):
    item_rows = [*ITEMS, (3, random_text("same id", 20))]
    rows = [
        (1, item_rows[-1][1]),
        (1, random_text(1, 30)),
        (None, ITEMS[4][1]),
        (None, None),
        *ITEMS[:4],
    ]
    docs = make_documents(spark, rows)
    collected_columns = []
    to_arrow = type(docs).toArrow

    def spy_to_arrow(df):
        collected_columns.extend(df.columns)
        return to_arrow(df)

    monkeypatch.setattr(type(docs), "toArrow", spy_to_arrow)
    matches = Benchmark(items(spark, item_rows), block_bytes=5000).matches(docs)
    assert row_multiset(matches) == find_contamination(rows, item_rows)
    assert not {"text", "signature"} & set(collected_columns)
    assert "Union" not in physical_plan(matches)


def test_short_overlap_does_not_produce_candidate():
    ids, texts = zip(*ITEMS)
    index = ContainmentIndex.build(np.array(ids), pa.array(texts), 5, 0.8)
    shared_phrase = " ".join(texts[-1].split()[:7])
    words = tokenize_alphanumeric(
        pa.array(
            [random_text(1, 5000), f"{random_text(2, 99)} {shared_phrase}", texts[4]]
        )
    )
    assert [
        (text_index, list(candidates))
        for text_index, candidates in index.candidates(words)
    ] == [(2, [4])]


def test_handles_empty_inputs(spark):
    docs = make_documents(spark, ITEMS)
    assert Benchmark(items(spark, [])).remove_from(docs).count() == len(ITEMS)
    assert Benchmark(items(spark, ITEMS)).matches(make_documents(spark, [])).isEmpty()


def test_report_matches_reference_on_sample_corpus(spark, medium_dir):
    docs = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    expected = find_contamination(
        docs, read_sample_rows(medium_dir, "benchmark", "item_id", "text")
    )
    assert (
        row_multiset(queries.benchmark_leaks(spark, medium_dir)) == expected
        and expected
    )
