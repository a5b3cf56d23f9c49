"""Tests for line deduplication, checked against Python and SQL reference implementations."""

from collections import Counter

import pyarrow as pa
import pytest

from reelwise.llm import line_dedup, queries
from reelwise.llm.kernels.lines import decode_bitmap, encode_bitmaps
from tests.llm.support import (
    WHITESPACE,
    ascii_lower,
    make_documents,
    edge_case_rows,
    random_text,
    normalize_rows,
)
from tests.support.comparison import assert_matches_sql, row_multiset
from tests.support.sessions import settings

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "9",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def expected_deduplicated(rows):
    def normalize(line):
        return ascii_lower(line.strip(WHITESPACE))

    first_doc_ids, result = {}, Counter()
    for doc_id, text in sorted(normalize_rows(rows)):
        lines = text.split("\n")
        kept = [
            x
            for x in lines
            if len(normalize(x)) < 10
            or first_doc_ids.setdefault(normalize(x), doc_id) == doc_id
        ]
        result[doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return result


@pytest.mark.parametrize(
    "shape", [{}, MANY_PARTITIONS_SETTINGS], ids=["one range", "many ranges"]
)
def test_keeps_duplicate_lines_only_in_first_document(spark, shape):
    banner = "All rights reserved"
    rows = [
        (n, f"{banner}\n{random_text(n % 70, 8)}\nshort\n\t{banner.upper()} \r")
        for n in range(150)
    ]
    rows += [(n, "ééééééééé\néééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n") for n in (200, 201)]
    rows += [(202, banner), (202, banner), (203, f"\u00a0{banner}"), *edge_case_rows()]
    rows += [(204, f"{banner}\nfirst text"), (204, f"second text\n{banner}")]
    docs = make_documents(spark, rows)
    with settings(spark, shape):
        deduplicated_df = line_dedup.apply_keep_bitmaps(
            docs, line_dedup.keep_bitmaps(docs)
        )
        assert row_multiset(deduplicated_df) == expected_deduplicated(rows)


def test_long_text_bitmap_is_compact_and_lossless():
    (bitmap,) = encode_bitmaps(pa.array([100_000]), pa.array([[99_999, 5]])).to_pylist()
    assert len(bitmap) < 100
    assert (~decode_bitmap(bitmap, 100_000)).nonzero()[0].tolist() == [5, 99_999]


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert line_dedup.apply_keep_bitmaps(docs, line_dedup.keep_bitmaps(docs)).isEmpty()


def test_report_matches_sql(spark, sample_dir):
    report = queries.deduplicated_lines(spark, sample_dir)
    assert_matches_sql(report, sample_dir, queries.DEDUPLICATED_LINES_SQL)
