"""Tests for the corpus pipeline, validating each stage on the previous stage's output."""

from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from reelwise.llm.corpus import read_table
from reelwise.scratch import materialize
from tests.llm import support
from tests.support.comparison import row_multiset


def stage_results(spark, docs, data_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return stage_results(spark, read_table(spark, sample_dir, "documents"), sample_dir)


def test_each_stage_produces_expected_output(results, sample_dir):
    raw, non_toxic, deduped, decontaminated, mixed = (
        row_multiset(r, "doc_id", "text") for r in results[:-1]
    )
    labels = dict(support.read_sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    assert {labels.get(doc_id, 1) for doc_id, _ in raw - non_toxic} == {1}

    simhashes = {row: support.simhash(row[1]) for row in non_toxic}
    representatives = {}
    components = support.least_connected(
        simhashes.values(), support.near_duplicate_pairs(simhashes.values())
    )
    for row in sorted(non_toxic):
        representatives.setdefault(components[simhashes[row]], row)
    assert deduped == Counter(representatives.values()) != non_toxic

    items = support.read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    contaminated_ids = {
        doc_id for doc_id, _, _ in support.find_contamination(deduped, items)
    }
    assert (
        decontaminated
        == Counter(row for row in deduped if row[0] not in contaminated_ids)
        != deduped
    )

    def count_words(rows):
        return sum(
            len(support.split_on_whitespace(text)) for _, text in rows.elements()
        )

    assert mixed <= decontaminated + decontaminated
    assert count_words(mixed) == pytest.approx(
        1.5 * count_words(decontaminated), rel=0.05
    )

    tokens = results[-1].orderBy("start").collect()
    assert [row.doc_id for row in tokens] == sorted(
        doc_id for doc_id, _ in mixed.elements()
    )
    assert [row.start for row in tokens] == [
        0,
        *accumulate(row.n_tokens for row in tokens[:-1]),
    ]


def test_run_matches_stages_applied_in_order(spark, sample_dir, results):
    assert row_multiset(corpus_pipeline.run(spark, sample_dir)) == row_multiset(
        results[-1]
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, sample_dir):
    results = stage_results(
        spark, support.make_documents(spark, support.edge_case_rows()), sample_dir
    )
    deduped_ids = {9001, 9004, 9005, 9006, -(2**63), 2**63 - 1}
    assert row_multiset(results[2], "doc_id") == {
        (doc_id,): 1 for doc_id in deduped_ids
    }
    assert {row.doc_id for row in results[-1].collect()} == deduped_ids - {9001}


def test_handles_empty_input(spark, sample_dir):
    assert stage_results(spark, support.make_documents(spark, []), sample_dir)[
        -1
    ].isEmpty()
