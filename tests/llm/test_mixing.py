"""Tests for per-source mixing targets and Pareto order sampling."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from reelwise.llm import mixing, queries
from reelwise.runtime import create_local_table
from reelwise.scratch import materialize
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    split_on_whitespace,
    normalize_rows,
)
from tests.support.comparison import row_multiset
from tests.support.sessions import CLUSTER_LIKE_SETTINGS, settings

WEIGHTS = "source STRING, weight DOUBLE"

_rng = random.Random(3)
_SOURCES = ["hot"] * 8 + ["B", "a", "é", "😀", "\uffee", None]
ROWS = [(n, "w " * _rng.randint(0, 80), _rng.choice(_SOURCES)) for n in range(900)]
ROWS += [(*row, "odd") for row in edge_case_rows()] + [(1000, "", "hollow")]


def expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets, budget = (
        dict(zip(sources, cycle([5, 2, 1]))),
        {},
        1.5 * sum(sizes.values()),
    )
    while True:
        shares = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped = {
            s: 2 * sizes[s] for s, share in shares.items() if share > 2 * sizes[s]
        }
        if not capped:
            return targets | shares
        targets |= capped
        budget -= sum(capped.values())
        weights = {source: w for source, w in weights.items() if source not in capped}


@pytest.fixture(scope="module")
def plan(spark):
    return materialize(queries.build_default_mix_plan(make_documents(spark, ROWS)))


def test_sampled_sizes_are_within_half_a_document_of_targets(plan):
    sizes = Counter()
    sampled_sizes = Counter()
    rows = plan.collect()
    for _, text, source in normalize_rows(ROWS):
        sizes[source] += len(split_on_whitespace(text))
    targets = expected_targets(sizes)
    max_doc_sizes = defaultdict(int)
    assert row_multiset(plan, "doc_id", "size") == Counter(
        (doc_id, len(split_on_whitespace(text)))
        for doc_id, text, _ in normalize_rows(ROWS)
    )
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert all(
        abs(sampled_sizes[s] - targets[s]) <= max_doc_sizes[s] / 2 + 1e-6 for s in sizes
    )


def test_plan_is_independent_of_row_order_and_partitioning(spark, plan):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert row_multiset(
            queries.build_default_mix_plan(
                make_documents(spark, ROWS[::-1]).repartition(5)
            )
        ) == row_multiset(plan)


def test_apply_mix_replicates_rows_unchanged(spark, plan):
    docs = make_documents(spark, ROWS)
    copies = Counter()
    for row in plan.collect():
        copies[row.doc_id,] += row.copies
    mixed_df = mixing.apply_mix(docs, plan)
    assert row_multiset(mixed_df, "doc_id") == +copies
    assert (
        mixed_df.columns == docs.columns
        and row_multiset(mixed_df).keys() <= row_multiset(docs).keys()
    )


def test_inclusion_probability_is_proportional_to_priority_and_capped_at_one(spark):
    docs = make_documents(
        spark, [(n, "a b c", "web" if n < 4000 else "unwanted") for n in range(5000)]
    )
    priority = lit([1.0, 3.0, 100.0, None])[col("doc_id") % 4]
    weights = create_local_table(
        spark, [("web", 1.0), ("absent", 9.0), ("unwanted", None)], WEIGHTS
    )
    rows = mixing.plan_mix(docs, weights, total_share=0.36, priority=priority).collect()
    assert not any(row.copies for row in rows if row.source == "unwanted")
    for group, probability in enumerate([0.2, 0.6, 1.0, 0.0]):
        group_rows = [
            row for row in rows if row.source == "web" and row.doc_id % 4 == group
        ]
        assert group_rows[0].probability == pytest.approx(probability, abs=1e-6)
        assert np.mean([row.copies for row in group_rows]) == pytest.approx(
            probability, abs=0.04
        )
    assert sum(row.copies for row in rows) == 1800


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert mixing.apply_mix(docs, queries.build_default_mix_plan(docs)).isEmpty()
