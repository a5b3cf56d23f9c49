"""Tests for SimHash fingerprints, edges and near-duplicate classes, checked against all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from reelwise.llm import queries, simhash
from reelwise.llm.components import connected_components
from reelwise.llm.kernels import fingerprints
from reelwise.runtime import create_local_table
from reelwise.scratch import materialize
from tests.llm import support
from tests.llm.support import (
    make_documents,
    least_connected,
    edge_case_rows,
    random_text,
)
from tests.support.comparison import row_multiset
from tests.support.sessions import settings


def expected_classes(rows):
    simhashes = [
        (doc_id, support.simhash(text)) for doc_id, text in support.normalize_rows(rows)
    ]
    values = [value for _, value in simhashes]
    components = least_connected(values, support.near_duplicate_pairs(values))
    canonical_ids = {}
    return Counter(
        (i, value, canonical_ids.setdefault(components[value], i))
        for i, value in sorted(simhashes)
    )


@pytest.mark.parametrize("length", [1, 3])
def test_fingerprints_match_reference(length):
    texts = [
        *(text for _, text in edge_case_rows()),
        "one",
        "One\tTWO ",
        "a b c",
        "a b c d",
        "z " * 999,
    ]
    actual = fingerprints.simhash(length, pa.array(texts)).to_pylist()
    assert [value % 2**64 for value in actual] == [
        support.simhash(text, length) for text in texts
    ]
    assert fingerprints.simhash(length, pa.array([None, ""])).to_pylist() == [0, 0]


@pytest.mark.parametrize("max_distance", range(8))
def test_at_least_one_byte_mask_excludes_all_flipped_bits(max_distance):
    for byte_positions in combinations(range(8), max_distance):
        flipped_bits = sum(1 << 8 * position for position in byte_positions)
        assert any(
            mask & flipped_bits == 0 for mask in simhash.build_byte_masks(max_distance)
        )


@pytest.mark.parametrize(
    ("max_distance", "max_shard"), [(3, 1024), (3, 40), (1, 20), (5, 1024)]
)
def test_edges_produce_same_components_as_brute_force(spark, max_distance, max_shard):
    rng, values = random.Random(max_distance), set()
    for size in [400, *[6] * 60]:
        centre = rng.getrandbits(64)
        for _ in range(size):
            flips = rng.sample(range(64), rng.randint(1, max_distance + 2))
            values.add((centre ^ sum(1 << bit for bit in flips)) - 2**63)
    df = create_local_table(spark, [(value,) for value in values], "fingerprint BIGINT")
    edges = simhash.build_fingerprint_edges(df, max_distance, max_shard).collect()
    reference_edges = support.near_duplicate_pairs(values, max_distance)
    assert least_connected(values, edges) == least_connected(values, reference_edges)


@pytest.mark.parametrize("links_per_batch", ["3", "10000"])
def test_connected_components_of_chain_star_and_pairs(spark, links_per_batch):
    edges = [
        *pairwise(range(60)),
        *((100, n) for n in range(101, 300)),
        (400, 401),
        (401, 400),
    ]
    df = create_local_table(
        spark, [*edges, (500, 500)], "node BIGINT, neighbour BIGINT"
    )
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch}
    ):
        components = dict(connected_components(df).collect())
        min_nodes = {}
    canonical_labels = {
        node: min_nodes.setdefault(components[node], node)
        for node in sorted(components)
    }
    assert canonical_labels == least_connected([0, 100, 400, 500], edges)


def test_groups_edge_case_rows_and_keeps_one_per_class(spark, any_shape):
    base = random_text("base", 400)
    rows = [
        (n, f"{base} {random_text(n, n % 9)}") for n in range(5, 80)
    ] + edge_case_rows()
    rows += [(n, base.upper()) for n in range(100, 160)] + [
        (n, random_text(n, 30)) for n in range(5)
    ]
    rows.append((9006, base))
    docs = make_documents(spark, rows)
    expected = expected_classes(rows)
    classes = materialize(simhash.near_duplicate_classes(docs))
    actual = (
        (i, value % 2**64, canonical_id)
        for i, _, value, canonical_id in classes.collect()
    )
    assert Counter(actual) == expected
    deduplicated_df = simhash.drop_near_duplicates(docs, classes)
    assert row_multiset(deduplicated_df, "doc_id") == {
        (canonical_id,): 1 for _, _, canonical_id in expected
    }
    assert row_multiset(deduplicated_df) <= row_multiset(docs)


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert simhash.drop_near_duplicates(
        docs, simhash.near_duplicate_classes(docs)
    ).isEmpty()


def test_report_matches_reference_on_sample_corpus(spark, sample_dir):
    expected = expected_classes(
        support.read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert row_multiset(queries.near_duplicates(spark, sample_dir)) == Counter(
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in expected
    )
