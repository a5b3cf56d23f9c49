"""Tests that task retries do not change results and that workers do not need the package installed."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from reelwise.llm import line_dedup, queries, simhash, suffix_dedup
from reelwise.llm.kernels import (
    containment,
    crf,
    cross_polytope,
    fingerprints,
    lines,
    suffixes,
    tokens,
)
from tests.llm.support import make_documents, random_text
from tests.support.comparison import row_multiset
from tests.support.sessions import with_first_attempt_failure


@pytest.mark.parametrize(
    "operator",
    [
        line_dedup.keep_bitmaps,
        suffix_dedup.repeated_spans,
        simhash.near_duplicate_classes,
        queries.token_round_trip,
    ],
)
def test_task_retries_do_not_drop_or_duplicate_rows(spark, operator):
    docs = make_documents(
        spark,
        [
            (n, f"{random_text(n % 7, 60)}\n{random_text(n % 20, 9)}")
            for n in range(150)
        ],
    )
    assert (
        row_multiset(operator(with_first_attempt_failure(docs)))
        == row_multiset(operator(docs))
        != {}
    )


def test_kernels_unpickle_without_package_installed():
    kernels = [
        containment.ContainmentIndex,
        crf.tag,
        cross_polytope.Hashes,
        cross_polytope.rerank,
        fingerprints.simhash,
        fingerprints.spanning_links,
        lines.hash_lines,
        suffixes.form_runs,
        suffixes.merge_buckets,
        tokens.TokenEncoder,
        tokens.unpack_blocks,
    ]
    load_script = "import pickle, sys; sys.modules['reelwise'] = None; pickle.load(sys.stdin.buffer)"
    serialized = cloudpickle.dumps(kernels)
    subprocess.run(
        [sys.executable, "-c", load_script], input=serialized, check=True, timeout=120
    )
