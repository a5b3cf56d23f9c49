"""Tests that compare sketch-based estimates with exact results."""

from collections import Counter

import pytest

from reelwise.operators.statistics import estimate_raters
from reelwise.operators.words import frequent_words
from reelwise.plans import scoring, statistics, words
from tests.support import brute_force
from tests.support.comparison import row_multiset, fetch


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_frequent_words(df, exact_counts):
    total = exact_counts.total()
    estimates = {row.word: row for row in df.collect()}
    assert {
        word for word, count in exact_counts.items() if count >= 0.001 * total
    } <= estimates.keys()
    for word, row in estimates.items():
        assert row.total_words == total
        assert exact_counts[word] >= 0.0008 * total
        assert abs(row.approx_count - exact_counts[word]) <= 0.0001 * total


def test_frequent_words(spark, data_dir):
    lines = fetch(data_dir, "SELECT line_text FROM text_lines")
    counts = Counter(
        word.lower() for (line,) in lines for word in line.split(" ") if word.strip()
    )
    assert_frequent_words(words.approx_frequent_words(spark, data_dir), counts)


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    text_expr = "if(id % 4 = 0, 'w' || (id % 996), string(id)) AS text"
    counts = Counter(f"w{n % 996}" if n % 4 == 0 else str(n) for n in range(400_000))
    text_df = spark.range(0, 400_000, 1, 3).selectExpr(text_expr)
    assert_frequent_words(frequent_words(text_df, "text"), counts)


def test_error_quantiles(spark, data_dir):
    users, items = (
        brute_force.read_vectors(data_dir, side) for side in ("user", "item")
    )
    errors = abs(
        brute_force.residuals(brute_force.read_valid_ratings(data_dir), users, items)
    )
    rows = scoring.approx_error_quantiles(spark, data_dir).collect()
    assert [row.quantile for row in rows] == [0.5, 0.75, 0.9, 0.95, 0.99]
    for quantile, estimate, n_scored in rows:
        assert n_scored == len(errors)
        assert (errors < estimate).sum() <= (quantile + 0.001) * n_scored + 1
        assert (errors <= estimate).sum() >= (quantile - 0.001) * n_scored - 1


def test_distinct_raters(spark, data_dir):
    ratings = brute_force.read_valid_ratings(data_dir) + brute_force.read_valid_ratings(
        data_dir, "rating_updates"
    )
    rater_counts = Counter(
        item for _, item in {(user, item) for user, item, _ in ratings}
    )
    rows = statistics.approx_item_raters(spark, data_dir).collect()
    assert {row.item_id: row.n_rows for row in rows} == Counter(
        item for _, item, _ in ratings
    )
    for item, n_rows, estimate in rows:
        assert 1 <= estimate <= n_rows
        assert estimate == pytest.approx(rater_counts[item], rel=0.05, abs=1)


def test_distinct_raters_at_high_cardinality(spark):
    ratings_df = spark.range(600_000).selectExpr(
        "id % 200000 AS user_id", "1L AS item_id"
    )
    assert estimate_raters(ratings_df).first().approx_raters == pytest.approx(
        200_000, rel=0.03
    )


def test_estimates_on_empty_input(spark, empty_dir):
    assert words.approx_frequent_words(spark, empty_dir).collect() == []
    assert statistics.approx_item_raters(spark, empty_dir).collect() == []
    quantiles_df = scoring.approx_error_quantiles(spark, empty_dir)
    assert row_multiset(quantiles_df, "abs_error", "n_scored") == {(None, 0): 5}
