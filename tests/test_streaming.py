"""Tests that streaming results match batch results regardless of batching, restarts and replays."""

import math
import re
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelwise import cli
from reelwise.jobs import layout
from reelwise.operators.rated import RatedPairs
from reelwise.plans import feeds, sql
from reelwise.plans.ratings import UPSERT_RATINGS_SQL
from reelwise.runtime import create_local_table
from reelwise.sources import store as store_module
from reelwise.sources.tables import stream_table
from reelwise.streaming import monitoring, ratings, words
from tests.support import brute_force, tables
from tests.support.comparison import assert_matches_sql, row_multiset
from tests.support.sessions import physical_plan, settings

ROWS = tables.edge_case_rows()


def is_valid_rating(user, item, rating):
    return None not in (user, item, rating) and math.isfinite(rating)


class StreamHarness:
    """Writes files to an input directory and runs a stream on them, optionally injecting a crash."""

    def __init__(self, store, inbox, data_dir):
        self.store = store
        self.inbox = inbox
        self.data_dir = data_dir
        inbox.mkdir()

    def land(self, table, batch_id, num_batches):
        tables.write_table(
            self.inbox / f"{batch_id}.parquet",
            table,
            ROWS[table][batch_id::num_batches],
        )

    def run(self, stream):
        stream(self.store, str(self.inbox), self.data_dir, None).awaitTermination()
        return self.store.latest()

    def crash(self, stream, after_publishing):
        """Fail a micro-batch immediately before or after its version is published."""
        create_file = store_module.create_file

        def failing_create_file(*args):
            if after_publishing:
                create_file(*args)
            raise InterruptedError("stopped for the test")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(store_module, "create_file", failing_create_file)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                self.run(stream)

    def replay(self, stream, table):
        """Stream a table in three micro-batches, retrying the last two after a crash.

        The second crashes before publishing. The third crashes after, so it is delivered twice.
        """
        for batch_id in range(3):
            self.land(table, batch_id, 3)
            if batch_id:
                self.crash(stream, after_publishing=batch_id == 2)
            version = self.run(stream)
        return version


@pytest.fixture
def feed(store, tmp_path, odd_dir):
    return StreamHarness(store, tmp_path / "inbox", odd_dir)


def test_latest_ratings(feed, odd_dir):
    version = feed.replay(feeds.latest_ratings, "rating_updates")
    assert version.number == 3
    assert_matches_sql(
        version.read(layout.LATEST_RATINGS), odd_dir, f"WITH {sql.LATEST} FROM latest"
    )


def test_upserts_ratings_into_history(feed, odd_dir):
    version = feed.replay(feeds.upsert_ratings, "rating_updates")
    assert_matches_sql(version.read(layout.RATING_HISTORY), odd_dir, UPSERT_RATINGS_SQL)
    assert version.read(layout.REJECTED_UPDATES).count() == 4
    assert version.folders(layout.RATING_HISTORY)[:1] == feed.store.version(1).folders(
        layout.RATING_HISTORY
    )


def test_updates_are_scored_exactly_once(feed, odd_dir):
    version = feed.replay(feeds.score_updates, "rating_updates")
    users, items = (
        brute_force.read_vectors(odd_dir, side) for side in ("user", "item")
    )
    expected = {
        (
            seq,
            u,
            i,
            rating,
            users[u] @ items[i] if u in users and i in items else None,
        ): 1
        for seq, u, i, rating in ROWS["rating_updates"]
        if is_valid_rating(u, i, rating)
    }
    scored_df = version.read(monitoring.SCORED_UPDATES)
    assert (
        row_multiset(scored_df, "seq", "user_id", "item_id", "rating", "prediction")
        == expected
    )


def test_late_ratings_are_aggregated_by_event_month(feed, odd_dir):
    version = feed.replay(feeds.monthly_rmse, "ratings")
    users, items = (
        brute_force.read_vectors(odd_dir, side) for side in ("user", "item")
    )
    monthly_ratings = defaultdict(list)
    for *rating, event_time in ROWS["ratings"]:
        if event_time and is_valid_rating(*rating):
            monthly_ratings[event_time.date().replace(day=1)].append(rating)
    rows = version.read(monitoring.MONTHLY_ERRORS).collect()
    assert sorted(row.month_start for row in rows) == sorted(monthly_ratings)
    for month, *metrics in rows:
        errors = brute_force.residuals(monthly_ratings[month], users, items)
        assert metrics == pytest.approx(
            [len(monthly_ratings[month]), len(errors), brute_force.rmse(errors)]
        )


def test_late_ratings_backdate_eligibility(feed, odd_dir):
    version = feed.replay(feeds.eligible_items, "ratings")
    event_times = defaultdict(list)
    for user, item, rating, event_time in ROWS["ratings"]:
        if event_time and is_valid_rating(user, item, rating):
            event_times[item].append(event_time)
    expected = [
        (
            item,
            title,
            count,
            sorted(event_times[item])[24] if len(event_times[item]) >= 25 else None,
        )
        for item, (title, count) in sorted(brute_force.eligible(odd_dir).items())
    ]
    rows = (
        version.read(monitoring.ELIGIBLE_ITEMS).toArrow().sort_by("item_id").to_pylist()
    )
    assert [tuple(row.values()) for row in rows] == expected


@pytest.mark.parametrize(
    ("threshold", "scans"), [("-1", [1, 2, 2]), ("10m", [1, 3, 3])]
)
def test_batch_rewrites_only_affected_items_with_bounded_scans(
    spark, feed, monkeypatch, threshold, scans
):
    early, middle, late = (
        datetime(2020, 1, day, tzinfo=timezone.utc) for day in (1, 2, 3)
    )
    batches = [
        [
            (1, late),
            (1, late),
            (2, middle),
            (2, late),
            (3, None),
            (4, early),
            (None, early),
        ],
        [(None, early), (None, None)],
        [(2, early), (3, early), (4, early), (5, early)],
    ]
    titles = [(1, "Idle"), (2, "Moved"), (3, None), (5, "Short")]
    catalog_df = create_local_table(spark, titles, "item_id BIGINT, title STRING")
    eligible_items = monitoring.eligible_items
    plans = []

    def spy_eligible_items(current_df, *args):
        plans.append(physical_plan(current_df))
        return eligible_items(current_df, *args)

    monkeypatch.setattr(monitoring, "eligible_items", spy_eligible_items)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        for batch_id, batch in enumerate(batches):
            rows = [(7, item, 4.0, event_time) for item, event_time in batch]
            tables.write_table(feed.inbox / f"{batch_id}.parquet", "ratings", rows)
            stream_df = stream_table(spark, str(feed.inbox), "ratings")
            query = monitoring.track_eligible_items(
                stream_df, feed.store, catalog_df, min_ratings=2
            )
            query.awaitTermination()

    version = feed.store.latest()
    rows = (
        version.read(monitoring.ELIGIBLE_ITEMS).toArrow().sort_by("item_id").to_pylist()
    )
    expected = [(1, "Idle", 2, late), (2, "Moved", 3, middle), (3, None, 2, None)]
    assert [tuple(row.values()) for row in rows] == expected
    last_part_df = spark.read.parquet(version.folders(monitoring.ELIGIBLE_ITEMS)[-1])
    assert row_multiset(last_part_df, "item_id") == Counter([(2,), (3,)])
    assert [plan.count("Location: ") for plan in plans] == scans


def test_rating_files_are_ingested_exactly_once(feed):
    # Synthetic input files, including one malformed line.
    small_dir = feed.inbox / "small"
    complete_dir = feed.inbox / "complete"
    small_dir.mkdir()
    complete_dir.mkdir()
    (small_dir / "a.csv").write_text("u,i,r\n1,5,2\n1,5,2\nu,i,r\nbroken\n")
    feed.crash(feeds.rating_files, after_publishing=True)
    (small_dir / "b.csv").write_text("1,5,2\n2,5,5\n")
    (complete_dir / "a.csv").write_text("header\n1,5,4\n")
    feed.crash(feeds.rating_files, after_publishing=False)
    version = feed.run(feeds.rating_files)
    stats_df = version.read(ratings.DELIVERED_STATS).drop("rating_sum")
    assert row_multiset(stats_df) == Counter(
        [("small", 5, 3, 3.0), ("complete", 5, 1, 4.0)]
    )
    assert version.read(layout.INGESTED_RATINGS).count() == 4
    assert row_multiset(version.read(layout.REJECTED_RATING_LINES), "line_text") == {
        ("broken",): 1
    }


def test_word_counts_accumulate_across_files(feed):
    (feed.inbox / "a.txt").write_text("The cat\nthe  hat")
    feed.crash(feeds.word_counts, after_publishing=True)
    (feed.inbox / "b.txt").write_text("THE cat, \t")
    cli.main(["stream", "word_counts", feed.store.root, str(feed.inbox)])
    counts_df = feed.store.latest().read(words.WORD_COUNTS)
    assert row_multiset(counts_df) == Counter(
        [("the", 3), ("cat", 1), ("cat,", 1), ("hat", 1)]
    )


def test_stream_restart_fails_when_checkpoint_is_missing(feed, tmp_path):
    (feed.inbox / "a.txt").write_text("once")
    feed.run(feeds.word_counts)
    Path(feed.store.root, "checkpoints").rename(tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="checkpoint"):
        feed.run(feeds.word_counts)


def test_single_user_lookup_prunes_history_to_one_partition(spark):
    history_df = spark.range(2000).selectExpr(
        "id % 100 AS user_id", "id % 7 AS item_id"
    )
    rated_df = RatedPairs(history_df, spark.range(3).toDF("item_id")).of(
        spark.range(1).toDF("user_id")
    )
    assert re.search(
        r"PartitionFilters: \[.*\(bucket#\d+ = \d+\)\]", physical_plan(rated_df)
    )
    assert row_multiset(rated_df) == Counter([(0, 0), (0, 1), (0, 2)])
