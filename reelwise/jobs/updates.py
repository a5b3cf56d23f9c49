"""Jobs that apply batches of rating updates to stored tables.

Stored ratings keep the `seq` of the update that set them, and the highest `seq` takes precedence,
so batches can safely be replayed, overlap or arrive out of order.
"""

from pyspark.sql import DataFrame

from reelwise.jobs import layout
from reelwise.operators.ratings import (
    apply_updates,
    latest_ratings,
    with_null_seq,
    filter_invalid_ratings,
)
from reelwise.operators.relational import skew_aware_join
from reelwise.operators.statistics import compute_item_stats, diff_item_stats
from reelwise.runtime import run_concurrently
from reelwise.scratch import materialize
from reelwise.sources.store import DraftVersion, Store, Table


def initialize_table(
    draft: DraftVersion, table: Table, ratings: DataFrame
) -> DataFrame:
    """Create a table from valid ratings if it does not exist, and return its rows."""
    return (
        draft.read(table)
        if draft.has(table)
        else draft.write(table, with_null_seq(ratings))
    )


def upsert(draft: DraftVersion, table: Table, updates: DataFrame) -> DataFrame:
    """Upsert valid updates into a table, quarantine the rest and return the rows added."""
    added, _ = run_concurrently(
        updates.sparkSession,
        lambda: draft.add(table, latest_ratings(updates)),
        lambda: draft.add(
            layout.REJECTED_UPDATES, filter_invalid_ratings(updates).distinct()
        ),
    )
    return added


def merge_into_history(
    store: Store, ratings: DataFrame, updates: DataFrame
) -> DataFrame:
    """Rewrite the history with the updates merged in, and return it.

    `ratings` is used as the initial history if the store has none yet.
    """
    with store.publish() as draft:
        history = (
            draft.read(layout.RATING_HISTORY)
            if draft.has(layout.RATING_HISTORY)
            else with_null_seq(ratings)
        )
        draft.add(layout.REJECTED_UPDATES, filter_invalid_ratings(updates).distinct())
        return draft.write(layout.RATING_HISTORY, apply_updates(history, updates))


def refresh_item_stats(
    store: Store, ratings: DataFrame, updates: DataFrame
) -> DataFrame:
    """Refresh the stored statistics of the updated movies and return a before/after diff.

    The store tracks the updates applied so far. Statistics are recomputed from those and from the
    affected movies' `ratings` rather than adjusted incrementally, so no update is double-counted.
    """
    with store.publish() as draft:
        if not draft.has(layout.ITEM_STATS):
            draft.write(layout.ITEM_STATS, compute_item_stats(ratings))
        old_stats = draft.read(layout.ITEM_STATS)
        added = upsert(draft, layout.LATEST_RATINGS, updates)
        affected_items = materialize(added.select("item_id").distinct())
        current_ratings = apply_updates(
            with_null_seq(
                skew_aware_join(ratings, affected_items, "item_id", "left_semi")
            ),
            skew_aware_join(
                draft.read(layout.LATEST_RATINGS),
                affected_items,
                "item_id",
                "left_semi",
            ),
        )
        new_stats = draft.add(layout.ITEM_STATS, compute_item_stats(current_ratings))
    return diff_item_stats(old_stats, new_stats)
