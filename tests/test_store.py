"""Tests for atomic version commits and model validation before publishing."""

import pytest
from pyspark.sql import DataFrame
from reelwise.operators.model import FactorModel
from reelwise.runtime import create_local_table
from reelwise.sources.store import Store, Table, merge_by_aggregation
from tests.support.comparison import row_multiset

COLUMNS = "key BIGINT, value STRING"
PLAIN = Table("plain", COLUMNS)
OTHER = Table("other")


@pytest.fixture
def add(spark, store):
    """Provide a helper that adds rows to a table in a new version and returns all its rows."""

    def publish(table, *rows):
        with store.publish() as draft:
            draft.add(table, create_local_table(spark, rows, COLUMNS))
        return sorted(row_multiset(store.latest().read(table)).elements())

    return publish


def test_new_store_has_no_tables(store):
    assert store.latest().number == 0
    with pytest.raises(LookupError, match="plain"):
        store.latest().read(PLAIN)


def test_uncommitted_version_is_not_visible_to_readers(spark, store, add):
    add(PLAIN, (1, "kept"))
    with pytest.raises(InterruptedError), store.publish() as draft:
        draft.write(PLAIN, create_local_table(spark, [(2, "lost")], COLUMNS))
        draft.notes["half"] = "done"
        assert row_multiset(store.latest().read(PLAIN)) == {(1, "kept"): 1}
        raise InterruptedError
    latest_version = Store(spark, store.root).latest()
    assert (latest_version.number, latest_version.notes) == (1, {})
    assert add(PLAIN, (3, "next")) == [(1, "kept"), (3, "next")]


def test_versions_preserve_unchanged_tables_and_support_time_travel(store, add):
    add(PLAIN, (1, "a"))
    add(OTHER, (2, "b"))
    add(PLAIN, (1, "a"))
    assert row_multiset(store.latest().read(OTHER)) == {(2, "b"): 1}
    assert [store.version(n).read(PLAIN).count() for n in (1, 2, 3)] == [1, 1, 2]


def test_only_one_concurrent_writer_commits(store, add):
    with pytest.raises(FileExistsError), store.publish():
        add(PLAIN, (1, "first"))
    assert row_multiset(store.latest().read(PLAIN)) == {(1, "first"): 1}


def test_upsert_replaces_all_existing_rows_for_key(store, add):
    keyed_table = Table("keyed", key=("key",), max_parts=3)
    add(keyed_table, (1, "a"), (1, "b"), (2, "c"), (3, "d"))
    add(keyed_table, (1, "e"), (2, "f"))
    assert add(keyed_table, (1, "g"), (1, "h")) == [
        (1, "g"),
        (1, "h"),
        (2, "f"),
        (3, "d"),
    ]
    assert add(keyed_table, (3, "i")) == [(1, "g"), (1, "h"), (2, "f"), (3, "i")]
    assert len(store.latest().folders(keyed_table)) == 1


def test_merge_function_combines_table_parts(add):
    distinct_table = Table("distinct", merge=merge_by_aggregation(DataFrame.distinct))
    add(distinct_table, (1, "a"))
    assert add(distinct_table, (1, "a"), (2, "b")) == [(1, "a"), (2, "b")]


def test_writes_conform_to_declared_schema(spark, store):
    with store.publish() as draft:
        input_df = create_local_table(
            spark, [("a", True, 1)], "value STRING, extra BOOLEAN, key INT"
        )
        assert draft.write(PLAIN, input_df).dtypes == [
            ("key", "bigint"),
            ("value", "string"),
        ]
        with pytest.raises(ValueError, match="value"):
            draft.add(PLAIN, input_df.drop("value"))


def make_model(spark, users, items=((1, [1.0, 2.0]),)):
    return FactorModel.from_tables(
        create_local_table(spark, users, "user_id BIGINT, features ARRAY<FLOAT>"),
        create_local_table(spark, items, "item_id BIGINT, features ARRAY<FLOAT>"),
    )
