"""Tests for scratch directories, session configuration and concurrent execution."""

import gc
import weakref
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelwise.kernels.workers import freeze_worker_gc
from reelwise.limits import Limits
from reelwise.runtime import run_concurrently, map_batches
from reelwise.scratch import (
    RollingScratchTables,
    materialize,
    scratch_scope,
    ensure_shared_folder,
)
from tests.support.sessions import settings


def get_input_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert get_input_folder(df).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert df.count() == 3


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        folders = run_concurrently(
            spark, *[lambda: get_input_folder(materialize(spark.range(1)))] * 2
        )
        assert all(folder.exists() for folder in folders)
    assert not any(folder.exists() for folder in folders)
    assert outer_df.count() == 1


def test_rolling_scratch_retains_only_recent_tables(spark):
    scratch = RollingScratchTables(keep=2)
    df = spark.range(1)
    folders = []
    for _ in range(3):
        df = scratch.save(df.selectExpr("id + 1 AS id"))
        folders.append(get_input_folder(df))
    assert (df.first().id, [folder.exists() for folder in folders]) == (
        3,
        [False, True, True],
    )
    scratch.clear()
    assert not any(folder.exists() for folder in folders)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_read_ahead_preserves_all_batches(spark, monkeypatch):
    monkeypatch.setattr("reelwise.runtime._READ_AHEAD_BYTES", 100_000)
    doubled_df = map_batches(
        spark.range(0, 55_000, 1, 1), lambda batch: [batch] * 2, "id BIGINT"
    )
    assert doubled_df.selectExpr("count(*)", "count(DISTINCT id)").first() == (
        110_000,
        55_000,
    )


def test_limits_are_read_from_session_config(spark):
    assert Limits.of(spark) == Limits()
    with settings(spark, {"spark.reelwise.hot_key_rows": "77"}):
        assert Limits.of(spark).hot_key_rows == 77
    with settings(spark, {"spark.reelwise.max_axes": "0"}), pytest.raises(ValueError):
        Limits.of(spark)


def test_objects_created_after_first_gc_freeze_are_collected():
    class Cycle:
        def __init__(self):
            self.itself = self

    try:
        freeze_worker_gc()
        cycle = Cycle()
        freeze_worker_gc()
        cycle = weakref.ref(cycle)
        gc.collect()
        assert gc.get_freeze_count() and cycle() is None
    finally:
        gc.unfreeze()
