"""Scratch tables for intermediate results on the cluster's shared storage.

This module only deletes directories that it named and wrote during the same run.
"""

import contextvars
import tempfile
import threading
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources.filesystem import hadoop_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope = contextvars.ContextVar[str | None]("scratch_scope", default=None)

# Per-session stack of config values to restore, one for each open `shuffles_released` block.
_saved_settings: dict[SparkSession, list[str]] = {}
_settings_lock = threading.Lock()


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`, and make sure `checkpoint()` works.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="reelwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{ensure_shared_folder(spark)}/reelwise/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table in the shared directory and read it back.

    The table survives executor loss and has accurate size statistics, so Spark only broadcasts it
    in a join if it is small. It is deleted when the enclosing `scratch_scope` exits, or on
    application exit if there is no scope. `partition_by` names an optional partition column.
    """
    return _ScratchTable(df, partition_by).rows


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Required for jobs that run indefinitely."""
    scope_dir = new_scratch_path(spark, "scratch")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        filesystem, path = hadoop_path(spark, scope_dir)
        filesystem.delete(path, True)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block as soon as the query completes.

    The setting is session-wide, so it stays enabled until the last thread exits its block.
    """
    with _settings_lock:
        saved_values = _saved_settings.setdefault(spark, [])
        saved_values.append(spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, saved_values.pop())
            if not saved_values:
                del _saved_settings[spark]


class RollingScratchTables:
    """The last `keep` scratch tables of a loop whose iterations only depend on recent results."""

    def __init__(self, keep: int):
        self._keep = keep
        self._tables = deque()

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame, then delete the oldest table if there are more than `keep`."""
        self._tables.append(_ScratchTable(df))
        if len(self._tables) > self._keep:
            self._tables.popleft().remove()
        return self._tables[-1].rows

    def clear(self) -> None:
        """Delete all retained tables."""
        while self._tables:
            self._tables.pop().remove()


class _ScratchTable:
    def __init__(self, df: DataFrame, partition_by: str | None = None):
        spark, scope = df.sparkSession, _scope.get()
        table_dir = (
            f"{scope}/{uuid.uuid4().hex}"
            if scope
            else new_scratch_path(spark, "scratch")
        )
        df.write.parquet(table_dir, partitionBy=partition_by)
        self._filesystem, self._path = hadoop_path(spark, table_dir)
        if not scope:
            self._filesystem.deleteOnExit(self._path)
        self.rows = spark.read.schema(df.schema).parquet(table_dir)

    def remove(self) -> None:
        self._filesystem.delete(self._path, True)
