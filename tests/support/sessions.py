"""Helpers for configuring and inspecting the test SparkSession."""

import contextlib
import io
from collections import Counter
from pathlib import Path

from pyspark import TaskContext

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.reelwise.hot_key_rows": "40",
    "spark.reelwise.ratings_per_block": "500",
    "spark.reelwise.broadcast_vectors": "30",
    "spark.reelwise.vectors_per_cell": "6",
    "spark.reelwise.max_axes": "3",
}


@contextlib.contextmanager
def settings(spark, values):
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(df):
    """Return a DataFrame's formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextlib.contextmanager
def shuffles_left(spark):
    """Yield a Counter that, on exit, holds the bytes on disk of each new shuffle that was not cleaned up."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]
    bytes_by_shuffle = Counter()

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    yield bytes_by_shuffle
    for file in list_shuffle_files() - existing_files:
        with contextlib.suppress(FileNotFoundError):
            bytes_by_shuffle[file.name.split("_")[1]] += file.stat().st_size


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator incremented each time a row is read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def with_first_attempt_failure(df):
    """Return a pass-through DataFrame whose tasks fail on their first attempt after emitting one batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError("executor lost for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)
