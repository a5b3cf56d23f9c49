"""SparkSession setup and helpers for sizing and running Spark jobs."""

import contextvars
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import chain

import pyarrow as pa
from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.kernels.workers import freeze_worker_gc

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Iterative and streaming jobs accumulate shuffle files and checkpoints until GC runs.
    "spark.cleaner.periodicGC.interval": "5min",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state never expires here, so use RocksDB to let it grow beyond memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterations and micro-batches rerun the same plans; cache generated code to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the explain output after each stage, which is slow for long training plans.
    "spark.sql.ui.explainMode": "simple",
}

# Parquet's default row group size. Each row group is read by a single task.
_ROW_GROUP_BYTES = 128 * 2**20

_READ_AHEAD_BYTES = 64 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library's settings. `master` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("reelwise")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def submitted_session() -> SparkSession:
    """Return the active session, or build one where spark-submit settings override the defaults."""
    if active := SparkSession.getActiveSession():
        return active
    # The spark-submit settings are only available once the JVM gateway is initialized.
    SparkContext._ensure_initialized()
    return build_session(settings=dict(SparkConf().getAll()))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently to improve core utilization."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
        return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within `spark.sql.autoBroadcastJoinThreshold`."""
    settings = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= settings.autoBroadcastJoinThreshold()


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a DataFrame that has too few bytes and files for its scan to use all cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if (
        estimated_bytes(rows) > _ROW_GROUP_BYTES
        or len(rows.inputFiles()) >= parallelism
    ):
        return rows
    return rows.repartition(parallelism)


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def map_batches(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    merged: bool = False,
) -> DataFrame:
    """Apply a kernel to each Arrow batch of a DataFrame.

    A bounded amount of input is buffered before any output is written, because a worker's socket
    can block when it is full in both directions. If `merged` is true, the buffered batches are
    concatenated before being passed to the kernel.
    """

    def process_buffer(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if merged and buffer:
            buffer = pa.Table.from_batches(buffer).combine_chunks().to_batches()
        return chain.from_iterable(map(kernel, buffer))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes > _READ_AHEAD_BYTES:
                yield from process_buffer(buffer)
                buffer, buffered_bytes = [], 0
        yield from process_buffer(buffer)

    return rows.mapInArrow(process_partition, schema)
