"""Top-k and join operators that keep partitions balanced under data skew."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reelwise.limits import Limits
from reelwise.runtime import estimated_bytes, fits_broadcast, shuffle_partitions

# Any key beyond this many holds under 0.1% of the rows, and is left to adaptive query execution.
_MAX_HOT_KEYS = 1000

# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100

# Skip skew detection for tables smaller than this many bytes times the hot key row threshold.
_BYTES_PER_ROW = 32

# Enough salt values to distribute evenly, even across a small number of partitions.
_MIN_SALTS = 64

# Stored bytes of the build side per hash join task, and the maximum number of such tasks.
_HASH_JOIN_BYTES = 4 * 2**20
_MAX_HASH_JOIN_TASKS = 50_000

_log = logging.getLogger(__name__)


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: list[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `position`.

    Spark applies a limit of this form in every task before the shuffle (for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so no single task receives all of a huge group.
    """
    position = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def top_k_overall(df: DataFrame, order_by: list[Column | str], k: int) -> DataFrame:
    """Return the first `k` rows, numbered from 1. The window runs over only those `k` rows."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join a DataFrame that may have hot keys to a lookup table with few rows per key.

    A lookup table within the session's broadcast threshold is left for Spark to broadcast. Otherwise
    rows with hot keys are salted, and the lookup rows for those keys are replicated once per salt.
    Finding the hot keys takes an extra pass over `df`, or over `skewed_like` if that is given
    as a cheaper source of the same keys.

    `hashed` requests a shuffle hash join: the lookup table is split into partitions that fit in
    memory, and `df` is streamed without sorting or spilling. This suits stored tables, whose size
    is known.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A '{how}' join would return the copies that salting makes")
    keys = [on] if isinstance(on, str) else list(on)
    sample_source = df if skewed_like is None else skewed_like
    if fits_broadcast(lookup):
        return df.join(lookup, keys, how)
    num_tasks = estimated_bytes(lookup) // _HASH_JOIN_BYTES + 1

    def join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
        if hashed and num_tasks <= _MAX_HASH_JOIN_TASKS:
            num_partitions = max(num_tasks, shuffle_partitions(df.sparkSession))
            left = left.repartition(num_partitions, *join_keys)
            right = right.repartition(num_partitions, *join_keys).hint("shuffle_hash")
        return left.join(right, join_keys, how)

    if not (hot_key_hashes := find_hot_keys(sample_source, keys)):
        return join(df, lookup, keys)

    _log.info("Salting %d hot values of %s", len(hot_key_hashes), keys)
    is_hot = _hash_join_keys(keys, sample_source).isin(hot_key_hashes)
    num_salts = when(
        is_hot, max(shuffle_partitions(df.sparkSession), _MIN_SALTS)
    ).otherwise(1)
    # Salt by the row's ids and partition, which unlike a random salt are stable across task retries.
    id_cols = [name for name, dtype in df.dtypes if dtype == "bigint"]
    salted = df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *id_cols), num_salts)
    )
    replicated = lookup.withColumn("_salt", explode_range(num_salts))
    return join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that is true for rows whose key `find_hot_keys` reports for `df`."""
    hot_key_hashes = find_hot_keys(df, keys)
    return (
        _hash_join_keys(keys, df).isin(hot_key_hashes) if hot_key_hashes else lit(False)
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys with more than about `Limits.hot_key_rows` rows.

    The result is estimated from a sample and cached for later joins of the same data on the same
    keys, since a wrong estimate affects only partition balance, never correctness.
    """
    limit = Limits.of(df.sparkSession).hot_key_rows
    key_values = df.select(*keys)
    size_bytes = estimated_bytes(key_values)
    if size_bytes < limit * _BYTES_PER_ROW:
        return []
    return _sample_hot_keys(
        _Keys(key_values, key_values.semanticHash(), size_bytes), limit
    )


def explode_range(count: Column) -> Column:
    """Replicate a row `count` times, numbering the copies from 0."""
    return explode(sequence(lit(0), count - 1))


@dataclass(frozen=True)
class _Keys:
    """Cache key for a DataFrame of join keys, compared by plan hash and size."""

    values: DataFrame = field(compare=False)
    plan: int
    size: int


@lru_cache(maxsize=64)
def _sample_hot_keys(keys: _Keys, limit: int) -> list[int]:
    key_values = keys.values
    fraction = min(_SAMPLES_PER_HOT_KEY / limit, 1.0)
    _log.debug("Sampling %s for hot keys", key_values.columns)
    counts = (
        key_values.sample(fraction, seed=0)
        .groupBy(_hash_join_keys(key_values.columns, key_values))
        .count()
    )
    hot_keys = counts.filter(col("count") >= limit * fraction).orderBy(desc("count"))
    return [key_hash for key_hash, _ in hot_keys.take(_MAX_HOT_KEYS)]


def _hash_join_keys(keys: Sequence[str], schema_source: DataFrame) -> Column:
    """Hash the join keys consistently on both sides of a join, even if their types differ."""
    return xxhash64(
        *(col(key).try_cast(schema_source.schema[key].dataType) for key in keys)
    )
