"""Limits on per-task data size and broadcast size.

Limits only control how work is partitioned. No row is ever dropped for exceeding one.
"""

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limits:
    """Size limits, each configurable through the session setting `spark.reelwise.<name>`."""

    # Row count at which a join key is considered hot and is spread over several tasks.
    hot_key_rows: int = 200_000
    # Ratings that one task handles at a time while fitting. Should exceed the number of blocks.
    # A vector is sent once to each block that needs it, so larger blocks shuffle less data.
    ratings_per_block: int = 5_000_000
    # Maximum number of vectors that a top-k search broadcasts; the rest stay distributed.
    broadcast_vectors: int = 300_000
    # Number of queries, and of candidates, per task in a distributed top-k search.
    vectors_per_cell: int = 16_384
    # Maximum number of directions used to cluster vectors.
    max_axes: int = 4096

    @classmethod
    def of(cls, spark: SparkSession) -> "Limits":
        """Read and validate the limits from the session configuration."""
        values = {
            field.name: int(
                spark.conf.get(f"spark.reelwise.{field.name}", str(field.default))
            )
            for field in fields(cls)
        }
        if min(values.values()) < 2:
            raise ValueError(f"Every spark.reelwise limit must be at least 2: {values}")
        return cls(**values)
