"""Look up the movies rated by a small set of users without a full table scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from reelwise.operators.ratings import PAIR
from reelwise.operators.relational import skew_aware_join
from reelwise.runtime import estimated_bytes, shuffle_partitions
from reelwise.scratch import materialize

_BUCKET_BYTES = 64 * 2**20
_MAX_BUCKETS = 2**16


class RatedPairs:
    """Distinct rated (user, item) pairs for the given movies, stored in hash buckets by user."""

    def __init__(self, ratings: DataFrame, items: DataFrame):
        pairs = ratings.select(PAIR)
        estimated_buckets = estimated_bytes(pairs) // _BUCKET_BYTES
        self._n_buckets = min(
            max(estimated_buckets, shuffle_partitions(ratings.sparkSession)),
            _MAX_BUCKETS,
        )
        filtered = skew_aware_join(
            pairs, items.select("item_id"), "item_id", "left_semi"
        ).distinct()
        bucketed = filtered.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )
        self._pairs = materialize(
            bucketed.sortWithinPartitions("bucket", "user_id"), "bucket"
        )

    def of(self, users: DataFrame) -> DataFrame:
        """Return the given users' pairs, using partition pruning to read only their buckets."""
        buckets = [
            bucket for (bucket,) in users.select(self._bucket()).distinct().collect()
        ]
        bucket_pairs = self._pairs.filter(col("bucket").isin(buckets)).select(PAIR)
        return skew_aware_join(
            bucket_pairs, users.select("user_id"), "user_id", "left_semi"
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(col("user_id").cast("bigint")), lit(self._n_buckets))
