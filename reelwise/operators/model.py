"""A matrix factorisation model: the dot product of a user and an item vector predicts a rating."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, bool_or, count_if, forall, isnull

from reelwise.functions.numbers import is_finite
from reelwise.functions.vectors import dot
from reelwise.operators.relational import skew_aware_join


class InvalidModelError(ValueError):
    """Raised when a model's factors cannot be used for scoring."""


def get_vector_dimension(vectors: DataFrame, column: str = "features") -> int:
    """Return the dimension of the first vector, or 0 if the DataFrame is empty."""
    first_row = vectors.select(column).first()
    return len(first_row[column] or []) if first_row else 0


@dataclass(frozen=True)
class FactorModel:
    """Latent factors for `users` (`user_id`, `features`) and `items` (`item_id`, `features`)."""

    users: DataFrame
    items: DataFrame
    rank: int

    @classmethod
    def from_tables(cls, users: DataFrame, items: DataFrame) -> "FactorModel":
        """Build a model from two factor tables, inferring the rank from the first vector found."""
        return cls(
            users, items, get_vector_dimension(items) or get_vector_dimension(users)
        )

    def user_features(self) -> DataFrame:
        """Return the user factors as `user_id` and `user_features`."""
        return self.users.selectExpr("user_id", "features AS user_features")

    def item_features(self) -> DataFrame:
        """Return the item factors as `item_id` and `item_features`."""
        return self.items.selectExpr("item_id", "features AS item_features")

    def with_vectors(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Join `item_features` and `user_features` onto rows with `item_id` and `user_id`."""
        with_items = skew_aware_join(
            pairs, self.item_features(), "item_id", how, hashed=True
        )
        user_factors = self.user_features()
        return skew_aware_join(
            with_items, user_factors, "user_id", how, skewed_like=pairs, hashed=True
        )

    def prediction(self) -> Column:
        """Return the dot product of a row's user and item vectors, or null if either is missing."""
        return dot("user_features", "item_features", max(self.rank, 1))

    def predict(self, pairs: DataFrame, keep_unscored: bool = False) -> DataFrame:
        """Add the unclipped `prediction` to each row.

        Rows whose user or item has no factors are dropped, or kept with a null prediction if
        `keep_unscored` is set.
        """
        joined = self.with_vectors(pairs, "left" if keep_unscored else "inner")
        return joined.select(*pairs.columns, self.prediction().alias("prediction"))

    def vectors(self) -> DataFrame:
        """Union the user and item factors, keyed by `side` ('user' or 'item') and `id`."""
        users = self.users.withColumnRenamed("user_id", "id").selectExpr(
            "'user' AS side", "*"
        )
        items = self.items.withColumnRenamed("item_id", "id").selectExpr(
            "'item' AS side", "*"
        )
        return users.unionByName(items, allowMissingColumns=True)

    def validate(self) -> None:
        """Raise on null or duplicate ids, mismatched dimensions or non-finite components."""
        all_finite = forall("features", lambda component: is_finite(component))
        per_id = (
            self.vectors()
            .groupBy("side", "id")
            .agg(
                (F.count("*") > 1).alias("repeated ids"),
                bool_or(~array_size("features").eqNullSafe(self.rank)).alias(
                    "unequal lengths"
                ),
                bool_or(~all_finite.eqNullSafe(True)).alias("non-finite components"),
            )
        )
        flags = per_id.withColumn("missing ids", isnull("id")).drop("side", "id")
        counts = flags.agg(
            *(count_if(name).alias(name) for name in flags.columns)
        ).first()
        if violations := [
            f"{name} ({count})" for name, count in counts.asDict().items() if count
        ]:
            raise InvalidModelError(f"The model has {', '.join(violations)}")
