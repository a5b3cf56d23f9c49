"""Mean and bias baselines that a factor model must outperform to justify its cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, sqrt, struct

from reelwise import defaults
from reelwise.operators.relational import skew_aware_join
from reelwise.operators.splits import holdout_label
from reelwise.operators.training import FitSettings, fit
from reelwise.runtime import run_concurrently
from reelwise.scratch import materialize

# Shrinks biases towards zero, as if there were this many extra ratings with a zero residual.
DAMPING = 5


def compare_with_baselines(
    ratings: DataFrame,
    settings: FitSettings = FitSettings(),
    seed: int = defaults.SPLIT_SEED,
) -> DataFrame:
    """Compute the holdout `rmse` of each `predictor` over the rows that all of them can score.

    The predictors are the global mean, the mean plus item bias, the mean plus item and user biases,
    and a factor model fitted with `settings`. All are fitted on the training split only.
    """
    split = holdout_label(seed)
    train = ratings.filter(split == "train")
    test = ratings.filter(split == "test")
    model, baselines = run_concurrently(
        ratings.sparkSession,
        lambda: fit(train, settings),
        lambda: _fit_baselines(train),
    )
    predictions = model.predict(test).withColumnRenamed("prediction", "factor_model")
    scored = _with_baselines(predictions, test, *baselines)
    metrics = [
        struct(
            lit(name).alias("predictor"),
            count("*").alias("n_scored"),
            sqrt(avg((col("rating") - col(name)) ** 2)).alias("rmse"),
        )
        for name in (
            "overall_mean",
            "item_offset",
            "item_and_user_offset",
            "factor_model",
        )
    ]
    return scored.agg(array(metrics).alias("scores")).select(inline("scores"))


def _fit_baselines(train: DataFrame) -> tuple[Column, DataFrame, DataFrame]:
    """Fit the global mean, then the item biases, then the user biases on the remaining residual."""
    mean = lit(train.agg(avg("rating")).first()[0]).cast("double")
    item_biases = _compute_biases(train, "item_id", col("rating") - mean)
    with_item_bias = skew_aware_join(train, item_biases, "item_id", hashed=True)
    user_biases = _compute_biases(
        with_item_bias, "user_id", col("rating") - mean - col("by_item_id")
    )
    return mean, item_biases, user_biases


def _with_baselines(
    predictions: DataFrame,
    test: DataFrame,
    mean: Column,
    item_biases: DataFrame,
    user_biases: DataFrame,
) -> DataFrame:
    """Add each baseline's prediction. Hot keys are detected on `test` to avoid rerunning joins."""
    with_user_bias = skew_aware_join(
        predictions, user_biases, "user_id", skewed_like=test, hashed=True
    )
    with_biases = skew_aware_join(
        with_user_bias, item_biases, "item_id", skewed_like=test, hashed=True
    )
    return with_biases.withColumns(
        {
            "overall_mean": mean,
            "item_offset": mean + col("by_item_id"),
            "item_and_user_offset": mean + col("by_item_id") + col("by_user_id"),
        }
    )


def _compute_biases(ratings: DataFrame, key: str, residual: Column) -> DataFrame:
    bias = F.sum(residual) / (count("*") + DAMPING)
    return materialize(ratings.groupBy(key).agg(bias.alias(f"by_{key}")))
