"""Word frequencies of a text column."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    spark_partition_id,
)

from reelwise import defaults
from reelwise.functions.text import words
from reelwise.operators.relational import top_k_overall

# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def tokenize(texts: DataFrame, column: str) -> DataFrame:
    """Explode a text column into one row per `word` occurrence."""
    return texts.select(explode(words(column)).alias("word"))


def word_counts(texts: DataFrame, column: str) -> DataFrame:
    """Return each distinct word with its `word_count`. Also supports streaming DataFrames."""
    return tokenize(texts, column).groupBy("word").agg(count("*").alias("word_count"))


def top_words(
    texts: DataFrame, column: str, k: int = defaults.NUM_TOP_WORDS
) -> DataFrame:
    """Return the `k` most frequent words, breaking ties by code point order."""
    return top_k_overall(word_counts(texts, column), [desc("word_count"), "word"], k)


def frequent_words(
    texts: DataFrame, column: str, share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Find words with a relative frequency of at least `share`, in one pass with bounded memory.

    Only frequent-items sketches are shuffled, never the vocabulary. Each `approx_count` is within
    `error` * `total_words` of the exact count, so there are no false negatives and no returned
    word has a relative frequency below `share` - 2 * `error`.
    """
    if not 0 < error < share <= 1:
        raise ValueError("Expected 0 < error < share <= 1")
    threshold = share - error
    # A sketch that tracks n items has a maximum error of 2.625 / n of the total count.
    max_tracked = math.ceil(max(3 / error, 2 / threshold))
    max_results = math.ceil(2 / threshold)
    sketches = (
        tokenize(texts, column)
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_tracked}) AS sketch"),
            count("*").alias("n"),
        )
    )
    # Group by a constant so input with no words yields no rows; a global combine would fail on it.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("n").alias("total_words"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_results}))", "total_words"
        )
        .selectExpr("item AS word", "count AS approx_count", "total_words")
        .filter(col("approx_count") >= threshold * col("total_words"))
    )
