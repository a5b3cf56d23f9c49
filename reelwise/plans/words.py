"""Word frequency queries over the text tables."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import words
from reelwise.plans import sql
from reelwise.runtime import repartition_if_small
from reelwise.sources.tables import read_table


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all documents."""
    return words.word_counts(
        repartition_if_small(read_table(spark, data_dir, "documents")), "text"
    )


WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS word_count
FROM (SELECT unnest({sql.words("text")}) AS word FROM documents) GROUP BY word
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find words with a frequency of at least 0.1% in `text_lines`."""
    return words.frequent_words(read_table(spark, data_dir, "text_lines"), "line_text")
