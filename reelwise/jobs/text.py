"""Word frequency statistics for text files."""

from pyspark.sql import DataFrame, SparkSession

from reelwise import defaults
from reelwise.operators.words import top_words
from reelwise.sources.files import read_lines


def top_words_in_files(
    spark: SparkSession, path: str, k: int = defaults.NUM_TOP_WORDS
) -> DataFrame:
    """Return the `k` most frequent words in a text file, or in all files under a directory."""
    return top_words(read_lines(spark, path), "line_text", k)
