"""Line-based readers for text and CSV files. Large files are split across tasks."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, min_by, monotonically_increasing_id

_LINE_SCHEMA = "line_text STRING"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, directory or glob as `file_name`, `split_start` and `line_text`."""
    return _with_file_metadata(
        spark.read.schema(_LINE_SCHEMA).text(path, recursiveFileLookup=True)
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like `read_lines`, but stream new files from a directory. Files must arrive complete."""
    reader = spark.readStream.schema(_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(reader.text(path, recursiveFileLookup=True))


def label_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the lines of several datasets, adding each dataset's name as a `dataset` column."""
    labelled_dfs = (
        df.withColumn("dataset", lit(name)) for name, df in datasets.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file as `file_name` and `line_text`.

    The input must either have a `line_no` column or come directly from one of the readers above,
    which preserve line order within each split.
    """
    if "line_no" not in lines.columns:
        first_splits = lines.filter("split_start = 0")
        lines = first_splits.withColumn("line_no", monotonically_increasing_id())
    return lines.groupBy("file_name").agg(
        min_by("line_text", "line_no").alias("line_text")
    )


def _with_file_metadata(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "line_text",
    )
