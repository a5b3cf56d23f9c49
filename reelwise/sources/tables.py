"""Readers for the site's Parquet tables, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

_CSV_LINES = "file_name STRING, line_no BIGINT, dataset STRING, line_text STRING"

SCHEMAS = {
    "ratings": "user_id BIGINT, item_id BIGINT, rating DOUBLE, rated_at TIMESTAMP",
    "movies": "item_id BIGINT, title STRING",
    "newcomer_ratings": "user_id BIGINT, item_id BIGINT, rating DOUBLE",
    "rating_updates": (
        "seq BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, received_at TIMESTAMP"
    ),
    "user_factors": "user_id BIGINT, features ARRAY<FLOAT>",
    "item_factors": "item_id BIGINT, features ARRAY<FLOAT>",
    "user_profiles": "user_id BIGINT, entries ARRAY<STRUCT<item_id: BIGINT, rating: DOUBLE>>",
    "api_requests": (
        "request_id BIGINT, user_id BIGINT, route STRING, "
        "id_text STRING, rating_text STRING, search_text STRING, requested_at TIMESTAMP"
    ),
    "rating_lines": _CSV_LINES,
    "movie_lines": _CSV_LINES,
    "text_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "documents": "doc_id BIGINT, text STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the schema of table `name`."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)
