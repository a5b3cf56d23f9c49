"""Corpus table schemas and the edge-case handling shared by all operators.

Unless an operator documents otherwise:

- null text is treated as empty text;
- rows with a null `doc_id` are ignored and excluded from results;
- rows with a duplicate `doc_id` each get a result, which is identical if their texts are equal;
- extra columns are ignored, regardless of their names;
- an empty table produces an empty result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from reelwise.runtime import fits_broadcast

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "pages": "page_id BIGINT, url STRING",
}

# Composite key of a text. Offsets from one text must not be applied to another with the same id.
TEXT_KEY = ["doc_id", "text_hash"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_hash(text: Column) -> Column:
    """Return the hash column of `TEXT_KEY`, which distinguishes texts that share a `doc_id`."""
    return F.hash(coalesce(text, lit(""))).alias("text_hash")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `TEXT_KEY` and `text`, dropping null ids and treating null text as empty."""
    text = coalesce("text", lit(""))
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text_hash(text), text.alias("text")
    )


def join_to_documents(
    docs: DataFrame, annotations: DataFrame, on, how: str = "left"
) -> DataFrame:
    """Join a narrow table with one row per document to `docs`, without sorting the texts."""
    return docs.join(
        (
            annotations
            if fits_broadcast(annotations)
            else annotations.hint("shuffle_hash")
        ),
        on,
        how,
    )
