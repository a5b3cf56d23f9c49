"""Line-level deduplication: drop lines that already appear in an earlier document.

Lines are replaced by 128-bit hashes, range-partitioned by hash and document, and sorted by hash,
document and position. A single streaming pass then sees each line's first document before the
others. Including the document in the partition key avoids skew by spreading very common lines
over many tasks. The result is one compressed bitmap per document, computed without shuffling text.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_set,
    inline,
    zeroifnull,
)

from reelwise.llm.corpus import TEXT_KEY, join_to_documents, select_keyed_texts
from reelwise.llm.kernels import lines as kernels
from reelwise.runtime import map_batches
from reelwise.scratch import materialize

_HASHED_LINES_SCHEMA = (
    "doc_id BIGINT, text_hash INT, n_lines BIGINT, "
    "lines ARRAY<STRUCT<high: BIGINT, low: BIGINT, position: INT>>"
)
_MARKED_LINES_SCHEMA = (
    "doc_id BIGINT, text_hash INT, high BIGINT, low BIGINT, position INT, later BOOLEAN"
)


def keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Compute a bitmap of the lines to keep for each distinct document.

    Returns `doc_id`, `text_hash`, `n_lines`, `n_dropped` and the `keep` bitmap.

    Texts are split on line feeds. Each line's dedup key is built by trimming ASCII whitespace and
    lowercasing ASCII letters. Lines whose key has at least `min_length` code points are kept only
    in the smallest `doc_id` containing that key, which retains all of its occurrences.

    A null or empty text counts as one empty line. Rows with the same id count as one document and
    are never deduplicated against each other. Rows with a null id are dropped, and other columns
    are ignored. Texts and lines are never truncated, and empty input gives an empty result.
    """
    hashed_df = materialize(
        map_batches(
            select_keyed_texts(docs),
            partial(kernels.hash_lines, min_length),
            _HASHED_LINES_SCHEMA,
        )
    )
    marked_df = materialize(
        hashed_df.select(*TEXT_KEY, inline("lines"))
        .repartitionByRange("high", "low", "doc_id")
        .sortWithinPartitions("high", "low", "doc_id", "position")
        .mapInArrow(kernels.later_occurrences, _MARKED_LINES_SCHEMA)
    )
    # A hash that spans partitions has a first document in each. Keep only the smallest doc_id.
    cross_partition_duplicates_df = (
        marked_df.filter(~col("later"))
        .withColumn("owner", F.min("doc_id").over(Window.partitionBy("high", "low")))
        .filter("doc_id > owner")
        .drop("owner")
    )
    dropped_df = (
        marked_df.filter("later")
        .union(cross_partition_duplicates_df)
        .groupBy(TEXT_KEY)
        .agg(collect_set("position").alias("dropped"))
    )
    encode_udf = arrow_udf(kernels.encode_bitmaps, "binary")
    return (
        hashed_df.select(*TEXT_KEY, "n_lines")
        .dropDuplicates(TEXT_KEY)
        .join(dropped_df, TEXT_KEY, "left")
        .select(
            *TEXT_KEY,
            "n_lines",
            zeroifnull(array_size("dropped")).cast("long").alias("n_dropped"),
            encode_udf("n_lines", "dropped").alias("keep"),
        )
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_dropped` and the deduplicated `text` for each row."""
    deduped_text = arrow_udf(kernels.kept_lines, "string")("text", "keep")
    return join_to_documents(
        select_keyed_texts(docs), materialize(bitmaps_df), TEXT_KEY, "inner"
    ).select("doc_id", "n_lines", "n_dropped", deduped_text.alias("text"))
