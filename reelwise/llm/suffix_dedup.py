"""Exact substring deduplication using a distributed merge sort of suffixes.

Each task sorts a sparse sample of its suffixes. Sampling is content-defined, so no duplicate is
missed. The sorted runs are front-coded and shuffled, and a loser tree merges each bucket's runs
into a segment of the suffix array and its longest common prefix (LCP) array, which identifies the
duplicates. Matching compares bytes rather than hashes, so the result is exact.

Suffixes are hash-partitioned into buckets by prefix. This co-locates candidate matches without a
list of range boundaries that would grow with the corpus. Duplicates are collapsed before the
shuffle, and prefixes that are still hot are split further. Runs get shorter as the number of
buckets grows, so all runs share one compression dictionary trained on the corpus.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from reelwise.llm.corpus import TEXT_KEY, join_to_documents, select_keyed_texts
from reelwise.llm.kernels import sorted_runs, suffixes
from reelwise.runtime import map_batches, shuffle_partitions
from reelwise.scratch import materialize, shuffles_released

_RUNS = "bucket INT, run BINARY, spans BINARY"
_SPANS = "doc_id BIGINT, text_hash INT, start INT, end INT"

_MAX_LENGTH = 10_000

# Expected number of occurrences in the sample for a key right at the hot-key threshold.
_SIGHTINGS = 32

# Maximum hot keys per splitting round. Any key beyond this holds a tiny fraction of the suffixes.
_MAX_HOT_KEYS = 20_000

# Up to this many buckets get one task each, even if the session has fewer shuffle partitions.
_OWN_TASKS = 1024

# Maximum number and length (in code points) of the text chunks used to train the dictionary.
_DICTIONARY_PIECES = 4096
_PIECE_LENGTH = 1024


def repeated_spans(
    docs: DataFrame, min_length: int = 200, suffixes_per_task: int = 100_000
) -> DataFrame:
    """Find the maximal spans covered by duplicate substrings of at least `min_length` bytes.

    Returns `doc_id`, `text_hash`, and the byte offsets `start` and `end`. Occurrences may overlap
    or lie in the same document, but no match crosses a document boundary. Every occurrence is
    reported, so a duplicate row is covered in full. A task sorts or merges about
    `suffixes_per_task` suffixes at a time, regardless of text length.

    Null, empty and short texts produce no spans, and neither does empty input. Rows with a null id
    are dropped, and other columns are ignored.
    """
    if not 1 <= min_length <= _MAX_LENGTH:
        raise ValueError(f"min_length must be between 1 and {_MAX_LENGTH}")
    spark = docs.sparkSession
    sampling = suffixes.Sampling(min_length)
    texts = select_keyed_texts(docs).filter(octet_length("text") >= min_length)
    (n_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
    n_suffixes = 2 * (n_bytes or 0) / (min_length - sampling.core + 2)
    n_buckets = max(
        math.ceil(n_suffixes / suffixes_per_task), shuffle_partitions(spark)
    )
    n_partitions = min(n_buckets, max(shuffle_partitions(spark), _OWN_TASKS))

    # This sample only affects shuffle balance and compression, never which matches are found.
    hot_key_threshold = suffixes_per_task // 2
    fraction = min(_SIGHTINGS / hot_key_threshold, 1.0)
    sample = materialize(texts.sample(fraction, seed=0))
    sampling = _with_hot_keys(sample, sampling, hot_key_threshold * fraction)
    dictionary = _train_compression_dictionary(sample)
    form_runs = partial(
        suffixes.form_runs, sampling, dictionary, n_buckets, suffixes_per_task
    )

    # Sort for determinism: row order decides which duplicates are collapsed. A task retried after
    # executor loss must collapse the same ones, as some buckets have already read its first output.
    spans = (
        texts.sortWithinPartitions(TEXT_KEY)
        .mapInArrow(form_runs, _RUNS)
        .repartitionById(n_partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(suffixes.merge_buckets, sampling, dictionary), _SPANS)
    )
    with shuffles_released(spark):
        return materialize(_merge_spans(spans))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans from each row, returning `doc_id`, `n_bytes`, the removed `spans` and `kept`.

    `kept` holds the remaining text as binary, because a span can split a multi-byte character. Null
    texts count as empty. Rows with a null id are dropped, and other columns are ignored.
    """
    spans_by_doc = spans.groupBy(TEXT_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    texts_with_spans = join_to_documents(texts, spans_by_doc, TEXT_KEY).withColumn(
        "spans", coalesce("spans", array())
    )
    remaining_segments = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", length("text")),
        lambda start, end: substring("text", start + 1, end - start).cast("string"),
    )
    return texts_with_spans.select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        "spans",
        array_join(remaining_segments, "").cast("binary").alias("kept"),
    )


def _train_compression_dictionary(sample: DataFrame) -> bytes:
    """Train a compression dictionary on a bounded number of chunks from across the sample."""
    chunk_array = regexp_extract_all("text", lit(f"(?s).{{1,{_PIECE_LENGTH}}}"), 0)
    chunks = sample.select(explode(chunk_array.cast("array<binary>")).alias("piece"))
    training_chunks = (
        chunks.orderBy(xxhash64("piece")).limit(_DICTIONARY_PIECES).toArrow()
    )
    return sorted_runs.train_dictionary(training_chunks["piece"].to_pylist())


def _with_hot_keys(
    sample: DataFrame, sampling: suffixes.Sampling, threshold: float
) -> suffixes.Sampling:
    """Mark keys with at least `threshold` distinct sampled suffixes as hot, until convergence."""
    while True:
        keys = map_batches(
            sample, partial(suffixes.route_keys, sampling), "key LONG, content LONG"
        )
        counts = (
            keys.distinct().groupBy("key").count().filter(col("count") >= threshold)
        )
        top_keys = counts.orderBy(desc("count"), "key").limit(_MAX_HOT_KEYS).toArrow()
        hot_keys = np.union1d(sampling.hot, np.asarray(top_keys["key"]).view(np.uint64))
        if len(hot_keys) == len(sampling.hot):
            return sampling
        sampling = sampling._replace(hot=hot_keys)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    span_window = Window.partitionBy(TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(span_window))
        .groupBy(*TEXT_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )
