"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags words using their spelling and the tags of their neighbours. Forward-backward gives
each word's marginal probability of being toxic. Runs of high-probability words form the toxic
spans, and the document score is the expected count and fraction of toxic words, calibrated on the
labels. The score depends only on the text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    when,
    xxhash64,
)

from reelwise.llm.kernels import crf, crf_fitting
from reelwise.llm.kernels.words import apply_in_chunks
from reelwise.operators.relational import top_k_per_group
from reelwise.scratch import materialize

THRESHOLD = 0.7

_TOXICITY_SCHEMA = (
    "score DOUBLE, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, probability: DOUBLE>>"
)


def fit_tagger(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 1000,
    max_bytes: int = 4_000_000,
) -> crf.Tagger:
    """Fit a tagger on the documents labelled in `labels` (`doc_id`, `toxic` as 0 or 1).

    If `labels` has a `spans` column of `start` and `end` code point offsets, word tags come from
    those spans. Otherwise the words that distinguish toxic documents from clean ones are tagged.

    Training uses a deterministic pseudo-random sample of untruncated texts. Each class is capped at
    `max_documents` documents and `max_bytes` in total, and texts larger than a tenth of `max_bytes`
    are skipped. Null labels are ignored, and a document with conflicting labels counts as toxic.
    With no labels, every text scores 0.5.
    """
    has_spans = "spans" in labels.columns
    doc_labels = materialize(
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.max(col("toxic").cast("boolean")).alias("toxic"),
            *([F.max("spans").alias("spans")] if has_spans else []),
        )
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    texts = docs.select("doc_id", _to_valid_utf8("text").alias("text"))
    cumulative_window = Window.partitionBy("toxic").orderBy("position")
    sample = (
        texts.join(broadcast(_sample_per_class(doc_labels, max_documents)), "doc_id")
        .filter(octet_length("text") <= max_bytes // 10)
        .distinct()
        .withColumn("bytes_so_far", F.sum(octet_length("text")).over(cumulative_window))
        .filter(col("bytes_so_far") <= max_bytes)
        .withColumn("turn", xxhash64("doc_id", "text"))
        .toArrow()
        .sort_by("turn")
    )
    return crf_fitting.fit(
        sample["text"].combine_chunks(),
        np.asarray(sample["toxic"], bool),
        sample["spans"].combine_chunks() if has_spans else None,
    )


def score_toxicity(docs: DataFrame, tagger: crf.Tagger) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and the toxic `spans` for every row.

    Span offsets are in code points, with an exclusive end. Texts are never truncated; a null or
    empty text has no spans and scores like a text without toxic words. Rows are scored
    independently, so null and duplicate ids are kept. Other columns are ignored, and empty input
    gives an empty result.
    """
    tagged = docs.select("doc_id", _apply_tagger(tagger).alias("tagged"))
    return tagged.select("doc_id", "tagged.score", "tagged.spans")


def drop_toxic(
    docs: DataFrame, tagger: crf.Tagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below `threshold`, with all their columns. Requires no shuffle."""
    return docs.filter(_apply_tagger(tagger)["score"] < threshold)


def _sample_per_class(doc_labels: DataFrame, n: int) -> DataFrame:
    """Sample the `n` lowest-hash documents per class, shuffling only about `2 * n` of each."""
    n_toxic, n_clean = doc_labels.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    fraction = (2 * n + 50) / when(col("toxic"), n_toxic + 1).otherwise(n_clean + 1)
    doc_hash = xxhash64("doc_id")
    candidates = doc_labels.filter(doc_hash / 2.0**64 + 0.5 <= fraction)
    return top_k_per_group(candidates, "toxic", [doc_hash, "doc_id"], n)


def _apply_tagger(tagger: crf.Tagger) -> Column:
    kernel = partial(crf.tag, tagger)

    def tag_toxic_spans(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(kernel, texts)

    return arrow_udf(tag_toxic_spans, _TOXICITY_SCHEMA)(_to_valid_utf8("text"))


def _to_valid_utf8(text_column: str) -> Column:
    return make_valid_utf8(coalesce(text_column, lit("")))
