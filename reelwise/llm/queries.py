"""Queries that run each operator with production settings on a directory of corpus tables.

To keep the reports compact, output texts and token ids are replaced with checksums.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    sha2,
    size,
    transform,
)

from reelwise.llm import (
    line_dedup,
    mixing,
    personal_data,
    simhash,
    suffix_dedup,
    toxicity,
)
from reelwise.llm.corpus import read_table
from reelwise.llm.decontamination import Benchmark
from reelwise.llm.kernels.crf import Tagger
from reelwise.llm.neighbours import find_nearest_neighbours
from reelwise.llm.token_files import read_tokens, write_tokens
from reelwise.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from reelwise.runtime import repartition_if_small
from reelwise.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
QUERY_SAMPLE_INTERVAL = 20
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        repartition_if_small(docs), fit_toxicity_tagger(docs, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document for a mix 1.5x the corpus size."""
    return build_default_mix_plan(_read_documents(spark, data_dir)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "probability",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in an earlier document and hash each remaining text."""
    docs = read_table(spark, data_dir, "documents")
    deduped = line_dedup.apply_keep_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS position FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS lost
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (lost) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT lost), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 vectors with the largest inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), embeddings
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List contaminated documents with the matched benchmark items and the overlap with each."""
    benchmark = Benchmark(read_table(spark, data_dir, "benchmark"))
    return benchmark.matches(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and hash each remaining text."""
    docs = read_table(spark, data_dir, "documents")
    return suffix_dedup.remove_spans(
        docs, suffix_dedup.repeated_spans(repartition_if_small(docs))
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts and the spans of its PII and disclosing terms."""
    docs = read_table(spark, data_dir, "documents")
    spans_by_doc = personal_data.group_spans_by_document(
        docs, personal_data.find_sensitive_spans(repartition_if_small(docs))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return spans_by_doc.select(
        "doc_id",
        *(
            size(filter_spans(k)).cast("long").alias(f"n_{k}")
            for k in personal_data.PATTERNS
        ),
        sha2(format_spans(filter_spans(*personal_data.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read them back, and return their offsets and checksums."""
    return token_round_trip(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clusters = simhash.near_duplicate_classes(_read_documents(spark, data_dir))
    hex_fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return clusters.select("doc_id", hex_fingerprint, "component_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page as allowed or blocked based on its URL."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def fit_toxicity_tagger(docs: DataFrame, data_dir: str) -> Tagger:
    """Fit a tagger on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_tagger(docs, labels.filter(~_is_holdout()))


def build_default_mix_plan(docs: DataFrame) -> DataFrame:
    """Build a mix plan for `docs` using the default source weights."""
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def token_round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write token ids to a new shared scratch directory, then read them back and checksum them.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR env variable.
    """
    output_dir = new_scratch_path(docs.sparkSession, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_tokens(docs, output_dir, tokenizer_path, END_OF_DOCUMENT_ID)
    tokenized_docs = read_tokens(docs.sparkSession, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
