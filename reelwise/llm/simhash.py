"""Near-duplicate clustering with SimHash fingerprints and a byte-position inverted index.

Fingerprints within Hamming distance `d` share at least `8 - d` of their eight bytes. The index
keys fingerprints by position and byte value, counts the bytes that each pair shares, keeps the
candidate pairs that reach that minimum, and verifies their distance.

In a single global index, each posting list would hold 1/256 of the corpus. The index is instead
sharded by a few sets of byte positions, chosen so that every near-duplicate pair matches on at
least one set. Oversized shards are split again on the same principle, which bounds the posting
lists without missing any pair. Identical fingerprints are indexed once, and each task emits only
spanning forest edges.
"""

import math
import random
from functools import partial, reduce
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    to_json,
)

from reelwise.llm.components import connected_components
from reelwise.llm.corpus import TEXT_KEY, join_to_documents, text_hash
from reelwise.llm.kernels import fingerprints as kernels
from reelwise.llm.kernels.words import apply_in_chunks
from reelwise.operators.relational import skew_aware_join, top_k_per_group
from reelwise.runtime import shuffle_partitions
from reelwise.scratch import materialize

_ROWS_PER_CELL = 200_000


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text.

    The text is split on ASCII whitespace, with A to Z lowercased. Each shingle of `shingle_words`
    words, or all words if there are fewer, is joined with spaces and hashed with XXH64. A bit is
    set if it is set in more than half of the hashes. Null texts and texts without words return 0.
    """
    kernel = partial(kernels.simhash, shingle_words)

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(kernel, texts)

    return simhash(text)


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Assign each row to a cluster: `doc_id`, `text_hash`, `fingerprint` and `component_id`.

    Clusters are the connected components of documents whose fingerprints are within Hamming
    distance `max_distance`, and `component_id` is the smallest id in the cluster. Texts without
    words have fingerprint 0 and are clustered like any other. Rows that share an id are each
    clustered by their own text. Rows with a null id are dropped, and other columns are ignored.
    Texts are never truncated, and empty input returns no rows.
    """
    doc_fingerprints = materialize(
        docs.filter(col("doc_id").isNotNull()).select(
            "doc_id",
            text_hash(col("text")),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(build_fingerprint_edges(nodes, max_distance))
    connected_nodes = materialize(
        nodes.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    min_ids = connected_nodes.groupBy("component").agg(
        F.min("first_id").alias("smallest")
    )
    clusters = nodes.join(
        skew_aware_join(connected_nodes, min_ids, "component").select(
            "fingerprint", "smallest"
        ),
        "fingerprint",
        "left",
    ).select("fingerprint", coalesce("smallest", "first_id").alias("component_id"))
    return skew_aware_join(doc_fingerprints, clusters, "fingerprint").select(
        *TEXT_KEY, "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    If several rows in the cluster have that id, one is kept, with the text hash as the tiebreaker.
    """
    canonical_keys = materialize(
        clusters.filter("doc_id = component_id")
        .groupBy("doc_id")
        .agg(F.min("text_hash").alias("text_hash"), count("*").alias("n_rows"))
    )

    def filter_docs(keys: DataFrame) -> DataFrame:
        join_condition = [
            docs["doc_id"] == keys["doc_id"],
            text_hash(docs["text"]) == keys["text_hash"],
        ]
        return join_to_documents(docs, keys, join_condition, "left_semi")

    unique_docs = filter_docs(canonical_keys.filter("n_rows = 1"))
    duplicate_keys = canonical_keys.filter("n_rows > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    tied_rows = filter_docs(duplicate_keys).select(struct("*").alias("row"))
    return unique_docs.union(
        top_k_per_group(tied_rows, "row.doc_id", [to_json("row")], 1).select("row.*")
    )


def build_fingerprint_edges(
    nodes: DataFrame, max_distance: int, max_shard: int = 1024
) -> DataFrame:
    """Build spanning edges (`node`, `neighbour`) for distinct fingerprints within `max_distance`.

    Shards are split repeatedly until none has more than `max_shard` fingerprints.
    """
    if not 0 <= max_distance < 8 or max_shard < 2 ** (max_distance + 1):
        raise ValueError(
            "max_distance must be 0 to 7, and max_shard over twice 2 ** max_distance"
        )
    key = col("fingerprint").bitwiseAND(col("mask"))
    shard_cols = ["mask", "key"]
    pending = nodes.select("fingerprint", lit(0).alias("mask"))
    completed_levels = []
    n_rows = 0
    while True:
        masks = (
            _build_bit_group_masks(max_distance, len(completed_levels))
            if completed_levels
            else build_byte_masks(max_distance)
        )
        n_rows += len(masks) * pending.count()
        extended_mask = explode(
            array(*(col("mask").bitwiseOR(_to_signed_long(m)) for m in masks))
        )
        pending = pending.select("fingerprint", extended_mask.alias("mask")).withColumn(
            "key", key
        )
        oversized = materialize(
            pending.groupBy(shard_cols).count().filter(col("count") > max_shard)
        )
        if oversized.isEmpty():
            break
        completed_levels.append(
            skew_aware_join(pending, oversized, shard_cols, "left_anti")
        )
        pending = materialize(
            skew_aware_join(pending, oversized, shard_cols, "left_semi").distinct()
        )

    n_partitions = shuffle_partitions(nodes.sparkSession)
    n_cells = n_partitions * max(math.ceil(n_rows / _ROWS_PER_CELL / n_partitions), 1)
    build_edges = partial(kernels.spanning_links, max_distance)
    return (
        reduce(DataFrame.unionByName, completed_levels, pending)
        .select(
            "fingerprint", "mask", pmod(F.hash(*shard_cols), lit(n_cells)).alias("cell")
        )
        .groupBy("cell")
        .applyInArrow(lambda cell: build_edges(cell), "node BIGINT, neighbour BIGINT")
    )


def build_byte_masks(max_distance: int) -> list[int]:
    """Build byte-aligned masks such that fingerprints within `max_distance` match on at least one.

    By the pigeonhole principle, at least half of their shared bytes lie in the same 32-bit half.
    """
    n_bytes = math.ceil((8 - max_distance) / 2)
    position_sets = (
        *combinations(range(4), n_bytes),
        *combinations(range(4, 8), n_bytes),
    )
    return [
        sum(0xFF << 8 * position for position in positions)
        for positions in position_sets
    ]


def _build_bit_group_masks(max_distance: int, level: int) -> list[int]:
    """Partition the bits into `max_distance + 1` masks so near duplicates match on at least one."""
    bits = random.Random(level).sample(range(64), 64)
    n_groups = max_distance + 1
    return [sum(1 << bit for bit in bits[group::n_groups]) for group in range(n_groups)]


def _to_signed_long(mask: int) -> Column:
    return lit(mask - (mask >> 63 << 64)).cast("long")
