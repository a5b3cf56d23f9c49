"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item and a long document have almost no Jaccard similarity, even if one contains the other.
Items are therefore partitioned by size, in powers of two, and each partition is compared with
document windows of the same size. This turns the containment threshold into a number of MinHash
values that a document must share with an item, regardless of document length. Candidates are then
verified against the actual words. At the default threshold, the worst-case false negative rate is
about one in a million.

Item signatures are computed on the executors. If their index fits in one block, it is broadcast.
Otherwise the signatures are joined to the windows' MinHash values, so the number of corpus scans
does not grow with the benchmark.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    bit_or,
    col,
    collect_list,
    explode,
    expr,
    inline,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    size,
    struct,
    unhex,
)

from reelwise.llm.corpus import join_to_documents
from reelwise.llm.kernels.containment import (
    ContainmentIndex,
    compute_containment,
    probes,
    compute_signatures,
)
from reelwise.llm.kernels.words import apply_in_chunks
from reelwise.llm.sharing import broadcast_with_class
from reelwise.operators.relational import skew_aware_join
from reelwise.runtime import map_batches
from reelwise.scratch import materialize

_MATCHES_SCHEMA = "ARRAY<STRUCT<item_id: BIGINT, containment: DOUBLE>>"
_SIGNATURE_SCHEMA = (
    "item_id BIGINT, text STRING, length BIGINT, window BIGINT, min_shared BIGINT, "
    "signature ARRAY<BIGINT>"
)
_PROBE_SCHEMA = "digest BINARY, length BIGINT, window BIGINT, minimum BIGINT"

# Index size estimates: the fixed overhead per item and an upper bound per byte of item text.
_BYTES_PER_ITEM = 800
_BYTES_PER_TEXT_BYTE = 9


class Benchmark:
    """Benchmark items (`item_id`, `text`) to search for in documents.

    A document contains an item if at least a `threshold` fraction of the item's distinct shingles
    of `shingle_words` words occur anywhere in its text. Words are case-insensitive runs of letters
    and digits. An item shorter than a shingle is treated as one shingle, so it must appear in full.
    Items with no words or a null id never match, nor do null or empty texts. Items are
    deduplicated. Broadcast size is limited to roughly `block_bytes`.
    """

    def __init__(
        self,
        items: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        block_bytes: int = 256 * 2**20,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be in (0, 1]"
            )
        self._shingle_words = shingle_words
        self._threshold = threshold
        self._block_bytes = block_bytes
        distinct_items = (
            items.select(
                col("item_id").cast("long"), make_valid_utf8("text").alias("text")
            )
            .dropna()
            .distinct()
        )
        signatures = map_batches(
            distinct_items,
            lambda batch: [compute_signatures(batch, shingle_words, threshold)],
            _SIGNATURE_SCHEMA,
        )
        # Different texts may share an id, so each item also gets a surrogate key.
        self._items = materialize(
            signatures.withColumn("item", monotonically_increasing_id())
        )
        estimated_bytes = (
            octet_length("text").cast("long") * _BYTES_PER_TEXT_BYTE + _BYTES_PER_ITEM
        )
        self._fits_block = (
            self._items.agg(F.sum(estimated_bytes)).first()[0] or 0
        ) <= block_bytes

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return one row per matching document-item pair: `doc_id`, `item_id`, `containment`.

        Rows are evaluated independently, so null and duplicate ids are passed through. Extra
        columns are ignored, and if either table is empty there are no matches.
        """
        if self._fits_block:
            return docs.select("doc_id", inline(self._search()))
        doc_keys = docs.select("doc_id", _digest(docs))
        return skew_aware_join(doc_keys, self._joined(docs), "digest").select(
            "doc_id", "item_id", "containment"
        )

    def remove_from(self, docs: DataFrame) -> DataFrame:
        """Drop contaminated rows, keeping all columns. No shuffle if the index fits one block."""
        if self._fits_block:
            return docs.filter(size(self._search()) == 0)
        doc_keys = docs.select("doc_id", _digest(docs))
        contaminated = materialize(
            skew_aware_join(
                doc_keys, self._joined(docs), "digest", "left_semi"
            ).distinct()
        )
        # Include the id in the join key so that duplicates of one text do not skew a single task.
        join_condition = docs["doc_id"].eqNullSafe(contaminated["doc_id"]) & (
            _digest(docs) == contaminated["digest"]
        )
        return join_to_documents(docs, contaminated, join_condition, "left_anti")

    def _search(self) -> Column:
        items = self._items.toArrow().sort_by("item_id")
        index = broadcast_with_class(
            self._items.sparkSession, ContainmentIndex.of_signed(items, self._threshold)
        )

        @arrow_udf(_MATCHES_SCHEMA)
        def contained_items(texts: pa.Array) -> pa.Array:
            return apply_in_chunks(index.value.search, texts)

        # Mark as nondeterministic, or the optimizer may evaluate the UDF twice: once to filter and
        # again to list the matches.
        return contained_items.asNondeterministic()(make_valid_utf8("text"))

    def _joined(self, docs: DataFrame) -> DataFrame:
        """Return `digest`, `item_id` and `containment` for every match of each distinct text."""
        texts = docs.select(
            _digest(docs), make_valid_utf8("text").alias("text")
        ).dropna()
        shingle_words = self._shingle_words

        @arrow_udf("ARRAY<DOUBLE>")
        def score_containment(texts: pa.Array, items: pa.Array) -> pa.Array:
            return compute_containment(texts, items, shingle_words)

        candidates = materialize(self._candidates(texts))
        candidate_texts = join_to_documents(
            texts.distinct(), candidates, "digest", "inner"
        )
        containment = score_containment.asNondeterministic()(
            "text", "items.text"
        ).alias("containment")
        return materialize(
            candidate_texts.select("digest", "items.item_id", containment)
            .select("digest", inline(arrays_zip("item_id", "containment")))
            .filter(col("containment") >= self._threshold)
        )

    def _candidates(self, texts: DataFrame) -> DataFrame:
        """Collect, per `digest`, the `items` that share enough MinHash values with its windows."""
        size_classes = sorted(
            map(tuple, self._items.select("length", "window").distinct().collect())
        )
        minhash = explode("signature").alias("minimum")
        item_minhashes = self._items.select(
            "item", "min_shared", "length", "window", minhash
        )
        bitmap = broadcast_with_class(
            texts.sparkSession, self._bit_filter(item_minhashes)
        )
        window_minhashes = map_batches(
            texts,
            lambda batch: probes(batch, size_classes, bitmap.value),
            _PROBE_SCHEMA,
        )
        pairs = materialize(
            window_minhashes.distinct()
            .join(item_minhashes.hint("merge"), ["length", "window", "minimum"])
            .groupBy("digest", "item", "min_shared")
            .count()
            .filter("count >= min_shared")
            .select("digest", "item")
        )
        return (
            skew_aware_join(
                pairs, self._items.select("item", "item_id", "text"), "item"
            )
            .groupBy("digest")
            .agg(collect_list(struct("item_id", "text")).alias("items"))
        )

    def _bit_filter(self, minhashes: DataFrame) -> np.ndarray:
        """Build a bitmap indexed by each MinHash value's low bits, using at most 1/8 of a block."""
        bitmap = np.zeros(2 ** (self._block_bytes // 128).bit_length(), np.int64)
        word_index = shiftright("minimum", 6).bitwiseAND(len(bitmap) - 1).alias("word")
        bits = bit_or(expr("shiftleft(1L, int(minimum & 63))")).alias("bits")
        bitmap_words = minhashes.groupBy(word_index).agg(bits).toArrow()
        bitmap[np.asarray(bitmap_words["word"])] = np.asarray(bitmap_words["bits"])
        return bitmap.view(np.uint64)


def _digest(docs: DataFrame) -> Column:
    return unhex(sha2(docs["text"], 256)).alias("digest")
