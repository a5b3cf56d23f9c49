"""Store a corpus as one flat array of token ids, with Elias-Fano encoded document boundaries.

The array is stored in blocks, in ascending order of `doc_id`. Each block contains:

- `ids`: its documents' concatenated token ids, as little-endian 16-bit integers (32-bit if needed);
- `boundaries`: the start offset of each document and the end of the last, Elias-Fano encoded;
- `doc_ids`: the document ids relative to `first_doc_id`, also Elias-Fano encoded;
- its `shard`, its `offset` in that shard, `n_tokens` and `last_doc_id`.

A boundary takes about 12 bits instead of 64, and the Elias-Fano select operation gives random
access without decoding the others. Blocks are rows of the Parquet table `blocks`, so Spark commits
them safely on any file system and skips unneeded ones on read. The `shards` table stores each
shard's `start` offset.
"""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
)
from tokenizers import Tokenizer

from reelwise.llm.corpus import TEXT_KEY, select_keyed_texts
from reelwise.llm.kernels import tokens
from reelwise.llm.sharing import broadcast_with_class
from reelwise.runtime import shuffle_partitions

_BLOCK_SCHEMA = (
    "shard INT, offset BIGINT, n_tokens BIGINT, first_doc_id BIGINT, last_doc_id BIGINT, "
    "doc_ids BINARY, boundaries BINARY, ids BINARY"
)
_SHARD_SCHEMA = "shard INT, start BIGINT"
_DOCUMENT_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"

# One row group per block, so that neither writer nor reader buffers many blocks in memory.
_BLOCK_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.column.statistics.enabled#ids": "false",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int,
    block_bytes: int = 16 * 2**20,
    by_word: bool | None = None,
) -> None:
    """Tokenize each text in full, append `eos_token_id`, and write the ids to a new directory.

    There is one shard per shuffle partition, and one block per `block_bytes` of text. `by_word`
    encodes each distinct word once; by default it is enabled if that leaves the ids unchanged.

    A null or empty text produces only the EOS token. Duplicate rows are preserved, and rows that
    share an id are ordered by text hash. Rows with a null id are dropped, and other columns are
    ignored. A very long text gets its own block, and empty input produces a directory with no
    blocks.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    max_token_id = max(
        eos_token_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    dtype = "<u2" if max_token_id < 2**16 else "<u4"
    encoder = broadcast_with_class(
        spark, tokens.TokenEncoder(tokenizer_json, dtype, by_word)
    )
    pack_blocks = tokens.pack_blocks

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack_blocks(encoder.value, eos_token_id, block_bytes, batches)

    # Append the input partition id to the range key, so even duplicate rows spread across shards.
    sorted_texts = (
        select_keyed_texts(docs)
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(shuffle_partitions(spark), *TEXT_KEY, "origin")
        .sortWithinPartitions(TEXT_KEY)
        .withColumns({"shard": spark_partition_id(), "text": make_valid_utf8("text")})
    )
    sorted_texts.mapInArrow(encode, _BLOCK_SCHEMA).write.options(
        **_BLOCK_OPTIONS
    ).parquet(f"{path}/blocks")

    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = coalesce(F.sum(F.sum("n_tokens")).over(preceding_shards), lit(0))
    _read_blocks(spark, path).groupBy("shard").agg(start.alias("start")).write.parquet(
        f"{path}/shards"
    )


def read_tokens(
    spark: SparkSession,
    path: str,
    first_doc_id: int = -(2**63),
    last_doc_id: int = 2**63 - 1,
) -> DataFrame:
    """Read tokenized documents, optionally by id range: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's token offset in the corpus. `ids` includes the EOS token and holds
    little-endian unsigned 32-bit integers, readable with `numpy.frombuffer(ids, "<u4")`.
    """
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    blocks = (
        _read_blocks(spark, path)
        .filter(
            (col("last_doc_id") >= first_doc_id) & (col("first_doc_id") <= last_doc_id)
        )
        .join(broadcast(shards), "shard")
        .withColumn("offset", col("start") + col("offset"))
    )
    unpack_blocks = tokens.unpack_blocks

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(
            unpack_blocks(first_doc_id, last_doc_id, b) for b in batches
        )

    return blocks.mapInArrow(decode, _DOCUMENT_SCHEMA)


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
