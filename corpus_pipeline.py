"""Preprocessing pipeline that turns raw documents into token files for training.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages but the last preserve the input columns. Edge cases follow the operators' rules: null text
is treated as empty, near-duplicate removal drops rows with a null id and duplicate rows, mixing
drops texts without words, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from reelwise.llm import mixing, queries, simhash, toxicity
from reelwise.llm.corpus import read_table
from reelwise.llm.decontamination import Benchmark
from reelwise.runtime import repartition_if_small
from reelwise.scratch import RollingScratchTables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity tagger on the labels and drop the documents it scores as toxic."""
    return toxicity.drop_toxic(
        repartition_if_small(docs), queries.fit_toxicity_tagger(docs, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, simhash.near_duplicate_classes(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return Benchmark(read_table(spark, sf_dir, "benchmark")).remove_from(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents appear as duplicate rows."""
    return mixing.apply_mix(docs, queries.build_default_mix_plan(docs))


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mixed corpus as token ids and return each document's location and checksum."""
    return queries.token_round_trip(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing intermediate results to Parquet."""
    scratch_tables = RollingScratchTables(keep=1)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = scratch_tables.save(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
