"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_folder)`` and returns a
DataFrame; all but the last return the columns of ``documents``, and source mixing adds
``mix_position``, the order in which packing lays them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.llm import language, mixing, packing, quality, simhash
from rillet.session import new_work_dir, read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a letter or without a recognisable language."""
    return language.keep_identified(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules, with cutoffs learned from ``labels``."""
    return quality.keep_good(docs, read_table(spark, tables, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat the documents of small sources up to their tempered weight, each copy with its place in the mix."""
    return mixing.mix(docs).select(*docs.columns, "mix_position")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Lay all documents, in the order of the mix, into sequences of at most 2048 tokens, one row per piece.

    The order is made here, as stored rows are not read back in the order they were written in.
    """
    return packing.pack_corpus(docs.repartitionByRange("mix_position").sortWithinPartitions("mix_position"))


STAGES = [
    ("language ID", identify_language),
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared work folder and read back."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, tables, "documents")
    for step, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, tables)
        result.write.parquet(f"{folder}/{step}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{step}")
    return docs
