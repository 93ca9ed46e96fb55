"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder of the raw tables.  All but the last return documents with
their columns; ``run`` stores what a stage returns before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import decontamination, quality_rules, secret_scan, sequence_packing, simhash
from meterline.llm.common import stored
from meterline.llm.queries import tokenizer_file
from meterline.sources.raw import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that hold benchmark questions."""
    return decontamination.without_questions(docs, read_table(spark, base, "benchmark"))


def cut_out_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    cut = docs.withColumn("text", secret_scan.without_secrets(F.col("text")))
    return cut.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The token ids of every document, each piece with its place in a training sequence."""
    return sequence_packing.place_pieces(sequence_packing.cut_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicate removal", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret removal", cut_out_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of the folder ``base``."""
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base), "stage")
    return STAGES[-1][1](spark, docs, base)
