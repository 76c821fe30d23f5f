"""Cleans a document corpus for training and encodes it as token ids.

Each stage takes (spark, docs, folder) and returns a DataFrame. `run` writes every stage's result as
Parquet in the session's checkpoint folder and reads it back for the next one, so a lost executor costs at
most one stage's work. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import byte_bpe, decontaminate, line_dedup, simhash, toxicity
from landfall.llm.tables import corpus_table, limit_batches
from landfall.plans.scratch import checkpoint_root


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that a model fitted to the labelled ones scores as toxic."""
    return toxicity.drop_toxic(docs, corpus_table(spark, folder, "labels"))


def dedup_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that an earlier document, or an earlier line, already has. Keeps all documents."""
    return line_dedup.without_repeated_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one(docs, shingle_words=3, max_bits=2)


def decontaminate_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that consist of benchmark passages to a twentieth or more."""
    return decontaminate.drop_contaminated(docs, corpus_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again."""
    limit_batches(spark)
    both = byte_bpe.round_trip(byte_bpe.load_definition())
    text = F.coalesce("text", F.lit("")).cast("binary")
    coded = docs.select("doc_id", text.alias("bytes"), both("text").alias("both"))
    return coded.select(
        "doc_id",
        "both.ids",
        F.size("both.ids").alias("n_tokens"),
        (F.col("both.decoded") == F.col("bytes")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", dedup_lines),
    ("near duplicates", dedup_documents),
    ("benchmark decontamination", decontaminate_benchmark),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in `sf_dir`."""
    docs = corpus_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
