"""Ready-made reports of each operator over a folder of corpus tables.

Every function takes (spark, folder), reads `<folder>/<table>.parquet` and returns one row per
document, page or conversation with counts and digests of what the operator found.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (
    byte_bpe,
    decontaminate,
    line_dedup,
    pair_bpe,
    quality_rules,
    ranked_search,
    secrets,
    simhash,
    substring_dedup,
    tool_calls,
    toxicity,
    warc,
)
from landfall.llm.tables import corpus_table
from landfall.plans.scratch import checkpoint_root


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the token ids and the decoded bytes of every document."""
    both = byte_bpe.round_trip(byte_bpe.load_definition())
    coded = corpus_table(spark, folder, "documents").select("doc_id", both("text").alias("both"))
    return coded.select("doc_id", "both.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def merged_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the token ids and the decoded text of every document, by merges."""
    both = pair_bpe.round_trip(pair_bpe.load_definition())
    coded = corpus_table(spark, folder, "documents").select("doc_id", both("text").alias("both"))
    return coded.select("doc_id", "both.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    found = simhash.near_duplicates(corpus_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and the items found."""
    found = decontaminate.scan_documents(
        corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def removed_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat a passage of an earlier one, and what is left."""
    found = substring_dedup.remove_repeated_passages(corpus_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def secret_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and kind, start and end of each."""
    found = secrets.scan_documents(corpus_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    )
    named = F.filter("spans", lambda s: s["kind"].isin(*secrets.PATTERN_KINDS))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.PATTERN_KINDS),
        F.sha2(listed(named), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    found = quality_rules.assess(corpus_table(spark, folder, "documents"))
    first = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    return found.select(*first, "n_lines", "n_stop_words", "failed")


def lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that repeat an earlier one, exactly or but for a few words."""
    done = line_dedup.dedup_lines(corpus_table(spark, folder, "documents"))
    return done.select(
        "row.doc_id", "lines.n_lines", "lines.n_removed", F.sha2("lines.text", 256).alias("text_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that aren't held out."""
    documents, labels = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels")
    held_out = toxicity.held_out(F.col("doc_id"))
    model = toxicity.train(documents, labels.where(~held_out))
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), toxicity.toxicity(model, documents).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages in a new folder beside the checkpoints and lists the records read back.

    The digest of a response is computed from the payload that the archive returns.
    """
    archive = f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"
    warc.write_pages(corpus_table(spark, folder, "pages"), archive)
    records = warc.read_archives(spark, archive)
    return records.select(
        warc.page_id(F.col("record_id")).alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.coalesce(warc.base32_sha1(F.col("payload")), "payload_digest").alias("payload_digest"),
        "record_type",
        warc.page_id(F.col("refers_to")).alias("refers_to"),
    )


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by their terms."""
    return ranked_search.search(
        corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark")
    )


def linked_tool_calls(
    calls: DataFrame, results: DataFrame, tools: DataFrame, others: DataFrame | None = None
) -> DataFrame:
    """Every tool call as a canonical message, in its place in its chat, with its errors; also the other turns."""
    return tool_calls.link_tool_calls(calls, results, tools, others)
