"""SimHash near-duplicates: 64-bit fingerprints, linked when at most `max_bits` bits differ.

A fingerprint is eight bytes, each at its position. Two fingerprints that differ in at most k bits
share at least 8 - k positional bytes. A list for each single byte would hold a 256th of all fingerprints, so
the inverted index lists each fingerprint under the bytes at four positions at once, for 14 choices of
positions. Any three positions are together in exactly one choice. So the number of lists in which a pair
meets tells how many positional bytes it shares: 14 lists for eight bytes, 7 for seven, 3 for six, and one at
most for fewer. The lists of each pair are counted, and pairs with enough of them are verified bit by bit.

A posting of more than `max_posting` different fingerprints (near copies of one text come in
thousands) would give a number of pairs that grows with its square. Its fingerprints are linked
through their neighbours instead: fingerprints within two bits of each other have a common neighbour
within one bit of both, and all that share a neighbour are linked to the smallest of them. That gives
the same components from a number of rows in proportion to the posting.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.components import connected_components, saved

SHINGLE_WORDS = 3
MAX_BITS = 2
MAX_POSTING = 64
HASH_SEED = 42
#: Choices of four byte positions of which any three are together in exactly one.
POSITIONS = [c for c in combinations(range(8), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]
#: Lists in which fingerprints meet, at least, if they differ in so many bits.
COMMON_LISTS = {1: 7, 2: 3}


def shingle_hashes(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every run of `size` words, repeats included; A-Z is lower-cased and white space is
    ASCII. Fewer words make one shingle; none make none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    size = min(size, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)


def simhash(hashes: np.ndarray) -> int:
    """Each bit is 1 if more than half the hashes have it; signed, as Spark's long."""
    if not len(hashes):
        return 0
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i : i + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(shingle_hashes(t, size)) for t in texts], dtype="int64")

    return fingerprints(text)


def _masks() -> list[int]:
    """The bits that each list of the index compares, as signed longs."""
    masks = [sum(0xFF << 8 * position for position in chosen) for chosen in POSITIONS]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_pairs(postings: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (`a`, `b`) within `max_bits`, among the fingerprints that meet in enough lists of the index."""
    other = postings.withColumnRenamed("fingerprint", "b")
    met = postings.withColumnRenamed("fingerprint", "a").join(other.hint("merge"), ["list", "bytes"]).where("a < b")
    tallied = met.groupBy("a", "b").agg(F.count("*").alias("lists"))
    enough = tallied.where(F.col("lists") >= COMMON_LISTS[max_bits])
    return enough.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b")


def fingerprint_links(
    fingerprints: DataFrame, max_bits: int = MAX_BITS, max_posting: int = MAX_POSTING
) -> DataFrame:
    """Links (`a`, `b`) that connect all of the distinct `fingerprint` values within `max_bits`."""
    if max_bits not in COMMON_LISTS:
        raise ValueError("max_bits must be 1 or 2")
    value = F.col("fingerprint")
    keys = [
        F.struct(F.lit(i).alias("list"), value.bitwiseAND(F.lit(m)).alias("bytes"))
        for i, m in enumerate(_masks())
    ]
    index = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    index = index.select("fingerprint", "key.list", "key.bytes")
    sizes = index.groupBy("list", "bytes").agg(F.count("*").alias("size")).where("size > 1")
    # Spark judges the index by the fingerprints that it was made from, and would broadcast it.
    postings = saved(index.join(sizes.hint("merge"), ["list", "bytes"]))

    # Pairs that meet in a crowded list are linked through neighbours, so all lists of the others are short.
    short = postings.where(F.col("size") <= max_posting).drop("size")
    crowded = postings.where(F.col("size") > max_posting).select("fingerprint").distinct()
    return near_pairs(short, max_bits).union(_neighbour_links(crowded, max_bits))


def _neighbour_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links each fingerprint with the smallest one that has a neighbour in common with it."""
    value = F.col("fingerprint")
    bits = [F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)]
    if max_bits == 2:
        near = [value, *(value.bitwiseXOR(bit) for bit in bits)]
    else:  # equal but for one known bit
        near = [value.bitwiseOR(bit) for bit in bits]
    listed = fingerprints.select("fingerprint", F.posexplode(F.array(*near)).alias("bit", "near"))
    if max_bits == 2:
        listed = listed.withColumn("bit", F.lit(0))
    groups = listed.groupBy("bit", "near").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n"))
    return (
        listed.join(groups.where("n > 1").hint("merge"), ["bit", "near"])
        .where("fingerprint != b")
        .select(F.col("fingerprint").alias("a"), "b")
        .distinct()
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    max_posting: int = MAX_POSTING,
) -> DataFrame:
    """Per document: `doc_id`, `fingerprint` (long), `component_id` and `text_key`.

    `component_id` is the smallest doc_id among all documents that links lead to; it is null only if
    none of them has an id. Texts without words have fingerprint zero and are linked like any other.
    `text_key` is a hash of the text that tells rows with one doc_id apart.
    """
    marked = saved(
        documents.select(
            "doc_id",
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
            F.xxhash64("text").alias("text_key"),
        )
    )
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = fingerprint_links(classes.select("fingerprint"), max_bits, max_posting)
    parts = connected_components(links).withColumnRenamed("node", "fingerprint")
    labelled = classes.join(parts, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    ids = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = labelled.join(ids, "component").select("fingerprint", "component_id", "component")
    return marked.join(names, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "component", "text_key"
    )


def keep_one(documents: DataFrame, **options) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id, unchanged.

    Documents without an id stay only where no other of their group has one. Of rows that repeat both
    doc_id and text, one stays.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    kept = (
        near_duplicates(documents, **options)
        .groupBy("component")
        .agg(F.min(order).alias("first"))
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key"))
    )
    same = documents["doc_id"].eqNullSafe(kept["kept_id"]) & (
        F.xxhash64(documents["text"]) == kept["kept_key"]
    )
    return documents.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
