"""Substring dedup: remove passages that an earlier document already has.

Each document is parsed against the text of all documents with a smaller doc_id. The index of that
reference text is cut into blocks, which are hash partitions of its `window`-word runs, so every
block is searched where it lies. From left to right, a factor starts at the first run that the index
holds and goes on for as long as each next run is held too; where a factor ends, the runs that cross
its boundary are looked up like all others. Every factor thus has at least `window` words, and all its
words are removed.

Indexing every run would shuffle one row per word. A run's anchor, the smallest hash among its
short word groups, is the same wherever the run occurs, and neighbouring runs mostly share it. So
anchors are counted first (about one for five words), and only runs whose anchor occurs in several
documents are indexed. The index then returns each run to the one document that has it first; all others
know theirs to be repeats without a join. A text that equals an earlier one as a whole is a single factor,
so it neither asks the index nor adds to it.

Rows without a doc_id come neither before nor after others: they are kept whole and index nothing.
Rows that share a doc_id don't remove each other's words. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 13
ANCHOR_WORDS = 5
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space."""
    return (text or "").encode().split()


def _rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` consecutive values."""
    n = len(hashes) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * _MULTIPLIER + hashes[i : i + n]
    return total ^ (total >> np.uint64(32))


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every run of `size` consecutive values, in a logarithmic number of passes."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def runs(words: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The anchor and the hash of every run of `window` words, as signed longs."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    size = min(ANCHOR_WORDS, window)
    anchors = _sliding_min(_rolling(hashes, size), window - size + 1)
    return anchors.view(np.int64), _rolling(hashes, window).view(np.int64)


def _anchors(window: int):
    @F.pandas_udf("array<long>")
    def anchors(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.unique(runs(split_words(t), window)[0]) for t in texts], dtype=object)

    return anchors


def _has(values: np.ndarray, listed: np.ndarray | None) -> np.ndarray:
    return np.isin(values, listed) if listed is not None else np.zeros(len(values), bool)


def _shared_runs(window: int):
    @F.pandas_udf("anchors array<int>, hashes array<long>")
    def shared(
        batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        for skipped, texts, lone in batches:
            rows = []
            for skip, text, own in zip(skipped, texts, lone, strict=True):
                anchors, hashes = runs([] if skip else split_words(text), window)
                open_ = ~_has(anchors, own)
                hashes, first = np.unique(hashes[open_], return_index=True)
                rows.append((anchors[open_][first].astype(np.int32), hashes))
            yield pd.DataFrame(rows, columns=["anchors", "hashes"])

    return shared


def factors(repeated: np.ndarray, window: int) -> list[int]:
    """Word spans (start, end, start, end, ...) covered by the runs that are marked as repeated."""
    starts = np.flatnonzero(repeated)
    if not len(starts):
        return []
    first = np.concatenate([[True], np.diff(starts) > window])
    last = np.concatenate([first[1:], [True]])
    return np.stack([starts[first], starts[last] + window], axis=1).ravel().tolist()


def _parse(window: int):
    @F.pandas_udf("n_words long, n_removed long, spans array<int>, kept string")
    def parse(
        batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        for ids, copies, texts, lone, first in batches:
            rows = []
            for no_id, copy, text, own, new in zip(ids, copies, texts, lone, first, strict=True):
                words = split_words(text)
                spans = []
                if copy and len(words) >= window:
                    spans = [0, len(words)]
                elif not no_id and len(words) >= window:
                    anchors, hashes = runs(words, window)
                    spans = factors(~_has(anchors, own) & ~_has(hashes, new), window)
                kept, at = [], 0
                for start, end in zip(spans[::2], spans[1::2], strict=True):
                    kept += words[at:start]
                    at = end
                kept += words[at:]
                rows.append((len(words), len(words) - len(kept), spans, b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "spans", "kept"])

    return parse


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: `doc_id`, `n_words`, `n_removed`, removed word `spans`, and the `kept` words."""
    texts = documents.select("doc_id", "text")
    identified = texts.where("doc_id IS NOT NULL")
    originals = (
        identified.groupBy(F.md5("text").alias("digest"))
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_list("digest").alias("originals"))
    )
    lone = (
        identified.select("doc_id", F.explode(_anchors(window)("text")).alias("anchor"))
        .groupBy("anchor")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
        .where("doc_id = last")
        .groupBy("doc_id")
        .agg(F.collect_list("anchor").alias("lone"))
    )
    # The lists are small beside the texts, so a hash join spares sorting the texts.
    prepared = texts.join(lone.hint("shuffle_hash"), "doc_id", "left").join(
        originals.hint("shuffle_hash"), "doc_id", "left"
    )
    copy = F.isnotnull("doc_id") & ~F.coalesce(
        F.array_contains("originals", F.md5("text")), F.isnull("text"), F.lit(False)
    )
    # No filter here: both uses of `prepared` must have one plan for Spark to shuffle its parts once.
    skip = copy | F.isnull("doc_id")
    first = (
        prepared.select("doc_id", _shared_runs(window)(skip, "text", "lone").alias("runs"))
        .select("doc_id", F.inline(F.arrays_zip("runs.anchors", "runs.hashes")).alias("anchor", "hash"))
        .groupBy("anchor", "hash")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_list("hash").alias("first"))
    )
    parsed = _parse(window)(F.isnull("doc_id"), copy, "text", "lone", "first")
    return (
        prepared.join(first.hint("shuffle_hash"), "doc_id", "left")
        .select("doc_id", parsed.alias("parsed"))
        .select("doc_id", "parsed.*")
    )
