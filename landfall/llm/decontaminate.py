"""Benchmark decontamination: find test-set passages inside training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Every
`window` consecutive words of a benchmark item form an n-gram; an item with fewer words is one n-gram
of its own. The n-grams are hashed, the hash set is broadcast, and each document is scanned once.
A hash match is verified word by word.

No more than `block_chars` characters of the benchmark are held at once. A larger one is cut into blocks. The
documents are scanned for one block after another, and the texts with hits are written before the next block is
read, so a large benchmark costs time, not memory. Items with a null id or without words match nothing. Null and
empty documents have no words and are clean. Every row is judged by its own text, also if ids or texts repeat.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.udf import UserDefinedFunction

from landfall.plans.scratch import written

WINDOW = 13
#: Characters of benchmark text that one broadcast may hold.
BLOCK_CHARS = 50_000_000
#: A document is contaminated if at least one in this many of its words is in a benchmark passage.
CLEAN_SHARE = 20

HITS = "n_words long, spans array<int>, items array<string>"
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
_MULTIPLIER = 0x9E3779B97F4A7C15


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class NgramSet:
    """The n-grams of some benchmark items, by length, ready to scan documents with."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.ids: dict[bytes, int] = {}
        self.items: dict[bytes, set[str]] = defaultdict(set)
        lengths = defaultdict(set)
        for item_id, text in items:
            own = words(text)
            if not own or item_id is None:
                continue
            coded = np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in own], np.int32)
            size = min(window, len(own))
            for i in range(len(own) - size + 1):
                gram = coded[i : i + size].tobytes()
                self.items[gram].add(item_id)
            lengths[size].update(self._hashes(coded, size).tolist())
        self.items = dict(self.items)
        self.hashes = {n: np.array(sorted(h), np.uint64) for n, h in sorted(lengths.items())}

    @staticmethod
    def _hashes(coded: np.ndarray, size: int) -> np.ndarray:
        """A rolling hash of every run of `size` word codes."""
        n = len(coded) - size + 1
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total = total * np.uint64(_MULTIPLIER) + coded[i : i + n].astype(np.uint64)
        return total

    def scan(self, text: str | None) -> tuple[int, list[int], list[str]]:
        """Word count, the hit stretches of words (start, end, start, end, ...), and items found."""
        own = words(text)
        coded = np.fromiter(map(self.ids.get, own, [0] * len(own)), np.int32, len(own))
        unknown = np.concatenate([[0], np.cumsum(coded == 0)])
        change = np.zeros(len(own) + 1, np.int64)
        found: set[str] = set()
        for size, hashes in self.hashes.items():
            if len(own) < size:
                continue
            starts = np.flatnonzero(unknown[size:] == unknown[:-size])
            if not len(starts):
                continue
            total = np.zeros(len(starts), np.uint64)
            for i in range(size):
                total = total * np.uint64(_MULTIPLIER) + coded[starts + i].astype(np.uint64)
            near = np.minimum(np.searchsorted(hashes, total), len(hashes) - 1)
            for start in starts[hashes[near] == total].tolist():
                items = self.items.get(coded[start : start + size].tobytes())
                if items:
                    found |= items
                    change[start] += 1
                    change[start + size] -= 1
        if not found:
            return len(own), [], []
        covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
        return len(own), np.flatnonzero(covered[1:] != covered[:-1]).tolist(), sorted(found)


def _scanner(grams) -> UserDefinedFunction:
    """A function of texts that finds the passages of a broadcast `NgramSet`."""

    @F.pandas_udf(HITS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = grams.value
        for texts in batches:
            yield pd.DataFrame([own.scan(t) for t in texts], columns=["n_words", "spans", "items"])

    return scan


def benchmark_blocks(benchmark: DataFrame, block_chars: int) -> list[DataFrame]:
    """The benchmark's items in tables of about `block_chars` characters."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return [items.where(number == block) for block in range(blocks)]


def _merged(text: Column, lists: Column) -> Column:
    """The hits in a text as one struct, from those of each block; overlapping spans are joined."""

    @F.pandas_udf(HITS)
    def merge(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for own, blocks in zip(texts, found, strict=True):
            n = len(words(own))
            covered, items = np.zeros(n + 2, bool), set()
            for hits in blocks if blocks is not None else ():
                for start, end in np.reshape(np.asarray(hits["spans"], np.int64), (-1, 2)):
                    covered[start + 1 : end + 1] = True
                items.update(hits["items"])
            rows.append((n, np.flatnonzero(covered[1:] != covered[:-1]).tolist(), sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return merge(text, lists)


def with_hits(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Each document as the struct `row`, and its `hits`: `n_words`, the hit word `spans` and the `items`."""
    context = documents.sparkSession.sparkContext
    rows = documents.select(F.struct("*").alias("row"))
    text = F.col("row.text")
    blocks = benchmark_blocks(benchmark, block_chars)
    grams = lambda block: context.broadcast(NgramSet([(r.item_id, r.text) for r in block.collect()], window))
    if len(blocks) == 1:
        return rows.select("row", _scanner(grams(blocks[0]))(text).alias("hits"))

    found = None
    for block in blocks:
        own = grams(block)
        # Behind a generator, since Spark would scan the texts twice for a filter.
        some = F.filter(F.array(_scanner(own)("text")), lambda hits: F.size(hits["items"]) > 0)
        hit = written(
            documents.select(F.sha2("text", 256).alias("key"), F.explode(some).alias("hits")).dropDuplicates(["key"])
        )
        own.destroy()
        found = hit if found is None else found.union(hit)
    lists = found.groupBy("key").agg(F.collect_list("hits").alias("lists"))
    both = rows.join(lists, F.sha2(text, 256) == F.col("key"), "left")
    return both.select("row", _merged(text, F.col("lists")).alias("hits"))


def hit_words(hits: Column) -> Column:
    """How many words the hit spans cover."""
    return F.aggregate(
        F.transform(hits["spans"], lambda at, i: F.when(i % 2 == 0, -at).otherwise(at)),
        F.lit(0).cast("long"),
        lambda total, at: total + at,
    )


def contaminated(n_words: Column, n_hit: Column, share: int = CLEAN_SHARE) -> Column:
    return (n_hit > 0) & (n_hit * share >= n_words)


def scan_documents(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Per document: `doc_id`, `n_words`, `n_hit`, hit word `spans`, `items` and `contaminated`."""
    scanned = with_hits(documents, benchmark, **options)
    found = scanned.select("row.doc_id", "hits.*", hit_words(F.col("hits")).alias("n_hit"))
    return found.withColumn("contaminated", contaminated(F.col("n_words"), F.col("n_hit")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    hits = F.col("hits")
    scanned = with_hits(documents, benchmark, **options)
    return scanned.where(~contaminated(hits["n_words"], hit_words(hits))).select("row.*")
