"""Ranked lexical search, turned around: the queries are indexed and the documents stream past them.

The items to search for are few next to the documents, so an inverted index from each term to the items that
hold it goes to every task. A task counts the terms of each document, looks them up in the index, and keeps the
best documents of each item in a heap of `top` entries. The heaps of all tasks are then merged. Documents are
read twice, the first time for the corpus statistics, and their texts are never shuffled.

Items are taken in blocks of up to `BLOCK_BYTES` of text, one after the other, so that the index fits a task
however many items there are.

A term's weight falls with the documents that hold it, and its count in a document saturates, later in longer
documents (`term_weight`, `length_norm` and `term_scores` give whole numbers, so ranks don't depend on the order of
addition). Equal scores rank by doc_id, documents without one last. Null and empty texts have no terms, and
documents without a term of the item aren't ranked. Repeated documents are ranked one by one, and a repeated
item gets its documents each time.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.components import saved

TOP = 10
#: Text of the items that are indexed at once.
BLOCK_BYTES = 8_000_000
#: Cells of the table of documents by items that a task fills at once.
CELLS = 2_000_000
#: Share of a document's length in its norm, in percent.
LENGTH_SHARE = 75
_LETTERS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_SPACED = bytes(b if b in _LETTERS or b > 127 else ord(" ") for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII; A to Z in lower case."""
    return (text or "").encode().translate(_SPACED).lower().split()


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_norm(length: int, documents: int, total: int) -> int:
    """100 for a document of average length."""
    return 100 - LENGTH_SHARE + LENGTH_SHARE * length * documents // max(total, 1)


def term_scores(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to a document's score, by its count there and the document's norm."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * norms)


class ItemIndex:
    """The items that hold each term, and how often."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        postings: dict[bytes, list[tuple[int, int]]] = {}
        for item, text in enumerate(texts):
            for term, count in Counter(terms(text)).items():
                postings.setdefault(term, []).append((item, count))
        self.ids = ids
        self.numbers = {term: number for number, term in enumerate(postings)}
        self.starts = np.cumsum([0, *map(len, postings.values())])
        flat = np.array([entry for own in postings.values() for entry in own], np.int64).reshape(-1, 2)
        self.items, self.weights = flat[:, 0], flat[:, 1]

    def weigh(self, documents: int, holding: dict[int, int]) -> None:
        """Multiplies each term's counts by its weight; `holding` is the documents with each term."""
        by_term = [term_weight(documents, holding.get(number, 0)) for number in self.numbers.values()]
        self.weights = self.weights * np.repeat(np.array(by_term, np.int64), np.diff(self.starts))

    def counts(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Number and count of each term of the index among some words."""
        numbers = self.numbers
        return [(numbers[word], n) for word, n in Counter(words).items() if word in numbers]

    def scores(self, rows: np.ndarray, numbers: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
        """A table of documents by items, from the value of each term in each document."""
        lengths = self.starts[numbers + 1] - self.starts[numbers]
        first = np.cumsum(lengths) - lengths
        entry = np.arange(lengths.sum()) + np.repeat(self.starts[numbers] - first, lengths)
        cells = np.repeat(rows, lengths) * len(self.ids) + self.items[entry]
        table = np.zeros(n_rows * len(self.ids), np.int64)
        np.add.at(table, cells, np.repeat(values, lengths) * self.weights[entry])
        return table.reshape(n_rows, len(self.ids))


class Heaps:
    """The best documents of each item so far."""

    def __init__(self, items: list[int], top: int):
        self.items, self.top = items, top
        self.best: list[list[tuple[int, bool, int]]] = [[] for _ in items]
        #: Lower scores can't enter the heap.
        self.least = np.ones(len(items), np.int64)

    def add(self, scores: np.ndarray, ids: list[int | None]) -> None:
        for row, item in np.argwhere(scores >= self.least).tolist():
            own, doc_id = self.best[item], ids[row]
            entry = (int(scores[row, item]), doc_id is not None, -(doc_id or 0))
            if len(own) < self.top:
                heapq.heappush(own, entry)
            else:
                heapq.heappushpop(own, entry)
            if len(own) == self.top:
                self.least[item] = own[0][0]

    def table(self) -> pa.RecordBatch:
        entries = [(item, *entry) for item, own in zip(self.items, self.best, strict=True) for entry in own]
        rows = [(item, -doc_id if known else None, score) for item, score, known, doc_id in entries]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        names = ["item", "doc_id", "score"]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _statistics(documents: DataFrame, index) -> tuple[int, int, dict[int, int]]:
    """Documents with terms, terms of all documents, and documents that hold each term of the index."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held, documents, total = index.value, Counter(), 0, 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                words = terms(text)
                documents += bool(words)
                total += len(words)
                held.update(map(own.numbers.__getitem__, own.numbers.keys() & set(words)))
        names, counts = [-2, -1, *held], [documents, total, *held.values()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (names, counts)], ["term", "n"])

    counted = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n"))
    # One row for each term of the block.
    found = dict(map(tuple, counted.collect()))
    return found.pop(-2, 0), found.pop(-1, 0), found


def _best_of_block(documents: DataFrame, items: ItemIndex, top: int) -> DataFrame:
    """(`item`, `rank`, `doc_id`, `score`) of the best documents for the items of one block."""
    context = documents.sparkSession.sparkContext
    index = context.broadcast(items)
    n_documents, total, held = _statistics(documents, index)
    index.destroy()
    items.weigh(n_documents, held)
    index = context.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        heaps = Heaps(own.ids, top)
        step = max(1, CELLS // len(own.ids))
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                found, norms = [], []
                for row, text in enumerate(batch.column("text").to_pylist()):
                    words = terms(text)
                    norms.append(length_norm(len(words), n_documents, total))
                    found += [(row, number, n) for number, n in own.counts(words)]
                if found:
                    rows, numbers, counts = np.array(found, np.int64).T
                    values = term_scores(counts, np.array(norms, np.int64)[rows])
                    scores = own.scores(rows, numbers, values, batch.num_rows)
                    heaps.add(scores, batch.column("doc_id").to_pylist())
        yield heaps.table()

    heaps = documents.select("doc_id", "text").mapInArrow(search, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = saved(heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    index.destroy()
    return best


def search(documents: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The `top` documents (`doc_id`, `text`) for each item (`item_id`, `text`).

    Returns `item_id`, `rank` from 1, `doc_id` and `score`.
    """
    items = saved(items.select("item_id", "text", F.monotonically_increasing_id().alias("item")))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    best = documents.sparkSession.createDataFrame([], "item long, doc_id long, score long, rank int")
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        rows = chosen.select("item", "text").collect()
        if rows:
            best = best.unionByName(_best_of_block(documents, ItemIndex(*map(list, zip(*rows))), top))
    return best.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
