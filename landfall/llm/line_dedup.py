"""Line dedup: of lines that are equal, or differ by a few words, the earliest stays.

A line is its sequence of words, and its place is its document's doc_id and its line number. Equal lines
are found by a digest. Lines also count as repeats if a few edits (a word added, dropped or replaced) make
them equal: one edit for every `min_words` words of the shorter line, `max_edits` at most.

1. Cut into one part more than the edits, the shorter line has a part that the edits leave as it was. Only
   lines that share such a part with another line go on.
2. Each of them is cut into `PARTS` cells and listed under the hash of what is left without any
   `max_edits` of them, wherever edits may have moved the rest. Lines in one list are nearly equal.
3. Each line is compared with the earliest of its lists. The edit distance is verified on the words.
4. Lists with other earlier lines for a line that isn't near enough to any yet are refined: the cells left out
   are cut again, and so on, until they have few words. These words are then replaced or dropped one by one.
   Lines with an equal variant are near, so the earliest of each variant is enough, and no list is paired.

A line goes if any earlier line is near enough, even one that goes itself. Lines without words always stay.
Documents without an id keep all their lines, and rows that share a doc_id don't remove each other's
lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import combinations, count, product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.plans.scratch import written

#: Words of a line for each edit that it may differ by.
MIN_WORDS = 10
#: Must be less than `PARTS`.
MAX_EDITS = 2
#: More of them make the lists of nearly equal lines shorter, but more numerous.
PARTS = 6
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
#: Cells of so many words aren't cut any more.
CELL_WORDS = 2
#: Tables of line numbers are sent to all tasks, through Spark's driver, up to so many rows, which take some 10 MB.
BROADCAST_ROWS = 100_000
#: Lines that a Python worker lists before it hands them over; long texts have many.
LISTED_LINES = 2000
#: Stands for a replaced word.
_REPLACED = 0xD1B54A32D192ED03


def _digest(words: list[bytes]) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _shorter_lengths(n: int, min_words: int, max_edits: int) -> Iterator[tuple[int, int]]:
    """Lengths, up to its own, of lines that a line of `n` words may repeat, and the edits allowed."""
    for length in range(max(n - max_edits, min_words), n + 1):
        edits = min(max_edits, length // min_words)
        if n - length <= edits:
            yield length, edits


@cache
def _part_places(length: int, edits: int, more: int) -> list[tuple[int, int, int]]:
    """Number, start and end of the parts of a line of `length` words in one that has `more` words.

    If the lines are `edits` apart, one of the parts is at one of these places: part i needs to be looked
    for only where i edits before it, and the rest of them after it, can move it.
    """
    cuts = [length * i // (edits + 1) for i in range(edits + 2)]
    return [
        (i, cuts[i] + moved, cuts[i + 1] + moved)
        for i in range(edits + 1)
        for moved in range(-i, i + 1)
        if abs(more - moved) <= edits - i
    ]


def part_keys(words: list[bytes], min_words: int = MIN_WORDS, max_edits: int = MAX_EDITS) -> list[int]:
    """Hashes of a line's parts; lines that are near enough have one in common.

    The parts are those of the shorter line of a pair, so each line gives several sets: as the shorter or
    equal one, and as the longer one.
    """
    return [
        _signed(xxhash.xxh64_intdigest(b" ".join(words[start:end]), length * (max_edits + 1) + part))
        for length, edits in _shorter_lengths(len(words), min_words, max_edits)
        for part, start, end in _part_places(length, edits, len(words) - length)
    ]


def _line_words(text: str | None) -> Iterator[tuple[int, list[bytes]]]:
    for number, line in enumerate((text or "").encode().split(b"\n")):
        if words := line.split():
            yield number, words


def _list_lines(min_words: int, max_edits: int):
    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = lambda rows: pd.DataFrame(rows, columns=["doc_id", "line_no", "digest", "parts"])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                for number, words in _line_words(text):
                    parts = np.array(part_keys(words, min_words, max_edits), np.int64)
                    rows.append((doc_id, number, _digest(words), parts))
                    if len(rows) == LISTED_LINES:
                        yield table(rows)
                        rows = []
            yield table(rows)

    return lines, "doc_id long, line_no int, digest binary, parts array<long>"


def _word_hashes(text: Column, digests: Column) -> Column:
    """Line number, digest and word hashes of the lines whose digest is listed."""

    @F.pandas_udf("array<struct<line_no:int,digest:binary,words:array<long>>>")
    def hashes(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, listed in batches:
            found = []
            for text, own in zip(texts, listed, strict=True):
                left, lines = set(own), []
                for number, words in _line_words(text):
                    digest = _digest(words)
                    if digest in left:
                        left.remove(digest)
                        coded = [_signed(xxhash.xxh64_intdigest(w)) for w in words]
                        lines.append({"line_no": number, "digest": digest, "words": coded})
                found.append(lines)
            yield pd.Series(found, dtype=object)

    return hashes(text, digests)


@cache
def _cells(steps: tuple[int, ...], edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Ways to leave out `edits` cells of some larger ones that are cut into `PARTS` cells each.

    `steps` says by how many words the longer line exceeds the other in each of the larger cells. Returns the
    numbers of the cells, counted through, and their own steps.
    """
    spread = [s for s in product(range(-edits, edits + 1), repeat=edits) if sum(map(abs, s)) <= edits]
    found = []
    for gone in combinations(range(len(steps) * PARTS), edits):
        for own in spread:
            sums = [0] * len(steps)
            for cell, step in zip(gone, own, strict=True):
                sums[cell // PARTS] += step
            if tuple(sums) == steps:
                found.append((gone, own))
    table = np.array(found, np.int64).reshape(len(found), 2, edits)
    return table[:, 0], table[:, 1]


def _label(*numbers: np.ndarray | int) -> np.ndarray:
    label = np.zeros(1, np.uint64)
    for number in numbers:
        label = (np.asarray(number).astype(np.uint64) + label + np.uint64(1)) * np.uint64(_MULTIPLIER)
    return label ^ (label >> np.uint64(29))


class Cells:
    """Choices of cells to leave out of a line, and the stretches of words that each choice leaves."""

    def __init__(self, n: int, length: int, level: int, gone: np.ndarray, steps: np.ndarray):
        after = np.cumsum(steps, axis=1)
        starts = length * gone // PARTS**level + after - steps
        ends = length * (gone + 1) // PARTS**level + after
        possible = (starts <= ends).all(axis=1)
        self.gone, self.steps, after = gone[possible], steps[possible], after[possible]
        self.starts, self.ends = starts[possible], ends[possible]
        edge = np.zeros((len(after), 1), np.int64)
        self.left = np.hstack([edge, self.ends]), np.hstack([self.starts, edge + n]), np.hstack([edge, after])
        self.label = _label(length, level, *self.gone.T)

    @classmethod
    def within(cls, n: int, length: int, edits: int, level: int, gone: np.ndarray, steps: np.ndarray) -> Cells:
        """The choices of `edits` cells of a level in the cells `gone` of the level above."""
        cells, own = [np.empty((0, edits), np.int64)], [np.empty((0, edits), np.int64)]
        for pattern in {tuple(row) for row in steps.tolist()}:
            larger = gone[(steps == pattern).all(axis=1)]
            numbers, moves = _cells(pattern, edits)
            cells.append((larger[:, numbers // PARTS] * PARTS + numbers % PARTS).reshape(-1, edits))
            own.append(np.tile(moves, (len(larger), 1)))
        return cls(n, length, level, np.concatenate(cells), np.concatenate(own))


@lru_cache(maxsize=2000)
def _largest_cells(n: int, length: int, edits: int) -> Cells:
    return Cells.within(n, length, edits, 1, np.zeros((1, 1), np.int64), np.array([[n - length]]))


@cache
def _back(edits: int) -> np.ndarray:
    """What moves a hash back by -edits to +edits places."""
    moves = range(-edits, edits + 1)
    return np.array([pow(_INVERSE if m > 0 else _MULTIPLIER, abs(m), 1 << 64) for m in moves], np.uint64)


class Rests:
    """Hashes of what is left of a line without some of its words."""

    def __init__(self, words: np.ndarray, edits: int):
        self.n, self.edits = len(words), edits
        self.powers = np.full(self.n + 1, _MULTIPLIER, np.uint64)
        self.powers[0] = 1
        self.powers = np.cumprod(self.powers, dtype=np.uint64)  # multiplier ** i, modulo 2 ** 64
        self.before = np.zeros(self.n + 1, np.uint64)
        np.cumsum(words.astype(np.int64).view(np.uint64) * self.powers[:-1], out=self.before[1:])

    def stretches(self, starts: np.ndarray, ends: np.ndarray, moved: np.ndarray) -> np.ndarray:
        """The hash of stretches of words, each moved back by some places."""
        parts = (self.before[ends] - self.before[starts]) * _back(self.edits)[moved + self.edits]
        return parts.sum(axis=1, dtype=np.uint64)

    @staticmethod
    def mixed(hashes: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Keys of the hashes that differ if their labels do."""
        return ((hashes ^ (hashes >> np.uint64(32))) * np.uint64(_INVERSE) + label).view(np.int64)

    def without_cells(self, length: int, edits: int, depth: int, known: np.ndarray) -> tuple[np.ndarray, Cells]:
        """Keys of the line without `edits` cells, for all choices of these cells.

        The shorter line of a pair, of `length` words, is cut into `PARTS ** depth` cells. Cells are only
        looked for in larger ones that are left out in a `known` key.
        """
        cells = _largest_cells(self.n, length, edits)
        keys = self.mixed(self.stretches(*cells.left), cells.label)
        for level in range(2, depth + 1):
            chosen = np.isin(keys, known)
            cells = Cells.within(self.n, length, edits, level, cells.gone[chosen], cells.steps[chosen])
            keys = self.mixed(self.stretches(*cells.left), cells.label)
        return keys, cells

    def without_words(self, places: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
        """Keys of the line with the words at `places` replaced or dropped, and how many of them are."""
        count, k = places.shape
        edge = np.zeros((count, 1), np.int64)
        for drops in product((0, 1), repeat=k):
            dropped = np.tile(np.cumsum((0, *drops)), (count, 1))
            left = self.stretches(np.hstack([edge, places + 1]), np.hstack([places, edge + self.n]), dropped)
            for i, drop in enumerate(drops):
                if not drop:
                    left = left + np.uint64(_REPLACED) * self.powers[places[:, i] - dropped[:, i]]
            replaced = k - sum(drops)
            yield self.mixed(left, _label(replaced, self.n - sum(drops))), replaced, sum(drops)


def _finest(length: int) -> int:
    """How often lines are cut until their cells have `CELL_WORDS` words at most."""
    depth = 1
    while length > CELL_WORDS * PARTS**depth:
        depth += 1
    return depth


def rest_keys(
    words: np.ndarray,
    min_words: int = MIN_WORDS,
    max_edits: int = MAX_EDITS,
    depth: int = 1,
    known: np.ndarray = np.empty(0, np.int64),
) -> np.ndarray:
    """Hashes of a line without some of its cells; lines that are near enough have one in common."""
    rests, keys = Rests(words, max_edits), [np.empty(0, np.int64)]
    for length, edits in _shorter_lengths(len(words), min_words, max_edits):
        if edits and depth <= _finest(length):
            keys.append(rests.without_cells(length, edits, depth, known)[0])
    return np.unique(np.concatenate(keys))


def variants(
    words: np.ndarray, min_words: int, max_edits: int, depth: int, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a line with some words replaced or dropped, and the numbers of words replaced and dropped.

    Lines with an equal hash are as many edits apart as words were replaced in one and dropped in both. The words
    are those of the finest cells that are left out in a `known` key.
    """
    rests, places = Rests(words, max_edits), {}
    for length, edits in _shorter_lengths(len(words), min_words, max_edits):
        if edits and depth == _finest(length):
            keys, cells = rests.without_cells(length, edits, depth, known)
            chosen = np.isin(keys, known)
            for choice in zip(cells.starts[chosen].tolist(), cells.ends[chosen].tolist(), strict=True):
                inside = sorted({place for start, end in zip(*choice, strict=True) for place in range(start, end)})
                for k in range(edits + 1):
                    places.setdefault(k, set()).update(combinations(inside, k))
    found = [
        (keys, np.full(len(keys), replaced), np.full(len(keys), dropped))
        for k, chosen in places.items()
        if chosen
        for keys, replaced, dropped in rests.without_words(np.array(sorted(chosen), np.int64).reshape(len(chosen), k))
    ]
    empty = np.empty(0, np.int64)
    return tuple(np.concatenate([empty, *column]) for column in (zip(*found, strict=True) if found else [()] * 3))


def _rest_keys(words: Column, known: Column, depth: int, min_words: int, max_edits: int) -> Column:
    @F.pandas_udf("array<long>")
    def keys(lines: pd.Series, lists: pd.Series) -> pd.Series:
        found = [rest_keys(w, min_words, max_edits, depth, k) for w, k in zip(lines, lists, strict=True)]
        return pd.Series(found, dtype=object)

    return keys(words, known)


def _variants(words: Column, known: Column, depth: int, min_words: int, max_edits: int) -> Column:
    @F.pandas_udf("key array<long>, replaced array<long>, dropped array<long>")
    def found(lines: pd.Series, lists: pd.Series) -> pd.DataFrame:
        rows = [variants(w, min_words, max_edits, depth, k) for w, k in zip(lines, lists, strict=True)]
        return pd.DataFrame(rows, columns=["key", "replaced", "dropped"], dtype=object)

    return found(words, known)


def within_edits(a: np.ndarray, b: np.ndarray, edits: int) -> bool:
    """Whether adding, dropping or replacing at most `edits` items makes the sequences equal."""
    if abs(len(a) - len(b)) > edits:
        return False
    both = min(len(a), len(b))
    differ = a[:both] != b[:both]
    start = int(differ.argmax()) if differ.any() else both
    a, b = a[start:], b[start:]
    if max(len(a), len(b)) <= edits:
        return True
    return edits > 0 and (
        within_edits(a[1:], b[1:], edits - 1)
        or within_edits(a[1:], b, edits - 1)
        or within_edits(a, b[1:], edits - 1)
    )


def _verified(a: Column, b: Column, min_words: int, max_edits: int) -> Column:
    @F.pandas_udf("boolean")
    def verify(left: pd.Series, right: pd.Series) -> pd.Series:
        near = [
            within_edits(x, y, min(max_edits, min(len(x), len(y)) // min_words))
            for x, y in zip(left, right, strict=True)
        ]
        return pd.Series(near, dtype=bool)

    return verify(a, b)


def _lookup(numbers: DataFrame) -> DataFrame:
    """A stored table of line numbers for joins, which don't shuffle the other side if it is small.

    Spark would judge by the size of its files, which is far below what the table takes in memory.
    """
    return F.broadcast(numbers) if numbers.count() <= BROADCAST_ROWS else _shuffled(numbers)


def _shuffled(stored: DataFrame) -> DataFrame:
    """A stored table for joins that shuffle it, or broadcast the other side if that is small.

    Word and line hashes repeat, so the files may have a tenth of what the table takes in memory or less. Spark would
    take it for a small one and send all of it through its driver.
    """
    return stored.hint("merge")


def _earlier_variants(lines: DataFrame, depth: int, min_words: int, max_edits: int) -> DataFrame:
    """(`line`, `earlier`): for each line that has one, an earlier line with an equal variant, near enough."""
    found = _variants(F.col("words"), F.col("known"), depth, min_words, max_edits)
    rows = lines.select("line", F.size("words").alias("n"), found.alias("v")).select(
        "line", "n", F.inline(F.arrays_zip("v.key", "v.replaced", "v.dropped"))
    )
    counts = range(max_edits + 1)
    equal = Window.partitionBy("key")
    first = {f"first{i}": F.min(F.when(F.col("dropped") == i, F.col("line"))).over(equal) for i in counts}
    allowed = lambda i: F.least(
        F.lit(max_edits), F.floor(F.least("n", F.col("n") - F.col("dropped") + i) / min_words)
    )
    near = [F.when(F.col("replaced") + F.col("dropped") + i <= allowed(i), F.col(f"first{i}")) for i in counts]
    both = rows.withColumns(first).select("line", F.array_min(F.array(*near)).alias("earlier"))
    return both.where("earlier < line").groupBy("line").agg(F.min("earlier").alias("earlier"))


def _near_repeats(texts: DataFrame, lines: DataFrame, min_words: int, max_edits: int) -> DataFrame:
    """The `digest` of each distinct line that is near enough to an earlier one."""
    part = Window.partitionBy("part")
    shared = (
        lines.select("number", F.explode("parts").alias("part"))
        .select("number", (F.min("number").over(part) < F.max("number").over(part)).alias("shared"))
        .where("shared")
        .select("number")
        .distinct()
    )
    candidates = written(
        lines.select("number", "doc_id", "digest")
        .join(shared, "number", "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_set("digest").alias("digests"))
    )
    listed = (
        texts.join(candidates, "doc_id")
        .select("doc_id", F.inline(_word_hashes(F.col("text"), F.col("digests"))))
        .dropDuplicates(["digest"])
    )
    # Numbered after sorting, so that a smaller number is an earlier line.
    placed = written(
        listed.orderBy("doc_id", "line_no").select(
            F.monotonically_increasing_id().alias("line"), "digest", "words"
        )
    )
    earlier_words = _shuffled(placed.select(F.col("line").alias("earlier"), F.col("words").alias("earlier_words")))

    def near(pairs: DataFrame) -> DataFrame:
        verified = _verified(F.col("words"), F.col("earlier_words"), min_words, max_edits)
        pairs = _lookup(written(pairs.distinct()))
        found = pairs.join(_shuffled(placed), "line").join(earlier_words, "earlier").where(verified)
        return found.select("line", "digest").distinct()

    repeats = None
    rest = Window.partitionBy("rest")
    lines = placed.withColumn("known", F.array().cast("array<long>"))
    for depth in count(1):
        keys = _rest_keys(F.col("words"), F.col("known"), depth, min_words, max_edits)
        members = written(
            lines.select("line", F.explode(keys).alias("rest"))
            .withColumn("first", F.min("line").over(rest))
            .where("line > first")
        )
        found = near(members.select("line", F.col("first").alias("earlier")))
        repeats = written(found if repeats is None else repeats.union(found).distinct())

        # Lists in which a line that isn't near any yet has an earlier one besides the first.
        open_line = F.when(F.col("near").isNull(), F.col("line"))
        crowded = (
            members.select("line", "rest")
            .join(_lookup(repeats.select("line", F.lit(True).alias("near"))), "line", "left")
            .select("line", "rest", F.max(open_line).over(rest).alias("last"), F.min("line").over(rest).alias("second"))
            .where("second < last AND line <= last")
        )
        lines = written(
            crowded.groupBy("line")
            .agg(F.collect_set("rest").alias("rests"))
            .join(_shuffled(lines), "line")
            .select("line", "digest", "words", F.concat("known", "rests").alias("known"))
        )
        if lines.isEmpty():
            return repeats.select("digest")
        found = near(_earlier_variants(lines, depth, min_words, max_edits))
        repeats = written(repeats.union(found).distinct())


def _rewrite(doc_id: Column, text: Column, kept: Column) -> Column:
    @F.pandas_udf("text string, n_lines long, n_removed long")
    def rewrite(
        batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        for no_ids, texts, lists in batches:
            rows = []
            for no_id, text, listed in zip(no_ids, texts, lists, strict=True):
                left = set(listed if listed is not None else ())
                own = (text or "").encode().split(b"\n")
                stay = []
                for line in own:
                    words = line.split()
                    if words and not no_id:
                        digest = _digest(words)
                        if digest not in left:
                            continue
                        left.remove(digest)
                    stay.append(line)
                new = text if len(stay) == len(own) else b"\n".join(stay).decode()
                rows.append((new, len(own), len(own) - len(stay)))
            yield pd.DataFrame(rows, columns=["text", "n_lines", "n_removed"])

    return rewrite(F.isnull(doc_id), text, kept)


def dedup_lines(
    documents: DataFrame, min_words: int = MIN_WORDS, max_edits: int = MAX_EDITS
) -> DataFrame:
    """The documents with their repeated lines removed, and a struct `lines` of what was done.

    `lines` holds `text` (the new text), `n_lines` and `n_removed`. The other columns are unchanged,
    whatever their names, and are in the struct `row`. No document is dropped.
    """
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    lister, schema = _list_lines(min_words, max_edits)
    first = F.min(F.struct("doc_id", "line_no", "parts"))
    lines = written(
        texts.mapInPandas(lister, schema)
        .groupBy("digest")
        .agg(first.alias("at"))
        .select(F.monotonically_increasing_id().alias("number"), "at.doc_id", "digest", "at.parts")
    )
    kept = (
        lines.select("doc_id", "digest")
        .join(_shuffled(_near_repeats(texts, lines, min_words, max_edits)), "digest", "left_anti")
        .groupBy("doc_id")
        .agg(F.collect_list("digest").alias("kept"))
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    return rows.join(kept.hint("shuffle_hash"), "doc_id", "left").select(
        "row", _rewrite(F.col("doc_id"), F.col("row.text"), F.col("kept")).alias("lines")
    )


def without_repeated_lines(
    documents: DataFrame, min_words: int = MIN_WORDS, max_edits: int = MAX_EDITS
) -> DataFrame:
    """The documents with their columns, `text` without its repeated lines."""
    done = dedup_lines(documents, min_words, max_edits)
    columns = [
        F.col("lines.text").alias(c) if c == "text" else F.col("row")[c].alias(c)
        for c in documents.columns
    ]
    return done.select(*columns)
