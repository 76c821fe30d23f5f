"""BPE encoding with an index of symbol pairs, and decoding back to text.

The vocabulary is a `tokenizers` definition: a JSON file with a byte-level vocabulary, its merges in order
of rank, and added tokens such as `<|endoftext|>`. Each Spark task encodes its texts in three steps:

1. Texts are cut at added tokens and split into pieces by the definition's own splitter. Each distinct
   piece is encoded once.
2. The new pieces of a batch are laid end to end, and an index maps each pair of neighbouring symbols that
   has a merge to all its positions.
3. The pairs present are merged in ascending order of rank, each at all its positions at once, and the
   pairs that a merge makes are added to the index.

A merge can only use symbols that merges of lower rank make, so this gives the same tokens as merging
piece by piece. Null is encoded as an empty text, and empty texts have no tokens. Repeated rows are encoded
alike.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm.byte_bpe import byte_characters

DEFINITION_FILE = "byte_bpe_50k.json"
#: Pieces and stretches that a Python worker remembers before it starts afresh, so its memory is bounded.
REMEMBERED = 300_000
#: Pairs of symbols are looked up as one number, the left one shifted by so many bits.
_SHIFT = 32
#: No piece spans a space before a word, so texts may be cut there.
_WORD_START = re.compile(r"(?= \S)")


class Vocabulary:
    """The merges, token ids and added tokens of a definition."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, splitter = parts["model"], parts["pre_tokenizer"] or {}
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or parts["normalizer"]:
            raise ValueError("only byte-level BPE without a normalizer is supported")
        if splitter["add_prefix_space"] or not splitter.get("use_regex", True) or model["ignore_merges"]:
            raise ValueError("add_prefix_space, use_regex=false and ignore_merges aren't supported")
        ids = model["vocab"]
        letters = byte_characters()
        #: The symbol of each character that stands for a byte; -1 for others.
        self.letters = np.full(max(map(ord, letters)) + 1, -1)
        self.letters[list(map(ord, letters))] = [ids[c] for c in letters]
        #: Left symbol, right symbol and merged symbol of each rank.
        self.merges: list[tuple[int, int, int]] = []
        made = {ids[c] for c in letters}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            if not made.issuperset((ids[left], ids[right])):
                raise ValueError(f"merge {rank} uses a symbol that no earlier merge makes")
            self.merges.append((ids[left], ids[right], ids[left + right]))
            made.add(ids[left + right])
        pairs = np.array([*(left << _SHIFT | right for left, right, _ in self.merges), np.iinfo(np.int64).max])
        self.ranks = pairs.argsort()
        self.pairs = pairs[self.ranks]
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in parts["added_tokens"]):
            raise ValueError("added tokens that depend on the text around them aren't supported")
        self.table = self._bytes({**ids, **self.added})

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which neighbours have a merge, and the ranks of these merges."""
        pairs = left << _SHIFT | right
        at = self.pairs.searchsorted(pairs)
        known = np.flatnonzero(self.pairs[at] == pairs)
        return known, self.ranks[at[known]]

    @staticmethod
    def _bytes(ids: dict[str, int]) -> list[bytes]:
        """The bytes of each token id; a token with characters that stand for no byte is itself."""
        back = {c: b for b, c in enumerate(byte_characters())}
        table = [b""] * (max(ids.values()) + 1)
        for token, number in ids.items():
            known = all(c in back for c in token)
            table[number] = bytes(back[c] for c in token) if known else token.encode()
        return table

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some tokens; bytes that form no character become U+FFFD."""
        return b"".join(map(self.table.__getitem__, ids)).decode(errors="replace")


class PairIndex:
    """All positions of each pair that has a merge, by the rank of the merge."""

    def __init__(self):
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for start, end in pairwise(starts if len(ranks) else ()):
            rank = int(ranks[start])
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active, rank)
            self.positions[rank].append(positions[start:end])

    def lowest(self) -> tuple[int, np.ndarray]:
        """Takes out the lowest rank and its positions, in order."""
        rank = heapq.heappop(self.active)
        return rank, np.unique(np.concatenate(self.positions.pop(rank)))


def _every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Positions of a pair of equal symbols without those that overlap the one before: `aaa` has one pair."""
    joined = np.concatenate([[False], after[at[:-1]] == at[1:]])
    number = np.arange(len(at))
    first = np.maximum.accumulate(np.where(joined, 0, number))
    return at[(number - first) % 2 == 0]


def merge_pieces(pieces: list[str], vocabulary: Vocabulary) -> list[bytes]:
    """The token ids of each piece as 32-bit numbers, by merging pairs of all pieces in order of rank.

    Pieces are written in the characters that stand for their bytes.
    """
    # The zeros around each piece are in no pair, so nothing merges across pieces.
    text = "\0".join(["", *pieces, ""]) if pieces else "\0"
    symbols = vocabulary.letters[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    ends = np.flatnonzero(symbols < 0)
    after, before = np.arange(len(symbols)) + 1, np.arange(len(symbols)) - 1
    index = PairIndex()
    index.add(*vocabulary.find(symbols[:-1], symbols[1:]))

    while index.active:
        rank, at = index.lowest()
        left, right, token = vocabulary.merges[rank]
        # Merges of lower ranks may have taken either symbol.
        at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
        if left == right:
            at = _every_other(at, after)
        gone = after[at]
        symbols[at], symbols[gone] = token, -2
        after[at] = after[gone]
        before[after[at]] = at
        starts = np.concatenate([before[at], at])
        known, ranks = vocabulary.find(symbols[starts], symbols[after[starts]])
        index.add(starts[known], ranks)

    left = symbols >= 0
    cuts = (4 * np.cumsum(left)[ends]).tolist()
    ids = symbols[left].astype(np.int32).tobytes()
    return [ids[start:end] for start, end in pairwise(cuts)]


class Encoder:
    """Encodes batches of texts on one worker."""

    def __init__(self, definition: str):
        self.vocabulary = Vocabulary(definition)
        added = sorted(self.vocabulary.added, key=len, reverse=True)
        self.cut = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self.split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self.space = byte_characters()[ord(" ")]
        self.pieces: dict[str, bytes] = {}
        self.stretches: dict[str, bytes] = {}

    def _stretches(self, text: str) -> list[str]:
        """The text in stretches that are encoded by themselves; added tokens are their own."""
        if self.cut is None or not self.cut.search(text):
            return _WORD_START.split(text)
        parts = self.cut.split(text)
        return [s for i, part in enumerate(parts) for s in ([part] if i % 2 else _WORD_START.split(part))]

    def _pieces(self, stretch: str) -> list[str]:
        if stretch.isascii() and stretch.removeprefix(" ").isalpha():
            return [stretch.replace(" ", self.space)]
        return [piece for piece, _ in self.split(stretch)]

    def _learn(self, stretches: set[str]) -> None:
        added = self.vocabulary.added
        split = {s: self._pieces(s) for s in stretches if s not in added}
        new = list(set(chain.from_iterable(split.values())).difference(self.pieces))
        self.pieces.update(zip(new, merge_pieces(new, self.vocabulary), strict=True))
        for stretch, own in split.items():
            self.stretches[stretch] = b"".join(map(self.pieces.__getitem__, own))
        for token in stretches.intersection(added):
            self.stretches[token] = np.int32(added[token]).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The token ids of each text."""
        if len(self.stretches) > REMEMBERED:
            self.stretches, self.pieces = {}, {}
        cut = [self._stretches(text or "") for text in texts]
        new = set(chain.from_iterable(cut)).difference(self.stretches)
        if new:
            self._learn(new)
        return [np.frombuffer(b"".join(map(self.stretches.__getitem__, own)), np.int32) for own in cut]


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """The encoder of this Python worker, which keeps what it remembers from one task to the next."""
    return Encoder(definition)


def load_definition(folder: str | None = None, name: str = DEFINITION_FILE) -> str:
    """The definition in `folder` (by default, `$TOKENIZER_DIR`), read on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as lines:
        return lines.read()


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))


def encoder(definition: str) -> Callable[[Column], Column]:
    """A column function: text to `array<int>` of token ids."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = worker_encoder(definition)
        for texts in batches:
            yield _id_lists(own.encode(texts.to_pylist()))

    return encode


def decoder(definition: str) -> Callable[[Column], Column]:
    """A column function: token ids to text. Null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(definition)
        for lists in batches:
            yield pa.array([vocabulary.decode(ids or ()) for ids in lists.to_pylist()], pa.string())

    return decode


def round_trip(definition: str) -> Callable[[Column], Column]:
    """A column function: text to a struct of its token `ids` and the text `decoded` from them."""

    @F.arrow_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = worker_encoder(definition)
        for texts in batches:
            ids = own.encode(texts.to_pylist())
            decoded = pa.array([own.vocabulary.decode(i.tolist()) for i in ids], pa.string())
            yield pa.StructArray.from_arrays([_id_lists(ids), decoded], ["ids", "decoded"])

    return both
