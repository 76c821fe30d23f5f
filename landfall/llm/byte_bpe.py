"""Byte-level BPE: encode whole texts to token ids, and ids back to bytes.

The vocabulary is a rank file: one line per token, its bytes in base64 and its rank, which is also
its id. The file is read once on the Spark driver and turned into a tokenizer definition, so
executors need no copy of the file.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Chunks whose ids a Python worker remembers before it starts afresh, so its memory is bounded.
CACHED_CHUNKS = 600_000
_LOOSE_SPACE = re.compile(r" (?:\s|$)")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from
    U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_definition(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> str:
    """A `tokenizers` definition that merges exactly as the ranks do.

    The merge that makes a token is the pair left when the token's own bytes are merged by all lower
    ranks. A token that no pair makes is still found when it is a whole piece (`ignore_merges`).
    """
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    characters = byte_characters()
    written = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.__getitem__):
        parts = _merged(token, ranks)
        if len(parts) == 2:
            merges.append((written[parts[0]], written[parts[1]]))
    model = models.BPE(
        {written[token]: rank for token, rank in ranks.items()}, merges, ignore_merges=True
    )
    tokenizer = Tokenizer(model)
    if pattern == SPLIT_PATTERN:  # the one that the byte-level step can split by itself
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    else:
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(pattern), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
    return tokenizer.to_str()


def _merged(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The parts of a token after every merge of a lower rank."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(parts[i] + parts[i + 1], len(ranks)), i) for i in range(len(parts) - 1)
        )
        if rank >= ranks[token]:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def load_definition(folder: str | None = None, name: str = RANK_FILE) -> str:
    """The tokenizer definition for a rank file in `folder` (by default, `$TOKENIZER_DIR`)."""
    return tokenizer_definition(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name)))


def _chunks(text: str) -> list[str]:
    """Cuts a text before each single space that starts a word; no piece spans such a place."""
    parts = text.split(" ")
    if not _LOOSE_SPACE.search(text):
        return [*parts[:1], *(" " + p for p in parts[1:])] if parts[0] else [" " + p for p in parts[1:]]
    chunks = [parts[0]]
    for part in parts[1:]:
        if part and not part[0].isspace():
            chunks.append(" " + part)
        else:
            chunks[-1] += " " + part
    return [c for c in chunks if c]


class Encoder:
    """Encodes texts on one worker, remembering the ids of chunks it has met."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.table = token_bytes(definition)
        self.lengths = np.array([len(b) for b in self.table])
        self.known: dict[str, bytes] = {}

    def _learn(self, chunks: list[str]) -> None:
        """Encodes chunks as one text and cuts its ids where the chunks end.

        Only the first chunk may begin without a space; it would join the end of another.
        """
        (found,) = self.tokenizer.encode_batch_fast(["".join(chunks)], add_special_tokens=False)
        ids = np.array(found.ids, np.int32)
        ends = np.cumsum([len(c.encode()) for c in chunks])
        cuts = 4 * (np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1)
        data, start = ids.tobytes(), 0
        for chunk, end in zip(chunks, cuts.tolist(), strict=True):
            self.known[chunk] = data[start:end]
            start = end

    def ids(self, text: str) -> np.ndarray:
        chunks = _chunks(text)
        if len(self.known) > CACHED_CHUNKS:
            self.known = {}
        new = set(chunks).difference(self.known)
        if new:
            first = [c for c in chunks[:1] if c in new]
            self._learn([*first, *new.difference(first)])
        return np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.table.__getitem__, ids.tolist()))


def token_bytes(definition: str) -> list[bytes]:
    """The bytes of every token id, by reversing the byte-to-character table."""
    back = {c: b for b, c in enumerate(byte_characters())}
    vocabulary = json.loads(definition)["model"]["vocab"]
    table = [b""] * (max(vocabulary.values()) + 1)
    for written, token_id in vocabulary.items():
        table[token_id] = bytes(back[c] for c in written)
    return table


def character_spans(text: str, lengths: np.ndarray) -> np.ndarray:
    """First and last-plus-one character of each token, given the tokens' byte lengths.

    A token that holds only part of a character's bytes gets that whole character.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    ends = np.cumsum(lengths)
    return np.stack([character[ends - lengths], character[ends - 1] + 1], axis=1).ravel()


def encoder(definition: str) -> Callable[[Column], Column]:
    """A column function: text to `array<int>` of token ids. Null encodes as an empty text."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Encoder(definition)
        for texts in batches:
            yield pd.Series([own.ids(t or "") for t in texts], dtype=object)

    return encode


def offsets(definition: str) -> Callable[[Column, Column], Column]:
    """A column function of (text, ids): start and end character of each token, as a flat
    `array<int>` of start, end, start, end, and so on."""

    @F.pandas_udf("array<int>")
    def locate(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        lengths = np.array([len(b) for b in token_bytes(definition)])
        for texts, ids in batches:
            yield pd.Series(
                [
                    character_spans(t or "", lengths[np.asarray(i, np.int64)]).astype(np.int32)
                    if i is not None and len(i)
                    else np.empty(0, np.int32)
                    for t, i in zip(texts, ids, strict=True)
                ],
                dtype=object,
            )

    return locate


def decoder(definition: str) -> Callable[[Column], Column]:
    """A column function: token ids to the bytes they stand for.

    Bytes are joined before anything reads them as UTF-8, so characters that were split over several
    tokens come back whole. Cast the result to string for the text. Null ids give empty bytes.
    """

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = token_bytes(definition)
        for column in batches:
            yield pd.Series(
                [b"" if i is None else b"".join(map(table.__getitem__, i.tolist())) for i in column]
            )

    return decode


def _lists(ids: list[np.ndarray]) -> pa.Array:
    """Token ids of several texts as one Arrow list array, without a Python object for each id."""
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))


def round_trip(definition: str) -> Callable[[Column], Column]:
    """A column function: text to a struct of its token `ids` and the `decoded` bytes of those ids.

    One worker does both, so the ids need not travel back to it.
    """

    @F.arrow_udf("ids array<int>, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Encoder(definition)
        for texts in batches:
            ids = [own.ids(t or "") for t in texts.to_pylist()]
            decoded = pa.array([own.decode(i) for i in ids], pa.binary())
            yield pa.StructArray.from_arrays([_lists(ids), decoded], ["ids", "decoded"])

    return both
