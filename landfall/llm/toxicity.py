"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct words and, for long words, their first letters, so that inflected
forms share what is learned. Terms are hashed to a fixed number of slots. The score is a logistic
function of

    bias + sum of w[i] + sum over pairs of v[i] . v[j]

so a pair of terms, such as an insult beside the name of a group, can weigh more than both alone. The
pair sum needs one pass: half of (sum v)^2 - sum v^2. Only terms that occur clearly more, or less, often
in toxic texts take part, and terms that do so together with another one, such as two words that are harmless
apart; the thousands of neutral words of a long text would drown them in noise.

The model is fitted on the Spark driver from at most `max_rows` labelled rows, drawn by a hash of their
id; only their term slots travel there. Scoring runs on whole texts in Arrow batches. Null and empty
texts get the score of the bias. Without labelled rows all scores are low.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 18
FACTORS = 4
PREFIX = 5
MAX_ROWS = 20_000
EPOCHS = 30
#: Standard deviations by which a term's frequency must differ between the labels.
ASSOCIATION = 4.0
#: The same for the toxic share of texts with a pair of terms, against those with one of them. There are millions
#: of pairs, so it is higher.
PAIR_ASSOCIATION = 6.0
#: Toxic texts that a pair must be in.
PAIR_TEXTS = 10
#: Terms whose pairs are counted: those in most of the toxic texts that no single term explains.
PAIR_TERMS = 2048
THRESHOLD = 0.3
#: Terms that a Python worker remembers before it starts afresh.
CACHED_TERMS = 150_000
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


class Model(NamedTuple):
    bias: float
    #: One row per slot: its weight, then its factors.
    table: np.ndarray


class Terms:
    """Maps texts to term slots, remembering words it has met. `used`: marks the slots to return."""

    def __init__(self, slots: int = SLOTS, used: np.ndarray | None = None):
        self.slots = slots
        self.used = used
        self.known: dict[bytes, tuple[int, ...]] = {}

    def _slots(self, word: bytes) -> tuple[int, ...]:
        own = {xxhash.xxh32_intdigest(word) % self.slots}
        if len(word) > PREFIX:
            own.add(xxhash.xxh32_intdigest(word[:PREFIX], 1) % self.slots)
        self.known[word] = tuple(s for s in own if self.used is None or self.used[s])
        return self.known[word]

    def of(self, text: str | None) -> np.ndarray:
        """The distinct slots of a text's terms, ascending."""
        if len(self.known) > CACHED_TERMS:
            self.known = {}
        words = set((text or "").encode().translate(_WORD_BYTES).split())
        for word in words.difference(self.known):
            self._slots(word)
        return np.array(sorted(set().union(*map(self.known.__getitem__, words))), np.int32)


def term_slots(text: Column, slots: int = SLOTS) -> Column:
    @F.pandas_udf("array<int>")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = Terms(slots)
        for texts in batches:
            yield pd.Series([terms.of(t) for t in texts], dtype=object)

    return hashed(text)


def _logits(model: Model, slots: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The logit of each text, and its summed table rows. `starts`: where each text's slots begin;
    none may be empty."""
    rows = model.table[slots]
    sums = np.add.reduceat(rows, starts, axis=0)
    squares = np.add.reduceat(np.square(rows[:, 1:]).sum(axis=1), starts)
    return model.bias + sums[:, 0] + 0.5 * (np.square(sums[:, 1:]).sum(axis=1) - squares), sums


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def associated(
    texts: list[np.ndarray], labels: np.ndarray, slots: int, least: float = ASSOCIATION
) -> np.ndarray:
    """Marks the slots whose frequency differs between the labels by `least` standard deviations."""
    toxic = np.bincount(np.concatenate([np.empty(0, int), *_where(texts, labels == 1)]), minlength=slots)
    clean = np.bincount(np.concatenate([np.empty(0, int), *_where(texts, labels != 1)]), minlength=slots)
    n_toxic, n_clean = max(1, (labels == 1).sum()), max(1, (labels != 1).sum())
    rate = (toxic + clean) / (n_toxic + n_clean)
    spread = np.sqrt(rate * (1 - rate) * (1 / n_toxic + 1 / n_clean)) + 1e-9
    return np.abs(toxic / n_toxic - clean / n_clean) >= least * spread + 1e-9


def paired(texts: list[np.ndarray], labels: np.ndarray, slots: int, known: np.ndarray) -> np.ndarray:
    """Marks the slots that make texts toxic only in pairs.

    Texts with a toxic term among the `known` slots are left out, since that term explains them. In the others, a
    pair counts if texts with both terms are clearly more often toxic than those with either of them.
    """
    toxic = np.bincount(np.concatenate([np.empty(0, int), *_where(texts, labels == 1)]), minlength=slots)
    every = np.bincount(np.concatenate([np.empty(0, int), *texts]), minlength=slots)
    explains = known & (toxic * len(labels) > every * (labels == 1).sum())
    open_texts = np.array([not explains[t].any() for t in texts], bool)
    left, is_toxic = _where(texts, open_texts), labels[open_texts] == 1
    found = np.zeros(slots, bool)
    seen = np.bincount(np.concatenate([np.empty(0, int), *_where(left, is_toxic)]), minlength=slots)
    terms = np.argsort(-seen, kind="stable")[:PAIR_TERMS]
    terms = terms[seen[terms] >= PAIR_TEXTS]
    if not len(terms):
        return found
    place = np.full(slots, -1)
    place[terms] = np.arange(len(terms))
    both = np.zeros((2, len(terms), len(terms)), np.float32)
    for label in (0, 1):
        own = _where(left, is_toxic == label)
        for at in range(0, len(own), 2000):
            block = np.zeros((len(own[at : at + 2000]), len(terms)), np.float32)
            for row, text in zip(block, own[at : at + 2000], strict=True):
                row[place[text][place[text] >= 0]] = 1
            both[label] += block.T @ block
    total = both.sum(axis=0)
    share = np.diag(both[1]) / np.diag(total)
    share = np.maximum(share[:, None], share[None, :])
    surplus = both[1] - total * share
    strong = (both[1] >= PAIR_TEXTS) & (surplus > PAIR_ASSOCIATION * np.sqrt(total * share * (1 - share)) + 1e-3)
    found[terms[strong.any(axis=1)]] = True
    return found


def _where(texts: list[np.ndarray], chosen: np.ndarray) -> list[np.ndarray]:
    return [texts[i] for i in np.flatnonzero(chosen)]


def fit(
    texts: list[np.ndarray],
    labels: np.ndarray,
    slots: int = SLOTS,
    factors: int = FACTORS,
    epochs: int = EPOCHS,
    rate: float = 0.1,
    decay: float = 1e-4,
    batch: int = 256,
) -> Model:
    """Fits the machine to term slots and 0/1 labels by AdaGrad on the logistic loss."""
    labels = np.asarray(labels, np.float64)
    used = associated(texts, labels, slots)
    used |= paired(texts, labels, slots, used)
    place = np.cumsum(used) - 1
    texts = [place[t[used[t]]] for t in texts]
    prior = (labels.sum() + 0.5) / (len(labels) + 10)
    bias, past_bias = float(np.log(prior / (1 - prior))), 1e-2
    random = np.random.default_rng(7)
    table = np.zeros((used.sum(), 1 + factors))
    table[:, 1:] = random.normal(0, 0.01, (used.sum(), factors))
    past = np.full_like(table, 1e-2)
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            own = [texts[i] for i in chosen]
            sizes = np.array([len(t) for t in own])
            full = sizes > 0
            logits = np.full(len(own), bias)
            if full.any():
                flat = np.concatenate(own)
                logits[full], sums = _logits(Model(bias, table), flat, (np.cumsum(sizes) - sizes)[full])
            error = _sigmoid(logits) - labels[chosen]
            if full.any():
                step = np.repeat(sums, sizes[full], axis=0) - table[flat]
                step[:, 0] = 1
                step *= np.repeat(error, sizes)[:, None]
                gradient = decay * table
                np.add.at(gradient, flat, step / len(chosen))
                past += np.square(gradient)
                table -= rate * gradient / np.sqrt(past)
            past_bias += error.mean() ** 2
            bias -= rate * error.mean() / np.sqrt(past_bias)
    full_table = np.zeros((slots, 1 + factors), np.float32)
    full_table[used] = table
    return Model(bias, full_table)


def train(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, slots: int = SLOTS
) -> Model:
    """Fits a model to `labels` (`doc_id`, `toxic`), using at most `max_rows` of them."""
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", "text")
    rows = (
        texts.join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "toxic", term_slots(F.col("text"), slots).alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    terms = [np.asarray(t.values, np.int32) for t in rows["terms"]]
    return fit(terms, rows["toxic"].to_numpy(), slots)


def toxicity(model: Model, documents: DataFrame) -> Column:
    """The score, from 0 to 1, of the `text` column of `documents`."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        terms = Terms(len(own.table), own.table.any(axis=1))
        for texts in batches:
            scores = []
            for text in texts:
                slots = terms.of(text)
                logit = _logits(own, slots, np.array([0]))[0][0] if len(slots) else own.bias
                scores.append(float(_sigmoid(logit)))
            yield pd.Series(scores, dtype="float64")

    return score(documents["text"])


def held_out(doc_id: Column) -> Column:
    """Marks the quarter of all ids whose labels are kept for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def drop_toxic(
    documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, max_rows: int = MAX_ROWS
) -> DataFrame:
    """The documents that score below `threshold`, unchanged. Labels of held-out ids aren't used."""
    model = train(documents, labels.where(~held_out(F.col("doc_id"))), max_rows)
    return documents.where(toxicity(model, documents) < threshold)
