"""The search against scores computed one document at a time."""

from __future__ import annotations

import math
import random
import re

import pytest

from landfall.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(documents, items, top):
    docs = [(doc_id, plain_terms(text)) for doc_id, text in documents]
    n, total = sum(bool(words) for _, words in docs), sum(len(words) for _, words in docs)
    rows = []
    for item_id, text in items:
        found = []
        for doc_id, words in docs:
            score = 0
            for term in plain_terms(text):
                if count := words.count(term):
                    holding = sum(term in other for _, other in docs)
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding + 1)))
                    norm = 25 + 75 * len(words) * n // total
                    score += weight * (1_000_000_000 * count // (1000 * count + 8 * norm))
            if score:
                found.append((-score, doc_id is None, doc_id))
        best = sorted(found, key=lambda f: (f[0], f[1], f[2] or 0))[:top]
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)]
    return rows


@pytest.mark.parametrize(("cells", "block_bytes"), [(2_000_000, 8_000_000), (50, 100)])
def test_equals_a_plain_search(spark, documents, monkeypatch, cells, block_bytes):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    rng = random.Random(3)
    words = ["The", "the", "É", "é", "x1", "a_b", "rare", "tie", "日本", "it's", *"abcdefgh"]
    text = lambda most: rng.choice([" ", "\n", "\x85"]).join(rng.choices(words, k=rng.randrange(most)))
    docs = [(i, text(30)) for i in range(80)]
    docs += [(100 - i, "tie tie b") for i in range(15)]
    docs += [(None, "tie tie b"), (None, None), (200, ""), (201, "..."), (5, "rare"), (5, "rare"), (300, "a b " * 100_000)]
    items = [(i, text(8)) for i in range(20)] + [(50, "tie"), (50, "tie"), (51, None), (None, "rare rare É"), (52, "absent")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.search(documents(*docs).repartition(4), table, top=10, block_bytes=block_bytes).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(plain_search(docs, items, 10), key=repr)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    some = documents((1, "word"), (2, "other"))
    assert ranked_search.search(some.limit(0), items).collect() == []
    assert ranked_search.search(some, items.limit(0)).collect() == []
    assert [r.doc_id for r in ranked_search.search(some, items).collect()] == [1]
