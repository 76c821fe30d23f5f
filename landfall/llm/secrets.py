"""Secret scans: credentials in texts, by pattern and by sliding-window entropy.

Three patterns find assigned passwords and tokens, cloud access keys and long hexadecimal strings.
Random strings that no pattern names are found by entropy: over every run of one character class, a
window of fixed length slides by one character at a time, and its Shannon entropy is updated from the
counts of the character that enters and the one that leaves. Windows above the class's threshold merge
into spans. Strings on the allow-list (UUIDs, words that mark examples, filler) and what a
pattern has found are cut out of a run before, and what stands beside them is scanned.

Positions count code points; ends are exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from math import inf, log2
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ASSIGN_LENGTH = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
PATTERN_KINDS = ("assign", "access", "hex")


class CharacterClass(NamedTuple):
    kind: str
    run: re.Pattern
    window: int
    #: Bits a character that a window needs.
    entropy: float
    #: What a run must hold besides, so that long words don't count; matched from its start.
    needs: re.Pattern


CLASSES = (
    CharacterClass("random_hex", re.compile(r"[0-9A-Fa-f]{20,}"), 20, 2.8, re.compile(r".*[0-9]")),
    CharacterClass(
        "random_base64",
        re.compile(r"[A-Za-z0-9+/_=-]{24,}"),
        24,
        3.9,
        re.compile(r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"),
    ),
    CharacterClass(
        "random_lower",
        re.compile(r"(?<![A-Za-z0-9])[a-z0-9]{24,}(?![A-Za-z0-9])"),
        24,
        3.7,
        re.compile(r"(?=.*[0-9])(?=.*[a-z])"),
    ),
    CharacterClass(
        "random_base32",
        re.compile(r"(?<![A-Za-z0-9])[A-Z2-7]{24,}(?![A-Za-z0-9])"),
        24,
        3.7,
        re.compile(r"(?=.*[2-7])(?=.*[A-Z])"),
    ),
)
KINDS = (*PATTERN_KINDS, *(c.kind for c in CLASSES))
ALLOWED = (
    re.compile(r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"),  # UUID
    # With the letters and digits they are joined to, as in documented keys.
    re.compile(r"(?i)(?<![a-z0-9])[a-z0-9]*(example|sample|placeholder|dummy|changeme)[a-z0-9]*"),
    re.compile(r"(.)\1{7,}"),  # filler
)


def entropy_spans(run: str, window: int, threshold: float) -> list[tuple[int, int]]:
    """Stretches of `run` in which every window's entropy, in bits a character, is at least
    `threshold`.

    With counts c in a window of n characters, the entropy is log2(n) - sum(c * log2(c)) / n; one
    step of the window changes two counts.
    """
    if len(run) < window:
        return []
    weight = [0.0, *(c * log2(c) for c in range(1, window + 1))]
    counts = Counter(run[:window])
    total = sum(weight[c] for c in counts.values())
    most = (log2(window) - threshold) * window + 1e-9
    spans: list[tuple[int, int]] = []
    for start in range(len(run) - window + 1):
        if start:
            gone, come = run[start - 1], run[start + window - 1]
            if gone != come:
                total += weight[counts[gone] - 1] - weight[counts[gone]]
                counts[gone] -= 1
                total += weight[counts[come] + 1] - weight[counts[come]]
                counts[come] += 1
        if total <= most:
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], start + window)
            else:
                spans.append((start, start + window))
    return spans


def without(start: int, end: int, cut: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What is left of a stretch after cutting others out of it."""
    left = []
    for a, b in sorted(cut):
        if a < end and start < b:
            if start < a:
                left.append((start, a))
            start = b
    return [*left, (start, end)] if start < end else left


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same stretches in order, with overlapping ones made one."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and start < found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


def inside(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether one of these spans, which are in order and don't overlap, holds the whole stretch."""
    at = bisect_right(spans, (start, inf)) - 1
    return at >= 0 and end <= spans[at][1]


def find_secrets(text: str | None, allowed: tuple[re.Pattern, ...] = ALLOWED) -> list[tuple]:
    """(kind, start, end) of every secret, by start, then in the order of `KINDS`."""
    text = text or ""
    found = [
        ("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH
    ]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    named = joined([span for _, *span in found])
    by_class: list[list[tuple[int, int]]] = []
    for kind, pattern, window, threshold, needs in CLASSES:
        own: list[tuple[int, int]] = []
        for m in pattern.finditer(text):
            run, at = m[0], m.start()
            if not needs.match(run):
                continue
            cut = [a.span() for p in allowed for a in p.finditer(run)]
            near = named[max(0, bisect_left(named, (at,)) - 1) : bisect_left(named, (m.end(),))]
            cut += [(a - at, b - at) for a, b in near]
            for first, last in without(0, len(run), cut):
                for start, end in entropy_spans(run[first:last], window, threshold):
                    start, end = at + first + start, at + first + end
                    # Another class may have found it as part of a longer run.
                    if not any(inside(spans, start, end) for spans in by_class):
                        own.append((start, end))
        by_class.append(own)
        found += [(kind, *span) for span in own]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column) -> Column:
    """An array of (`kind`, `start`, `end`) for each text."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(
                [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in texts],
                dtype=object,
            )

    return scan(text)


def scan_documents(documents: DataFrame) -> DataFrame:
    """Per document: `doc_id` and the secret `spans` of its text."""
    return documents.select("doc_id", secret_spans(F.col("text")).alias("spans"))
