"""Quality rules: measures of a text and a table of thresholds, compiled into one projection.

All measures are built-in column expressions, so a plan has one scan, no Python and no shuffle. Words
are runs of characters other than ASCII white space. A null text counts as empty. Repeated rows are judged
each by itself.

The share of stop words is judged only where the `lang` column names a language that has a list of them, so that
clean texts in other languages are kept, as are those of tables without that column.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
NO_SYMBOL = r"[^#*$%&|<>]+"
REPEAT_WINDOW = 5
#: Common short words by language, as they stand inside a sentence.
STOP_WORDS = {
    "en": "the of and to in is it that for was on are as with be by at this from or an a",
    "fr": "de la le les et des en un une du que est pour qui dans par sur au",
    "de": "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine",
    "es": "el los las y del se por con no una su para es al lo",
}


class Rule(NamedTuple):
    name: str
    measure: Callable[[], Column]
    least: float | None = None
    most: float | None = None


def _per_word(column: str) -> Callable[[], Column]:
    return lambda: F.col(column) / F.greatest("n_words", F.lit(1))


#: A text is kept if every measure lies within its bounds.
RULES = (
    Rule("word_length", _per_word("word_chars"), least=2, most=16),
    Rule("symbols", _per_word("n_symbols"), most=0.3),
    Rule("stop_words", lambda: F.when(F.col("has_stop_words"), _per_word("n_stop_words")()), least=0.02),
    Rule("repeated_lines", lambda: F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), most=0.3),
)


def _repeated_starts(order: Column) -> Column:
    """Of runs sorted by hash, the starts of those whose neighbour has an equal hash."""
    same = lambda i, j: order[i]["hash"].eqNullSafe(F.get(order, j)["hash"])
    at = F.sequence(F.lit(0), F.size(order) - 1)
    return F.transform(F.filter(at, lambda i: same(i, i - 1) | same(i, i + 1)), lambda i: order[i]["at"])


def _covered(starts: Column, size: int) -> Column:
    """How many words lie in runs of `size` words with these ascending starts."""
    begin = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))
    return F.aggregate(
        starts,
        begin,
        lambda seen, at: F.struct(
            (seen["words"] + at + size - F.greatest(seen["end"], at)).alias("words"),
            (at + size).alias("end"),
        ),
        lambda seen: seen["words"],
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once a row."""
    return F.transform(F.array(value), use)[0]


def repeated_words(hashes: Column, size: int = REPEAT_WINDOW) -> Column:
    """Words in runs found twice or more, given the hash of each run of `size` words.

    Most texts repeat no run, which a hash set shows; only the others are sorted.
    """
    runs = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    repeated = _let(F.sort_array(runs), lambda order: _covered(F.sort_array(_repeated_starts(order)), size))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(repeated)


def measures(documents: DataFrame) -> DataFrame:
    """Per document: `doc_id` and the counts that rules are made of.

    `has_stop_words` tells whether there is a list for the document's language, such as "en" or "en-GB".
    """
    text = F.coalesce("text", F.lit(""))
    lang = documents["lang"].cast("string") if "lang" in documents.columns else F.lit(None).cast("string")
    stop_words = sorted({word for words in STOP_WORDS.values() for word in words.split()})
    split = documents.select(
        "doc_id",
        F.coalesce(F.lower(F.substring(lang, 1, 2)).isin([*STOP_WORDS]) & lang.rlike("^..($|[-_])"), F.lit(False)).alias(
            "has_stop_words"
        ),
        text.alias("text"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    last = F.size("words") - REPEAT_WINDOW
    run = lambda i: F.xxhash64(*(F.col("words")[i + k] for k in range(REPEAT_WINDOW)))
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    counted = split.select(
        "doc_id",
        "has_stop_words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", NO_SYMBOL, "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(stop_words))).cast("long").alias("n_stop_words"),
        F.transform(starts, run).alias("runs"),
    )
    return counted.select(
        *(c for c in counted.columns if c != "runs"), repeated_words(F.col("runs")).alias("n_repeat_words")
    )


def failed_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that a row of measures breaks."""
    broken = []
    for rule in rules:
        value = rule.measure()
        outside = F.lit(False)
        if rule.least is not None:
            outside |= value < rule.least
        if rule.most is not None:
            outside |= value > rule.most
        broken.append(F.when(outside, F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def assess(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document: `doc_id`, its measures, the rules it `failed`, and whether it is `kept`.

    `base_failed` marks texts of fewer than 10 words and texts of which over a fifth lies in repeated
    runs of words; they are never kept.
    """
    too_few = F.col("n_words") < 10
    base = too_few | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    found = measures(documents).withColumns({"base_failed": base, "failed": failed_rules(rules)})
    return found.withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))
