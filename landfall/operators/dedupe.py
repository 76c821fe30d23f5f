"""Choosing the newest valid copy of every event id.

The winner is the copy first in this order, each descending with nulls last: updated_at, event_ts,
user_id, event_type, sku_id, price_usd, recipient_id, platform, user_type, source_file. The order
uses only parsed values, never load order, line position or load time, so any order or repetition
of loads gives the same facts.

It is computed as ``max`` of a struct per event id. Spark orders structs field by field with nulls
lowest, so the maximum is exactly "descending, nulls last". Being an aggregate, it runs a partial
aggregation before the shuffle: however many copies one id has, each map task sends at most one
of them, so a hot id cannot swamp a reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.hashing import digest_sums, row_hash
from landfall.schema import FACT_COLUMNS, WINNER_ORDER


def valid_copies(copies: DataFrame) -> DataFrame:
    return copies.where(F.col("reason").isNull())


def latest_per_key(valid: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per ``key``: the copy first in winner order, as fact columns with event_date."""
    best = valid.groupBy(key).agg(F.max(F.struct(*WINNER_ORDER)).alias("_best"))
    return best.select(
        key,
        *[F.col(f"_best.{c}").alias(c) for c in WINNER_ORDER],
    ).withColumn("event_date", F.to_date("event_ts")).select(*FACT_COLUMNS)


def oldest_per_key(valid: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per ``key``: the copy last in winner order (the oldest valid copy)."""
    worst = valid.groupBy(key).agg(F.min(F.struct(*WINNER_ORDER)).alias("_worst"))
    return worst.select(
        key,
        *[F.col(f"_worst.{c}").alias(c) for c in WINNER_ORDER],
    ).withColumn("event_date", F.to_date("event_ts")).select(*FACT_COLUMNS)


def fct_events(copies: DataFrame) -> DataFrame:
    """Facts: the winning valid copy of each event id. Ids whose copies are all rejected have none."""
    return latest_per_key(valid_copies(copies))


def differing_facts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of either fact table without an equal row in the other, repeats counted.

    Each date is first compared by its number of rows and the exact sums of their digests; only the rows of dates
    that differ are then compared one by one. Two equal tables cost one pass without a shuffle of rows.
    """
    parts = [total.alias(f"part{i}") for i, total in enumerate(digest_sums(F.col("digest")))]
    columns = [c for c in FACT_COLUMNS if c != "event_date"]
    by_date = lambda facts: (
        facts.select("event_date", row_hash(columns).alias("digest"))
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("rows"), *parts)
    )
    left, right = by_date(a), by_date(b)
    unequal = left.exceptAll(right).union(right.exceptAll(left)).select("event_date").distinct()
    in_dates = F.col("event_date").isin([row[0] for row in unequal.collect()])
    left, right = (facts.where(in_dates).select(*FACT_COLUMNS) for facts in (a, b))
    return left.exceptAll(right).union(right.exceptAll(left))


def events_rejected(copies: DataFrame) -> DataFrame:
    """Every refused copy with its reason and origin."""
    return copies.where(F.col("reason").isNotNull()).select(
        "event_id", "reason", "source_file", "line_no"
    )
