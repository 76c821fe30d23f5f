"""What each reject rule costs: how the facts would change if that one rule didn't exist.

A copy is rescued by dropping a rule if no other rule matches it. So one pass finds, for each event id, the
winner among its valid copies and the best rescued copy for each rule; the larger of the two would be the fact.
Both are maxima, so map tasks send one row per event id, however many copies it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.validate import materialized, reject_rules, typed_copies
from landfall.schema import WINNER_ORDER


def _purchase_price(fact: Column) -> Column:
    return F.coalesce(F.when(fact["event_type"] == "purchase", fact["price_usd"]), F.lit(0).cast("decimal(18,2)"))


def reject_rule_impact(conformed: DataFrame) -> DataFrame:
    """One row per reject reason, zeros included, with what would change without its rule.

    `rescued_copies` become valid, `added_events` get a fact, `changed_events` get another one, and revenue
    changes by `revenue_change_usd`. Copies without an event id can't become facts, so that rule has no row.
    """
    rules = reject_rules()
    matched = F.array_compact(F.array(*(F.when(matches, F.lit(reason)) for reason, matches in rules.items())))
    copies = materialized(
        typed_copies(conformed).select(
            "event_id", *WINNER_ORDER, F.size(matched).alias("matches"), F.get(matched, F.lit(0)).alias("rule")
        )
    )
    fact = F.struct(*WINNER_ORDER)
    reasons = [reason for reason in rules if reason != "missing_event_id"]
    by_id = (
        copies.where("event_id IS NOT NULL AND matches < 2")
        .groupBy("event_id")
        .agg(
            F.max(F.when(F.col("matches") == 0, fact)).alias("now"),
            *(F.max(F.when(F.col("rule") == reason, fact)).alias(reason) for reason in reasons),
            *(F.count_if(F.col("rule") == reason).alias(f"{reason}_copies") for reason in reasons),
        )
    )
    now = F.col("now")
    sums = []
    for reason in reasons:
        rescued = F.col(reason)
        wins = rescued.isNotNull() & (now.isNull() | (rescued > now))
        change = F.when(wins, _purchase_price(rescued) - _purchase_price(now))
        sums.append(
            F.struct(
                F.lit(reason).alias("reason"),
                F.coalesce(F.sum(f"{reason}_copies"), F.lit(0)).cast("long").alias("rescued_copies"),
                F.count_if(wins & now.isNull()).alias("added_events"),
                F.count_if(wins & now.isNotNull()).alias("changed_events"),
                F.coalesce(F.sum(change), F.lit(0)).cast("decimal(28,2)").alias("revenue_change_usd"),
            )
        )
    return by_id.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))
