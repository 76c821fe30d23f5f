"""What the facts were at any earlier moment, how published figures changed, and what appends would cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.dedupe import valid_copies
from landfall.schema import FACT_COLUMNS, MONEY_SUM, WINNER_ORDER
from landfall.sources.landing import accepted_deliveries


def held_deliveries(landing_files: DataFrame) -> DataFrame:
    """Accepted deliveries with the time each was its path's current one: ``held_from`` to ``held_to``.

    Of deliveries that landed at the same moment only the one with the largest id was ever current.
    """
    in_order = Window.partitionBy("source_file").orderBy("delivered_at", "delivery_id")
    timed = accepted_deliveries(landing_files).select(
        "delivery_id",
        F.col("delivered_at").alias("held_from"),
        F.lead("delivered_at").over(in_order).alias("held_to"),
    )
    return timed.where(F.col("held_to").isNull() | (F.col("held_to") > F.col("held_from")))


def fact_history(copies: DataFrame, landing_files: DataFrame) -> DataFrame:
    """One row per event id and unbroken period in which its fact stayed the same.

    ``copies`` are the parsed copies of every delivery. Each delivery's best copy of an id is chosen before
    the shuffle, so an id's group holds at most one row for each delivery that has it.
    """
    best = valid_copies(copies).groupBy("event_id", "delivery_id").agg(
        F.max(F.struct(*WINNER_ORDER)).alias("fact")
    )
    held = best.join(held_deliveries(landing_files), "delivery_id").groupBy("event_id").agg(
        F.collect_list(F.struct("fact", "held_from", "held_to")).alias("held")
    )
    moments = F.array_compact(F.array_distinct(F.concat("held.held_from", "held.held_to")))

    def fact_at(moment):
        holding = F.filter(
            "held",
            lambda h: (h.held_from <= moment) & (h.held_to.isNull() | (h.held_to > moment)),
        )
        return F.struct(moment.alias("at"), F.array_max(F.transform(holding, lambda h: h.fact)).alias("fact"))

    states = held.select("event_id", F.array_sort(moments).alias("moments"), "held").select(
        "event_id", F.transform("moments", fact_at).alias("states")
    )
    changed = states.select(
        "event_id",
        F.filter(
            "states", lambda s, i: (i == 0) | ~s.fact.eqNullSafe(F.get("states", i - 1).fact)
        ).alias("changes"),
    )
    periods = changed.select("event_id", "changes", F.posexplode("changes").alias("i", "now"))
    values = {c: F.col(f"now.fact.{c}") for c in WINNER_ORDER}
    values |= {"event_id": F.col("event_id"), "event_date": F.to_date("now.fact.event_ts")}
    return periods.where(F.col("now.fact").isNotNull()).select(
        *[values[c].alias(c) for c in FACT_COLUMNS],
        F.col("now.at").alias("valid_from"),
        F.get("changes", F.col("i") + 1).at.alias("valid_to"),
    )


def activity_restatements(history: DataFrame) -> DataFrame:
    """Per activity date and UTC day: how that day's deliveries changed the date's figures."""
    is_purchase = F.col("event_type") == "purchase"

    def change(at: str, sign: int):
        price = F.when(is_purchase, F.col("price_usd")).otherwise(F.lit(0))
        return F.struct(
            F.to_date(at).alias("known_on"),
            F.lit(sign).alias("events"),
            F.when(is_purchase, sign).otherwise(0).alias("purchases"),
            (price * sign).alias("revenue"),
        )

    changes = history.select(
        F.col("event_date").alias("activity_date"),
        F.inline(F.array(change("valid_from", 1), change("valid_to", -1))),
    )
    days = changes.where(F.col("known_on").isNotNull()).groupBy("activity_date", "known_on").agg(
        F.sum("events").alias("events_change"),
        F.sum("purchases").alias("purchases_change"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue_change_usd"),
    )
    so_far = Window.partitionBy("activity_date").orderBy("known_on")
    total = F.sum("revenue_change_usd").over(so_far).cast(MONEY_SUM)
    return days.withColumn("purchase_revenue_usd", total).where(
        "events_change <> 0 OR purchases_change <> 0 OR revenue_change_usd <> 0"
    )


def append_overcount(copies: DataFrame, outcomes: DataFrame, facts: DataFrame) -> DataFrame:
    """Per activity date: events and revenue if every request had appended its file, next to the facts.

    ``outcomes`` are the requests with the delivery each took; ``copies`` the parsed copies of all deliveries.
    A delivery's copies are summed once and then multiplied by its number of requests.
    """
    appends = (
        outcomes.where(F.col("outcome").isin("loaded", "unchanged"))
        .groupBy("delivery_id")
        .agg(F.count(F.lit(1)).alias("times"))
    )

    def sums(rows: DataFrame, *keys: str) -> DataFrame:
        is_purchase = F.col("event_type") == "purchase"
        revenue = F.sum(F.when(is_purchase, F.col("price_usd")))
        return rows.groupBy(*keys, F.to_date("event_ts").alias("activity_date")).agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(is_purchase).alias("purchases"),
            F.coalesce(revenue, F.lit(0)).cast(MONEY_SUM).alias("purchase_revenue_usd"),
        )

    appended = sums(valid_copies(copies), "delivery_id").join(appends, "delivery_id").groupBy("activity_date").agg(
        F.sum(F.col("events") * F.col("times")).alias("appended_events"),
        F.sum(F.col("purchases") * F.col("times")).alias("appended_purchases"),
        F.sum(F.col("purchase_revenue_usd") * F.col("times")).cast(MONEY_SUM).alias("appended_revenue_usd"),
    )
    return appended.join(sums(facts), "activity_date", "left").select(
        "activity_date",
        "appended_events",
        F.coalesce("events", F.lit(0)).alias("events"),
        "appended_purchases",
        F.coalesce("purchases", F.lit(0)).alias("purchases"),
        "appended_revenue_usd",
        F.coalesce("purchase_revenue_usd", F.lit(0)).cast(MONEY_SUM).alias("purchase_revenue_usd"),
    )
