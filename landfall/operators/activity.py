"""Per-user daily activity and the aggregates built on it.

Activity is keyed by user and the UTC date the event happened (not the day its file arrived). The
grouping runs a partial aggregation before the shuffle, so the busiest account (a tenth of all
events) is pre-summed on every map task instead of landing on one reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.schema import ACTIVITY_COLUMNS, ACTIVITY_COUNTS, MONEY_SUM


def _revenue():
    purchase_price = F.when(F.col("event_type") == "purchase", F.col("price_usd"))
    return F.coalesce(F.sum(purchase_price), F.lit(0)).cast(MONEY_SUM)


def user_daily_activity(facts: DataFrame) -> DataFrame:
    """One row per user and event date with five event counts and purchase revenue.

    Revenue is the exact sum of purchase prices (0.00 without purchases); gift prices are not
    revenue. Days without events get no row.
    """
    counts = [
        F.count_if(F.col("event_type") == event_type).cast("bigint").alias(name)
        for name, event_type in ACTIVITY_COUNTS.items()
    ]
    return (
        facts.groupBy("user_id", F.col("event_date").alias("activity_date"))
        .agg(*counts, _revenue().alias("purchase_revenue_usd"))
        .select(*ACTIVITY_COLUMNS)
    )


def activity_changes(changes: DataFrame) -> DataFrame:
    """What facts that come (`sign` 1) and go (-1) add to each user's activity, and to its number of `events`."""
    price = F.when(F.col("event_type") == "purchase", F.col("price_usd") * F.col("sign"))
    counts = [
        F.sum(F.when(F.col("event_type") == event_type, F.col("sign")).otherwise(0)).alias(name)
        for name, event_type in ACTIVITY_COUNTS.items()
    ]
    return changes.groupBy("user_id", F.col("event_date").alias("activity_date")).agg(
        *counts,
        F.coalesce(F.sum(price), F.lit(0)).cast(MONEY_SUM).alias("purchase_revenue_usd"),
        F.sum("sign").alias("events"),
    )


def summed_activity(changes: DataFrame) -> DataFrame:
    """The activity that all `activity_changes` rows add up to. Users without events left on a date have no row."""
    sums = [F.sum(c).alias(c) for c in (*ACTIVITY_COUNTS, "events")]
    revenue = F.sum("purchase_revenue_usd").cast(MONEY_SUM).alias("purchase_revenue_usd")
    return changes.groupBy("user_id", "activity_date").agg(*sums, revenue).where("events > 0").select(*ACTIVITY_COLUMNS)


def daily_purchase_activity(facts: DataFrame) -> DataFrame:
    """The narrower activity table: purchases, gift sends and revenue per user per day."""
    revenue = F.sum(
        F.when(F.col("event_type") == "purchase", F.col("price_usd")).otherwise(F.lit(0))
    )
    return facts.groupBy("user_id", F.to_date("event_ts").alias("activity_date")).agg(
        F.count_if(F.col("event_type") == "purchase").cast("bigint").alias("purchases"),
        F.count_if(F.col("event_type") == "gift_send").cast("bigint").alias("gift_sends"),
        F.coalesce(revenue, F.lit(0)).cast(MONEY_SUM).alias("purchase_revenue_usd"),
    )


def daily_totals(activity: DataFrame) -> DataFrame:
    """Per activity date: active users, the five counts and revenue summed over its users."""
    sums = [F.sum(c).cast("bigint").alias(c) for c in ACTIVITY_COUNTS]
    return activity.groupBy("activity_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_users"),
        *sums,
        F.coalesce(F.sum("purchase_revenue_usd"), F.lit(0))
        .cast(MONEY_SUM)
        .alias("purchase_revenue_usd"),
    )


def segment_totals(facts: DataFrame) -> DataFrame:
    """Per date and segment: active users, events, purchases and revenue, with all subtotals.

    Segments are the combinations of platform and user type; a missing value is one of its own. `all_platforms` and
    `all_user_types` mark the subtotals. A user of two platforms counts once in each and once in their subtotal.
    Each user's events are summed first, so the busiest account is a few rows when subtotals are made.
    """
    purchase = F.col("event_type") == "purchase"
    by_user = facts.groupBy(F.col("event_date").alias("activity_date"), "platform", "user_type", "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(purchase).alias("purchases"),
        F.sum(F.when(purchase, F.col("price_usd"))).alias("revenue"),
    )
    date, platform, user_type = (F.col(c) for c in ("activity_date", "platform", "user_type"))
    sets = [[date, platform, user_type], [date, platform], [date, user_type], [date]]
    return (
        by_user.groupingSets(sets, date, platform, user_type)
        .agg(
            (F.grouping("platform") == 1).alias("all_platforms"),
            (F.grouping("user_type") == 1).alias("all_user_types"),
            F.count_distinct("user_id").alias("active_users"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("purchase_revenue_usd"),
        )
        .select(
            "activity_date",
            "all_platforms",
            "platform",
            "all_user_types",
            "user_type",
            "active_users",
            "events",
            "purchases",
            "purchase_revenue_usd",
        )
    )


def revenue_by_product(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Purchase count and revenue per SKU and activity date, with the SKU's category.

    Purchases are summed before the join, so a popular SKU sends one row a date and task. Revenue is the
    price at event time; SKUs that are null or not in the catalog keep their rows, without a category.
    """
    sums = (
        facts.where(F.col("event_type") == "purchase")
        .groupBy("sku_id", F.col("event_date").alias("activity_date"))
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.coalesce(F.sum("price_usd"), F.lit(0)).cast("decimal(28,2)").alias("purchase_revenue_usd"),
        )
    )
    categories = catalog.groupBy("sku_id").agg(F.min("category").alias("category"))
    return sums.join(categories, "sku_id", "left").select(
        "sku_id", "activity_date", "category", "purchases", "purchase_revenue_usd"
    )


def user_first_seen(facts: DataFrame) -> DataFrame:
    """Per user, the first activity date and the platform of the earliest event that has one."""
    order = F.when(F.col("platform").isNotNull(), F.struct("event_ts", "event_id", "platform"))
    return facts.groupBy("user_id").agg(
        F.min("event_date").alias("first_date"), F.min(order)["platform"].alias("first_platform")
    )
