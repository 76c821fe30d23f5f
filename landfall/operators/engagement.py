"""How users come back, what they buy after looking at it, and who came through a gift.

A few accounts make a large share of all events, so every function first sums a user's rows, or joins them
where Spark can split a skewed key. What is left of one user then grows with the calendar, not with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.schema import MONEY_SUM

SESSION_PAUSE_MINUTES = 30


def _purchase_sums() -> list:
    is_purchase = F.col("event_type") == "purchase"
    revenue = F.sum(F.when(is_purchase, F.col("price_usd")))
    return [
        F.count_if(is_purchase).alias("purchases"),
        F.coalesce(revenue, F.lit(0)).cast(MONEY_SUM).alias("purchase_revenue_usd"),
    ]


def user_sessions(facts: DataFrame, pause_minutes: int = SESSION_PAUSE_MINUTES) -> DataFrame:
    """One row per session: a user's events with no pause longer than ``pause_minutes``.

    Events in one slot as long as the pause always share a session. So slots are summed first, and only
    their first and last times are compared.
    """
    slots = facts.groupBy("user_id", F.window("event_ts", f"{pause_minutes} minutes").alias("slot")).agg(
        F.min("event_ts").alias("first"),
        F.max("event_ts").alias("last"),
        F.count(F.lit(1)).alias("events"),
        *_purchase_sums(),
    )
    by_time = Window.partitionBy("user_id").orderBy("first")
    resumed = F.lag("last").over(by_time) + F.make_dt_interval(mins=F.lit(pause_minutes)) >= F.col("first")
    starts = slots.withColumn("starts", F.when(resumed, 0).otherwise(1))
    numbered = starts.withColumn("session", F.sum("starts").over(by_time))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
        F.sum("purchase_revenue_usd").cast(MONEY_SUM).alias("purchase_revenue_usd"),
    ).drop("session")


def retention_cohorts(activity: DataFrame) -> DataFrame:
    """Per first activity date and days since: how many of that date's new users were active again."""
    dated = activity.select(
        "user_id",
        "activity_date",
        F.min("activity_date").over(Window.partitionBy("user_id")).alias("cohort_date"),
    )
    days_since = F.date_diff("activity_date", "cohort_date").alias("days_since")
    counts = dated.groupBy("cohort_date", days_since).agg(F.count(F.lit(1)).alias("active_users"))
    # Everyone is active on their first date, so its count is the size of the cohort.
    size = F.max(F.when(F.col("days_since") == 0, F.col("active_users")))
    sized = counts.withColumn("cohort_users", size.over(Window.partitionBy("cohort_date")))
    return sized.select(
        "cohort_date",
        "days_since",
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def rolling_active_users(activity: DataFrame) -> DataFrame:
    """Exact distinct users on each calendar date and in the 7 and 30 days ending with it.

    A user counts in a window from an active date until the window has passed it or the next active date
    takes over. These periods never overlap, so summing their starts and ends by date counts every user once.
    The last windows run over dates: one row each, however many users there are.
    """
    windows = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}
    following = F.lead("activity_date").over(Window.partitionBy("user_id").orderBy("activity_date"))
    periods = activity.select("activity_date", following.alias("following"))
    start = F.struct(
        F.col("activity_date").alias("date"), F.lit(True).alias("active"), *[F.lit(1).alias(w) for w in windows]
    )
    ends = [
        F.struct(
            F.least(F.date_add("activity_date", days), "following").alias("date"),
            F.lit(False).alias("active"),
            *[F.lit(-1 if w == ended else 0).alias(w) for w in windows],
        )
        for ended, days in windows.items()
    ]
    changes = periods.select(F.inline(F.array(start, *ends))).groupBy("date").agg(
        F.max("active").alias("active"), *[F.sum(w).alias(w) for w in windows]
    )
    by_date = Window.orderBy("date")
    running = changes.select(
        "date",
        F.lead("date").over(by_date).alias("next_date"),
        F.max(F.when(F.col("active"), F.col("date"))).over(Window.partitionBy()).alias("last_date"),
        *[F.sum(w).over(by_date).alias(w) for w in windows],
    ).where(F.col("date") <= F.col("last_date"))
    last = F.least(F.date_sub("next_date", 1), "last_date")
    return running.select(F.explode(F.sequence("date", last)).alias("activity_date"), *windows)


def product_funnel(facts: DataFrame) -> DataFrame:
    """Per SKU: users who viewed it, then put it in the cart, then bought it, and all its buyers.

    Only the first view, the first cart event from then on and the last purchase of a user matter.
    """
    pair = ["sku_id", "user_id"]
    steps = facts.where(F.col("sku_id").isNotNull())

    def times(event_type: str, name: str, pick) -> DataFrame:
        return steps.where(F.col("event_type") == event_type).groupBy(pair).agg(pick("event_ts").alias(name))

    views = times("product_view", "viewed", F.min)
    carts = steps.where(F.col("event_type") == "add_to_cart").select(*pair, F.col("event_ts").alias("at"))
    carted = (
        carts.join(views, pair, "left")
        .groupBy(pair)
        .agg(F.min(F.when(F.col("at") >= F.col("viewed"), F.col("at"))).alias("carted"))
    )
    users = views.join(carted, pair, "full").join(times("purchase", "bought", F.max), pair, "full")
    return users.groupBy("sku_id").agg(
        F.count("viewed").alias("viewers"),
        F.count("carted").alias("carted"),
        F.count_if(F.col("bought") >= F.col("carted")).alias("purchased"),
        F.count("bought").alias("buyers"),
    )


def gift_acquisition(facts: DataFrame) -> DataFrame:
    """Recipients whose first gift came before any event of their own, with what they bought since."""
    gifts = (
        facts.where((F.col("event_type") == "gift_send") & F.col("recipient_id").isNotNull())
        .groupBy("recipient_id")
        .agg(F.min(F.struct("event_ts", "event_id", "user_id")).alias("gift"))
    )
    own = facts.groupBy(F.col("user_id").alias("recipient_id")).agg(
        F.min("event_ts").alias("first_activity_at"), *_purchase_sums()
    )
    new = F.col("first_activity_at").isNull() | (F.col("first_activity_at") > F.col("gift.event_ts"))
    return gifts.join(own, "recipient_id", "left").where(new).select(
        "recipient_id",
        F.col("gift.event_ts").alias("first_gift_at"),
        F.col("gift.user_id").alias("sender_id"),
        "first_activity_at",
        F.coalesce("purchases", F.lit(0)).alias("purchases"),
        F.coalesce("purchase_revenue_usd", F.lit(0)).cast(MONEY_SUM).alias("purchase_revenue_usd"),
    )
