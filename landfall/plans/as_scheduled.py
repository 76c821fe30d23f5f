"""The reviewed daily schedule as written, for comparison with the loader.

It stages one dated extract, appends it to the facts by position with no dedupe, and rebuilds a
narrow activity table (purchases, gift sends, revenue) from every appended row. Resent and
corrected events are therefore counted again, and drifting column order puts values in the wrong
columns; the loader avoids both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.plans.warehouse import Warehouse
from landfall.schema import CONTRACT_COLUMNS, FACT_COLUMNS, MONEY, MONEY_SUM

_TYPES = {"event_ts": "timestamp_ntz", "updated_at": "timestamp_ntz", "price_usd": MONEY}


def stage(wh: Warehouse, extract: DataFrame, run: str) -> DataFrame:
    """Writes an extract to the staging folder of one run and reads it back.

    A retry replaces what the run staged before. Runs have folders of their own, so they can overlap.
    """
    path = f"{wh.path('staging')}/{run}"
    extract.write.mode("overwrite").parquet(path)
    return wh.spark.read.schema(extract.schema).parquet(path)


def blind_append(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged rows appended by position onto the ten contract columns, without any dedupe."""
    values = [c for c in staged.columns if c not in ("source_file", "line_no")]
    positional = []
    for i, target in enumerate(CONTRACT_COLUMNS):
        value = F.col(values[i]) if i < len(values) else F.lit(None)
        positional.append(value.cast("string").try_cast(_TYPES.get(target, "string")).alias(target))
    appended = staged.select(*positional, "source_file").withColumn(
        "event_date", F.to_date("event_ts")
    )
    return facts.select(*FACT_COLUMNS).unionByName(appended.select(*FACT_COLUMNS))


def narrow_activity(facts: DataFrame) -> DataFrame:
    """Purchases, gift sends and revenue per user and event date, over every row."""
    revenue = F.sum(F.when(F.col("event_type") == "purchase", F.col("price_usd")).otherwise(0))
    return facts.groupBy("user_id", F.to_date("event_ts").alias("activity_date")).agg(
        F.count_if(F.col("event_type") == "purchase").cast("bigint").alias("purchases"),
        F.count_if(F.col("event_type") == "gift_send").cast("bigint").alias("gift_sends"),
        revenue.cast(MONEY_SUM).alias("purchase_revenue_usd"),
    )


def daily_append(facts: DataFrame, staged: DataFrame) -> DataFrame:
    return narrow_activity(blind_append(facts, staged))
