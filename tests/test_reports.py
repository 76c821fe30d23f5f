"""Reports built from facts and deliveries, and parsing that must not depend on settings or length."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from landfall.functions.csv_fields import csv_fields
from landfall.functions.hashing import row_hash
from landfall.operators.activity import revenue_by_product, segment_totals, user_first_seen
from landfall.plans import named
from landfall.plans.as_scheduled import stage
from landfall.plans.scratch import new_warehouse


def test_long_and_unclosed_quotes(spark):
    # Made-up lines: one field with 5,000 doubled quotes, and one whose quote never closes.
    lines = spark.createDataFrame([('a,"' + '""' * 5000 + '",b',), ('a,"b,c',)], "line string")
    long, unclosed = (r[0] for r in lines.select(csv_fields(F.col("line"))).collect())
    assert long == ["a", '"' * 5000, "b"]
    assert unclosed == ["a", '"b', "c"]


def test_row_hash_ignores_the_session_time_zone(spark):
    gap = spark.createDataFrame([("2025-03-09 02:30:00",)], "event_ts string")
    gap = gap.select(F.col("event_ts").cast("timestamp_ntz").alias("event_ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    hashes = set()
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            hashes.add(gap.select(row_hash(["event_ts"])).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(hashes) == 1


def test_revenue_and_first_seen_agree_with_daily_activity(spark, small_dir):
    facts = named.fct_events(spark, small_dir).cache()
    revenue = revenue_by_product(facts, spark.read.parquet(f"{small_dir}/product_catalog.parquet"))
    assert revenue.count() == revenue.select("sku_id", "activity_date").distinct().count()
    purchases = facts.where("event_type = 'purchase'")
    expected = purchases.agg(F.count("*"), F.sum("price_usd")).first()
    assert revenue.agg(F.sum("purchases"), F.sum("purchase_revenue_usd")).first() == expected
    users = user_first_seen(facts)
    activity = named.user_daily_activity(spark, small_dir).groupBy("user_id")
    first = activity.agg(F.min("activity_date").alias("first_date"))
    assert users.select("user_id", "first_date").exceptAll(first).isEmpty()
    facts.unpersist()


def test_segments_and_their_subtotals(spark):
    day, other = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    rows = [
        (day, "u1", "ios", "b2c", "purchase", 2),
        (day, "u1", "web", "b2c", "purchase", 3),
        (day, "u1", "web", "b2c", "purchase", None),
        (day, "u2", None, "b2b", "gift_send", 9),
        (day, "u2", "web", None, "app_open", None),
        (other, "u3", None, None, "app_open", None),
    ]
    columns = "event_date date, user_id string, platform string, user_type string, event_type string, price_usd decimal(18,2)"
    facts = spark.createDataFrame([(*r[:5], r[5] and Decimal(r[5])) for r in rows], columns)
    expected: dict = {}
    for date, user, platform, user_type, event, price in rows:
        for all_platforms in (True, False):
            for all_types in (True, False):
                key = (date, all_platforms, None if all_platforms else platform, all_types, None if all_types else user_type)
                users, events, purchases, revenue = expected.get(key, (set(), 0, 0, 0))
                bought = event == "purchase"
                expected[key] = (users | {user}, events + 1, purchases + bought, revenue + (price or 0) * bought)
    found = [tuple(r) for r in segment_totals(facts).collect()]
    assert len(found) == len(expected)
    assert {r[:5]: r[5:] for r in found} == {k: (len(v[0]), *v[1:]) for k, v in expected.items()}
    assert segment_totals(facts.limit(0)).isEmpty()


def test_a_retry_replaces_what_its_run_staged(spark):
    wh = new_warehouse(spark, "test-staging")
    rows = lambda *ids: spark.createDataFrame([(i,) for i in ids], "event_id string")
    stage(wh, rows("a", "b"), "2025-01-01")
    stage(wh, rows("z"), "2025-01-02")
    again = stage(wh, rows("a", "c"), "2025-01-01")
    assert sorted(r[0] for r in again.collect()) == ["a", "c"]


def test_a_dated_scan_reads_only_its_deliveries(spark, small_dir):
    day = dt.date(2025, 3, 1)
    scan = named.dated_extract_scan(spark, small_dir, day)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*(In|EqualTo)\(delivery_id", plan)
    every = named.conform_columns(spark, small_dir)
    files = spark.read.parquet(f"{small_dir}/landing_files.parquet").where(F.col("file_date") == F.lit(day))
    expected = every.join(files, ["delivery_id"], "left_semi").select(*scan.columns)
    assert scan.exceptAll(expected).isEmpty() and expected.exceptAll(scan).isEmpty() and not scan.isEmpty()
    assert named.dated_extract_scan(spark, small_dir, dt.date(1999, 1, 1)).isEmpty()
