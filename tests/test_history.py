"""The history of facts against facts computed anew for single moments, and the reports built on it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landfall.operators.dedupe import fct_events
from landfall.operators.history import activity_restatements, append_overcount, held_deliveries
from landfall.operators.validate import validate_events
from landfall.plans import named
from landfall.schema import FACT_COLUMNS
from landfall.sources import tables
from landfall.sources.landing import accepted_deliveries, conform_columns, current_deliveries


@pytest.fixture(scope="module")
def history(spark, small_dir):
    return named.fact_history(spark, small_dir).cache()


def test_history_gives_the_facts_of_any_moment(spark, small_dir, history):
    files = tables.landing_files(spark, small_dir)
    times = [r[0] for r in files.select("delivered_at").distinct().orderBy("delivered_at").collect()]
    for moment in (times[0], times[len(times) // 2], times[-1]):
        landed = accepted_deliveries(files.where(F.col("delivered_at") <= moment)).drop("header_names")
        copies = conform_columns(current_deliveries(landed), tables.extract_lines(spark, small_dir))
        expected = fct_events(validate_events(copies)).select(*FACT_COLUMNS)
        held = history.where(
            (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
        ).select(*FACT_COLUMNS)
        assert held.exceptAll(expected).isEmpty() and expected.exceptAll(held).isEmpty()
    assert history.where("valid_to <= valid_from").isEmpty()
    assert history.count() > history.select("event_id").distinct().count()


def test_restatements_add_up_to_the_figures_of_every_day(history):
    rows = history.select("event_date", "event_type", "price_usd", "valid_from", "valid_to").collect()
    found = activity_restatements(history).collect()
    days = sorted({r.known_on for r in found})
    for day in (days[0], days[len(days) // 2], days[-1]):
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        expected: dict = {}
        for r in rows:
            if r.valid_from < end and (r.valid_to is None or r.valid_to >= end):
                bought = r.event_type == "purchase"
                events, revenue = expected.get(r.event_date, (0, 0))
                expected[r.event_date] = (events + 1, revenue + (r.price_usd if bought else 0))
        sums: dict = {}
        for r in found:
            if r.known_on <= day:
                events, revenue = sums.get(r.activity_date, (0, 0))
                sums[r.activity_date] = (events + r.events_change, revenue + r.revenue_change_usd)
        assert {d: s for d, s in sums.items() if s != (0, 0)} == expected


def test_only_the_last_of_deliveries_landing_together_was_held(spark):
    at = dt.datetime(2025, 1, 1)
    files = spark.createDataFrame(
        [(1, "a", at, "event_id"), (2, "a", at, "event_id"), (3, "a", at + dt.timedelta(1), "broken")],
        "delivery_id long, source_file string, delivered_at timestamp_ntz, header string",
    )
    assert [tuple(r) for r in held_deliveries(files).collect()] == [(2, at, None)]


def test_every_request_appends_its_delivery_again(spark):
    day = dt.datetime(2025, 1, 1, 12)
    copies = spark.sql("SELECT * FROM VALUES (1, 'purchase', 2.50, null), (1, 'app_open', null, null), "
                       "(1, 'purchase', 9.00, 'malformed_row'), (2, 'app_open', null, null) "
                       "AS t(delivery_id, event_type, price_usd, reason)").withColumn(
        "event_ts", F.lit(day).cast("timestamp_ntz"))
    outcomes = spark.createDataFrame(
        [(1, "loaded"), (1, "unchanged"), (2, "refused"), (None, "not_found")], "delivery_id int, outcome string"
    )
    facts = copies.where("delivery_id = 1 AND reason IS NULL")
    row = append_overcount(copies, outcomes, facts).first().asDict()
    assert [int(row[c]) for c in ("appended_events", "events", "appended_purchases", "purchases")] == [4, 2, 2, 1]
    assert (float(row["appended_revenue_usd"]), float(row["purchase_revenue_usd"])) == (5.0, 2.5)
