"""Alerts, deliveries taken and total order on small rows made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from landfall.plans.ordering import numbered
from landfall.plans.requests import deliveries_taken, file_alerts

DAY = lambda day, hour=0: dt.datetime(2025, 1, day, hour)


def _tables(spark):
    files = [
        (1, "a", DAY(2), "event_id,user_id"),
        (2, "a", DAY(2), "event_id,user_id"),  # empty, and taken before delivery 1
        (3, "a", DAY(5), "user_id"),  # refused
        (4, "a", DAY(6), "event_id"),
        (5, "b", DAY(3), "event_id"),
    ]
    requests = [
        (1, DAY(1), "a", "schedule"),  # nothing landed yet
        (2, DAY(2), "a", "schedule"),  # lands at that very time
        (3, DAY(5, 1), "a", "schedule"),
        (4, DAY(6), "a", "schedule"),
        (5, DAY(1), "a", "retry"),
        (6, DAY(4), "b", "schedule"),
        (7, DAY(9), "c", "schedule"),
    ]
    lines = [(1, 2, "x,y"), (2, 2, ""), (3, 2, "y"), (4, 2, "x"), (5, 2, "x")]
    return (
        spark.createDataFrame(files, "delivery_id long, source_file string, delivered_at timestamp_ntz, header string"),
        spark.createDataFrame(lines, "delivery_id long, line_no long, line string"),
        spark.createDataFrame(
            requests, "request_id long, requested_at timestamp_ntz, source_file string, trigger_kind string"
        ),
    )


def test_each_request_takes_the_latest_delivery_so_far(spark):
    files, _, requests = _tables(spark)
    taken = {r.request_id: r.delivery_id for r in deliveries_taken(files, requests).collect()}
    assert taken == {1: None, 2: 2, 3: 3, 4: 4, 5: None, 6: 5, 7: None}


def test_alerts_name_the_problem_and_when_it_was_put_right(spark):
    found = {r.request_id: (r.problem, r.resolved_at) for r in file_alerts(*_tables(spark)).collect()}
    assert found == {
        1: ("missing", DAY(2)),
        2: ("empty", DAY(6)),
        3: ("refused", DAY(6)),
        7: ("missing", None),
    }


def test_places_follow_the_order_across_partitions(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 500).alias("key"), F.lit("own").alias("start")).repartition(9)
    found = numbered(rows, "key").collect()
    assert [r["key"] for r in sorted(found, key=lambda r: r.place)] == sorted(list(range(500)) * 2)
    assert sorted(r.place for r in found) == list(range(1000))
    assert numbered(rows.limit(0), "key").collect() == []
