"""Loading a folder of CSV files made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landfall.plans import jobs
from landfall.plans.scratch import new_warehouse
from landfall.schema import EVENT_COLUMNS

ROW = {
    "user_id": "u1", "event_type": "purchase", "timestamp": "2025-01-02 10:00:00", "sku_id": "SKU001",
    "price_usd": "5", "recipient_id": "", "platform": "ios", "user_type": "b2c", "updated_at": "2025-01-02 11:00:00",
}


def _file(columns: list[str], rows: list[dict], junk: tuple[str, ...] = ()) -> str:
    lines = [",".join(columns), *(",".join(row.get(c, "x") for c in columns) for row in rows), *junk]
    return "\n".join(lines) + "\n"


@pytest.fixture
def folder(tmp_path):
    files = {
        "history+old events.csv": _file(EVENT_COLUMNS, [{**ROW, "event_id": f"h{i}"} for i in range(5)]),
        "daily/events_2025-01-02.csv": _file(
            ["extra", *EVENT_COLUMNS[::-1]],
            [{**ROW, "event_id": "h1", "price_usd": "7", "updated_at": "2025-01-03 00:00:00"}, {**ROW, "event_id": "d1"}],
            ('"open quote,1,2', ""),
        ),
        "daily/events_2025-01-03.csv": _file([c for c in EVENT_COLUMNS if c != "event_id"], [ROW]),
        "daily/events_2025-01-04.csv": _file(EVENT_COLUMNS, []),
        "daily/events_2025-01-05.csv": "",
        "notes.txt": "not an extract",
    }
    for path, text in files.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(text)
    return str(tmp_path)


def test_a_folder_and_then_one_file_by_its_path(spark, folder):
    wh = new_warehouse(spark, "csv")
    landing = jobs.csv_landing(spark, folder)
    report = jobs.load_paths(wh, landing, F.col("file_kind") == "history")
    assert report.loaded == ["history+old events.csv"]
    path = "daily/events_2025-01-02.csv"
    assert jobs.load_file(wh, jobs.csv_landing(spark, folder, path), path).loaded == [path]
    assert jobs.load_file(wh, jobs.csv_landing(spark, folder, path), path).unchanged == [path]
    rest = jobs.load_paths(wh, jobs.csv_landing(spark, folder), F.lit(True))
    assert rest.refused == ["daily/events_2025-01-03.csv"] and rest.loaded == ["daily/events_2025-01-04.csv"]
    facts = {r.event_id: (float(r.price_usd), r.source_file) for r in wh.read("fct_events").collect()}
    assert set(facts) == {"h0", "h1", "h2", "h3", "h4", "d1"}
    assert facts["h1"] == (7.0, path)
    assert facts["h0"] == (5.0, "history+old events.csv")
    rejects = wh.read("events_rejected").collect()
    assert [(r.source_file, r.line_no) for r in rejects] == [(path, 4)]
    assert wh.read("fct_events").select("event_date").distinct().collect() == [(dt.date(2025, 1, 2),)]
