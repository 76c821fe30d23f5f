"""Loading small deliveries made up for the test: repeats, corrections, stops and daily runs."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from landfall.operators.dedupe import differing_facts, latest_per_key, valid_copies
from landfall.plans import id_index, id_sketches, jobs, named
from landfall.plans.loader import LoadStopped, _fact_changes, build_activity, load_deliveries, write_facts
from landfall.plans.scratch import checkpoint_root, new_warehouse
from landfall.plans.warehouse import FACT_SCHEMA, LISTING_TASKS
from landfall.schema import EVENT_COLUMNS, REQUIRED_COLUMNS

HEADER = ",".join(EVENT_COLUMNS)
HISTORY, SECOND, THIRD = "history.csv", "events_2025-01-02.csv", "events_2025-01-03.csv"


def _line(event_id: str, day: int, updated: int, user: str = "u1") -> str:
    return f"{event_id},{user},app_open,2025-01-0{day} 10:00:00,,,,ios,b2c,2025-01-0{updated} 11:00:00"


#: delivery_id, path, date, day of delivery, lines. Delivery 3 corrects delivery 2: it moves e2 to another
#: day and no longer has e3.
DELIVERIES = [
    (1, HISTORY, None, 1, [_line("e1", 1, 1), _line("e2", 1, 1)]),
    (2, SECOND, 2, 2, [_line("e2", 2, 2), _line("e3", 2, 2)]),
    (3, SECOND, 2, 4, [_line("e2", 3, 2)]),
    (4, THIRD, 3, 3, [_line("e1", 1, 3, "u2"), _line("e4", 3, 3), "broken line"]),
]
EXPECTED = {
    ("e1", "u2", dt.date(2025, 1, 1), THIRD),
    ("e2", "u1", dt.date(2025, 1, 3), SECOND),
    ("e4", "u1", dt.date(2025, 1, 3), THIRD),
}


@pytest.fixture(scope="module")
def landing(spark) -> jobs.Landing:
    files = [
        (i, path, "daily" if day else "history", day and dt.date(2025, 1, day), dt.datetime(2025, 1, at), HEADER)
        for i, path, day, at, _ in DELIVERIES
    ]
    lines = [(i, n, line) for i, *_, own in DELIVERIES for n, line in enumerate(own, 2)]
    catalog = spark.createDataFrame(
        [], "sku_id string, title string, category string, price_usd string"
    )
    return jobs.Landing(
        spark.createDataFrame(
            files,
            "delivery_id long, source_file string, file_kind string, file_date date, "
            "delivered_at timestamp_ntz, header string",
        ),
        spark.createDataFrame(lines, "delivery_id long, line_no long, line string"),
        catalog,
    )


def _facts(wh) -> set[tuple]:
    rows = wh.read("fct_events").select("event_id", "user_id", "event_date", "source_file").collect()
    assert len(rows) == len({r.event_id for r in rows})
    return {tuple(r) for r in rows}


def _load(wh, landing: jobs.Landing, delivery_id: int, **options):
    chosen = landing.landing_files.where(F.col("delivery_id") == delivery_id)
    return load_deliveries(wh, landing.landing_files, landing.extract_lines, chosen, **options)


def test_a_correction_withdraws_what_its_file_gave_before(spark, landing):
    wh = new_warehouse(spark, "correction")
    for delivery_id in (1, 2, 4):
        _load(wh, landing, delivery_id)
    assert {e for e, *_ in _facts(wh)} == {"e1", "e2", "e3", "e4"}
    _load(wh, landing, 3)
    assert _facts(wh) == EXPECTED
    assert [r.reason for r in wh.read("events_rejected").collect()] == ["malformed_row"]


def test_reversed_and_repeated_loads_give_the_same_facts(spark, landing):
    wh = new_warehouse(spark, "reversed")
    for path in (THIRD, SECOND, HISTORY):
        jobs.load_file(wh, landing, path)
    assert _facts(wh) == EXPECTED
    assert jobs.load_file(wh, landing, SECOND).unchanged == [SECOND]
    assert jobs.load_file(wh, landing, SECOND, force=True).affected_dates == []
    assert _facts(wh) == EXPECTED


def test_a_load_without_a_fact_table_keeps_the_copies_of_other_files(spark, landing):
    wh = new_warehouse(spark, "no-facts")
    with pytest.raises(LoadStopped):
        _load(wh, landing, 1, stop_after="rejects")
    _load(wh, landing, 3)
    assert {r.source_file for r in wh.read("event_copies").collect()} == {HISTORY, SECOND}
    assert {e for e, *_ in _facts(wh)} == {"e1", "e2"}


def test_a_load_reads_only_the_dates_of_its_ids(spark, landing):
    wh = new_warehouse(spark, "dates")
    _load(wh, landing, 1)
    _load(wh, landing, 4)
    build_activity(wh)
    # A file that no reader can open, in a partition that the next load has no id in.
    unreadable = f"{wh.path('fct_events')}/event_date=2025-01-03/part-0.parquet".removeprefix("file:")
    with open(unreadable, "w") as broken:
        broken.write("not a table")
    report = _load(wh, landing, 2)
    assert report.affected_dates == [dt.date(2025, 1, 1), dt.date(2025, 1, 2)]


def test_a_load_rewrites_facts_without_a_copy_of_their_dates(spark, landing):
    """The facts of a date are read and written again; checkpoints would store all of them once more."""
    wh = new_warehouse(spark, "no-copies")
    _load(wh, landing, 1)
    checkpoints = lambda: {p.name for p in Path(checkpoint_root(spark).removeprefix("file:")).glob("rdd-*")}
    before = checkpoints()
    for delivery_id in (2, 3, 4):
        _load(wh, landing, delivery_id)
    assert _facts(wh) == EXPECTED
    assert checkpoints() == before


def test_looking_up_ids_leaves_the_index_in_its_buckets(spark, landing):
    wh = new_warehouse(spark, "buckets")
    jobs.load_paths(wh, landing, F.lit(True))
    ids = spark.createDataFrame([("e2",), ("none",)], "event_id string")
    found = id_index.lookup(wh, ids.hint("shuffle_hash"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    assert {tuple(r) for r in found.collect()} == {
        ("e2", dt.date(2025, 1, 1), HISTORY),
        ("e2", dt.date(2025, 1, 3), SECOND),
    }


@pytest.mark.parametrize("step", ["copies", "facts"])
def test_a_stopped_load_is_finished_by_the_next_one(spark, landing, step):
    wh = new_warehouse(spark, "stopped")
    jobs.load_paths(wh, landing, F.col("source_file") != THIRD)
    with pytest.raises(LoadStopped):
        jobs.load_file(wh, landing, THIRD, stop_after=step)
    jobs.load_file(wh, landing, THIRD)
    assert _facts(wh) == EXPECTED


def test_checks_read_the_stored_tables(spark, landing):
    wh = new_warehouse(spark, "checks")
    jobs.load_paths(wh, landing, F.col("source_file") != THIRD)
    build_activity(wh)
    jobs.load_file(wh, landing, THIRD, refresh=False)
    for table, required in REQUIRED_COLUMNS.items():
        assert set(required) <= set(wh.stored_columns(table))
    checks = {(r.check_name, r.subject): r for r in jobs.stored_table_checks(spark, wh).collect()}
    assert checks["required_columns", "fct_events"].passed
    assert not checks["reconciliation", "app_opens"].passed
    wh.read("user_daily_activity").drop("purchases").write.mode("overwrite").parquet(wh.path("fct_events"))
    checks = {(r.check_name, r.subject): r for r in jobs.stored_table_checks(spark, wh).collect()}
    assert not checks["required_columns", "fct_events"].passed


def test_a_daily_run_for_a_middle_date_and_its_rerun(spark, landing):
    wh = new_warehouse(spark, "daily")
    jobs.load_file(wh, landing, HISTORY)
    build_activity(wh)
    failures = jobs.daily_run(spark, wh, landing, "2025-01-02")
    # No event has a SKU, so the share of unknown ones has no value.
    assert [r.check_name for r in failures] == ["unknown_sku_rate"]
    before = _facts(wh)
    assert jobs.daily_run(spark, wh, landing, "2025-01-02") == failures
    assert wh.read("refresh_summary").count() == 1
    assert _facts(wh) == before


def test_a_date_without_a_file_fails_the_volume_check(spark):
    """Eight days of one made-up file each; the ninth has none."""
    catalog = "sku_id string, title string, category string, price_usd string"
    days = [dt.date(2025, 1, day) for day in range(1, 9)]
    files = [(i, f"events_{d}.csv", "daily", d, dt.datetime(2025, 1, 9), HEADER) for i, d in enumerate(days)]
    lines = [(i, n, _line(f"e{i}-{n}", 1, 1)) for i, _ in enumerate(days) for n in (2, 3)]
    landing = jobs.Landing(
        spark.createDataFrame(
            files,
            "delivery_id long, source_file string, file_kind string, file_date date, "
            "delivered_at timestamp_ntz, header string",
        ),
        spark.createDataFrame(lines, "delivery_id long, line_no long, line string"),
        spark.createDataFrame([], catalog),
    )
    wh = new_warehouse(spark, "missing")
    jobs.load_paths(wh, landing, F.lit(True))
    for until, expected in (("2025-01-08", {"2025-01-08": True}), ("2025-01-09", {"2025-01-08": True, "2025-01-09": False})):
        volume = jobs.warehouse_checks(spark, wh, landing, until)[0]
        assert {r.subject: r.passed for r in volume.collect()} == expected


def test_sketches_follow_the_loaded_deliveries(spark, landing):
    wh = new_warehouse(spark, "test-sketches")
    count = lambda: id_sketches.distinct_ids(wh.read("id_sketches")).first()
    assert id_sketches.refresh(wh) == []
    _load(wh, landing, 1)
    _load(wh, landing, 2)
    assert id_sketches.refresh(wh) == [SECOND, HISTORY] and tuple(count()) == (4, 3)
    _load(wh, landing, 3)
    assert id_sketches.refresh(wh) == [SECOND] and tuple(count()) == (3, 2)
    assert id_sketches.refresh(wh) == []


def test_merged_sketches_are_close_to_the_exact_count(spark):
    ids = spark.range(60_000).select(F.concat(F.lit("e"), F.col("id") % 40_000).alias("event_id"), (F.col("id") % 7).alias("file"))
    sketches = ids.groupBy("file").agg(F.count("event_id").alias("copies"), F.hll_sketch_agg("event_id", 14).alias("ids"))
    found = id_sketches.distinct_ids(sketches).first()
    assert found.copies == 60_000 and abs(found.distinct_ids / 40_000 - 1) < 0.03


def test_differing_facts_are_counted_exactly(spark, small_dir):
    facts = named.fct_events(spark, small_dir).cache()
    one, two = (r.event_id for r in facts.orderBy("event_id").limit(2).collect())
    changed = facts.withColumn("platform", F.when(F.col("event_id") == one, "tv").otherwise(F.col("platform")))
    assert differing_facts(facts, facts.repartition(5)).isEmpty()
    assert differing_facts(facts, changed).count() == 2
    assert differing_facts(facts, changed.where(F.col("event_id") != two)).count() == 3
    assert differing_facts(facts.union(facts.where(F.col("event_id") == two)), facts).count() == 1


def test_writing_facts_computes_them_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(event_id):
        computed.add(1)
        return event_id

    facts = spark.range(200).select(
        F.concat(F.lit("e"), "id").alias("event_id"),
        F.date_add(F.lit(dt.date(2025, 1, 1)), (F.col("id") % 3).cast("int")).alias("event_date"),
    )
    wh = new_warehouse(spark, "facts-once")
    others = {c: F.lit(None) for c in wh.schema("fct_events").fieldNames() if c not in facts.columns}
    write_facts(wh, facts.withColumn("event_id", counted("event_id")).withColumns(others))
    assert computed.value == 200
    for day in (1, 2, 3):
        for file in Path(wh.path("fct_events").removeprefix("file:")).glob(f"event_date=2025-01-0{day}/*.parquet"):
            ids = [row.event_id for row in spark.read.parquet(str(file)).collect()]
            assert ids == sorted(ids)


def test_changes_of_facts_are_found_in_one_shuffle(spark):
    # Facts and copies made up for the test: each has an id, a user, a file and the day of its last update.
    def rows(*values):
        data = [(i, user, path, dt.datetime(2025, 1, day)) for i, user, path, day in values]
        some = spark.createDataFrame(data, "event_id string, user_id string, source_file string, updated_at timestamp_ntz")
        absent = [f.name for f in FACT_SCHEMA if f.name not in some.columns]
        return some.select("*", *[F.lit(None).cast(FACT_SCHEMA[c].dataType).alias(c) for c in absent])

    before = rows(("same", "u1", "a", 5), ("beaten", "u1", "a", 1), ("back", "u1", "b", 5), ("gone", "u1", "b", 5))
    loaded = rows(("same", "u2", "b", 4), ("beaten", "u2", "b", 2), ("new", "u2", "b", 1))
    elsewhere = rows(("back", "u3", "c", 1))
    changes = _fact_changes(before, F.col("source_file") == "b", [loaded, elsewhere])
    found = {tuple(r) for r in changes.select("event_id", "old.user_id", "new.user_id").collect()}
    assert found == {("beaten", "u1", "u2"), ("back", "u1", "u3"), ("gone", "u1", None), ("new", None, "u2")}
    plan = changes._jdf.queryExecution().sparkPlan().toString()
    prepared = changes._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and prepared.count("Exchange hashpartitioning") == 1


def test_a_fact_left_in_two_dates_is_put_right(spark, landing):
    wh = new_warehouse(spark, "half-written")
    for delivery_id in (1, 2):
        _load(wh, landing, delivery_id)
    with pytest.raises(LoadStopped):
        _load(wh, landing, 3, stop_after="rejects")
    # As if the load had stopped between two dates: e2 has reached its new date and is still in the old one.
    moved = latest_per_key(valid_copies(wh.read_partitions("event_copies", [SECOND])))
    wh.replace_partitions("fct_events", moved, {"2025-01-03"})
    for delivery_id in (3, 4):
        _load(wh, landing, delivery_id)
    assert _facts(wh) == EXPECTED


def test_directories_of_a_table_are_listed_in_few_tasks(spark):
    new_warehouse(spark, "listing")
    assert int(spark.conf.get(LISTING_TASKS)) <= 2 * spark.sparkContext.defaultParallelism
