"""Named jobs over a data directory holding the landing tables, each ``(spark, data_dir) -> DataFrame``.

These are the entry points a scheduler or notebook calls. Jobs that need warehouse state create a
fresh warehouse under the session's checkpoint directory and return a DataFrame that reads the
tables they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import (
    accounting,
    activity,
    catalog,
    dedupe,
    engagement,
    history,
    profiles,
    quality,
    rule_impact,
    validate,
)
from landfall.operators.volume import delivery_lag
from landfall.operators.volume import trailing_volume as trailing_volume_of
from landfall.plans import derive, id_sketches, jobs
from landfall.plans.loader import build_activity, load_deliveries, write_facts
from landfall.plans.ordering import numbered
from landfall.plans.scratch import new_warehouse
from landfall.schema import ACTIVITY_COLUMNS, FACT_COLUMNS
from landfall.sources import landing as src
from landfall.sources import tables
from landfall.sources.catalog import catalog_scan as parse_catalog


def _last_daily_date(spark: SparkSession, data_dir: str) -> dt.date | None:
    files = tables.landing_files(spark, data_dir)
    return files.where(F.col("file_kind") == "daily").agg(F.max("file_date")).collect()[0][0]


# Sources and scalar parsing -------------------------------------------------------------------


def validate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.validate_headers(tables.landing_files(spark, data_dir))


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.conformed(spark, data_dir)


def csv_scan_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.csv_scan_by_name(
        tables.landing_files(spark, data_dir), tables.extract_lines(spark, data_dir)
    )


def landing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.landing_scan(derive.current(spark, data_dir), tables.extract_lines(spark, data_dir))


def dated_extract_scan(spark: SparkSession, data_dir: str, file_date=None) -> DataFrame:
    """Bound lines of one extract date; by default the latest daily date in the listing."""
    day = file_date or _last_daily_date(spark, data_dir)
    return src.dated_extract_scan(
        tables.landing_files(spark, data_dir), tables.extract_lines(spark, data_dir), day
    )


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_catalog(tables.product_catalog(spark, data_dir))


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.normalize_timestamps(derive.conformed(spark, data_dir))


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.normalize_prices(derive.conformed(spark, data_dir))


def canonical_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.canonical_labels(derive.conformed(spark, data_dir))


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.copies(spark, data_dir)


def domain_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.domain_flags(derive.copies(spark, data_dir))


def extract_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.extract_dates(tables.landing_files(spark, data_dir))


# Facts, rejects and activity --------------------------------------------------------------------


def _stored(spark: SparkSession, table: str, rows: DataFrame, partition: str) -> DataFrame:
    """Write ``rows`` as a partitioned table of a new warehouse and read the table back."""
    wh = new_warehouse(spark, table)
    wh.overwrite(table, rows.hint("rebalance", F.col(partition)))
    return wh.read(table).select(*rows.columns)


def fct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the newest valid copy of each event id, partitioned by event date."""
    wh = new_warehouse(spark, "facts")
    write_facts(wh, derive.facts(spark, data_dir))
    return wh.read("fct_events").select(*FACT_COLUMNS)


def events_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every refused copy with its reason and origin."""
    return _stored(spark, "events_rejected", derive.rejected(spark, data_dir), "source_file")


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write activity per user and day, partitioned by activity date."""
    return _stored(spark, "user_daily_activity", derive.activity(spark, data_dir), "activity_date")


def daily_purchase_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_purchase_activity(derive.facts(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_totals(derive.activity(spark, data_dir))


def field_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.field_rule_flags(derive.facts(spark, data_dir))


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.row_hashes(derive.facts(spark, data_dir))


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.table_fingerprint(derive.facts(spark, data_dir))


# Reports ----------------------------------------------------------------------------------------


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.reject_summary(derive.rejected(spark, data_dir))


def issue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    copies = derive.copies(spark, data_dir)
    return profiles.issue_profile(
        copies, dedupe.fct_events(copies), tables.product_catalog(spark, data_dir)
    )


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.duplicate_profile(derive.copies(spark, data_dir))


def unknown_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.unknown_skus(derive.facts(spark, data_dir), tables.product_catalog(spark, data_dir))


def catalog_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_price_drift(
        derive.facts(spark, data_dir), parse_catalog(tables.product_catalog(spark, data_dir))
    )


def trailing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return trailing_volume_of(derive.current(spark, data_dir), derive.conformed(spark, data_dir))


def reject_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How facts and revenue would change without each reject rule."""
    return rule_impact.reject_rule_impact(derive.conformed(spark, data_dir))


def correction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    copies = derive.copies(spark, data_dir)
    return profiles.correction_changes(copies, dedupe.fct_events(copies))


def user_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_attribute_conflicts(derive.facts(spark, data_dir))


def timestamp_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.timestamp_format_profile(derive.conformed(spark, data_dir))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.lateness_profile(derive.copies(spark, data_dir), derive.current(spark, data_dir))


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_duplicate_rate(derive.conformed(spark, data_dir))


def source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounting.source_ids(derive.conformed(spark, data_dir))


def landed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    copies = derive.copies(spark, data_dir)
    return accounting.landed_ids(dedupe.fct_events(copies), dedupe.events_rejected(copies))


def missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounting.missing_ids(source_ids(spark, data_dir), landed_ids(spark, data_dir))


def offender_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    copies = derive.copies(spark, data_dir)
    return accounting.offender_sample(
        source_ids(spark, data_dir), dedupe.fct_events(copies), dedupe.events_rejected(copies)
    )


def accounting_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    copies = derive.copies(spark, data_dir)
    return accounting.accounting_by_file(
        derive.current(spark, data_dir), copies, dedupe.fct_events(copies)
    )


def kept_and_rejected_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    copies = derive.copies(spark, data_dir)
    return accounting.kept_and_rejected_ids(dedupe.fct_events(copies), copies)


def affected_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    from landfall.operators.incremental import affected_dates as compute

    return compute(derive.copies(spark, data_dir), derive.current(spark, data_dir))


# Checks over derived tables -----------------------------------------------------------------------


def check_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_volume(trailing_volume(spark, data_dir))


def check_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    copies = derive.copies(spark, data_dir)
    facts = dedupe.fct_events(copies)
    unknown = catalog.unknown_skus(facts, tables.product_catalog(spark, data_dir))
    return quality.check_rates(copies, derive.current(spark, data_dir), facts, unknown)


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_allowed_values(derive.copies(spark, data_dir))


def _stored_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checks of stored tables, after everything is loaded and activity is built."""
    wh = new_warehouse(spark, "stored-checks")
    jobs.full_load(wh, jobs.landing_tables(spark, data_dir))
    build_activity(wh)
    return jobs.stored_table_checks(spark, wh)


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_table_checks(spark, data_dir).where("check_name = 'required_columns'")


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique_key(derive.facts(spark, data_dir))


def check_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accounting(missing_ids(spark, data_dir))


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_grain(derive.activity(spark, data_dir))


def check_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_table_checks(spark, data_dir).where("check_name = 'reconciliation'")


# Warehouse jobs -----------------------------------------------------------------------------------


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "full-load")
    jobs.full_load(wh, jobs.landing_tables(spark, data_dir))
    return wh.read("fct_events").select(*FACT_COLUMNS)


def event_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "event-copies")
    jobs.full_load(wh, jobs.landing_tables(spark, data_dir))
    return wh.read("event_copies").select(*validate_events(spark, data_dir).columns)


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a full load: per path the delivery loaded and its status, counts and digest."""
    wh = new_warehouse(spark, "ledger")
    jobs.full_load(wh, jobs.landing_tables(spark, data_dir))
    from landfall.plans.loader import ledger_outcomes

    return ledger_outcomes(wh.read("load_ledger"))


def load_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all current paths but the last daily one, then that path alone."""
    landing = jobs.landing_tables(spark, data_dir)
    last = (
        landing.current.where(F.col("file_kind") == "daily")
        .agg(F.max("source_file"))
        .collect()[0][0]
    )
    wh = new_warehouse(spark, "load-file")
    jobs.load_paths(wh, landing, F.col("source_file") != F.lit(last))
    jobs.load_file(wh, landing, last)
    return wh.read("fct_events").select(*FACT_COLUMNS)


def _late_window(spark: SparkSession, data_dir: str, days: int = 10):
    last = _last_daily_date(spark, data_dir)
    return last - dt.timedelta(days=days)


def _upsert_scenario(spark: SparkSession, data_dir: str, with_activity: bool):
    """Load all but the last eleven days' daily paths, then upsert those paths one at a time in
    source_file order, and then each of them once more, past the ledger's skip."""
    landing = jobs.landing_tables(spark, data_dir)
    since = _late_window(spark, data_dir)
    late = (F.col("file_kind") == "daily") & (F.col("file_date") >= F.lit(since))
    wh = new_warehouse(spark, "upsert")
    jobs.load_paths(wh, landing, ~F.coalesce(late, F.lit(False)))
    if with_activity:
        build_activity(wh)
    paths = [r.source_file for r in landing.current.where(late).orderBy("source_file").collect()]
    for path in paths:
        jobs.load_file(wh, landing, path)
    for path in paths:
        jobs.load_file(wh, landing, path, force=True)
    return wh


def incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _upsert_scenario(spark, data_dir, with_activity=False)
    return wh.read("fct_events").select(*FACT_COLUMNS)


def late_data_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _upsert_scenario(spark, data_dir, with_activity=True)
    return wh.read("user_daily_activity").select(*ACTIVITY_COLUMNS)


def refresh_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    incremental = late_data_refresh(spark, data_dir)
    full = derive.activity(spark, data_dir)
    return (
        incremental.exceptAll(full).select(F.lit("incremental").alias("side"), "*")
        .unionByName(full.exceptAll(incremental).select(F.lit("full").alias("side"), "*"))
    )


def partitioned_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts by event_date, then count rows per date directory read back."""
    wh = new_warehouse(spark, "layout")
    jobs.full_load(wh, jobs.landing_tables(spark, data_dir))
    return wh.read("fct_events").groupBy("event_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count")
    )


def replace_file_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each path at its earliest accepted delivery, then reload redelivered paths at their
    current delivery."""
    landing = jobs.landing_tables(spark, data_dir)
    headers = src.validate_headers(landing.landing_files).where("accepted").select("delivery_id")
    accepted = landing.landing_files.join(headers, "delivery_id", "left_semi")
    from pyspark.sql import Window

    earliest = Window.partitionBy("source_file").orderBy("delivered_at", "delivery_id")
    first = accepted.withColumn("_r", F.row_number().over(earliest)).where("_r = 1").drop("_r")
    wh = new_warehouse(spark, "replace")
    load_deliveries(wh, landing.landing_files, landing.extract_lines, first)
    build_activity(wh)
    replaced = landing.current.join(first.select("delivery_id"), "delivery_id", "left_anti")
    load_deliveries(wh, landing.landing_files, landing.extract_lines, replaced)
    return wh.read("fct_events").select(*FACT_COLUMNS)


def backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables loaded through ten days before the last file date plus one in-range file, then a
    backfill of the last ten days in one job (the already loaded file is skipped as unchanged)."""
    landing = jobs.landing_tables(spark, data_dir)
    end = _last_daily_date(spark, data_dir)
    start = end - dt.timedelta(days=9)
    wh = new_warehouse(spark, "backfill")
    before = (F.col("file_kind") == "history") | (F.col("file_date") < F.lit(start))
    first_in_range = (
        landing.current.where((F.col("file_kind") == "daily") & (F.col("file_date") >= F.lit(start)))
        .agg(F.min("source_file"))
        .collect()[0][0]
    )
    jobs.load_paths(wh, landing, before | (F.col("source_file") == F.lit(first_in_range)))
    build_activity(wh)
    jobs.backfill_range(wh, landing, start, end)
    return wh.read("fct_events").select(*FACT_COLUMNS)


def daily_run(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Tables loaded with history and daily paths before the date, then the run for the date
    (by default the last file date in the listing)."""
    landing = jobs.landing_tables(spark, data_dir)
    day = run_date or _last_daily_date(spark, data_dir)
    wh = new_warehouse(spark, "daily")
    jobs.load_paths(
        wh, landing, (F.col("file_kind") == "history") | (F.col("file_date") < F.lit(day))
    )
    build_activity(wh)
    jobs.daily_run(spark, wh, landing, day)
    return wh.read("user_daily_activity").select(*ACTIVITY_COLUMNS)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = jobs.landing_tables(spark, data_dir)
    wh = new_warehouse(spark, "gate")
    jobs.full_load(wh, landing)
    build_activity(wh)
    checks = jobs.quality_gate(spark, wh, landing)
    jobs.report_failures(checks)
    return checks


def build_and_check(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = jobs.landing_tables(spark, data_dir)
    wh = new_warehouse(spark, "build")
    jobs.full_load(wh, landing)
    checks, _ = jobs.build_and_check(spark, wh, landing)
    return quality.failed(checks)


def refresh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = jobs.landing_tables(spark, data_dir)
    wh = new_warehouse(spark, "summary")
    jobs.full_load(wh, landing)
    jobs.build_and_check(spark, wh, landing)
    return wh.read("refresh_summary")


def check_idempotent_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = jobs.landing_tables(spark, data_dir)
    wh = new_warehouse(spark, "reload")
    jobs.full_load(wh, landing)
    return jobs.check_idempotent_reload(spark, wh, landing)


def check_order_independent(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.check_order_independent(spark, jobs.landing_tables(spark, data_dir))


def ordered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact's place in the order of event ids, across all dates and files."""
    wh = new_warehouse(spark, "ordered")
    jobs.full_load(wh, jobs.landing_tables(spark, data_dir))
    return numbered(wh.read("fct_events").select("event_id"), "event_id")


# Request log ----------------------------------------------------------------------------------------


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    from landfall.plans.requests import request_outcomes as outcomes

    return outcomes(
        tables.landing_files(spark, data_dir),
        tables.extract_lines(spark, data_dir),
        tables.load_requests(spark, data_dir),
    ).select("request_id", "source_file", "delivery_id", "outcome")


def file_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled loads whose file was missing, refused or empty at the time, and when it was put right."""
    from landfall.plans.requests import file_alerts as alerts

    return alerts(
        tables.landing_files(spark, data_dir),
        tables.extract_lines(spark, data_dir),
        tables.load_requests(spark, data_dir),
    )


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    from landfall.plans.requests import replay_requests as replay

    wh = new_warehouse(spark, "replay")
    replay(
        wh,
        tables.landing_files(spark, data_dir),
        tables.extract_lines(spark, data_dir),
        tables.load_requests(spark, data_dir),
    )
    return wh.read("fct_events").select(*FACT_COLUMNS)


def restart_after_stop(spark: SparkSession, data_dir: str, stop_after: str = "copies") -> DataFrame:
    """Replay the request log, stop it inside the load after ``stop_after``, then run it again."""
    from landfall.plans.loader import LoadStopped
    from landfall.plans.requests import replay_requests as replay

    wh = new_warehouse(spark, "restart")
    args = (
        tables.landing_files(spark, data_dir),
        tables.extract_lines(spark, data_dir),
        tables.load_requests(spark, data_dir),
    )
    try:
        replay(wh, *args, stop_after=stop_after)
    except LoadStopped:
        pass
    replay(wh, *args)
    return wh.read("fct_events").select(*FACT_COLUMNS)


# The reviewed schedule as written ---------------------------------------------------------------------


def csv_scan_inferred(spark: SparkSession, data_dir: str, file_date=None) -> DataFrame:
    """The latest dated extract read with positional binding and inferred types."""
    from landfall.sources.inferred import csv_scan_inferred as scan

    day = file_date or _last_daily_date(spark, data_dir)
    chosen = src.dated_deliveries(derive.current(spark, data_dir), day)
    return scan(chosen, src.lines_of(chosen, tables.extract_lines(spark, data_dir)))


def dag_daily_append(spark: SparkSession, data_dir: str, file_date=None) -> DataFrame:
    """The reviewed schedule for the latest date: stage, blind append, narrow rebuild."""
    from landfall.plans.as_scheduled import daily_append, stage

    day = file_date or _last_daily_date(spark, data_dir)
    earlier = derive.current(spark, data_dir).where(
        (F.col("file_kind") == "history") | (F.col("file_date") < F.lit(day))
    )
    lines = tables.extract_lines(spark, data_dir)
    facts = dedupe.fct_events(validate.validate_events(src.conform_columns(earlier, lines)))
    staged = stage(new_warehouse(spark, "as-scheduled"), csv_scan_inferred(spark, data_dir, day), str(day))
    return daily_append(facts, staged)


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per SKU and date, with the catalog's category."""
    return activity.revenue_by_product(
        derive.facts(spark, data_dir), tables.product_catalog(spark, data_dir)
    )


def distinct_ids_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies and about how many distinct event ids each month's files hold, from the sketches of a loaded warehouse.

    The history backfill has no file date; its row has a null month.
    """
    wh = new_warehouse(spark, "id-sketches")
    files = derive.current(spark, data_dir)
    lines = tables.extract_lines(spark, data_dir)
    load_deliveries(wh, files, lines, files)
    id_sketches.refresh(wh)
    months = files.select("source_file", F.trunc("file_date", "month").alias("month"))
    return id_sketches.distinct_ids(wh.read(id_sketches.TABLE).join(months, "source_file"), "month")


def segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily users, events and revenue by platform and user type, with all subtotals."""
    return activity.segment_totals(derive.facts(spark, data_dir))


def user_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First activity date and first platform of every user."""
    return activity.user_first_seen(derive.facts(spark, data_dir))


def delivery_lag_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after its extract date each daily delivery landed."""
    return delivery_lag(tables.landing_files(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's events grouped into sessions."""
    return engagement.user_sessions(derive.facts(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users first seen on a date come back on each later day."""
    return engagement.retention_cohorts(derive.activity(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per day, week and month up to each date."""
    return engagement.rolling_active_users(derive.activity(spark, data_dir))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per product who view it, then add it to the cart, then buy it."""
    return engagement.product_funnel(derive.facts(spark, data_dir))


def gift_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who received a gift before they ever used the app."""
    return engagement.gift_acquisition(derive.facts(spark, data_dir))


# Facts over time --------------------------------------------------------------------------------------


def _all_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed copies of every delivery, superseded ones included."""
    files = tables.landing_files(spark, data_dir)
    return validate.validate_events(src.conform_columns(files, tables.extract_lines(spark, data_dir)))


def fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every state that each fact has had, and read the table back."""
    rows = history.fact_history(_all_copies(spark, data_dir), tables.landing_files(spark, data_dir))
    return _stored(spark, "fact_history", rows, "event_date")


def activity_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each activity date's figures changed from day to day as deliveries landed."""
    return history.activity_restatements(fact_history(spark, data_dir))


def append_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each date would show if every load request had appended its file."""
    from landfall.plans.requests import last_loaded_deliveries
    from landfall.plans.requests import request_outcomes as outcomes_of

    files = tables.landing_files(spark, data_dir)
    lines = tables.extract_lines(spark, data_dir)
    outcomes = outcomes_of(files, lines, tables.load_requests(spark, data_dir)).checkpoint()
    loaded = src.conform_columns(last_loaded_deliveries(outcomes, files), lines)
    facts = dedupe.fct_events(validate.validate_events(loaded))
    return history.append_overcount(_all_copies(spark, data_dir), outcomes, facts)
