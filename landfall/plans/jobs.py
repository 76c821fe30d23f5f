"""Warehouse jobs: full loads, single-file loads, upserts, backfills, daily runs and checks.

Every job takes a `Warehouse` plus the landing tables and works through `load_deliveries`, so they
share one notion of current delivery, replacement and idempotency.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.accounting import landed_ids, missing_ids, source_ids
from landfall.operators.catalog import unknown_skus
from landfall.operators.profiles import table_fingerprint
from landfall.operators import quality
from landfall.operators.dedupe import differing_facts
from landfall.operators.volume import trailing_volume
from landfall.plans.loader import (
    LoadReport,
    append_ledger,
    build_activity,
    ledger_summary,
    load_deliveries,
    recover,
)
from landfall.plans.scratch import new_warehouse
from landfall.plans.warehouse import Warehouse
from landfall.schema import REQUIRED_COLUMNS
from landfall.sources import csv_folder, tables
from landfall.sources.landing import conform_columns, current_deliveries

LOG = logging.getLogger(__name__)


@dataclass
class Landing:
    """The landing tables a job reads."""

    landing_files: DataFrame
    extract_lines: DataFrame
    product_catalog: DataFrame | None = None

    @property
    def current(self) -> DataFrame:
        return current_deliveries(self.landing_files)


def landing_tables(spark: SparkSession, data_dir: str) -> Landing:
    """The landing tables of a data directory."""
    return Landing(
        tables.landing_files(spark, data_dir),
        tables.extract_lines(spark, data_dir),
        tables.product_catalog(spark, data_dir),
    )


def csv_landing(spark: SparkSession, folder: str, path: str | None = None) -> Landing:
    """The CSV files of a folder, or the one at ``path`` in it, as landing tables."""
    return Landing(*csv_folder.read_folder(spark, folder, path))


def processed(wh: Warehouse, landing: Landing) -> Landing:
    """The landing tables with only those deliveries that ``wh`` has processed."""
    seen = wh.read("load_ledger").select("source_file", "delivery_id").distinct()
    files = landing.landing_files.join(seen, ["source_file", "delivery_id"], "left_semi")
    return replace(landing, landing_files=files)


def load_paths(wh: Warehouse, landing: Landing, paths_filter, **options) -> LoadReport:
    """Load the current deliveries of the paths matching ``paths_filter`` (a Column) as one batch."""
    recover(wh, landing.landing_files, landing.extract_lines)
    chosen = landing.current.where(paths_filter)
    return load_deliveries(wh, landing.landing_files, landing.extract_lines, chosen, **options)


def full_load(wh: Warehouse, landing: Landing, chunks: int = 1, descending: bool = False) -> None:
    """Load every current delivery: history first, then the daily paths by source_file.

    With ``chunks=1`` all paths load as one batch, which gives the same tables as loading them one
    by one (loads are order-independent and replace per file) at the cost of one set of jobs. With
    more chunks, consecutive runs of paths in ``source_file`` order (or its reverse) load in turn.
    """
    paths = [
        row.source_file
        for row in landing.current.select("source_file", "file_kind")
        .orderBy(F.col("file_kind") != "history", "source_file")
        .collect()
    ]
    if descending:
        paths = paths[::-1]
    size = max(1, -(-len(paths) // max(1, chunks)))
    for start in range(0, len(paths), size):
        group = paths[start : start + size]
        load_paths(wh, landing, F.col("source_file").isin(group))


def load_file(wh: Warehouse, landing: Landing, path: str, **options) -> LoadReport:
    """Load one path at its current delivery."""
    return load_paths(wh, landing, F.col("source_file") == path, **options)


def warehouse_checks(spark: SparkSession, wh: Warehouse, landing: Landing, until=None) -> list[DataFrame]:
    """Checks that read the warehouse tables: volume, rates, values, columns, key, accounting,
    grain and reconciliation. Files that were never loaded are not missed, but for those of dates up to
    ``until``: a date without any file fails the volume check."""
    landing = processed(wh, landing)
    copies = wh.read("event_copies")
    facts = wh.read("fct_events")
    rejected = wh.read("events_rejected")
    activity = wh.read("user_daily_activity")
    conformed_counts = copies.select("source_file")
    current = landing.current
    catalog = landing.product_catalog
    sources = source_ids(conform_columns(current, landing.extract_lines))
    return [
        quality.check_volume(trailing_volume(current, conformed_counts, until=until)),
        quality.check_rates(copies, current, facts, unknown_skus(facts, catalog)),
        quality.check_allowed_values(copies),
        quality.check_unique_key(facts),
        quality.check_accounting(missing_ids(sources, landed_ids(facts, rejected))),
        quality.check_grain(activity),
        stored_table_checks(spark, wh),
    ]


def stored_table_checks(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Whether the stored tables have their required columns, and whether activity agrees with facts."""
    columns = {name: wh.stored_columns(name) for name in REQUIRED_COLUMNS}
    return quality.check_required_columns(spark, columns).unionByName(
        quality.check_reconciliation(wh.read("user_daily_activity"), wh.read("fct_events"))
    )


def fingerprint(wh: Warehouse) -> tuple:
    row = table_fingerprint(wh.read("fct_events")).collect()[0]
    return int(row.row_count), int(row.digest)


def check_idempotent_reload(spark: SparkSession, wh: Warehouse, landing: Landing) -> DataFrame:
    """Reload every current delivery into a loaded warehouse and compare facts and rejects.

    The reload is forced past the ledger's unchanged-file skip, so the replacement path really runs.
    """
    before = fingerprint(wh)
    rejects_before = wh.read("events_rejected").count()
    load_paths(wh, landing, F.lit(True), force=True)
    after = fingerprint(wh)
    rejects_after = wh.read("events_rejected").count()
    rows = spark.createDataFrame(
        [("fct_events", 0.0 if before == after else 1.0),
         ("events_rejected", float(rejects_after - rejects_before))],
        "subject string, observed double",
    )
    return quality.check_rows(rows, "idempotent_reload", F.col("subject"), F.col("observed"), 0.0, 0.0)


def check_order_independent(spark: SparkSession, landing: Landing, chunks: int = 4) -> DataFrame:
    """Two loads from empty warehouses, paths in ascending and in descending order, compared as
    multisets of fact rows. Paths load in ``chunks`` consecutive groups, so the incremental merge
    runs in both orders."""
    return _order_check(spark, landing, chunks)[0]


def _order_check(spark: SparkSession, landing: Landing, chunks: int) -> tuple[DataFrame, Warehouse]:
    """The order-independence check rows, computed now, and the ascending-order warehouse."""
    forward = new_warehouse(spark, "order-asc")
    backward = new_warehouse(spark, "order-desc")
    full_load(forward, landing, chunks=chunks)
    full_load(backward, landing, chunks=chunks, descending=True)
    differing = differing_facts(forward.read("fct_events"), backward.read("fct_events"))
    rows = quality.check_rows(
        differing.agg(F.count(F.lit(1)).alias("_n")), "order_independent", F.lit("fct_events"), F.col("_n"), 0.0, 0.0
    )
    return rows.checkpoint(), forward


def quality_gate(
    spark: SparkSession, wh: Warehouse, landing: Landing, chunks: int = 4, until=None
) -> DataFrame:
    """Every check, passed or not, computed once, after activity is built in ``wh``.

    The reload check runs on the ascending-order warehouse of the order check, after that check's
    rows are computed, so the gate never changes ``wh`` and loads everything only twice more.
    """
    landing = processed(wh, landing)
    checks = warehouse_checks(spark, wh, landing, until)
    order_rows, forward = _order_check(spark, landing, chunks)
    checks.append(check_idempotent_reload(spark, forward, landing))
    checks.append(order_rows)
    return quality.union_checks(checks).checkpoint()


def report_failures(checks: DataFrame) -> list:
    """Log one warning per failed check and return the failed rows (few: one per check subject)."""
    failures = quality.failed(checks).collect()
    for row in failures:
        LOG.warning(
            "FAIL: %s %s: observed %s, bounds [%s, %s]",
            row.check_name, row.subject, row.observed, row.lower_bound, row.upper_bound,
        )
    return failures


def append_refresh_summary(spark: SparkSession, wh: Warehouse, failed_checks: int) -> None:
    """Record an activity refresh as a row consumers can read."""
    summary = wh.read("user_daily_activity").agg(
        F.count(F.lit(1)).cast("bigint").alias("activity_rows"),
        F.min("activity_date").alias("first_date"),
        F.max("activity_date").alias("last_date"),
    ).select(
        "*",
        F.lit(failed_checks).cast("bigint").alias("failed_checks"),
        F.lit("ok" if failed_checks == 0 else "failed").alias("status"),
        F.localtimestamp().alias("refreshed_at"),
    )
    wh.append("refresh_summary", summary)


def build_and_check(spark: SparkSession, wh: Warehouse, landing: Landing, chunks: int = 4):
    """Build activity from the facts, run the quality gate, print failures, record the refresh.

    Returns (checks, failures). The activity table stays written when a check fails; a scheduled
    step fails its task when ``failures`` is not empty.
    """
    build_activity(wh)
    checks = quality_gate(spark, wh, landing, chunks=chunks)
    failures = report_failures(checks)
    append_refresh_summary(spark, wh, len(failures))
    return checks, failures


def daily_run(spark: SparkSession, wh: Warehouse, landing: Landing, run_date) -> list:
    """The scheduled job for ``run_date``: load that date's current deliveries, refresh the dates
    they touch, run the quality gate over what is loaded and record the refresh.

    A finished run is marked in the ledger, so a rerun that finds nothing new only reports what failed
    before. A date without files still gets its checks, and fails the volume check. Returns the failed check
    rows.
    """
    report = load_paths(
        wh, landing, F.col("file_date") == F.lit(run_date).cast("date"), refresh=True
    )
    run_id = f"daily-{run_date}"
    finished = (F.col("run_id") == run_id) & (F.col("status") == "refreshed")
    last = wh.read("load_ledger").where(finished).agg(F.max("seq")).first()[0]
    if not report.loaded and last is not None:
        return report_failures(wh.read("failed_checks").where(F.col("seq") == last).drop("seq"))
    checks = quality_gate(spark, wh, landing, until=run_date)
    failures = report_failures(checks)
    append_refresh_summary(spark, wh, len(failures))
    seq = ledger_summary(wh)[1]
    wh.append("failed_checks", quality.failed(checks).withColumn("seq", F.lit(seq).cast("long")))
    mark = (None, None, None, "refreshed", None, None, None)
    append_ledger(wh, [mark], seq, run_id)
    return failures


def backfill_range(wh: Warehouse, landing: Landing, start, end) -> LoadReport:
    """Load every current daily delivery dated ``start``..``end`` not already loaded, as one batch."""
    in_range = (F.col("file_kind") == "daily") & F.col("file_date").between(
        F.lit(start).cast("date"), F.lit(end).cast("date")
    )
    return load_paths(wh, landing, in_range)
