"""Loading deliveries into the warehouse: idempotent, order-independent, replacing per file.

`load_deliveries` loads a batch of deliveries (one or many paths) as one set of Spark jobs:

1. Check each header; a refused delivery changes nothing and is recorded as ``refused``.
2. Digest each delivery's header and lines; a path whose last ``done`` load had the same digest is
   recorded as ``unchanged`` and skipped (unless forced, or its last load never finished).
3. Append ``started`` ledger rows, then replace each loaded path's directory in event_copies and
   events_rejected, so a changed delivery withdraws everything its predecessor contributed.
4. Upsert facts: an index of event ids names the dates and files that hold the ids of the loaded paths, so
   only these are read, and only dates whose facts changed are rewritten (see `upsert_facts`).
5. Refresh user_daily_activity for those dates when the activity table exists.
6. Append ``done`` ledger rows.

Because every table is a function of the stored copies, a load is a shortcut to the result of a
full rebuild; loading paths in any order, any grouping or any number of times gives the same
tables. Intermediate results that several jobs of a step read are written once, as Parquet, in the session's
checkpoint directory.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.hashing import digest_sums
from landfall.operators.activity import user_daily_activity
from landfall.operators.dedupe import latest_per_key, valid_copies
from landfall.operators.validate import validate_events
from landfall.plans import id_index
from landfall.plans.scratch import written
from landfall.plans.warehouse import Warehouse
from landfall.schema import WINNER_ORDER
from landfall.sources.landing import conform_columns, current_deliveries, validate_headers


class LoadStopped(RuntimeError):
    """Raised when a load is deliberately stopped after a given step (used to test restarts)."""


@dataclass
class LoadReport:
    loaded: list[str] = field(default_factory=list)
    refused: list[str] = field(default_factory=list)
    unchanged: list[str] = field(default_factory=list)
    affected_dates: list = field(default_factory=list)
    full_rebuild: bool = False


def delivery_digests(deliveries: DataFrame, extract_lines: DataFrame) -> DataFrame:
    """Per delivery: non-empty line count and a digest of its header and (line_no, line) sequence.

    Each line contributes the SHA-256 of its number and text, in four parts; their exact sums, the
    line count and the header's hash form the digest. Equal content gives equal digests in any
    row order, without sorting or collecting the lines.
    """
    lines = (
        extract_lines.join(deliveries.select("delivery_id"), "delivery_id", "left_semi")
        .select(
            "delivery_id",
            (F.col("line") != "").alias("_filled"),
            F.sha2(F.concat_ws("\u001f", F.col("line_no").cast("string"), F.col("line")), 256).alias("_h"),
        )
    )
    sums = lines.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if("_filled").cast("bigint").alias("line_count"),
        F.concat_ws("|", *digest_sums(F.col("_h"))).alias("_sum"),
    )
    with_header = deliveries.select("delivery_id", "header").join(sums, "delivery_id", "left")
    digest = F.sha2(
        F.concat_ws(
            "|",
            F.sha2(F.col("header"), 256),
            F.coalesce(F.col("_all"), F.lit(0)).cast("string"),
            F.coalesce("_sum", F.lit("")),
        ),
        256,
    )
    return with_header.select(
        "delivery_id",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        digest.alias("digest"),
    )


def ledger_summary(wh: Warehouse) -> tuple[dict, int]:
    """What the ledger says of each path, and its next free sequence number.

    A path's row has the digest of its last finished load (`done_digest`), the delivery that was last started
    (`delivery_id`) and whether that load never finished (`incomplete`). The ledger has a few rows for each
    path, so its summary is small enough for the driver.
    """
    if not wh.exists("load_ledger"):
        return {}, 0
    at = lambda *statuses: F.when(F.col("request_id").isNull() & F.col("status").isin(*statuses), F.col("seq"))
    rows = (
        wh.read("load_ledger")
        .groupBy("source_file")
        .agg(
            F.max_by("digest", at("done")).alias("done_digest"),
            F.max_by("delivery_id", at("started")).alias("delivery_id"),
            (F.max_by("status", at("started", "done")) == "started").alias("incomplete"),
            F.max("seq").alias("last"),
        )
        .collect()
    )
    loaded = {row.source_file: row for row in rows if row.source_file and row.incomplete is not None}
    return loaded, max((row["last"] for row in rows), default=-1) + 1


def append_ledger(wh: Warehouse, rows: list[tuple], seq: int, run_id: str) -> None:
    if not rows:
        return
    data = [
        (run_id, seq + i, path, delivery, request, status, lines, rejects, digest)
        for i, (path, delivery, request, status, lines, rejects, digest) in enumerate(rows)
    ]
    df = wh.spark.createDataFrame(
        wh.spark.sparkContext.parallelize(data, 1),
        "run_id string, seq bigint, source_file string, delivery_id bigint, request_id bigint, "
        "status string, line_count bigint, reject_count bigint, digest string",
    ).withColumn("recorded_at", F.localtimestamp())
    wh.append("load_ledger", df)


def _stop(stop_after: str | None, step: str) -> None:
    if stop_after == step:
        raise LoadStopped(f"stopped after {step}")


def _laid_out(facts: DataFrame) -> DataFrame:
    """Facts with each date in few tasks, sorted by event id.

    Ranges of dates would do as well, but to find them Spark computes all rows once more.
    """
    return facts.hint("rebalance", F.col("event_date")).sortWithinPartitions("event_date", "event_id")


def write_facts(wh: Warehouse, facts: DataFrame) -> None:
    """Write the whole fact table, partitioned by event_date and sorted by event_id within its files."""
    wh.overwrite("fct_events", _laid_out(facts))


def _event_dates(rows: DataFrame) -> set:
    return {row[0] for row in rows.select("event_date").distinct().collect() if row[0] is not None}


def _fact_changes(
    before: DataFrame, withdrawn: Column, copies: list[DataFrame], unfinished: bool = False
) -> DataFrame:
    """The ids whose fact changes, with its `old` and `new` values; null if there is none.

    The new fact is the first in winner order of the given copies and the old fact, unless that is ``withdrawn``.
    Old and new meet in the aggregate that finds the winner, so the facts are shuffled once.
    An ``unfinished`` load may have left an id in two dates, so there every id counts as changed.
    """
    values = F.struct(*WINNER_ORDER)
    rows = before.select("event_id", values.alias("old"), F.when(~withdrawn, values).alias("new"))
    for some in copies:
        rows = rows.unionByName(some.select("event_id", values.alias("new")), allowMissingColumns=True)
    pairs = rows.groupBy("event_id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return pairs.where(F.lit(unfinished) | ~F.col("old").eqNullSafe(F.col("new")))


def upsert_facts(
    wh: Warehouse, paths: list[str], loaded: DataFrame, reloaded: bool = False, unfinished: bool = False
) -> list:
    """Recompute the facts that the given paths touch, from ``loaded`` (their new copies).

    Returns the event dates whose facts changed. Touched ids are the new valid ids of the paths and, if they
    are ``reloaded``, all ids that they had before. The index of ids names the dates to read.

    An id whose fact came from another file keeps that fact unless a new copy beats it: the old fact is the
    first of all its copies, so the new winner is the first of the old fact and the new copies. Only ids whose
    fact came from a reloaded path need the copies that other files hold, and the index names those files. If
    an earlier load of the paths is ``unfinished``, that goes for all touched ids, and all their dates count
    as changed, since some tables may have been written and others not.
    """
    new = id_index.keys(loaded)
    touched = new.select("event_id")
    if reloaded:
        touched = touched.union(id_index.ids_of(wh, paths))
    touched = written(touched.distinct())
    places = written(id_index.lookup(wh, touched))
    id_index.add(wh, new.join(places, id_index.COLUMNS, "left_anti"))
    # An unfinished load may have written facts before their places.
    held = _event_dates(places.unionByName(new) if unfinished else places)
    facts = wh.read("fct_events")
    before = facts.where(F.col("event_date").isin(sorted(held))).join(touched, "event_id", "left_semi")

    from_paths = F.lit(unfinished) | F.col("source_file").isin(paths)
    copies = [valid_copies(loaded)]
    if reloaded:
        before = written(before)
        lost = touched if unfinished else before.where(from_paths).select("event_id")
        elsewhere = places.join(lost, "event_id", "left_semi").where(~F.col("source_file").isin(paths))
        files = [row[0] for row in elsewhere.select("source_file").distinct().collect()]
        if files:
            copies.append(valid_copies(wh.read_partitions("event_copies", files)).join(lost, "event_id", "left_semi"))
    changes = written(_fact_changes(before, from_paths, copies, unfinished))

    moved = changes.select(F.to_date("old.event_ts"), F.to_date("new.event_ts")).distinct().collect()
    left, joined = ({row[side] for row in moved} - {None} for side in (0, 1))
    changed = left | joined | (held if unfinished else set())
    if changed:
        replaced = changes.where("old IS NOT NULL").select("event_id")
        others = facts.where(F.col("event_date").isin(sorted(changed))).join(replaced, "event_id", "left_anti")
        present = joined | _event_dates(others.where(F.col("event_date").isin(sorted(changed - joined))))
        winners = changes.where("new IS NOT NULL").select("event_id", "new.*", F.to_date("new.event_ts").alias("event_date"))
        # Spark moves the new files into place after it has read the old ones.
        wh.replace_partitions(
            "fct_events",
            _laid_out(others.unionByName(winners)),
            {str(date) for date in changed},
            {str(date) for date in present},
        )
    return sorted(changed)


def refresh_activity(wh: Warehouse, dates: list) -> None:
    """Recompute activity for the given event dates only, from the stored facts."""
    if not dates:
        return
    facts = wh.read_partitions("fct_events", dates)
    wh.replace_partitions(
        "user_daily_activity",
        user_daily_activity(facts).hint("rebalance", F.col("activity_date")),
        {str(date) for date in dates},
        {str(date) for date in _event_dates(facts)},
    )


def build_activity(wh: Warehouse) -> None:
    """Rebuild the whole activity table from the stored facts."""
    activity = user_daily_activity(wh.read("fct_events")).hint("rebalance", F.col("activity_date"))
    wh.overwrite("user_daily_activity", activity)


def load_deliveries(
    wh: Warehouse,
    landing_files: DataFrame,
    extract_lines: DataFrame,
    chosen: DataFrame,
    *,
    force: bool = False,
    refresh: bool | None = None,
    stop_after: str | None = None,
) -> LoadReport:
    """Load the deliveries ``chosen`` (landing_files rows; the latest per path counts) as one batch.

    ``refresh`` keeps user_daily_activity up to date for the affected dates; by default it does so
    when the activity table exists. ``stop_after`` names a step after which to stop, for restart
    tests.
    """
    run_id = uuid.uuid4().hex
    # The listing of a batch is small. As a local table it costs no jobs, and Spark broadcasts it to the lines.
    listing = current_deliveries(chosen).select("delivery_id", "source_file", "header").toArrow()
    ids = listing["delivery_id"].to_pylist()
    report = LoadReport()
    if not ids:
        return report
    # A literal id list reaches the Parquet scan as a pushed filter, so a load reads only the row
    # groups of its own deliveries instead of joining against the whole landing table.
    lines = extract_lines.where(F.col("delivery_id").isin(ids))
    batch = wh.spark.createDataFrame(listing)
    checked = validate_headers(batch).join(delivery_digests(batch, lines), "delivery_id", "left")
    files = checked.select(
        "source_file", "delivery_id", "accepted", "line_count", "digest"
    ).collect()
    state, seq = ledger_summary(wh)
    rows, to_load = [], []
    for f in sorted(files, key=lambda r: r.source_file):
        previous = state.get(f.source_file)
        if not f.accepted:
            report.refused.append(f.source_file)
            rows.append((f.source_file, f.delivery_id, None, "refused", f.line_count, 0, f.digest))
        elif (
            not force
            and previous is not None
            and not previous.incomplete
            and previous.done_digest == f.digest
        ):
            report.unchanged.append(f.source_file)
            rows.append((f.source_file, f.delivery_id, None, "unchanged", f.line_count, None, f.digest))
        else:
            to_load.append(f)
            rows.append((f.source_file, f.delivery_id, None, "started", f.line_count, None, f.digest))
    append_ledger(wh, rows, seq, run_id)
    if not to_load:
        return report
    _stop(stop_after, "started")
    paths = [f.source_file for f in to_load]
    with_lines = {f.source_file for f in to_load if f.line_count}
    report.loaded = paths
    deliveries = batch.where(F.col("delivery_id").isin([f.delivery_id for f in to_load]))
    # Rows of one file go to few tasks, so a load writes few files; a large file is still split.
    copies = validate_events(conform_columns(deliveries, lines)).hint("rebalance", F.col("source_file"))
    # Without facts they are built anew, from the copies of all files loaded so far.
    fresh = not wh.exists("fct_events")
    if wh.exists("event_copies"):
        wh.replace_partitions("event_copies", copies, set(paths), with_lines)
    else:
        wh.overwrite("event_copies", copies)
    _stop(stop_after, "copies")
    stored = wh.read_partitions("event_copies", with_lines)
    rejects = stored.where(F.col("reason").isNotNull()).select(
        "event_id", "reason", "line_no", "source_file"
    ).hint("rebalance", F.col("source_file"))
    reject_counts = dict(rejects.groupBy("source_file").count().collect())
    if wh.exists("events_rejected"):
        wh.replace_partitions("events_rejected", rejects, set(paths), set(reject_counts))
    else:
        wh.overwrite("events_rejected", rejects)
    _stop(stop_after, "rejects")
    do_refresh = wh.exists("user_daily_activity") if refresh is None else refresh
    if fresh:
        # The index comes first: whoever finds facts relies on it.
        id_index.add(wh, id_index.keys(wh.read("event_copies")))
        write_facts(wh, latest_per_key(valid_copies(wh.read("event_copies"))))
        report.full_rebuild = True
        _stop(stop_after, "facts")
        if do_refresh:
            build_activity(wh)
    else:
        earlier = [state[path] for path in paths if path in state]
        unfinished = any(row.incomplete for row in earlier)
        report.affected_dates = upsert_facts(wh, paths, stored, bool(earlier), unfinished)
        _stop(stop_after, "facts")
        if do_refresh:
            refresh_activity(wh, report.affected_dates)
    _stop(stop_after, "activity")
    done = [
        (f.source_file, f.delivery_id, None, "done", f.line_count,
         int(reject_counts.get(f.source_file, 0)), f.digest)
        for f in to_load
    ]
    append_ledger(wh, done, seq + len(rows), run_id)
    return report


def recover(wh: Warehouse, landing_files: DataFrame, extract_lines: DataFrame) -> list[str]:
    """Finish loads that were stopped by loading their last started deliveries again.

    The load sees in the ledger that the earlier one is unfinished, and recomputes all that it may have
    touched.
    """
    stopped = {path: row.delivery_id for path, row in ledger_summary(wh)[0].items() if row.incomplete}
    if stopped:
        chosen = landing_files.where(F.col("delivery_id").isin(list(stopped.values())))
        load_deliveries(wh, landing_files, extract_lines, chosen, force=True)
    return list(stopped)


def ledger_outcomes(ledger: DataFrame) -> DataFrame:
    """Per path, the last finished ledger row: delivery loaded (or refused), counts and digest."""
    final = ledger.where(F.col("request_id").isNull() & F.col("status").isin("done", "refused"))
    latest = final.groupBy("source_file").agg(
        F.max_by(
            F.struct("delivery_id", "status", "line_count", "reject_count", "digest"), "seq"
        ).alias("_last")
    )
    return latest.select(
        "source_file",
        "_last.delivery_id",
        "_last.status",
        "_last.line_count",
        F.coalesce("_last.reject_count", F.lit(0)).cast("bigint").alias("reject_count"),
        "_last.digest",
    )
