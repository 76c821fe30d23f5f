"""Replaying the loader's request log: what each request did, and the tables it leaves behind.

A request takes the latest delivery of its path that had landed by the time it was issued. It does
nothing when there is none (``not_found``), when the header is refused (``refused``) or when the
content equals what the path last loaded (``unchanged``); otherwise it loads (``loaded``). Since a
load replaces everything its path contributed, the tables after the whole log depend only on the
delivery each path loaded last.

So the replay is computed set-wise instead of one request at a time: a window that gives each request its
delivery, a window over each path's requests (in requested_at, request_id order) that carries the
last loaded digest forward, then one batch load of each path's last loaded delivery. Both windows
are partitioned by path or request and see only a handful of rows each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.plans.loader import delivery_digests, load_deliveries, recover
from landfall.plans.warehouse import Warehouse
from landfall.sources.landing import validate_headers


def deliveries_taken(landing_files: DataFrame, load_requests: DataFrame) -> DataFrame:
    """Requests with the delivery that each takes: the latest of its path so far, null when there is none.

    Requests and deliveries stand in one line by time, and the last delivery is carried forward, so the rows
    grow with both and not with their pairs.
    """
    landed = landing_files.select(
        "source_file",
        F.col("delivered_at").alias("_at"),
        F.lit(0).alias("_is_request"),
        "delivery_id",
    )
    asked = load_requests.withColumn("_at", F.col("requested_at")).withColumn("_is_request", F.lit(1))
    so_far = (
        Window.partitionBy("source_file")
        .orderBy("_at", "_is_request", "delivery_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    both = asked.unionByName(landed, allowMissingColumns=True)
    taken = both.withColumn("delivery_id", F.last("delivery_id", ignorenulls=True).over(so_far))
    return taken.where("_is_request = 1").select(*load_requests.columns, "delivery_id")


def file_alerts(landing_files: DataFrame, extract_lines: DataFrame, load_requests: DataFrame) -> DataFrame:
    """Scheduled requests whose file was ``missing``, ``refused`` or ``empty`` when they ran.

    ``resolved_at`` is when the next usable delivery of the path landed, null if none has. A later delivery
    never removes an alert.
    """
    filled = extract_lines.where("line != ''").select("delivery_id").distinct()
    checked = validate_headers(landing_files).select("delivery_id", "accepted")
    usable = checked.where("accepted").join(filled, "delivery_id", "left_semi").select("delivery_id")
    scheduled = load_requests.where("trigger_kind = 'schedule'")
    problems = (
        deliveries_taken(landing_files, scheduled)
        .join(usable, "delivery_id", "left_anti")
        .join(checked, "delivery_id", "left")
        .withColumn(
            "problem",
            F.when(F.col("delivery_id").isNull(), "missing").when(~F.col("accepted"), "refused").otherwise("empty"),
        )
        .select("request_id", "source_file", "requested_at", "problem")
    )
    repairs = landing_files.join(usable, "delivery_id", "left_semi").select(
        "source_file", F.col("delivered_at").alias("_at"), F.col("delivered_at").alias("resolved_at")
    )
    # A delivery that landed at the very time of a request was there for it.
    later = (
        Window.partitionBy("source_file")
        .orderBy("_at", F.col("request_id").isNotNull())
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    both = problems.withColumn("_at", F.col("requested_at")).unionByName(repairs, allowMissingColumns=True)
    resolved = both.withColumn("resolved_at", F.first("resolved_at", ignorenulls=True).over(later))
    return resolved.where("request_id IS NOT NULL").select(*problems.columns, "resolved_at")


def request_outcomes(
    landing_files: DataFrame, extract_lines: DataFrame, load_requests: DataFrame
) -> DataFrame:
    """Per request: the delivery it takes (null when none) and its outcome."""
    taken = deliveries_taken(landing_files, load_requests)
    accepted = validate_headers(landing_files).select("delivery_id", "accepted")
    digests = delivery_digests(landing_files, extract_lines).select(
        "delivery_id", "digest", "line_count"
    )
    described = taken.join(accepted, "delivery_id", "left").join(digests, "delivery_id", "left")
    history = (
        Window.partitionBy("source_file")
        .orderBy("requested_at", "request_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    loaded_digest = F.when(F.col("accepted"), F.col("digest"))
    previous = F.last(loaded_digest, ignorenulls=True).over(history)
    outcome = (
        F.when(F.col("delivery_id").isNull(), F.lit("not_found"))
        .when(~F.col("accepted"), F.lit("refused"))
        .when(F.coalesce(previous == F.col("digest"), F.lit(False)), F.lit("unchanged"))
        .otherwise(F.lit("loaded"))
    )
    return described.select(
        "request_id",
        "requested_at",
        "source_file",
        "delivery_id",
        outcome.alias("outcome"),
        "line_count",
        "digest",
    )


def last_loaded_deliveries(outcomes: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Per path, the landing_files row of the delivery its last ``loaded`` request took."""
    loaded = outcomes.where(F.col("outcome") == "loaded")
    last = loaded.groupBy("source_file").agg(
        F.max_by("delivery_id", F.struct("requested_at", "request_id")).alias("delivery_id")
    )
    return landing_files.join(last.select("delivery_id"), "delivery_id", "left_semi")


def replay_requests(
    wh: Warehouse,
    landing_files: DataFrame,
    extract_lines: DataFrame,
    load_requests: DataFrame,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the request log into ``wh``; returns the request outcomes.

    Restartable: a stopped run leaves ``started`` ledger marks, so the next run first finishes those
    loads, then loads what is still missing (finished paths are skipped as unchanged) and appends
    a ledger row for each request that has none yet, at the end.
    """
    outcomes = request_outcomes(landing_files, extract_lines, load_requests).checkpoint()
    recover(wh, landing_files, extract_lines)
    chosen = last_loaded_deliveries(outcomes, landing_files)
    load_deliveries(wh, landing_files, extract_lines, chosen, stop_after=stop_after)
    top = wh.read("load_ledger").agg(F.max("seq")).collect()[0][0]
    base = 0 if top is None else int(top) + 1
    order = Window.orderBy("requested_at", "request_id")
    recorded = wh.read("load_ledger").where("request_id IS NOT NULL").select("request_id")
    rows = outcomes.join(recorded.distinct(), "request_id", "left_anti").select(
        F.lit("replay").alias("run_id"),
        (F.lit(base) + F.row_number().over(order)).cast("bigint").alias("seq"),
        "source_file",
        "delivery_id",
        "request_id",
        F.col("outcome").alias("status"),
        "line_count",
        F.lit(None).cast("bigint").alias("reject_count"),
        "digest",
        F.localtimestamp().alias("recorded_at"),
    )
    wh.append("load_ledger", rows)
    return outcomes
