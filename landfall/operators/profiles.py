"""Profiles of the data's problems: issues, duplicates, corrections, formats, lateness, digests.

All of them are grouped aggregations with map-side partial aggregation, so hot keys (the busiest
account, an id resent many times) are pre-combined on every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.dates import path_date
from landfall.functions.hashing import hash_prefix_value, row_hash
from landfall.functions.timestamps import timestamp_format
from landfall.operators.dedupe import oldest_per_key, valid_copies
from landfall.operators.validate import field_rule_columns, with_domain_flags

PAYLOAD = [
    "user_id",
    "event_type",
    "event_ts",
    "sku_id",
    "price_usd",
    "recipient_id",
    "platform",
    "user_type",
    "updated_at",
]


def reject_summary(rejected: DataFrame) -> DataFrame:
    """Refused copies per file and reason."""
    return rejected.groupBy("source_file", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count")
    )


def issue_profile(copies: DataFrame, facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows affected by each data issue, per file; only issues that occur get a row.

    Issues are the reject reasons (on rejected copies) and, on valid copies, the field-rule flags,
    bad_platform, bad_user_type, unknown_sku and collapsed (valid copies that are not their id's
    fact row: valid copies of the file minus facts that name the file).
    """
    known = (
        catalog.where(F.col("sku_id").isNotNull())
        .select("sku_id", F.lit(True).alias("_known"))
        .distinct()
    )
    valid = with_domain_flags(valid_copies(copies)).withColumns(field_rule_columns())
    valid = valid.join(known, "sku_id", "left").withColumn(
        "unknown_sku", F.col("sku_id").isNotNull() & F.col("_known").isNull()
    )
    flags = [*field_rule_columns().keys(), "bad_platform", "bad_user_type", "unknown_sku"]
    per_file = valid.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_valid"),
        *[F.count_if(F.col(f)).alias(f) for f in flags],
    )
    winners = facts.groupBy("source_file").agg(F.count(F.lit(1)).alias("_winners"))
    per_file = per_file.join(winners, "source_file", "left").withColumn(
        "collapsed", F.col("_valid") - F.coalesce("_winners", F.lit(0))
    )
    flag_rows = per_file.unpivot(
        "source_file", [*flags, "collapsed"], "issue", "row_count"
    )
    reasons = (
        copies.where(F.col("reason").isNotNull())
        .groupBy("source_file", F.col("reason").alias("issue"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return (
        flag_rows.select("source_file", "issue", F.col("row_count").cast("bigint"))
        .unionByName(reasons.select("source_file", "issue", F.col("row_count").cast("bigint")))
        .where(F.col("row_count") > 0)
    )


def duplicate_profile(copies: DataFrame) -> DataFrame:
    """Every event id with two or more copies: counts, kind and whether its fact is a stale winner.

    kind is ``resend`` when all copies agree on reason and the nine parsed columns, else ``tie``
    when two valid copies share the greatest valid updated_at and differ, else ``correction``.
    stale_winner: the id has a fact and a rejected copy with a later non-null updated_at (the
    fact's updated_at is the greatest valid one, so no join with the facts is needed).

    Copies are first combined per (event_id, source_file, validity, updated_at); the window that
    finds the greatest valid updated_at then sees at most one row per file and version of an id.
    """
    keyed = copies.where(F.col("event_id").isNotNull()).select(
        "event_id",
        "source_file",
        "updated_at",
        F.col("reason").isNull().alias("_valid"),
        F.struct(F.col("reason"), *PAYLOAD).alias("_all"),
        F.struct(*PAYLOAD).alias("_payload"),
    )
    combined = keyed.groupBy("event_id", "source_file", "_valid", "updated_at").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_all").alias("_all_lo"),
        F.max("_all").alias("_all_hi"),
        F.min("_payload").alias("_pay_lo"),
        F.max("_payload").alias("_pay_hi"),
    )
    top = F.max(F.when(F.col("_valid"), F.col("updated_at"))).over(
        Window.partitionBy("event_id")
    )
    combined = combined.withColumn("_top", top)
    at_top = F.col("_valid") & (F.col("updated_at") == F.col("_top"))
    per_id = combined.groupBy("event_id").agg(
        F.sum("_n").cast("bigint").alias("copies"),
        F.count_distinct("source_file").cast("bigint").alias("files"),
        F.min("_all_lo").alias("_lo"),
        F.max("_all_hi").alias("_hi"),
        F.min(F.when(at_top, F.col("_pay_lo"))).alias("_top_lo"),
        F.max(F.when(at_top, F.col("_pay_hi"))).alias("_top_hi"),
        F.max("_top").alias("_fact_updated_at"),
        F.max(F.when(~F.col("_valid"), F.col("updated_at"))).alias("_newest_rejected"),
    )
    kind = (
        F.when(F.col("_lo").eqNullSafe(F.col("_hi")), F.lit("resend"))
        .when(~F.col("_top_lo").eqNullSafe(F.col("_top_hi")), F.lit("tie"))
        .otherwise(F.lit("correction"))
    )
    stale = F.coalesce(F.col("_newest_rejected") > F.col("_fact_updated_at"), F.lit(False))
    return per_id.where(F.col("copies") >= 2).select(
        "event_id", "copies", "files", kind.alias("kind"), stale.alias("stale_winner")
    )


CORRECTION_COLUMNS = [*PAYLOAD, "event_date"]


def correction_changes(copies: DataFrame, facts: DataFrame) -> DataFrame:
    """Per column, how many ids' winning copy differs from their oldest valid copy.

    The winner and the oldest copy come from one aggregation each over the valid copies; two nulls
    count as equal. Every column gets a row, 0 when nothing changed.
    """
    oldest = oldest_per_key(valid_copies(copies)).select(
        "event_id", *[F.col(c).alias(f"_old_{c}") for c in CORRECTION_COLUMNS]
    )
    paired = facts.join(oldest, "event_id")
    changed = paired.agg(
        *[
            F.count_if(~F.col(c).eqNullSafe(F.col(f"_old_{c}"))).cast("bigint").alias(c)
            for c in CORRECTION_COLUMNS
        ]
    )
    return changed.unpivot([], CORRECTION_COLUMNS, "column_name", "events")


def user_attribute_conflicts(facts: DataFrame) -> DataFrame:
    """Users whose facts carry two or more distinct non-null user types."""
    per_user = facts.groupBy("user_id").agg(
        F.array_sort(F.collect_set("user_type")).alias("user_types"),
        F.count(F.lit(1)).cast("bigint").alias("facts"),
    )
    return per_user.where(F.size("user_types") >= 2)


def timestamp_format_profile(conformed: DataFrame) -> DataFrame:
    """Rows per file, time column and timestamp form (iso, us, epoch_seconds, epoch_millis, null,
    invalid)."""
    stacked = conformed.select(
        "source_file",
        F.inline(
            F.array(
                F.struct(
                    F.lit("timestamp").alias("column_name"),
                    timestamp_format(F.col("timestamp")).alias("ts_format"),
                ),
                F.struct(
                    F.lit("updated_at").alias("column_name"),
                    timestamp_format(F.col("updated_at")).alias("ts_format"),
                ),
            )
        ),
    )
    return stacked.groupBy("source_file", "column_name", "ts_format").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count")
    )


def lateness_profile(copies: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Valid copies of daily files by days between the file's date and the event's date."""
    daily = (
        deliveries.where(F.col("file_kind") == "daily").select("delivery_id", "file_date")
    )
    lagged = valid_copies(copies).join(daily, "delivery_id").select(
        "source_file",
        F.datediff("file_date", F.to_date("event_ts")).cast("int").alias("lag_days"),
    )
    return lagged.groupBy("source_file", "lag_days").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count")
    )


def approx_duplicate_rate(conformed: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per file: exact copies and a HyperLogLog++ estimate of distinct non-null ids.

    The sketch is merged from per-task partial sketches, so its cost stays a few kilobytes per file
    however many billions of rows it sees.
    """
    return conformed.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.approx_count_distinct("event_id", relative_sd).cast("double").alias("distinct_ids"),
    )


def row_hashes(facts: DataFrame) -> DataFrame:
    """Per fact, the SHA-256 digest of its ten contract columns."""
    return facts.select("event_id", row_hash().alias("row_hash"))


def table_fingerprint(facts: DataFrame) -> DataFrame:
    """One row: fact count and the exact sum of each row hash's first 15 hex digits.

    Order-free, so two loads compare without a sort or a collect.
    """
    return row_hashes(facts).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(hash_prefix_value(F.col("row_hash"))), F.lit(0))
        .cast("decimal(38,0)")
        .alias("digest"),
    )


def extract_dates(landing_files: DataFrame) -> DataFrame:
    """Per delivery, the date in its file name and the day before it."""
    dated = landing_files.select("delivery_id", path_date(F.col("source_file")).alias("path_date"))
    return dated.withColumn("day_before", F.date_sub("path_date", 1))


def _share(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
