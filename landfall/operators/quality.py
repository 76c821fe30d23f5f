"""Data-quality checks. Each returns rows of (check_name, subject, observed, lower_bound,
upper_bound, passed), where passed is true exactly when observed is not null and inside the closed
bounds. Checks compute with distributed aggregates; only their few result rows are small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.dedupe import valid_copies
from landfall.operators.validate import with_domain_flags
from landfall.schema import ACTIVITY_COUNTS, REQUIRED_COLUMNS

VOLUME_BOUNDS = (0.5, 2.0)
REJECT_RATE_MAX = 0.15
DUPLICATE_RATE_MAX = 0.25
UNKNOWN_SKU_RATE_MAX = 0.10
DOMAIN_SHARE_MAX = 0.05
MIN_FILE_COPIES = 100


def _lit(value, type_name: str = "double") -> Column:
    return F.lit(value).cast(type_name)


def check_rows(
    df: DataFrame, name: str, subject: Column, observed: Column, lower, upper
) -> DataFrame:
    """Shape ``df`` into check rows with the pass rule applied."""
    shaped = df.select(
        F.lit(name).alias("check_name"),
        subject.cast("string").alias("subject"),
        observed.cast("double").alias("observed"),
        _lit(lower).alias("lower_bound"),
        _lit(upper).alias("upper_bound"),
    )
    low_ok = F.col("lower_bound").isNull() | (F.col("observed") >= F.col("lower_bound"))
    high_ok = F.col("upper_bound").isNull() | (F.col("observed") <= F.col("upper_bound"))
    passed = F.coalesce(F.col("observed").isNotNull() & low_ok & high_ok, F.lit(False))
    return shaped.withColumn("passed", passed)


def _share(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def check_volume(trailing: DataFrame, lower: float = VOLUME_BOUNDS[0], upper: float = VOLUME_BOUNDS[1]):
    """Per date with a trailing mean: day_rows over the mean; a day without a file fails."""
    rows = trailing.where(F.col("trailing_mean").isNotNull())
    return check_rows(
        rows,
        "volume",
        F.date_format("file_date", "yyyy-MM-dd"),
        _share(F.col("day_rows"), F.col("trailing_mean")),
        lower,
        upper,
    )


def _daily_order_stats(copies: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per (event_id, source_file) of valid copies: copies and whether an earlier copy exists.

    Earlier means in a history file or a daily file with an earlier file date (history files only
    compare within themselves); within one file, every copy after the first is a repeat. Copies
    are combined per id and file before the window over the id, so a hot id is pre-aggregated.
    """
    files = deliveries.select(
        "source_file", (F.col("file_kind") == "history").alias("_history"), "file_date"
    ).dropDuplicates(["source_file"])
    per_file = (
        valid_copies(copies)
        .where(F.col("event_id").isNotNull())
        .join(files, "source_file")
        .groupBy("event_id", "source_file", "_history", "file_date")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    by_id = Window.partitionBy("event_id")
    in_history = F.max(F.col("_history").cast("int")).over(by_id) > 0
    first_daily = F.min(F.when(~F.col("_history"), F.col("file_date"))).over(by_id)
    earlier = ~F.col("_history") & (in_history | (F.coalesce(first_daily < F.col("file_date"), F.lit(False))))
    return per_file.withColumn(
        "_repeats", F.when(earlier, F.col("_n")).otherwise(F.col("_n") - 1)
    )


def check_rates(
    copies: DataFrame,
    deliveries: DataFrame,
    facts: DataFrame,
    unknown: DataFrame,
    min_copies: int = MIN_FILE_COPIES,
) -> DataFrame:
    """reject_rate and duplicate_rate per busy file, and unknown_sku_rate over all facts."""
    per_file = copies.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_copies"), F.count_if(F.col("reason").isNotNull()).alias("_rej")
    )
    rejects = check_rows(
        per_file.where(F.col("_copies") >= min_copies),
        "reject_rate",
        F.col("source_file"),
        _share(F.col("_rej"), F.col("_copies")),
        0.0,
        REJECT_RATE_MAX,
    )
    repeats = (
        _daily_order_stats(copies, deliveries)
        .groupBy("source_file")
        .agg(F.sum("_n").alias("_valid"), F.sum("_repeats").alias("_repeats"))
    )
    duplicates = check_rows(
        repeats.where(F.col("_valid") >= min_copies),
        "duplicate_rate",
        F.col("source_file"),
        _share(F.col("_repeats"), F.col("_valid")),
        0.0,
        DUPLICATE_RATE_MAX,
    )
    with_sku = facts.where(F.col("sku_id").isNotNull()).agg(F.count(F.lit(1)).alias("_with_sku"))
    unknown_n = unknown.agg(F.count(F.lit(1)).alias("_unknown"))
    skus = check_rows(
        with_sku.crossJoin(unknown_n),
        "unknown_sku_rate",
        F.lit("all"),
        _share(F.col("_unknown"), F.col("_with_sku")),
        0.0,
        UNKNOWN_SKU_RATE_MAX,
    )
    return rejects.unionByName(duplicates).unionByName(skus)


def check_allowed_values(copies: DataFrame, min_copies: int = MIN_FILE_COPIES) -> DataFrame:
    """Per busy file and label column, the share of copies outside the documented values."""
    flagged = with_domain_flags(copies)
    columns = {"event_type": "bad_event_type", "platform": "bad_platform", "user_type": "bad_user_type"}
    per_file = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.count_if(F.col(flag)).alias(column) for column, flag in columns.items()],
    )
    long = per_file.where(F.col("_copies") >= min_copies).unpivot(
        ["source_file", "_copies"], list(columns), "column", "_bad"
    )
    return check_rows(
        long,
        "allowed_values",
        F.concat_ws("@", F.col("column"), F.col("source_file")),
        _share(F.col("_bad"), F.col("_copies")),
        0.0,
        DOMAIN_SHARE_MAX,
    )


def check_required_columns(spark: SparkSession, tables: dict[str, list[str]]) -> DataFrame:
    """Per published table, given its stored columns, how many required ones it lacks (extra ones are
    allowed)."""
    rows = [
        (name, float(len([c for c in REQUIRED_COLUMNS[name] if c not in columns])))
        for name, columns in tables.items()
    ]
    observed = spark.createDataFrame(rows, "subject string, observed double")
    return check_rows(observed, "required_columns", F.col("subject"), F.col("observed"), 0.0, 0.0)


def check_unique_key(facts: DataFrame) -> DataFrame:
    """Fact rows minus distinct non-null ids; a repeated or null id fails."""
    counted = facts.agg(
        (F.count(F.lit(1)) - F.count_distinct("event_id")).alias("_excess")
    )
    return check_rows(counted, "unique_key", F.lit("fct_events"), F.col("_excess"), 0.0, 0.0)


def check_accounting(missing: DataFrame) -> DataFrame:
    """Number of source ids that landed in neither facts nor rejects."""
    counted = missing.agg(F.count(F.lit(1)).alias("_missing"))
    return check_rows(counted, "accounting", F.lit("all"), F.col("_missing"), 0.0, 0.0)


def check_grain(activity: DataFrame) -> DataFrame:
    """Activity rows minus distinct (user_id, activity_date) pairs, a pair with a null included."""
    counted = activity.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct("user_id", "activity_date"))).alias("_excess")
    )
    return check_rows(
        counted, "grain", F.lit("user_daily_activity"), F.col("_excess"), 0.0, 0.0
    )


def check_reconciliation(activity: DataFrame, facts: DataFrame) -> DataFrame:
    """Activity totals minus fact counts per event type, and revenue minus purchase prices."""
    totals = activity.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(f"_a_{c}") for c in ACTIVITY_COUNTS],
        F.coalesce(F.sum("purchase_revenue_usd"), F.lit(0)).alias("_a_revenue"),
    )
    counts = facts.agg(
        *[F.count_if(F.col("event_type") == t).alias(f"_f_{c}") for c, t in ACTIVITY_COUNTS.items()],
        F.coalesce(
            F.sum(F.when(F.col("event_type") == "purchase", F.col("price_usd"))), F.lit(0)
        ).alias("_f_revenue"),
    )
    joined = totals.crossJoin(counts)
    diffs = joined.select(
        *[(F.col(f"_a_{c}") - F.col(f"_f_{c}")).cast("double").alias(c) for c in ACTIVITY_COUNTS],
        (F.col("_a_revenue") - F.col("_f_revenue")).cast("double").alias("purchase_revenue_usd"),
    )
    long = diffs.unpivot([], [*ACTIVITY_COUNTS, "purchase_revenue_usd"], "measure", "diff")
    return check_rows(long, "reconciliation", F.col("measure"), F.col("diff"), 0.0, 0.0)


def union_checks(checks: list[DataFrame]) -> DataFrame:
    """All check rows in one DataFrame."""
    return reduce(DataFrame.unionByName, checks)


def failed(checks: DataFrame) -> DataFrame:
    return checks.where(~F.col("passed"))
