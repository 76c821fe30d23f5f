"""Which activity dates a daily file changes, without rebuilding facts once per file.

Removing a file P changes an id's fact only when P supplies the winner: otherwise the winner is
still among the remaining copies and still the greatest. When P does supply it, the row differs
before and after (at least in source_file), and "before" is the best copy from any other file. So
one pass finds, per id, the best copy of each file and the runner-up from another file; the dates
P affects are the winners' dates and their runners-up's dates. Copies are first reduced to one per
(id, file), so the window over an id sees at most one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.dedupe import valid_copies
from landfall.schema import WINNER_ORDER


def affected_dates(copies: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per current daily file P, the event dates whose facts differ with and without P."""
    per_file = (
        valid_copies(copies)
        .groupBy("event_id", "source_file")
        .agg(F.max(F.struct(*WINNER_ORDER)).alias("_best"))
    )
    order = Window.partitionBy("event_id").orderBy(F.col("_best").desc())
    ranked = per_file.select(
        "source_file",
        "_best",
        F.row_number().over(order).alias("_rank"),
        F.lead("_best", 1).over(order).alias("_runner_up"),
    )
    daily = (
        deliveries.where(F.col("file_kind") == "daily").select("source_file").distinct()
    )
    winners = ranked.where(F.col("_rank") == 1).join(daily, "source_file")
    dates = winners.select(
        "source_file",
        F.explode(
            F.array(F.to_date("_best.event_ts"), F.to_date("_runner_up.event_ts"))
        ).alias("activity_date"),
    )
    return dates.where(F.col("activity_date").isNotNull()).distinct()
