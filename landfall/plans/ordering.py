"""Consecutive numbers for the rows of a table in a total order, without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.plans.scratch import checkpoint_root

#: `monotonically_increasing_id` holds the partition's number above these bits and the row's below.
_ROW_BITS = 33


def numbered(rows: DataFrame, *order: str, name: str = "place") -> DataFrame:
    """`rows` with a column `name` that counts 0, 1, 2, ... in ascending `order`, nulls first.

    Rows are sorted by ranges of `order`, so each task numbers one range, and each range starts where the
    ones before it end. The sorted rows are saved in the checkpoint folder: ranges come from a sample and
    may differ if they are computed again. Rows that are equal in `order` stand together, in any order, and
    are sorted by one task.
    """
    checkpoint_root(rows.sparkSession)
    ranged = rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id()).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(F.shiftright(name, _ROW_BITS).alias("part"))
        .agg(F.count("*").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    local = ranged[name].bitwiseAND((1 << _ROW_BITS) - 1)
    # One row for each partition.
    joined = ranged.join(F.broadcast(starts), F.shiftright(ranged[name], _ROW_BITS) == starts["part"])
    return joined.select(*(ranged[c] for c in rows.columns), (starts["start"] + local).alias(name))
