"""A sketch of the event ids of every loaded file, from which the distinct ids of any files can be estimated.

Sketches merge, so a question about a month or a year reads a few kilobytes for each file and no events. A file's
sketch is made when it is first asked for, and again once another delivery of the file has been loaded. With 2^14
registers the standard error of an estimate is below 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.plans.loader import ledger_summary
from landfall.plans.warehouse import Warehouse

TABLE = "id_sketches"
LOG2_REGISTERS = 14


def refresh(wh: Warehouse) -> list[str]:
    """Makes the sketches that are missing or out of date, and returns their files."""
    loaded = {path: row.delivery_id for path, row in ledger_summary(wh)[0].items() if not row.incomplete}
    held = dict(wh.read(TABLE).select("source_file", "delivery_id").collect())
    stale = {path for path, delivery_id in loaded.items() if held.get(path) != delivery_id}
    if stale:
        sketches = (
            wh.read_partitions("event_copies", stale)
            .groupBy("source_file", "delivery_id")
            .agg(F.count("event_id").alias("copies"), F.hll_sketch_agg("event_id", F.lit(LOG2_REGISTERS)).alias("ids"))
        )
        wh.replace_partitions(TABLE, sketches, stale)
    return sorted(stale)


def distinct_ids(sketches: DataFrame, *by: str) -> DataFrame:
    """Copies with an id, and about how many distinct ids they have, of the files in each group."""
    return sketches.groupBy(*by).agg(
        F.sum("copies").alias("copies"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("distinct_ids"),
    )
