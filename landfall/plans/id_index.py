"""Where the copies of each event id are: a stored index from event id to event dates and files.

A load looks up the ids it touches, and then reads only the dates and files that hold them, not all facts.

The index is a bucketed table, split by the hash of the event id, so a lookup sends the looked-up ids to the
buckets and leaves the index where it is. Rows are only ever added: a row says that a valid copy of the id with
that date has been in the file at some time. A stale row costs a read that finds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.dedupe import valid_copies
from landfall.plans.warehouse import Warehouse

TABLE = "id_index"
COLUMNS = ["event_id", "event_date", "source_file"]


def keys(copies: DataFrame) -> DataFrame:
    """The index rows of some copies, one for each valid copy."""
    dated = valid_copies(copies).withColumn("event_date", F.to_date("event_ts"))
    return dated.select(*COLUMNS)


def add(wh: Warehouse, rows: DataFrame) -> None:
    """Adds index rows, each once, in one file for each bucket."""
    name = wh.bucketed_table(TABLE, "event_id")
    # Equal rows meet in their bucket, so dropping repeats there takes no shuffle of its own.
    rows.select(*COLUMNS).repartition(wh.id_buckets, "event_id").distinct().write.insertInto(name)


def lookup(wh: Warehouse, ids: DataFrame) -> DataFrame:
    """The index rows of the given event ids."""
    return wh.spark.table(wh.bucketed_table(TABLE, "event_id")).join(ids, "event_id", "left_semi")


def ids_of(wh: Warehouse, paths: list[str]) -> DataFrame:
    """Ids of which any of the files has had a valid copy."""
    index = wh.spark.table(wh.bucketed_table(TABLE, "event_id"))
    return index.where(F.col("source_file").isin(paths)).select("event_id")
