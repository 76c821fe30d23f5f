"""Reading corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Texts are long, so fewer rows than Spark's default go to a Python worker at once.
MAX_BATCH_ROWS = 1000


def limit_batches(spark: SparkSession, rows: int = MAX_BATCH_ROWS) -> None:
    """Lowers the session's Arrow batch size to `rows`, unless it is lower already."""
    now = int(spark.conf.get(BATCH_ROWS))
    if now <= 0 or now > rows:
        spark.conf.set(BATCH_ROWS, str(rows))


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `<folder>/<name>.parquet`, whose texts will go through Python in small batches."""
    limit_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
