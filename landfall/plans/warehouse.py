"""The warehouse: Parquet tables under one root on any Hadoop-compatible file system.

| table | layout | written by |
| --- | --- | --- |
| event_copies | one directory per source_file | replaced per file on each load |
| events_rejected | one directory per source_file | replaced per file on each load |
| fct_events | one directory per event_date, rows sorted by event_id | affected dates rewritten |
| id_index | buckets by the hash of event_id | rows added on each load |
| id_sketches | one directory per source_file | replaced when another delivery was loaded |
| fact_history | one directory per event_date | written whole |
| user_daily_activity | one directory per activity_date | affected dates rewritten |
| load_ledger | append only | one row per load step |
| stream_latest_state | one directory per event_date | affected dates rewritten |
| stream_changes | the changes of one batch | written whole |
| stream_batches | append only | one row per batch whose changes are written |
| stream_activity | one directory per batch | signed sums of a batch; they add up to the activity |
| stream_file_checks | append only | one row per delivery |
| refresh_summary | append only | one row per activity refresh |
| failed_checks | append only | one row per failed check of a daily run |

Partitions holding new rows are replaced with Spark's dynamic partition overwrite. A partition whose
rows all went away is replaced by an empty static-partition ``INSERT OVERWRITE``, the standard
Spark SQL statement, through a catalog table registered over the same location; Spark then removes
the partition directory, so no empty partition is left behind.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.schema import COPY_SCHEMA, FACT_COLUMNS, MONEY_SUM

_COPY_FIELDS = {f.name: f.dataType for f in COPY_SCHEMA.fields}


def _schema(columns: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


FACT_SCHEMA = _schema(
    {**{c: _COPY_FIELDS[c] for c in FACT_COLUMNS if c in _COPY_FIELDS}, "event_date": T.DateType()}
)
INDEX_SCHEMA = _schema(
    {"event_id": T.StringType(), "event_date": T.DateType(), "source_file": T.StringType()}
)
REJECT_SCHEMA = _schema(
    {"event_id": T.StringType(), "reason": T.StringType(), "line_no": T.LongType(),
     "source_file": T.StringType()}
)
ACTIVITY_SCHEMA = _schema(
    {
        "user_id": T.StringType(),
        "app_opens": T.LongType(),
        "product_views": T.LongType(),
        "add_to_carts": T.LongType(),
        "purchases": T.LongType(),
        "gift_sends": T.LongType(),
        "purchase_revenue_usd": MONEY_SUM,
        "activity_date": T.DateType(),
    }
)
COPIES_SCHEMA = _schema(
    {**{c: k for c, k in _COPY_FIELDS.items() if c != "source_file"}, "source_file": T.StringType()}
)
LEDGER_SCHEMA = _schema(
    {
        "run_id": T.StringType(),
        "seq": T.LongType(),
        "source_file": T.StringType(),
        "delivery_id": T.LongType(),
        "request_id": T.LongType(),
        "status": T.StringType(),
        "line_count": T.LongType(),
        "reject_count": T.LongType(),
        "digest": T.StringType(),
        "recorded_at": T.TimestampNTZType(),
    }
)
SUMMARY_SCHEMA = _schema(
    {
        "activity_rows": T.LongType(),
        "first_date": T.DateType(),
        "last_date": T.DateType(),
        "failed_checks": T.LongType(),
        "status": T.StringType(),
        "refreshed_at": T.TimestampNTZType(),
    }
)

#: Failed rows of a daily run's checks, so that a rerun fails as the run did; `seq` is that of its ledger row.
FAILED_CHECKS_SCHEMA = _schema(
    {
        "seq": T.LongType(),
        "check_name": T.StringType(),
        "subject": T.StringType(),
        "observed": T.DoubleType(),
        "lower_bound": T.DoubleType(),
        "upper_bound": T.DoubleType(),
        "passed": T.BooleanType(),
    }
)

HISTORY_SCHEMA = T.StructType(
    FACT_SCHEMA.fields
    + [T.StructField(name, T.TimestampNTZType()) for name in ("valid_from", "valid_to")]
)

FILE_CHECK_SCHEMA = _schema(
    {
        "delivery_id": T.LongType(),
        "source_file": T.StringType(),
        "copies": T.LongType(),
        "reject_rate": T.DoubleType(),
        "worst_domain_share": T.DoubleType(),
        "passed": T.BooleanType(),
    }
)

CHANGE_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("sign", T.IntegerType())])
SKETCH_SCHEMA = _schema(
    {"delivery_id": T.LongType(), "copies": T.LongType(), "ids": T.BinaryType(), "source_file": T.StringType()}
)
BATCH_SCHEMA = _schema({"batch_id": T.LongType()})
ACTIVITY_CHANGE_SCHEMA = T.StructType(
    [*ACTIVITY_SCHEMA.fields, T.StructField("events", T.LongType()), *BATCH_SCHEMA.fields]
)

TABLES: dict[str, tuple[T.StructType, str | None]] = {
    "event_copies": (COPIES_SCHEMA, "source_file"),
    "events_rejected": (REJECT_SCHEMA, "source_file"),
    "fct_events": (FACT_SCHEMA, "event_date"),
    "id_index": (INDEX_SCHEMA, None),
    "id_sketches": (SKETCH_SCHEMA, "source_file"),
    "fact_history": (HISTORY_SCHEMA, "event_date"),
    "user_daily_activity": (ACTIVITY_SCHEMA, "activity_date"),
    "load_ledger": (LEDGER_SCHEMA, None),
    "stream_latest_state": (FACT_SCHEMA, "event_date"),
    "stream_changes": (CHANGE_SCHEMA, None),
    "stream_batches": (BATCH_SCHEMA, None),
    "stream_activity": (ACTIVITY_CHANGE_SCHEMA, "batch_id"),
    "stream_file_checks": (FILE_CHECK_SCHEMA, None),
    "refresh_summary": (SUMMARY_SCHEMA, None),
    "failed_checks": (FAILED_CHECKS_SCHEMA, None),
}


#: Buckets of the index of event ids. A warehouse of hundreds of terabytes needs some thousands.
ID_BUCKETS = 16


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def limit_listing(spark: SparkSession) -> None:
    """Has the session list a table's directories in a few tasks for each core, not in one for each directory.

    A load reads several tables of some hundred small directories, and starting a task takes longer than a listing.
    """
    most = 2 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > most:
        spark.conf.set(LISTING_TASKS, str(most))


class Warehouse:
    """Named tables under ``root``; reads give empty tables before the first write.

    ``id_buckets`` must stay the same for the life of a warehouse.
    """

    def __init__(self, spark: SparkSession, root: str, id_buckets: int = ID_BUCKETS):
        limit_listing(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.id_buckets = id_buckets
        self._tag = hashlib.sha1(self.root.encode()).hexdigest()[:12]
        # Tables this object has seen written or found, so repeated existence checks cost no
        # file listing.
        self._known: set[str] = set()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def schema(self, table: str) -> T.StructType:
        return TABLES[table][0]

    def read(self, table: str) -> DataFrame:
        schema, _ = TABLES[table]
        try:
            df = self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error) and "Path does not exist" not in str(error):
                raise
            df = self.spark.createDataFrame([], schema)
        return df

    def stored_columns(self, table: str) -> list[str]:
        """The columns that a table's files hold, whatever its schema says.

        A table without rows has no files; reading it gives the columns of its schema.
        """
        try:
            return self.spark.read.parquet(self.path(table)).columns
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return self.schema(table).fieldNames()

    def exists(self, table: str) -> bool:
        if table in self._known:
            return True
        try:
            self.spark.read.schema(self.schema(table)).parquet(self.path(table))
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error) and "Path does not exist" not in str(error):
                raise
            return False
        self._known.add(table)
        return True

    def read_partitions(self, table: str, values) -> DataFrame:
        """Rows of the given partitions; Spark reads no others."""
        _, column = TABLES[table]
        return self.read(table).where(F.col(column).isin(sorted(set(values))))

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace the whole table with ``df``."""
        _, column = TABLES[table]
        writer = df.select(*self.schema(table).fieldNames()).write.mode("overwrite")
        if column:
            writer = writer.partitionBy(column)
        writer.parquet(self.path(table))
        self._known.add(table)

    def replace_partitions(
        self, table: str, df: DataFrame, affected: set[str], present: set[str] | None = None
    ) -> None:
        """Make the ``affected`` partitions hold exactly the rows of ``df``.

        ``df`` must only hold rows of affected partitions. Partitions with rows are replaced by a
        dynamic partition overwrite; affected partitions left without rows are dropped. ``present``
        names the partitions ``df`` has rows for, when the caller already knows them.
        """
        _, column = TABLES[table]
        ordered = df.select(*self.schema(table).fieldNames())
        if present is None:
            present = {str(row[0]) for row in ordered.select(column).distinct().collect()}
        if present:
            (
                ordered.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(column)
                .parquet(self.path(table))
            )
            self._known.add(table)
        candidates = set(affected) - set(present)
        if candidates:
            held = self.read_partitions(table, candidates).select(column).distinct().collect()
            for row in held:
                self.drop_partition(table, str(row[0]))

    def drop_partition(self, table: str, value: str) -> None:
        """Empty one partition with a static ``INSERT OVERWRITE``; Spark removes its directory."""
        schema, column = TABLES[table]
        name = self._catalog_table(table)
        data_columns = [f for f in schema.fields if f.name != column]
        self.spark.createDataFrame([], T.StructType(data_columns)).createOrReplaceTempView(
            f"{name}_empty"
        )
        literal = value.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"INSERT OVERWRITE {name} PARTITION ({column} = '{literal}') "
            f"SELECT * FROM {name}_empty"
        )
        self.spark.catalog.dropTempView(f"{name}_empty")
        self.spark.sql(f"DROP TABLE {name}")  # an external table: its files stay

    def append(self, table: str, df: DataFrame) -> None:
        df.select(*self.schema(table).fieldNames()).write.mode("append").parquet(self.path(table))
        self._known.add(table)

    def bucketed_table(self, table: str, column: str) -> str:
        """The catalog's name of a table whose files are split into buckets by ``column``."""
        return self._catalog_table(
            table, f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {self.id_buckets} BUCKETS"
        )

    def _catalog_table(self, table: str, layout: str | None = None) -> str:
        schema, column = TABLES[table]
        name = f"landfall_{self._tag}_{table}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        location = self.path(table).replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"{layout or f'PARTITIONED BY ({column})'} LOCATION '{location}'"
        )
        return name
