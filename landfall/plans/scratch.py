"""Where jobs keep warehouses and checkpoints: the shared folder named by ``spark.checkpoint.dir``.

The folder comes from the session, so on a cluster it is the shared location the cluster names.
A local session that names none gets a folder under its own ``spark.sql.warehouse.dir``; on a cluster
the setting is required, since a local folder would hide one executor's files from the others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from landfall.plans.warehouse import Warehouse


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set from the session's settings when still unset."""
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            configured = f"{warehouse}/landfall-checkpoints"
        context.setCheckpointDir(configured)
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """A fresh, uniquely named warehouse under the checkpoint directory."""
    return Warehouse(spark, f"{checkpoint_root(spark)}/landfall/{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written now as a table in the shared checkpoint folder.

    Unlike a checkpoint, it takes less space, its columns are read one by one, and Spark knows its size and so
    broadcasts it in joins only if it is small.
    """
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
