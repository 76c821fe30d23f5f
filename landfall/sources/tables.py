"""Reading the input tables of a data directory by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
#: The JVM never compiles methods of more bytes than this, but interprets them, which takes several times as long.
COMPILED_BYTES = 8000


def limit_methods(spark: SparkSession) -> None:
    """Has the session split generated code that would be too long for the JVM to compile.

    Parsing a line takes many expressions, which Spark otherwise puts into one method.
    """
    if int(spark.conf.get(METHOD_LIMIT)) > COMPILED_BYTES:
        spark.conf.set(METHOD_LIMIT, str(COMPILED_BYTES))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    limit_methods(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_lines")


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_requests")


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")
