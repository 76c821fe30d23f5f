"""The derived tables computed straight from a data directory, with no warehouse state.

Each function reads the landing tables of ``data_dir`` and composes sources and operators into one
lazy DataFrame, which Catalyst plans as a whole: the file listing is filtered and broadcast, lines
are bound and parsed without a shuffle, and the only shuffles are the ones the query's grouping or
dedupe needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.activity import user_daily_activity
from landfall.operators.dedupe import events_rejected, fct_events
from landfall.operators.validate import validate_events
from landfall.sources import tables
from landfall.sources.landing import conform_columns, current_deliveries


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_deliveries(tables.landing_files(spark, data_dir))


def conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_columns(current(spark, data_dir), tables.extract_lines(spark, data_dir))


def copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_events(conformed(spark, data_dir))


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fct_events(copies(spark, data_dir))


def rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    return events_rejected(copies(spark, data_dir))


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_daily_activity(facts(spark, data_dir))
