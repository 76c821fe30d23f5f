"""Spark queries against independent DuckDB statements of the same tables.

Both run over the whole input tables; rows are compared as multisets after writing every value in
one neutral form (exact numbers as numbers, times as ISO text, missing as None).
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pytest

from landfall.plans import named
from landfall.plans.duckdb_sql import statements

INPUT_TABLES = ["landing_files", "extract_lines", "load_requests", "product_catalog"]

QUERIES = {
    "user_daily_activity": named.user_daily_activity,
    "fct_events": named.fct_events,
    "events_rejected": named.events_rejected,
    "daily_totals": named.daily_totals,
    "source_ids": named.source_ids,
    "user_sessions": named.user_sessions,
    "retention_cohorts": named.retention_cohorts,
    "rolling_active_users": named.rolling_active_users,
    "product_funnel": named.product_funnel,
    "gift_acquisition": named.gift_acquisition,
}


def _neutral(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, (dt.datetime, dt.date)):
        text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
        return text.removesuffix(" 00:00:00")
    if hasattr(value, "to_pydatetime"):
        return _neutral(value.to_pydatetime())
    if hasattr(value, "item"):
        return _neutral(value.item())
    return value


def _rows(records):
    return sorted((tuple(_neutral(v) for v in row) for row in records), key=repr)


def _duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for table in INPUT_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def test_every_statement_has_a_query():
    assert set(statements()) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_statement(spark, small_dir, odd_dir, which, name):
    data_dir = small_dir if which == "small" else odd_dir
    df = QUERIES[name](spark, data_dir)
    columns, expected = _duckdb_rows(data_dir, statements()[name])
    assert df.columns == columns
    got = _rows(df.collect())
    want = _rows(expected)
    assert len(got) == len(want)
    assert got == want
