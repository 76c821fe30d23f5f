"""Column functions on small hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from landfall.functions import (
    blank_to_null,
    canonical_label,
    csv_fields,
    header_names,
    parse_price,
    parse_utc_timestamp,
    price_is_invalid,
    row_hash,
    timestamp_format,
)
from landfall.functions.hashing import digest_sums
from landfall.sources import tables


def _one_column(spark, values, expression):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expression(F.col("v"))).collect()]


def test_timestamps_accept_each_form_without_shift(spark):
    values = [
        "2025-01-02 03:04:05",
        "2025-01-02T03:04:05Z",
        "  2025-01-02T03:04:05.123456+00:00\t",
        "2025-01-02 03:04:05 UTC",
        "01/02/2025 03:04:05",
        "1735787045",
        "1735787045000",
    ]
    got = _one_column(spark, values, parse_utc_timestamp)
    base = dt.datetime(2025, 1, 2, 3, 4, 5)
    assert got == [base, base, base.replace(microsecond=123456), base, base, base, base]
    formats = _one_column(spark, values, timestamp_format)
    assert formats == ["iso", "iso", "iso", "iso", "us", "epoch_seconds", "epoch_millis"]


def test_timestamps_refuse_other_text(spark):
    values = [None, "", "2025", "03:04:05", "2025-02-30 00:00:00", "2025-01-02 03:04:05+02:00",
              "173578704", "13/45/2025 00:00:00", "yesterday"]
    assert _one_column(spark, values, parse_utc_timestamp) == [None] * len(values)
    formats = _one_column(spark, values, timestamp_format)
    assert formats[0] == "null"
    assert set(formats[1:]) == {"invalid"}


def test_a_line_separator_after_a_number_is_no_time(spark):
    # Made up for the test: a regular expression's end also matches before these characters.
    values = ["1735787045\u2028", "1735787045000\u0085"]
    assert _one_column(spark, values, parse_utc_timestamp) == [None, None]


def test_prices_are_exact_and_tell_missing_from_invalid(spark):
    values = [None, "12", "12.5", " $7.25 ", "-3.00", "abc", "N/A", "1.234", "", "0.10"]
    got = _one_column(spark, values, parse_price)
    assert got == [None, Decimal("12.00"), Decimal("12.50"), Decimal("7.25"), Decimal("-3.00"),
                   None, None, None, None, Decimal("0.10")]
    invalid = _one_column(spark, values, price_is_invalid)
    assert invalid == [False, False, False, False, False, True, True, True, True, False]


def test_labels_are_canonical_and_idempotent(spark):
    values = ["Add-To-Cart", " ADD_TO_CART ", "add to cart", "add  -  to cart", "   ", None,
              "Gift_Send", "iOS", "brand-new"]
    once = _one_column(spark, values, canonical_label)
    assert once == ["add_to_cart", "add_to_cart", "add_to_cart", "add_to_cart", None, None,
                    "gift_send", "ios", "brand_new"]
    twice = _one_column(spark, once, canonical_label)
    assert twice == once


def test_csv_fields_handle_quotes_and_empties(spark):
    lines = ['a,b,c', 'a,"b,c",d', '"say ""hi""",,x', ',', '"",""', 'only']
    got = _one_column(spark, lines, csv_fields)
    assert got == [["a", "b", "c"], ["a", "b,c", "d"], ['say "hi"', "", "x"], ["", ""],
                   ["", ""], ["only"]]


def test_blank_and_header_names(spark):
    assert _one_column(spark, ["", "  \t", "x", " y "], blank_to_null) == [None, None, "x", " y "]
    got = _one_column(spark, [" Event_ID ,User_Id,\tTimestamp"], header_names)
    assert got == [["event_id", "user_id", "timestamp"]]


def test_row_hash_sees_null_placement(spark):
    cols = ["event_id", "user_id", "event_type"]
    df = spark.createDataFrame(
        [("e1", None, "x"), ("e1", "x", None), ("e1", "", "x"), ("e1", None, "x")],
        "event_id string, user_id string, event_type string",
    )
    hashes = [r[0] for r in df.select(row_hash(cols)).collect()]
    assert len(set(hashes[:3])) == 3
    assert hashes[0] == hashes[3]
    assert all(len(h) == 64 for h in hashes)


def test_code_for_parsing_lines_is_short_enough_to_be_compiled(spark, small_dir):
    spark.conf.unset(tables.METHOD_LIMIT)
    tables.extract_lines(spark, small_dir)
    assert int(spark.conf.get(tables.METHOD_LIMIT)) <= 8000


def test_digest_sums_tell_contents_apart(spark):
    def sums(*lines):
        digests = spark.createDataFrame([(line,) for line in lines], "line string").select(F.sha2("line", 256).alias("h"))
        return tuple(digests.agg(*digest_sums(F.col("h"))).first())

    assert sums("a", "b", "b") == sums("b", "a", "b")
    assert len({sums("a", "b", "b"), sums("a", "a", "b"), sums("a", "b"), sums("a", "b", "c")}) == 4
