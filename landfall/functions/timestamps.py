"""Parsing event-time and version-time text written in several UTC formats.

Accepted, after trimming white space:

* ISO: ``yyyy-MM-dd`` then a space or ``T``, ``HH:mm:ss``, an optional fraction of one to six
  digits, then optionally ``Z``, `` UTC`` or ``+00:00``;
* US: ``MM/dd/yyyy HH:mm:ss``;
* exactly 10 digits: seconds since 1970-01-01 00:00:00;
* exactly 13 digits: milliseconds since then.

The result is a ``timestamp_ntz`` holding the written clock time, so no session time zone can
shift it. Each format is checked by a regular expression before a ``try_cast``, because plain casts
accept far more than these forms (a bare year, a bare time that takes today's date, other offsets).
Impossible dates such as 2025-02-30 fail the cast and give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.csv_fields import strip_space

ISO_PATTERN = r"^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z| UTC|\+00:00)?$"
US_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$"
EPOCH_SECONDS_PATTERN = r"^\d{10}$"
EPOCH_MILLIS_PATTERN = r"^\d{13}$"



def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _us(text: Column) -> Column:
    date = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 2), F.substring(text, 4, 2))
    return F.concat_ws(" ", date, F.substring(text, 12, 8)).try_cast("timestamp_ntz")


def parse_utc_timestamp(value: Column) -> Column:
    """Text in one of the accepted UTC forms to ``timestamp_ntz``; anything else to null.

    No text has two of the forms, so the first that gives a time is the right one. The ISO form comes first,
    as most files use it; text in another form leaves nothing to cast there.
    """
    text = strip_space(value)
    return F.coalesce(
        F.regexp_extract(text, ISO_PATTERN, 1).try_cast("timestamp_ntz"),
        F.when(text.rlike(US_PATTERN), _us(text))
        .when(
            text.rlike(EPOCH_SECONDS_PATTERN),
            F.timestamp_add("SECOND", text.try_cast("bigint"), _epoch()),
        )
        .when(
            text.rlike(EPOCH_MILLIS_PATTERN),
            F.timestamp_add("MILLISECOND", text.try_cast("bigint"), _epoch()),
        ),
    )


def timestamp_format(value: Column) -> Column:
    """Name of the accepted form a value uses: iso, us, epoch_seconds, epoch_millis, null or invalid.

    Text shaped like an accepted form that names an impossible date is ``invalid``.
    """
    text = strip_space(value)
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(parse_utc_timestamp(value).isNull(), F.lit("invalid"))
        .when(text.rlike(ISO_PATTERN), F.lit("iso"))
        .when(text.rlike(US_PATTERN), F.lit("us"))
        .when(text.rlike(EPOCH_SECONDS_PATTERN), F.lit("epoch_seconds"))
        .otherwise(F.lit("epoch_millis"))
    )
