"""Row digests for cheap equality checks between tables.

The digest text joins the ten contract columns with the unit separator U+001F, writing strings
verbatim, timestamps as ``yyyy-MM-dd HH:mm:ss``, prices as plain two-place decimals and null as the
two characters ``\\N``, so that rows that differ anywhere (null placement included) get different
texts. SHA-256 of that text is the row hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.schema import CONTRACT_COLUMNS, COPY_SCHEMA

UNIT_SEPARATOR = "\u001f"
NULL_MARKER = "\\N"

_TYPES = {field.name: field.dataType for field in COPY_SCHEMA.fields}


def _as_text(name: str) -> Column:
    column = F.col(name)
    data_type = _TYPES.get(name, T.StringType())
    # A cast writes a time without zone as it is; date_format would move it in a session zone's gaps.
    text = column if isinstance(data_type, T.StringType) else column.cast("string")
    return F.coalesce(text, F.lit(NULL_MARKER))


def row_hash(columns: list[str] = CONTRACT_COLUMNS) -> Column:
    """Lower-case hexadecimal SHA-256 of the separator-joined text of ``columns``."""
    text = F.concat_ws(UNIT_SEPARATOR, *[_as_text(name) for name in columns])
    return F.sha2(text, 256)


def hash_prefix_value(hex_digest: Column, digits: int = 15, start: int = 1) -> Column:
    """``digits`` hexadecimal digits of a digest, at most 16, as an exact unsigned number."""
    return F.conv(F.substring(hex_digest, start, digits), 16, 10).cast(T.DecimalType(38, 0))


def digest_sums(hex_digest: Column) -> list[Column]:
    """Exact sums over rows of the four parts of a SHA-256, which tell apart multisets of digests in any order.

    Halves of the parts are summed as longs, much faster than decimals; they suit up to two billion rows.
    """
    half = lambda start: F.sum(F.conv(F.substring(hex_digest, start, 8), 16, 10).cast("long")).cast("decimal(20,0)")
    high = F.lit(1 << 32).cast("decimal(10,0)")
    return [(half(start) * high + half(start + 8)).cast("decimal(38,0)") for start in (1, 17, 33, 49)]
