"""Splitting one raw CSV line into its fields, and normalising header names.

A line is one CSV record: comma separated, each field optionally wrapped in double quotes, with a
doubled quote standing for one quote inside a quoted field. Lines without a quote are split at their
commas. The others are split by one `regexp_extract_all` over the line with a comma prepended, so every
field is the text after a comma: either a quoted run or a run without commas.

Regular expressions take most of the time of reading a line, so each function here first tells the
plain values, which it leaves as they are, by comparing their edges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its leading comma: a quoted field (doubled quotes allowed inside) or an unquoted run.
# Possessive quantifiers keep the matcher's stack flat, however many quotes a field has.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'

_BLANK = r"^\s*$"
_EDGE_SPACE = r"^\s+|\s+$"
#: What `\s` stands for in a regular expression.
WHITE_SPACE = " \t\n\x0b\f\r"


def _starts_visible(value: Column) -> Column:
    """Whether the first character is a printable ASCII character other than a space."""
    return (value >= "!") & (value < "\x7f")


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Array of the verbatim field texts of a CSV line, quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.when(line.contains('"'), F.transform(raw, _unquote)).otherwise(F.split(line, ","))


def blank_to_null(value: Column) -> Column:
    """Keep a value verbatim, except that empty or all-white-space text becomes null."""
    nothing = F.lit(None).cast("string")
    return (
        F.when(_starts_visible(value), value)
        .when(value == "", nothing)
        .when(value.rlike(_BLANK), nothing)
        .otherwise(value)
    )


def strip_space(value: Column) -> Column:
    """Remove leading and trailing white space, tabs included (plain `trim` keeps tabs)."""
    plain = _starts_visible(value) & _starts_visible(F.substring(value, -1, 1))
    return F.when(plain, value).otherwise(F.regexp_replace(value, _EDGE_SPACE, ""))


def header_names(header: Column) -> Column:
    """Header line split on commas, each name trimmed and lower-cased."""
    return F.transform(F.split(header, ","), lambda name: F.lower(strip_space(name)))
