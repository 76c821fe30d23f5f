"""Price text to exact money, telling a missing price from one that is present but not a number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.csv_fields import strip_space
from landfall.schema import MONEY

# After trimming and dropping one leading dollar sign: optional minus, digits, optional 1-2 decimals.
PRICE_PATTERN = r"^-?\d+(\.\d{1,2})?$"


def _number_text(value: Column) -> Column:
    text = strip_space(value)
    return F.when(text.startswith("$"), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def parse_price(value: Column) -> Column:
    """``decimal(18,2)`` of an accepted price text; null when absent or not accepted."""
    text = _number_text(value)
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast(MONEY)).otherwise(
        F.lit(None).cast(MONEY)
    )


def price_is_invalid(value: Column) -> Column:
    """True when a price text is present but is not an accepted number (``abc``, ``N/A``)."""
    return value.isNotNull() & parse_price(value).isNull()
