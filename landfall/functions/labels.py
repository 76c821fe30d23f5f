"""Canonical spelling of the label columns (event type, platform, user type)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.csv_fields import WHITE_SPACE, strip_space
from landfall.schema import EVENT_TYPES, PLATFORMS, USER_TYPES


def canonical_label(value: Column) -> Column:
    """Strip white space, lower-case, turn each run of white space or hyphens into one underscore.

    ``'Add-To-Cart'``, ``' ADD_TO_CART '`` and ``'add to cart'`` all give ``add_to_cart``. Unknown
    values keep their canonical form; no synonym is guessed. An empty result is null. Applying the
    function twice changes nothing.
    """
    return (
        F.when(value.isin(*EVENT_TYPES, *PLATFORMS, *USER_TYPES), value)
        .when(F.btrim(value, F.lit(WHITE_SPACE)) == "", F.lit(None).cast("string"))
        .otherwise(F.regexp_replace(F.lower(strip_space(value)), r"[\s-]+", "_"))
    )
