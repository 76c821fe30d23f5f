"""Parsing conformed copies into typed values and giving each one reject reason, or none.

Rules, first match wins: malformed_row, missing_event_id, missing_user_id, invalid_event_type (null
or outside the five documented types), invalid_event_ts, invalid_updated_at, event_ts_out_of_range
(before 2000-01-01 or more than 24 hours after updated_at), invalid_price (not app_open, and price
text present but not a number, or negative), missing_purchase_price. No rule reads the current time,
and SKU, recipient, platform and user type never reject a copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.labels import canonical_label
from landfall.functions.prices import parse_price, price_is_invalid
from landfall.functions.timestamps import parse_utc_timestamp
from landfall.schema import COPY_COLUMNS, EVENT_TYPES, PLATFORMS, USER_TYPES

EARLIEST_EVENT = "2000-01-01 00:00:00"
MAX_CLOCK_LEAD_HOURS = 24


def normalize_timestamps(conformed: DataFrame) -> DataFrame:
    """event_ts and updated_at parsed from their text, per conformed row."""
    return conformed.select(
        "delivery_id",
        "line_no",
        parse_utc_timestamp(F.col("timestamp")).alias("event_ts"),
        parse_utc_timestamp(F.col("updated_at")).alias("updated_at"),
    )


def normalize_prices(conformed: DataFrame) -> DataFrame:
    """price_usd as money and whether present price text was not a number, per conformed row."""
    return conformed.select(
        "delivery_id",
        "line_no",
        parse_price(F.col("price_usd")).alias("price_usd"),
        price_is_invalid(F.col("price_usd")).alias("price_invalid"),
    )


def canonical_labels(conformed: DataFrame) -> DataFrame:
    """Canonical event_type, platform and user_type, per conformed row."""
    return conformed.select(
        "delivery_id",
        "line_no",
        *[canonical_label(F.col(c)).alias(c) for c in ("event_type", "platform", "user_type")],
    )


def reject_rules() -> dict[str, Column]:
    """The condition of each reject reason over `typed_copies`, in order; null doesn't match."""
    event_type, event_ts, updated_at = F.col("event_type"), F.col("event_ts"), F.col("updated_at")
    price = F.col("price_usd")
    lead_limit = F.timestamp_add("HOUR", F.lit(MAX_CLOCK_LEAD_HOURS), updated_at)
    return {
        "malformed_row": F.col("malformed"),
        "missing_event_id": F.col("event_id").isNull(),
        "missing_user_id": F.col("user_id").isNull(),
        "invalid_event_type": event_type.isNull() | ~event_type.isin(*EVENT_TYPES),
        "invalid_event_ts": event_ts.isNull(),
        "invalid_updated_at": updated_at.isNull(),
        "event_ts_out_of_range": (event_ts < F.lit(EARLIEST_EVENT).cast("timestamp_ntz"))
        | (event_ts > lead_limit),
        "invalid_price": ~event_type.eqNullSafe("app_open") & (F.col("price_invalid") | (price < 0)),
        "missing_purchase_price": (event_type == "purchase") & price.isNull(),
    }


def first_reason(rules: dict[str, Column]) -> Column:
    """The first rule that matches, or null."""
    return F.coalesce(*(F.when(matches, F.lit(reason)) for reason, matches in rules.items()))


def typed_copies(conformed: DataFrame) -> DataFrame:
    """Conformed rows with parsed values, and whether the row is malformed or its price isn't a number."""
    parsed = conformed.select(
        "source_file",
        "delivery_id",
        "line_no",
        "event_id",
        "user_id",
        canonical_label(F.col("event_type")).alias("event_type"),
        parse_utc_timestamp(F.col("timestamp")).alias("event_ts"),
        "sku_id",
        parse_price(F.col("price_usd")).alias("price_usd"),
        F.col("price_usd").isNotNull().alias("price_invalid"),
        "recipient_id",
        canonical_label(F.col("platform")).alias("platform"),
        canonical_label(F.col("user_type")).alias("user_type"),
        parse_utc_timestamp(F.col("updated_at")).alias("updated_at"),
        "malformed",
    )
    # The price is parsed once: one that is given, but gives no number, is invalid.
    return parsed.withColumn("price_invalid", F.col("price_invalid") & F.col("price_usd").isNull())


def validate_events(conformed: DataFrame) -> DataFrame:
    """One typed copy per conformed row with its reject reason (null for a valid copy).

    Parsed values are kept on rejected copies; what does not parse is null.
    """
    typed = typed_copies(conformed)
    return materialized(typed.withColumn("reason", first_reason(reject_rules())).select(*COPY_COLUMNS))


def materialized(df: DataFrame) -> DataFrame:
    """The rows of ``df`` unchanged, with every column produced by a generator.

    Catalyst pushes a filter through a projection by substituting the projected expressions, so a
    filter on ``reason`` would evaluate the whole timestamp, label and price parsing inside the
    filter and then again in the projection above it. A filter cannot pass below a generator's
    output, so filters on these columns run on the values computed once per row.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def _outside(column: str, domain: list[str]) -> Column:
    return ~F.coalesce(F.col(column).isin(*domain), F.lit(False))


def with_domain_flags(copies: DataFrame) -> DataFrame:
    """Adds bad_event_type, bad_platform and bad_user_type; a null label counts as outside."""
    return copies.withColumns(
        {
            "bad_event_type": _outside("event_type", EVENT_TYPES),
            "bad_platform": _outside("platform", PLATFORMS),
            "bad_user_type": _outside("user_type", USER_TYPES),
        }
    )


def domain_flags(copies: DataFrame) -> DataFrame:
    """Per copy, which labels lie outside the documented enumerations; never null."""
    return with_domain_flags(copies).select(
        "delivery_id", "line_no", "bad_event_type", "bad_platform", "bad_user_type"
    )


def field_rule_columns() -> dict[str, Column]:
    """Flags for a SKU, price or recipient that is missing or unexpected for the event type."""
    event_type = F.col("event_type")
    sku, price, recipient = F.col("sku_id"), F.col("price_usd"), F.col("recipient_id")

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    return {
        "missing_sku": flag(sku.isNull() & (event_type != "app_open")),
        "unexpected_sku": flag(sku.isNotNull() & (event_type == "app_open")),
        "missing_price": flag(
            price.isNull() & event_type.isin("product_view", "add_to_cart", "gift_send")
        ),
        "unexpected_price": flag(price.isNotNull() & (event_type == "app_open")),
        "missing_recipient": flag((event_type == "gift_send") & recipient.isNull()),
        "unexpected_recipient": flag(recipient.isNotNull() & (event_type != "gift_send")),
    }


def field_rule_flags(facts: DataFrame) -> DataFrame:
    """Per fact, the six field-rule flags; the fact itself is not changed or rejected."""
    return facts.withColumns(field_rule_columns()).select(
        "event_id", *field_rule_columns().keys()
    )
