"""Column names, types and enumerations shared by every table of the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten event columns in their documented order, as named in an extract header.
EVENT_COLUMNS = [
    "event_id",
    "user_id",
    "event_type",
    "timestamp",
    "sku_id",
    "price_usd",
    "recipient_id",
    "platform",
    "user_type",
    "updated_at",
]

# Documented enumerations of the three label columns.
EVENT_TYPES = ["app_open", "product_view", "add_to_cart", "purchase", "gift_send"]
PLATFORMS = ["ios", "android", "web"]
USER_TYPES = ["b2c", "b2b"]

# Reject reasons in the order the rules are tried; the first that matches wins.
REJECT_REASONS = [
    "malformed_row",
    "missing_event_id",
    "missing_user_id",
    "invalid_event_type",
    "invalid_event_ts",
    "invalid_updated_at",
    "event_ts_out_of_range",
    "invalid_price",
    "missing_purchase_price",
]

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# Columns of one parsed copy (event_copies, validate_events).
COPY_COLUMNS = [
    "source_file",
    "delivery_id",
    "line_no",
    "event_id",
    "user_id",
    "event_type",
    "event_ts",
    "sku_id",
    "price_usd",
    "recipient_id",
    "platform",
    "user_type",
    "updated_at",
    "reason",
]

COPY_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("price_usd", MONEY),
        T.StructField("recipient_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Columns of fct_events, one row per event_id.
FACT_COLUMNS = [
    "event_id",
    "user_id",
    "event_type",
    "event_ts",
    "sku_id",
    "price_usd",
    "recipient_id",
    "platform",
    "user_type",
    "updated_at",
    "source_file",
    "event_date",
]

# The ten contract columns of a fact, the ones digests and equality checks cover.
CONTRACT_COLUMNS = FACT_COLUMNS[:10]

# Winner order among valid copies of one id: each descending, nulls last.
WINNER_ORDER = [
    "updated_at",
    "event_ts",
    "user_id",
    "event_type",
    "sku_id",
    "price_usd",
    "recipient_id",
    "platform",
    "user_type",
    "source_file",
]

ACTIVITY_COUNTS = {
    "app_opens": "app_open",
    "product_views": "product_view",
    "add_to_carts": "add_to_cart",
    "purchases": "purchase",
    "gift_sends": "gift_send",
}

ACTIVITY_COLUMNS = [
    "user_id",
    "activity_date",
    "app_opens",
    "product_views",
    "add_to_carts",
    "purchases",
    "gift_sends",
    "purchase_revenue_usd",
]

# Minimum columns each published table must carry.
REQUIRED_COLUMNS = {
    "fct_events": CONTRACT_COLUMNS,
    "events_rejected": ["event_id", "reason", "source_file"],
    "user_daily_activity": ACTIVITY_COLUMNS,
}
