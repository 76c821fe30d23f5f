"""DuckDB statements of what the derived tables return, used to test the Spark jobs.

They run over the input tables registered as views under their own names (landing_files,
extract_lines, product_catalog, load_requests). `with_base` puts the shared chain in front of a
final SELECT: current deliveries, header checks, bound lines (conformed), parsed and validated
copies, facts and activity. The statements follow the same written rules as the Spark code but are
independent of it: different engine, regex dialect and window-based winner choice.
"""

from __future__ import annotations

_TRIM = r"regexp_replace({v}, '^\s+|\s+$', '', 'g')"
_ISO = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z| UTC|\+00:00)?$"
_US = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2}:\d{2})$"
_EVENT_COLUMNS = [
    "event_id", "user_id", "event_type", "timestamp", "sku_id",
    "price_usd", "recipient_id", "platform", "user_type", "updated_at",
]


def _ts(v: str) -> str:
    t = _TRIM.format(v=v)
    return (
        f"CASE WHEN regexp_matches({t}, '{_ISO}') THEN TRY_CAST(regexp_extract({t}, '{_ISO}', 1)"
        f" || ' ' || regexp_extract({t}, '{_ISO}', 2) AS TIMESTAMP)"
        f" WHEN regexp_matches({t}, '{_US}') THEN TRY_CAST(regexp_extract({t}, '{_US}', 3) || '-'"
        f" || regexp_extract({t}, '{_US}', 1) || '-' || regexp_extract({t}, '{_US}', 2) || ' '"
        f" || regexp_extract({t}, '{_US}', 4) AS TIMESTAMP)"
        rf" WHEN regexp_matches({t}, '^\d{{10}}$') THEN TIMESTAMP '1970-01-01 00:00:00'"
        f" + to_seconds(CAST({t} AS BIGINT))"
        rf" WHEN regexp_matches({t}, '^\d{{13}}$') THEN TIMESTAMP '1970-01-01 00:00:00'"
        f" + to_milliseconds(CAST({t} AS BIGINT)) END"
    )


def _ts_format(v: str) -> str:
    t = _TRIM.format(v=v)
    return (
        f"CASE WHEN {v} IS NULL THEN 'null' WHEN ({_ts(v)}) IS NULL THEN 'invalid'"
        f" WHEN regexp_matches({t}, '{_ISO}') THEN 'iso' WHEN regexp_matches({t}, '{_US}') THEN 'us'"
        rf" WHEN regexp_matches({t}, '^\d{{10}}$') THEN 'epoch_seconds' ELSE 'epoch_millis' END"
    )


def _price(v: str) -> str:
    t = "regexp_replace(" + _TRIM.format(v=v) + r", '^\$', '')"
    return rf"CASE WHEN regexp_matches({t}, '^-?\d+(\.\d{{1,2}})?$') THEN TRY_CAST({t} AS DECIMAL(18,2)) END"


def _label(v: str) -> str:
    return "nullif(regexp_replace(lower(" + _TRIM.format(v=v) + r"), '[\s-]+', '_', 'g'), '')"


def _blank(v: str) -> str:
    return rf"CASE WHEN regexp_matches({v}, '^\s*$') THEN NULL ELSE {v} END"


def _field(name: str) -> str:
    return _blank(f"fields[list_position(names, '{name}')]") + f" AS \"{name}\""


PRICE_SQL = _price
TIMESTAMP_SQL = _ts
TIMESTAMP_FORMAT_SQL = _ts_format
LABEL_SQL = _label

HEADER_NAMES = r"list_transform(string_split(header, ','), lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g')))"
SPLIT_FIELDS = (
    r"""list_transform(regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),"""
    r""" lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')"""
    r""" THEN replace(f[2:-2], '""', '"') ELSE f END)"""
)

BASE_CTES = f"""
all_headers AS (
  SELECT *, {HEADER_NAMES} AS names FROM landing_files
),
checked AS (
  SELECT *, CASE WHEN NOT list_contains(names, 'event_id') THEN 'missing_event_id'
                 WHEN len(list_distinct(names)) < len(names) THEN 'repeated_column' END AS problem
  FROM all_headers
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file
                                 ORDER BY delivered_at DESC, delivery_id DESC) AS rn
    FROM checked) WHERE rn = 1
),
uniq_lines AS (
  SELECT delivery_id, line_no, any_value(line) AS line FROM extract_lines
  WHERE line <> '' GROUP BY delivery_id, line_no
),
bound AS (
  SELECT c.source_file, c.delivery_id, l.line_no, c.names, {SPLIT_FIELDS} AS fields
  FROM uniq_lines l JOIN cur c USING (delivery_id) WHERE c.problem IS NULL
),
conformed AS (
  SELECT source_file, delivery_id, line_no, {", ".join(_field(c) for c in _EVENT_COLUMNS)},
         len(fields) <> len(names) AS malformed
  FROM bound
),
typed AS (
  SELECT source_file, delivery_id, line_no, event_id, user_id,
         {_label("event_type")} AS event_type, {_ts('"timestamp"')} AS event_ts, sku_id,
         {_price("price_usd")} AS price_usd,
         price_usd IS NOT NULL AND ({_price("price_usd")}) IS NULL AS price_invalid,
         recipient_id, {_label("platform")} AS platform, {_label("user_type")} AS user_type,
         {_ts("updated_at")} AS updated_at, malformed
  FROM conformed
),
copies AS (
  SELECT source_file, delivery_id, line_no, event_id, user_id, event_type, event_ts, sku_id,
         price_usd, recipient_id, platform, user_type, updated_at,
         CASE WHEN malformed THEN 'malformed_row'
              WHEN event_id IS NULL THEN 'missing_event_id'
              WHEN user_id IS NULL THEN 'missing_user_id'
              WHEN event_type IS NULL OR event_type NOT IN
                   ('app_open', 'product_view', 'add_to_cart', 'purchase', 'gift_send')
                THEN 'invalid_event_type'
              WHEN event_ts IS NULL THEN 'invalid_event_ts'
              WHEN updated_at IS NULL THEN 'invalid_updated_at'
              WHEN event_ts < TIMESTAMP '2000-01-01 00:00:00'
                   OR event_ts > updated_at + INTERVAL 24 HOUR THEN 'event_ts_out_of_range'
              WHEN event_type <> 'app_open' AND (price_invalid OR price_usd < 0) THEN 'invalid_price'
              WHEN event_type = 'purchase' AND price_usd IS NULL THEN 'missing_purchase_price'
         END AS reason
  FROM typed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY
      updated_at DESC NULLS LAST, event_ts DESC NULLS LAST, user_id DESC NULLS LAST,
      event_type DESC NULLS LAST, sku_id DESC NULLS LAST, price_usd DESC NULLS LAST,
      recipient_id DESC NULLS LAST, platform DESC NULLS LAST, user_type DESC NULLS LAST,
      source_file DESC NULLS LAST) AS win_rank,
    row_number() OVER (PARTITION BY event_id ORDER BY
      updated_at ASC NULLS FIRST, event_ts ASC NULLS FIRST, user_id ASC NULLS FIRST,
      event_type ASC NULLS FIRST, sku_id ASC NULLS FIRST, price_usd ASC NULLS FIRST,
      recipient_id ASC NULLS FIRST, platform ASC NULLS FIRST, user_type ASC NULLS FIRST,
      source_file ASC NULLS FIRST) AS oldest_rank
  FROM copies WHERE reason IS NULL
),
facts AS (
  SELECT event_id, user_id, event_type, event_ts, sku_id, price_usd, recipient_id, platform,
         user_type, updated_at, source_file, CAST(event_ts AS DATE) AS event_date
  FROM ranked WHERE win_rank = 1
),
rejected AS (
  SELECT event_id, reason, source_file, line_no FROM copies WHERE reason IS NOT NULL
),
activity AS (
  SELECT user_id, event_date AS activity_date,
         CAST(count(*) FILTER (WHERE event_type = 'app_open') AS BIGINT) AS app_opens,
         CAST(count(*) FILTER (WHERE event_type = 'product_view') AS BIGINT) AS product_views,
         CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS add_to_carts,
         CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
         CAST(count(*) FILTER (WHERE event_type = 'gift_send') AS BIGINT) AS gift_sends,
         CAST(coalesce(sum(price_usd) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(28,2))
           AS purchase_revenue_usd
  FROM facts GROUP BY user_id, event_date
)"""


def with_base(final_select: str) -> str:
    """The shared chain of CTEs followed by ``final_select``."""
    return f"WITH {BASE_CTES}\n{final_select}"


# Per-user daily activity: one row per user and event date, five counts and purchase revenue.
USER_DAILY_ACTIVITY_SQL = with_base("SELECT * FROM activity")

# The newest valid copy of each event id.
FCT_EVENTS_SQL = with_base("SELECT * FROM facts")

# Every refused copy with its reason and origin.
EVENTS_REJECTED_SQL = with_base("SELECT event_id, reason, source_file, line_no FROM rejected")

# Dashboard totals per activity date.
DAILY_TOTALS_SQL = with_base(
    "SELECT activity_date, count(*) AS active_users, sum(app_opens) AS app_opens,"
    " sum(product_views) AS product_views, sum(add_to_carts) AS add_to_carts,"
    " sum(purchases) AS purchases, sum(gift_sends) AS gift_sends,"
    " sum(purchase_revenue_usd) AS purchase_revenue_usd FROM activity GROUP BY activity_date"
)

# Distinct non-null event ids in the current deliveries' bound lines.
SOURCE_IDS_SQL = with_base("SELECT DISTINCT event_id FROM conformed WHERE event_id IS NOT NULL")


# Sessions: a user's events in time order, cut where a pause exceeds 30 minutes.
USER_SESSIONS_SQL = with_base("""
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(price_usd) FILTER (WHERE event_type = 'purchase'), 0) AS purchase_revenue_usd
FROM (
  SELECT *, sum(cut) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS session
  FROM (
    SELECT *, CASE WHEN event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id)
                        <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS cut
    FROM facts))
GROUP BY user_id, session""")

# Users first seen on a date who are active again some days later.
RETENTION_COHORTS_SQL = with_base("""
, firsts AS (SELECT user_id, min(activity_date) AS cohort_date FROM activity GROUP BY user_id)
, sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM firsts GROUP BY cohort_date)
SELECT cohort_date, activity_date - cohort_date AS days_since, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
FROM activity JOIN firsts USING (user_id) JOIN sizes USING (cohort_date)
GROUP BY cohort_date, activity_date""")

# Distinct users active on each date, and in the 7 and 30 days that end with it.
ROLLING_ACTIVE_USERS_SQL = with_base("""
, days AS (SELECT CAST(unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY)) AS DATE) AS day
           FROM activity)
SELECT day AS activity_date,
       count(DISTINCT user_id) FILTER (WHERE a.activity_date = day) AS daily_users,
       count(DISTINCT user_id) FILTER (WHERE a.activity_date > day - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users
FROM days LEFT JOIN activity a ON a.activity_date > day - 30 AND a.activity_date <= day
GROUP BY day""")

# Per product, the users who took each step after the one before it.
PRODUCT_FUNNEL_SQL = with_base("""
, steps AS (SELECT sku_id, user_id, event_type, event_ts FROM facts
            WHERE sku_id IS NOT NULL AND event_type IN ('product_view', 'add_to_cart', 'purchase'))
, carted AS (SELECT c.* FROM steps c JOIN steps v USING (sku_id, user_id)
             WHERE c.event_type = 'add_to_cart' AND v.event_type = 'product_view' AND c.event_ts >= v.event_ts)
, bought AS (SELECT p.* FROM steps p JOIN carted c USING (sku_id, user_id)
             WHERE p.event_type = 'purchase' AND p.event_ts >= c.event_ts)
SELECT sku_id, count(DISTINCT user_id) FILTER (WHERE event_type = 'product_view') AS viewers,
       (SELECT count(DISTINCT user_id) FROM carted WHERE sku_id = steps.sku_id) AS carted,
       (SELECT count(DISTINCT user_id) FROM bought WHERE sku_id = steps.sku_id) AS purchased,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers
FROM steps GROUP BY sku_id""")

# People whose first gift came before any event of their own.
GIFT_ACQUISITION_SQL = with_base("""
, gifts AS (SELECT recipient_id, event_ts AS first_gift_at, user_id AS sender_id FROM facts
            WHERE event_type = 'gift_send' AND recipient_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY recipient_id ORDER BY event_ts, event_id) = 1)
SELECT g.*, min(f.event_ts) AS first_activity_at,
       count(*) FILTER (WHERE f.event_type = 'purchase') AS purchases,
       coalesce(sum(price_usd) FILTER (WHERE f.event_type = 'purchase'), 0) AS purchase_revenue_usd
FROM gifts g LEFT JOIN facts f ON f.user_id = g.recipient_id
GROUP BY ALL HAVING min(f.event_ts) IS NULL OR min(f.event_ts) > first_gift_at""")


def statements() -> dict[str, str]:
    """Query name to DuckDB statement, for every query whose result the statements can state."""
    return {
        "user_daily_activity": USER_DAILY_ACTIVITY_SQL,
        "fct_events": FCT_EVENTS_SQL,
        "events_rejected": EVENTS_REJECTED_SQL,
        "daily_totals": DAILY_TOTALS_SQL,
        "source_ids": SOURCE_IDS_SQL,
        "user_sessions": USER_SESSIONS_SQL,
        "retention_cohorts": RETENTION_COHORTS_SQL,
        "rolling_active_users": ROLLING_ACTIVE_USERS_SQL,
        "product_funnel": PRODUCT_FUNNEL_SQL,
        "gift_acquisition": GIFT_ACQUISITION_SQL,
    }
