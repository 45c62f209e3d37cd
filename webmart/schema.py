"""Declared schemas and fixed vocabularies of raw tracker events."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 raw columns in table order; event_date is the load label (partition).
RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("ga_session_id", T.LongType()),
        T.StructField("session_engaged", T.LongType()),
        T.StructField("device_category", T.StringType()),
        T.StructField("operating_system", T.StringType()),
        T.StructField("browser", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("traffic_source_source", T.StringType()),
        T.StructField("traffic_source_medium", T.StringType()),
        T.StructField("traffic_source_campaign", T.StringType()),
        T.StructField("event_params", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
)
# Re-exported days carry the delivery id and arrival time before the raw columns.
REDELIVERY_SCHEMA = T.StructType(
    [T.StructField("delivery_id", T.LongType()), T.StructField("delivered_at", T.TimestampType())]
    + RAW_SCHEMA.fields
)
# Daily exports carry their arrival time before the raw columns.
EXPORT_SCHEMA = T.StructType([T.StructField("exported_at", T.TimestampType()), *RAW_SCHEMA.fields])
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
# Columns stored inside landed files; the date lives in the folder name.
FILE_COLUMNS = [c for c in RAW_COLUMNS if c != "event_date"]

# Event names the tracker is allowed to send.
ACCEPTED_EVENT_NAMES = [
    "session_start",
    "page_view",
    "scroll",
    "add_to_cart",
    "begin_checkout",
    "purchase",
]

# Defaults for a NULL or empty traffic field: source, medium, campaign.
DEFAULT_SOURCE = "(direct)"
DEFAULT_MEDIUM = "(none)"
DEFAULT_CAMPAIGN = "(not set)"

# Marketing channel rules, first match wins (case and space sensitive):
# paid mediums, then organic, email and social mediums, then direct source.
PAID_MEDIUMS = ["cpc", "ppc", "paid"]
CHANNEL_OTHER = "other"

# Keys read from the JSON payload.
PAYLOAD_SCHEMA = "page_location string, page_title string, value string, currency string, ga_session_id bigint, session_engaged bigint"

FCT_SESSIONS_COLUMNS = [
    "session_key", "user_pseudo_id", "ga_session_id", "session_date",
    "session_start_at", "session_end_at", "event_count", "is_engaged",
    "landing_page", "source", "medium", "campaign", "purchases", "revenue",
    "traffic_source_key",
]
