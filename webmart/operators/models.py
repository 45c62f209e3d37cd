"""Staging view and star-schema marts built from raw events.

``stg_events`` is a narrow projection (no shuffle). ``fct_events`` is another
projection of staging. ``dim_traffic_source`` is a distinct over three short
columns, reduced map-side before its shuffle. ``fct_sessions`` is one
``groupBy().agg()`` on (user, session id); every aggregate is decomposable,
so partial aggregation collapses a hot session to one row per map task before
the exchange and a skewed session cannot overload a reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart.functions import columns as C


def stg_events(raw: DataFrame) -> DataFrame:
    """One typed row per raw row: event time, normalized source, payload fields.

    The payload is parsed once into a struct in its own projection; taking
    the four fields from that struct keeps a single JSON parse per row
    (extracting them straight from the parser expression would let the
    optimizer split it into one parse per field).
    """
    parsed = raw.select(*[c for c in raw.columns if c != "event_params"], C.payload("event_params").alias("_payload"))
    p = F.col("_payload")
    return parsed.select(
        "event_date",
        "event_timestamp",
        C.event_time("event_timestamp").alias("event_at"),
        "event_name",
        "user_pseudo_id",
        "ga_session_id",
        "session_engaged",
        "device_category",
        "operating_system",
        "browser",
        "country",
        C.normalized_source().alias("source"),
        C.normalized_medium().alias("medium"),
        C.normalized_campaign().alias("campaign"),
        p["page_location"].alias("page_location"),
        p["page_title"].alias("page_title"),
        C.safe_double(p["value"]).alias("event_value"),
        p["currency"].alias("currency"),
    )


def dim_traffic_source(stg: DataFrame) -> DataFrame:
    """One row per distinct normalized triple, with surrogate key and channel."""
    triples = stg.select("source", "medium", "campaign").distinct()
    return triples.select(
        C.traffic_source_key().alias("traffic_source_key"),
        "source",
        "medium",
        "campaign",
        C.channel_group().alias("channel_group"),
    )


def fct_events(stg: DataFrame) -> DataFrame:
    """One row per staged event with session and own-traffic-source keys."""
    return stg.select(
        C.event_key().alias("event_key"),
        C.session_key().alias("session_key"),
        C.traffic_source_key().alias("traffic_source_key"),
        "event_date",
        "event_at",
        "event_name",
        "user_pseudo_id",
        "ga_session_id",
        "page_location",
        "page_title",
        "event_value",
        "currency",
    )


def session_aggregates(stg: DataFrame) -> DataFrame:
    """Per (user, session id) aggregates, before keys are hashed.

    First-touch values use ``min`` over a struct whose first field is the
    timestamp: the struct is NULL for rows that may not compete, so the
    earliest usable row wins and ties fall to the smallest remaining fields.
    """
    ts = F.col("event_timestamp")
    page = F.col("page_location")
    purchase = C.is_purchase()
    landing = F.when(page.isNotNull() & ts.isNotNull(), F.struct(ts.alias("t"), page.alias("page")))
    touch = F.when(ts.isNotNull(), F.struct(ts.alias("t"), "source", "medium", "campaign"))
    return stg.groupBy("user_pseudo_id", "ga_session_id").agg(
        F.min("event_date").alias("session_date"),
        F.min(ts).alias("start_us"),
        F.max(ts).alias("end_us"),
        F.count(F.lit(1)).alias("event_count"),
        F.max("session_engaged").alias("is_engaged"),
        F.min(landing).alias("landing"),
        F.min(touch).alias("touch"),
        F.count_if(purchase).alias("purchases"),
        F.sum(F.when(purchase, F.col("event_value"))).alias("revenue_sum"),
    )


def finish_sessions(agg: DataFrame) -> DataFrame:
    """Turn session aggregates into the session fact's 15 columns."""
    return agg.select(
        C.session_key().alias("session_key"),
        "user_pseudo_id",
        "ga_session_id",
        "session_date",
        C.event_time("start_us").alias("session_start_at"),
        C.event_time("end_us").alias("session_end_at"),
        "event_count",
        "is_engaged",
        F.col("landing.page").alias("landing_page"),
        F.col("touch.source").alias("source"),
        F.col("touch.medium").alias("medium"),
        F.col("touch.campaign").alias("campaign"),
        "purchases",
        F.coalesce(F.col("revenue_sum"), F.lit(0.0)).alias("revenue"),
        C.traffic_source_key("touch.source", "touch.medium", "touch.campaign").alias("traffic_source_key"),
    )


def fct_sessions(stg: DataFrame) -> DataFrame:
    """One row per (user, session id) over all dates, NULL ids included."""
    return finish_sessions(session_aggregates(stg))


def dim_users(stg: DataFrame) -> DataFrame:
    """One row per browser: first and last visit, acquisition source, latest device and country, lifetime value.

    Rows are reduced to sessions first, so a crawler's rows never meet in one task.
    """
    at, purchase = F.col("event_timestamp"), C.is_purchase()

    def latest(column: str) -> Column:
        return F.when(at.isNotNull() & F.col(column).isNotNull(), F.struct((-at).alias("t"), column))

    first = F.when(at.isNotNull(), F.struct(at.alias("t"), "source", "medium", "campaign"))
    lowest = {"first_us": at, "minus_last_us": -at, "touch": first, "device": latest("device_category"), "land": latest("country")}
    totals = {"event_count": F.lit(1), "purchases": F.when(purchase, 1).otherwise(0), "revenue": F.when(purchase, F.col("event_value"))}
    for keys in (["user_pseudo_id", "ga_session_id"], ["user_pseudo_id"]):
        rows = (stg if len(keys) == 2 else rows).where("user_pseudo_id IS NOT NULL").groupBy(*keys).agg(
            *(F.min(c).alias(name) for name, c in lowest.items()), *(F.sum(c).alias(name) for name, c in totals.items()), F.count("ga_session_id").alias("sessions")
        )
        lowest, totals = ({name: F.col(name) for name in part} for part in (lowest, totals))
    triple = ["touch.source", "touch.medium", "touch.campaign"]
    return rows.select(
        "user_pseudo_id", C.event_time("first_us").alias("first_seen_at"), C.event_time(-F.col("minus_last_us")).alias("last_seen_at"), "sessions",
        "event_count", F.col("purchases").cast("bigint").alias("purchases"), C.money(F.coalesce("revenue", F.lit(0.0))).alias("revenue"),
        *triple, C.traffic_source_key(*triple).alias("traffic_source_key"), "device.device_category", "land.country",
    )


def sessions_with_channel(sessions: DataFrame, dim: DataFrame) -> DataFrame:
    """Sessions joined to the dimension on traffic_source_key (inner).

    The dimension is small (one row per distinct triple); adaptive execution
    broadcasts it when its measured size allows and falls back to a
    sort-merge join when campaign names explode, so no hint is forced.
    """
    return sessions.join(dim.select("traffic_source_key", "channel_group"), "traffic_source_key", "inner")


# Reference SQL (DuckDB) for the staging view over a raw-events relation.
STG_EVENTS_OVER_SQL = """
SELECT event_date, event_timestamp, make_timestamp(event_timestamp) AS event_at,
       event_name, user_pseudo_id, ga_session_id, session_engaged,
       device_category, operating_system, browser, country,
       coalesce(nullif(traffic_source_source, ''), '(direct)') AS source,
       coalesce(nullif(traffic_source_medium, ''), '(none)') AS medium,
       coalesce(nullif(traffic_source_campaign, ''), '(not set)') AS campaign,
       CASE WHEN json_valid(event_params) THEN json_extract_string(event_params, '$.page_location') END AS page_location,
       CASE WHEN json_valid(event_params) THEN json_extract_string(event_params, '$.page_title') END AS page_title,
       TRY_CAST(CASE WHEN json_valid(event_params) THEN json_extract_string(event_params, '$.value') END AS DOUBLE) AS event_value,
       CASE WHEN json_valid(event_params) THEN json_extract_string(event_params, '$.currency') END AS currency
FROM {source}
"""
STG_EVENTS_SQL = STG_EVENTS_OVER_SQL.format(source="landed_events")

_CHANNEL_CASE_SQL = """CASE WHEN medium IN ('cpc', 'ppc', 'paid') THEN 'paid search'
            WHEN medium = 'organic' THEN 'organic search'
            WHEN medium = 'email' THEN 'email'
            WHEN medium = 'social' THEN 'social'
            WHEN source = '(direct)' THEN 'direct'
            ELSE 'other' END"""

DIM_TRAFFIC_SOURCE_SQL = f"""
SELECT md5(source || '-' || medium || '-' || campaign) AS traffic_source_key,
       source, medium, campaign, {_CHANNEL_CASE_SQL} AS channel_group
FROM (SELECT DISTINCT source, medium, campaign FROM stg_events)
"""

FCT_EVENTS_SQL = """
SELECT md5(user_pseudo_id || '-' || CAST(ga_session_id AS VARCHAR) || '-' || CAST(event_timestamp AS VARCHAR) || '-' || event_name) AS event_key,
       md5(user_pseudo_id || '-' || CAST(ga_session_id AS VARCHAR)) AS session_key,
       md5(source || '-' || medium || '-' || campaign) AS traffic_source_key,
       event_date, event_at, event_name, user_pseudo_id, ga_session_id,
       page_location, page_title, event_value, currency
FROM stg_events
"""

FCT_SESSIONS_SQL = """
SELECT md5(user_pseudo_id || '-' || CAST(ga_session_id AS VARCHAR)) AS session_key,
       user_pseudo_id, ga_session_id, session_date, session_start_at, session_end_at,
       event_count, is_engaged, landing.page AS landing_page,
       touch.source AS source, touch.medium AS medium, touch.campaign AS campaign,
       purchases, revenue,
       md5(touch.source || '-' || touch.medium || '-' || touch.campaign) AS traffic_source_key
FROM (
  SELECT user_pseudo_id, ga_session_id,
         min(event_date) AS session_date,
         make_timestamp(min(event_timestamp)) AS session_start_at,
         make_timestamp(max(event_timestamp)) AS session_end_at,
         count(*) AS event_count,
         max(session_engaged) AS is_engaged,
         min(struct_pack(t := event_timestamp, page := page_location))
           FILTER (WHERE page_location IS NOT NULL AND event_timestamp IS NOT NULL) AS landing,
         min(struct_pack(t := event_timestamp, source := source, medium := medium, campaign := campaign))
           FILTER (WHERE event_timestamp IS NOT NULL) AS touch,
         count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
         coalesce(sum(event_value) FILTER (WHERE event_name = 'purchase'), 0.0) AS revenue
  FROM stg_events
  GROUP BY user_pseudo_id, ga_session_id
)
"""



def marts_cte(source: str, prelude: str = "") -> str:
    """Common table expressions defining all models over the relation ``source``."""
    return f"""
WITH {prelude}stg_events AS ({STG_EVENTS_OVER_SQL.format(source=source)}),
dim_traffic_source AS ({DIM_TRAFFIC_SOURCE_SQL}),
fct_events AS ({FCT_EVENTS_SQL}),
fct_sessions AS ({FCT_SESSIONS_SQL}),
session_channels AS (
  SELECT s.*, d.channel_group FROM fct_sessions s JOIN dim_traffic_source d USING (traffic_source_key)
)
"""


# Common table expressions defining all models over ``landed_events``.
MARTS_CTE_SQL = marts_cte("landed_events")

STG_EVENTS_QUERY_SQL = MARTS_CTE_SQL + "SELECT * FROM stg_events"
DIM_TRAFFIC_SOURCE_QUERY_SQL = MARTS_CTE_SQL + "SELECT * FROM dim_traffic_source"
FCT_EVENTS_QUERY_SQL = MARTS_CTE_SQL + "SELECT * FROM fct_events"
FCT_SESSIONS_QUERY_SQL = MARTS_CTE_SQL + "SELECT * FROM fct_sessions"

DIM_USERS_SQL = MARTS_CTE_SQL + """
SELECT user_pseudo_id, min(event_at) AS first_seen_at, max(event_at) AS last_seen_at, count(DISTINCT ga_session_id) AS sessions,
       count(*) AS event_count, count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       round(coalesce(sum(event_value) FILTER (WHERE event_name = 'purchase'), 0.0), 2) AS revenue,
       touch.source AS source, touch.medium AS medium, touch.campaign AS campaign,
       md5(touch.source || '-' || touch.medium || '-' || touch.campaign) AS traffic_source_key,
       (min(struct_pack(t := -event_timestamp, v := device_category)) FILTER (WHERE event_timestamp IS NOT NULL AND device_category IS NOT NULL)).v AS device_category,
       (min(struct_pack(t := -event_timestamp, v := country)) FILTER (WHERE event_timestamp IS NOT NULL AND country IS NOT NULL)).v AS country
FROM stg_events JOIN (
  SELECT user_pseudo_id, min(struct_pack(t := event_timestamp, source := source, medium := medium, campaign := campaign)) FILTER (WHERE event_timestamp IS NOT NULL) AS touch
  FROM stg_events GROUP BY 1) USING (user_pseudo_id)
GROUP BY user_pseudo_id, touch"""

__all__ = [
    "stg_events",
    "dim_traffic_source",
    "fct_events",
    "fct_sessions",
    "session_aggregates",
    "finish_sessions",
    "sessions_with_channel",
]
