"""Audits of landed rows: repeats, late loads, cross-date and gappy sessions,
payload quality, quarantine of bad rows and the diff of a re-export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart import schema as S
from webmart.functions import columns as C
from webmart.operators.ordered import with_previous

GAP_SECONDS = 1800


def quarantine_reason() -> "F.Column":
    """First failing rule of a raw row, NULL for a clean row."""
    name = F.col("event_name")
    params = F.col("event_params")
    return (
        F.when(F.col("user_pseudo_id").isNull(), F.lit("null_user"))
        .when(F.col("ga_session_id").isNull(), F.lit("null_session"))
        .when(F.col("event_timestamp").isNull(), F.lit("null_timestamp"))
        .when(name.isNull(), F.lit("null_event_name"))
        .when(~name.isin(*S.ACCEPTED_EVENT_NAMES), F.lit("unknown_event_name"))
        .when(params.isNotNull() & ~C.is_json_object(params), F.lit("bad_payload"))
    )


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``); together they are ``raw``."""
    tagged = raw.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason").isNull()).select(*S.RAW_COLUMNS)
    bad = tagged.where(F.col("reason").isNotNull()).select(*S.RAW_COLUMNS, "reason")
    return clean, bad


def payload_quality_report(raw: DataFrame) -> DataFrame:
    """Payload and purchase-value quality counts per load date."""
    rows = raw.select("event_date", "event_name", F.col("event_params").isNull().alias("no_payload"), C.payload("event_params").alias("fields"))
    fields = F.col("fields")
    purchase = C.is_purchase()
    value = C.safe_double(fields["value"])
    currency = fields["currency"]
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("no_payload").alias("null_payload"),
        F.count_if(~F.col("no_payload") & fields.isNull()).alias("bad_payload"),
        F.count_if(fields.isNotNull() & fields["page_location"].isNull()).alias("no_page_location"),
        F.count_if(purchase).alias("purchases"),
        F.count_if(purchase & value.isNull()).alias("purchases_without_value"),
        F.count_if(purchase & currency.isNotNull() & (currency != F.lit("USD"))).alias("non_usd_purchases"),
    )


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once, with their number of copies.

    Nearly all rows occur once, so a first pass counts short hashes instead of
    holding whole rows in memory. Only rows whose hash repeats are then grouped
    by all columns, which also tells apart different rows of one hash.
    """
    hashed = raw.select(*S.RAW_COLUMNS, F.xxhash64(*S.RAW_COLUMNS).alias("row_hash"))
    repeated = hashed.groupBy("row_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return (
        hashed.join(repeated, "row_hash", "left_semi")
        .groupBy(*S.RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Rows per (load date, days between load date and the event's UTC date)."""
    event_day = F.date_from_unix_date(F.floor(F.col("event_timestamp") / F.lit(86_400_000_000)).cast("int"))
    lag = F.datediff(F.col("event_date"), event_day).cast("int")
    return raw.groupBy("event_date", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))


def cross_date_sessions(raw: DataFrame) -> DataFrame:
    """Sessions whose rows were landed under more than one date."""
    keyed = raw.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    per_day = keyed.groupBy("user_pseudo_id", "ga_session_id", "event_date").agg(F.count(F.lit(1)).alias("n"))
    per_session = per_day.groupBy("user_pseudo_id", "ga_session_id").agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.count(F.lit(1)).alias("dates"),
        F.sum("n").cast("bigint").alias("event_count"),
    )
    return per_session.where(F.col("dates") > 1).select(
        C.session_key().alias("session_key"),
        "user_pseudo_id",
        "ga_session_id",
        "first_date",
        "last_date",
        "dates",
        "event_count",
    )


def session_gap_audit(raw: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions with a pause longer than ``gap_seconds`` between consecutive rows."""
    keys = ["user_pseudo_id", "ga_session_id"]
    rows = raw.where(
        F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull() & F.col("event_timestamp").isNotNull()
    ).select(*keys, "event_timestamp")
    prev = with_previous(rows, keys, "event_timestamp", ["event_timestamp"], ["event_timestamp"])
    gap = (F.col("event_timestamp") - F.col("prev_event_timestamp")) / F.lit(1_000_000.0)
    per_session = prev.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.max(gap).alias("max_gap_seconds"),
        F.count_if(gap > F.lit(float(gap_seconds))).alias("long_gaps"),
    )
    return per_session.where(F.col("long_gaps") > 0).select(
        *keys, C.session_key().alias("session_key"), "event_count", "max_gap_seconds", "long_gaps"
    )


def latest_deliveries(redeliveries: DataFrame) -> DataFrame:
    """One row per re-exported date: its latest delivery (delivered_at, then id)."""
    per_delivery = redeliveries.groupBy("event_date", "delivery_id").agg(F.max("delivered_at").alias("delivered_at"))
    return per_delivery.groupBy("event_date").agg(
        F.max(F.struct("delivered_at", "delivery_id"))["delivery_id"].alias("delivery_id")
    )


def latest_delivery_rows(redeliveries: DataFrame) -> DataFrame:
    """Rows of each date's latest delivery, with the two delivery columns dropped.

    The chosen deliveries are one row per re-exported date, a size bounded
    by the number of calendar days, so they are broadcast to the scan.
    """
    chosen = F.broadcast(latest_deliveries(redeliveries))
    return redeliveries.join(chosen, ["event_date", "delivery_id"], "left_semi").select(*S.RAW_COLUMNS)


def apply_redeliveries(landed: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Raw table after each re-exported date is replaced by its latest delivery."""
    dates = F.broadcast(latest_deliveries(redeliveries).select("event_date"))
    kept = landed.join(dates, "event_date", "left_anti").select(*S.RAW_COLUMNS)
    return kept.unionByName(latest_delivery_rows(redeliveries))


def redelivery_diff(landed: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Per re-exported date: landed vs latest delivered rows as multisets."""
    chosen = latest_deliveries(redeliveries)
    dates = F.broadcast(chosen.select("event_date"))
    old = landed.join(dates, "event_date", "left_semi").select(*S.RAW_COLUMNS, F.lit(1).alias("old"), F.lit(0).alias("new"))
    new = latest_delivery_rows(redeliveries).select("*", F.lit(0).alias("old"), F.lit(1).alias("new"))
    # One grouping of both sides counts the copies of each row on either.
    both = old.unionByName(new).groupBy(*S.RAW_COLUMNS).agg(F.sum("old").alias("n_old"), F.sum("new").alias("n_new"))
    per_date = both.groupBy("event_date").agg(
        F.sum("n_old").cast("bigint").alias("landed_rows"),
        F.sum("n_new").cast("bigint").alias("delivered_rows"),
        F.sum(F.least("n_old", "n_new")).cast("bigint").alias("common_rows"),
    )
    return per_date.join(chosen, "event_date").select(
        "event_date",
        "delivery_id",
        "landed_rows",
        "delivered_rows",
        "common_rows",
        (F.col("landed_rows") - F.col("common_rows")).alias("removed_rows"),
        (F.col("delivered_rows") - F.col("common_rows")).alias("added_rows"),
    )


_RAW_LIST_SQL = ", ".join(S.RAW_COLUMNS)
_IS_OBJECT_SQL = "(CASE WHEN json_valid(event_params) THEN json_type(event_params) = 'OBJECT' ELSE false END)"
_ACCEPTED_SQL = ", ".join(f"'{v}'" for v in S.ACCEPTED_EVENT_NAMES)

QUARANTINE_BAD_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT {_RAW_LIST_SQL},
         CASE WHEN user_pseudo_id IS NULL THEN 'null_user'
              WHEN ga_session_id IS NULL THEN 'null_session'
              WHEN event_timestamp IS NULL THEN 'null_timestamp'
              WHEN event_name IS NULL THEN 'null_event_name'
              WHEN event_name NOT IN ({_ACCEPTED_SQL}) THEN 'unknown_event_name'
              WHEN event_params IS NOT NULL AND NOT {_IS_OBJECT_SQL} THEN 'bad_payload' END AS reason
  FROM landed_events)
WHERE reason IS NOT NULL"""

PAYLOAD_QUALITY_REPORT_SQL = f"""
WITH p AS (
  SELECT event_date, event_params, event_name, {_IS_OBJECT_SQL} AS valid,
         CASE WHEN json_valid(event_params) THEN json_extract_string(event_params, '$.page_location') END AS page_location,
         TRY_CAST(CASE WHEN json_valid(event_params) THEN json_extract_string(event_params, '$.value') END AS DOUBLE) AS value,
         CASE WHEN json_valid(event_params) THEN json_extract_string(event_params, '$.currency') END AS currency
  FROM landed_events)
SELECT event_date, count(*) AS rows,
       count(*) FILTER (WHERE event_params IS NULL) AS null_payload,
       count(*) FILTER (WHERE event_params IS NOT NULL AND NOT coalesce(valid, false)) AS bad_payload,
       count(*) FILTER (WHERE valid AND page_location IS NULL) AS no_page_location,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       count(*) FILTER (WHERE event_name = 'purchase' AND value IS NULL) AS purchases_without_value,
       count(*) FILTER (WHERE event_name = 'purchase' AND currency IS NOT NULL AND currency <> 'USD') AS non_usd_purchases
FROM p GROUP BY event_date"""

REPEATED_ROWS_SQL = f"""
SELECT {_RAW_LIST_SQL}, count(*) AS copies FROM landed_events GROUP BY ALL HAVING count(*) > 1"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT event_date, CAST(event_date - CAST(make_timestamp(event_timestamp) AS DATE) AS INTEGER) AS lag_days,
       count(*) AS rows
FROM landed_events GROUP BY 1, 2"""

CROSS_DATE_SESSIONS_SQL = """
SELECT md5(user_pseudo_id || '-' || CAST(ga_session_id AS VARCHAR)) AS session_key, user_pseudo_id, ga_session_id,
       min(event_date) AS first_date, max(event_date) AS last_date, count(DISTINCT event_date) AS dates,
       count(*) AS event_count
FROM landed_events WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
GROUP BY user_pseudo_id, ga_session_id HAVING count(DISTINCT event_date) > 1"""

SESSION_GAP_AUDIT_SQL = """
WITH g AS (
  SELECT user_pseudo_id, ga_session_id,
         (event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY event_timestamp)) / 1e6 AS gap
  FROM landed_events
  WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT user_pseudo_id, ga_session_id, md5(user_pseudo_id || '-' || CAST(ga_session_id AS VARCHAR)) AS session_key,
       count(*) AS event_count, max(gap) AS max_gap_seconds, count(*) FILTER (WHERE gap > 1800) AS long_gaps
FROM g GROUP BY user_pseudo_id, ga_session_id HAVING count(*) FILTER (WHERE gap > 1800) > 0"""

_LATEST_SQL = """
latest AS (
  SELECT event_date, arg_max(delivery_id, (delivered_at, delivery_id)) AS delivery_id
  FROM event_redeliveries GROUP BY event_date),
delivered AS (
  SELECT r.* EXCLUDE (delivery_id, delivered_at) FROM event_redeliveries r JOIN latest l USING (event_date, delivery_id))"""

APPLY_REDELIVERIES_SQL = f"""
WITH {_LATEST_SQL}
SELECT {_RAW_LIST_SQL} FROM landed_events WHERE event_date NOT IN (SELECT event_date FROM latest)
UNION ALL
SELECT {_RAW_LIST_SQL} FROM delivered"""

REDELIVERY_DIFF_SQL = f"""
WITH {_LATEST_SQL},
old AS (SELECT {_RAW_LIST_SQL}, count(*) AS n FROM landed_events WHERE event_date IN (SELECT event_date FROM latest) GROUP BY ALL),
new AS (SELECT {_RAW_LIST_SQL}, count(*) AS n FROM delivered GROUP BY ALL),
common AS (
  SELECT old.event_date, least(old.n, new.n) AS n FROM old JOIN new ON
  {" AND ".join(f"old.{c} IS NOT DISTINCT FROM new.{c}" for c in S.RAW_COLUMNS)}),
per AS (
  SELECT l.event_date, l.delivery_id,
         coalesce((SELECT sum(n) FROM old WHERE old.event_date = l.event_date), 0) AS landed_rows,
         coalesce((SELECT sum(n) FROM new WHERE new.event_date = l.event_date), 0) AS delivered_rows,
         coalesce((SELECT sum(n) FROM common WHERE common.event_date = l.event_date), 0) AS common_rows
  FROM latest l)
SELECT event_date, delivery_id, CAST(landed_rows AS BIGINT) AS landed_rows, CAST(delivered_rows AS BIGINT) AS delivered_rows,
       CAST(common_rows AS BIGINT) AS common_rows, CAST(landed_rows - common_rows AS BIGINT) AS removed_rows,
       CAST(delivered_rows - common_rows AS BIGINT) AS added_rows
FROM per"""

CHECK_RELATIONSHIPS_SQL = f"""
WITH {_LATEST_SQL},
merged AS (
  SELECT {_RAW_LIST_SQL} FROM landed_events WHERE event_date NOT IN (SELECT event_date FROM latest)
  UNION ALL SELECT {_RAW_LIST_SQL} FROM delivered),
parent AS (
  SELECT DISTINCT md5(coalesce(nullif(traffic_source_source, ''), '(direct)') || '-' ||
                      coalesce(nullif(traffic_source_medium, ''), '(none)') || '-' ||
                      coalesce(nullif(traffic_source_campaign, ''), '(not set)')) AS k
  FROM landed_events),
child AS (
  SELECT md5(user_pseudo_id || '-' || CAST(ga_session_id AS VARCHAR) || '-' || CAST(event_timestamp AS VARCHAR) || '-' || event_name) AS event_key,
         md5(user_pseudo_id || '-' || CAST(ga_session_id AS VARCHAR)) AS session_key,
         md5(coalesce(nullif(traffic_source_source, ''), '(direct)') || '-' ||
             coalesce(nullif(traffic_source_medium, ''), '(none)') || '-' ||
             coalesce(nullif(traffic_source_campaign, ''), '(not set)')) AS traffic_source_key,
         event_date
  FROM merged)
SELECT * FROM child WHERE traffic_source_key IS NOT NULL AND traffic_source_key NOT IN (SELECT k FROM parent)"""

