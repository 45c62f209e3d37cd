"""Row shaping: payload unpacking and packing, timestamp encoding, page
fields, weighted traffic assignment and engagement flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webmart.functions import columns as C

# Seed text that prefixes the session key when drawing a traffic triple.
ASSIGN_SEED = "42"


def extract_event_params(raw: DataFrame) -> DataFrame:
    """Unpack the JSON payload of every raw row into typed columns.

    ``payload_valid`` holds when the payload is a JSON object; every payload
    column is NULL otherwise. Integer keys keep only JSON integers (a quoted
    or fractional number is not an integer).
    """
    ids = ["event_timestamp", "user_pseudo_id", "ga_session_id", "event_name"]
    p = F.col("_payload")
    return raw.select(*ids, C.payload("event_params").alias("_payload")).select(
        *ids,
        p.isNotNull().alias("payload_valid"),
        p["page_location"].alias("page_location"),
        p["page_title"].alias("page_title"),
        C.safe_double(p["value"]).alias("event_value"),
        p["currency"].alias("currency"),
        p["ga_session_id"].alias("payload_session_id"),
        p["session_engaged"].alias("payload_engaged"),
    )


def normalize_traffic_source(raw: DataFrame) -> DataFrame:
    """Each distinct raw triple, its normalized triple and its row count."""
    raw_cols = ["traffic_source_source", "traffic_source_medium", "traffic_source_campaign"]
    counts = raw.groupBy(*raw_cols).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        *raw_cols,
        C.normalized_source().alias("source"),
        C.normalized_medium().alias("medium"),
        C.normalized_campaign().alias("campaign"),
        "rows",
    )


def pack_event_params(stg: DataFrame) -> DataFrame:
    """Rebuild each staged event's JSON payload from its typed fields.

    ``to_json`` leaves out NULL fields, so a key appears only when its value
    is known; value and currency appear on valued purchases only.
    """
    valued = C.is_purchase() & F.col("event_value").isNotNull()
    payload = F.struct(
        F.col("page_location").alias("page_location"),
        F.col("page_title").alias("page_title"),
        F.col("ga_session_id").alias("ga_session_id"),
        F.col("session_engaged").alias("session_engaged"),
        F.when(valued, F.round("event_value", 2)).alias("value"),
        F.when(valued, F.lit("USD")).alias("currency"),
    )
    return stg.select(C.event_key().alias("event_key"), F.to_json(payload).alias("event_params"))


def to_event_timestamp(raw: DataFrame) -> DataFrame:
    """Distinct event timestamps, their instants and the instants encoded back."""
    ts = raw.where(F.col("event_timestamp").isNotNull()).select("event_timestamp").distinct()
    with_at = ts.select("event_timestamp", C.event_time("event_timestamp").alias("event_at"))
    return with_at.select("event_timestamp", "event_at", C.to_event_timestamp("event_at").alias("event_timestamp_again"))


# The path of a URL: after scheme and host, up to the first '?'.
PATH_PATTERN = r"^.*?://[^/?]*([^?]*)"


def page_fields(paths: DataFrame, origin: str, path: str = "path") -> DataFrame:
    """Location (origin + path) and title of each path.

    The title is the path without outer slashes, inner slashes as spaces,
    or ``home`` when nothing is left.
    """
    p = F.col(path)
    inner = F.expr(f"trim(BOTH '/' FROM `{path}`)")
    title = F.coalesce(F.nullif(F.regexp_replace(inner, "/", " "), F.lit("")), F.lit("home"))
    return paths.select(p.alias("path"), F.concat(F.lit(origin), p).alias("page_location"), title.alias("page_title"))


def paths_of_locations(stg: DataFrame) -> DataFrame:
    """Distinct URL paths of staged page locations that contain a scheme."""
    loc = F.col("page_location")
    raw_path = F.regexp_extract(loc, PATH_PATTERN, 1)
    path = F.when(raw_path == F.lit(""), F.lit("/")).otherwise(raw_path)
    return stg.where(loc.contains("://")).select(path.alias("path")).distinct()


def _intervals(choices: DataFrame, labels: list[str], weight: str) -> DataFrame:
    """Choices ordered by their labels, as [lo, hi) intervals of running weight.

    The last choice's interval is open above, so it also takes draws that no
    running sum exceeds.
    """
    running = Window.orderBy(*labels).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_hi = choices.select(*labels, F.sum(weight).over(running).alias("hi"))
    ordered = Window.orderBy(*labels)
    with_lo = with_hi.select(
        *labels,
        "hi",
        F.lag("hi", 1).over(ordered).alias("lo"),
        F.lead("hi", 1).over(ordered).isNull().alias("is_last"),
    )
    return with_lo.select(
        *labels,
        F.coalesce("lo", F.lit(float("-inf"))).alias("lo"),
        F.when(F.col("is_last"), F.lit(float("inf"))).otherwise(F.col("hi")).alias("hi"),
    )


def draw(key: str, seed: str = ASSIGN_SEED) -> "F.Column":
    """Reproducible uniform draw in [0, 1) from the MD5 of ``seed:key``."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key))), 1, 8), 16, 10).cast("double")
    return h / F.lit(float(2**32))


def assign_weighted(
    df: DataFrame, key: str, choices: DataFrame, labels: list[str], weight: str = "weight", seed: str = ASSIGN_SEED
) -> DataFrame:
    """Give every row of ``df`` one choice, reproducibly and in the weights' proportions.

    Each row draws u from the MD5 of ``seed:key`` and takes the first
    choice (ordered by ``labels``) whose running weight exceeds u, or the
    last choice. The draws are cut into as many equal cells as there are
    choices, and each choice is listed under the cells it touches, so a row
    meets about two choices however long the list is.
    """
    cells = choices.count()
    if cells == 0:
        raise ValueError("there must be at least one choice")

    def cell(at: str) -> Column:
        return F.least(F.floor(F.least(F.greatest(F.col(at), F.lit(0.0)), F.lit(1.0)) * cells), F.lit(cells - 1))

    drawn = df.withColumn("_u", draw(key, seed)).withColumn("_cell", cell("_u"))
    intervals = _intervals(choices, labels, weight)
    intervals = intervals.withColumn("cell", F.explode(F.sequence(cell("lo"), cell("hi"))))
    hit = (drawn["_cell"] == intervals["cell"]) & (drawn["_u"] >= intervals["lo"]) & (drawn["_u"] < intervals["hi"])
    return drawn.join(intervals, hit, "inner").select(*df.columns, *labels)


def assign_traffic_source(raw: DataFrame, mix: DataFrame, seed: str = ASSIGN_SEED) -> DataFrame:
    """Give every session one triple of the weighted traffic mix, reproducibly."""
    sessions = (
        raw.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
        .select(C.session_key().alias("session_key"))
        .distinct()
    )
    return assign_weighted(sessions, "session_key", mix, ["source", "medium", "campaign"], "weight", seed)


def flag_engaged_sessions(raw: DataFrame, min_rows: int = 3) -> DataFrame:
    """Engagement derived from a session's row count, and rows disagreeing.

    Rows are first reduced per (session, given flag), so a hot session
    becomes a handful of rows before the per-session step.
    """
    keys = ["user_pseudo_id", "ga_session_id"]
    per_flag = raw.groupBy(*keys, "session_engaged").agg(F.count(F.lit(1)).alias("n"))
    per_session = per_flag.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("event_count"),
        F.coalesce(F.sum(F.when(F.col("session_engaged") == 1, F.col("n"))), F.lit(0)).alias("n1"),
        F.coalesce(F.sum(F.when(F.col("session_engaged") == 0, F.col("n"))), F.lit(0)).alias("n0"),
    )
    engaged = (F.col("event_count") >= F.lit(min_rows)).cast("bigint")
    agreeing = F.when(engaged == 1, F.col("n1")).otherwise(F.col("n0"))
    return per_session.select(
        *keys,
        "event_count",
        engaged.alias("engaged"),
        (F.col("event_count") - agreeing).cast("bigint").alias("mismatched_rows"),
    )


def partition_row_counts(raw: DataFrame) -> DataFrame:
    """Rows per load date."""
    return raw.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


_IS_OBJECT_SQL = "(CASE WHEN json_valid(event_params) THEN json_type(event_params) = 'OBJECT' ELSE false END)"

EXTRACT_EVENT_PARAMS_SQL = f"""
WITH p AS (SELECT *, coalesce({_IS_OBJECT_SQL}, false) AS valid FROM landed_events)
SELECT event_timestamp, user_pseudo_id, ga_session_id, event_name, valid AS payload_valid,
       CASE WHEN valid THEN json_extract_string(event_params, '$.page_location') END AS page_location,
       CASE WHEN valid THEN json_extract_string(event_params, '$.page_title') END AS page_title,
       TRY_CAST(CASE WHEN valid THEN json_extract_string(event_params, '$.value') END AS DOUBLE) AS event_value,
       CASE WHEN valid THEN json_extract_string(event_params, '$.currency') END AS currency,
       CASE WHEN valid THEN CASE WHEN json_type(event_params, '$.ga_session_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(event_params, '$.ga_session_id') AS BIGINT) END END AS payload_session_id,
       CASE WHEN valid THEN CASE WHEN json_type(event_params, '$.session_engaged') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(event_params, '$.session_engaged') AS BIGINT) END END AS payload_engaged
FROM p"""

NORMALIZE_TRAFFIC_SOURCE_SQL = """
SELECT traffic_source_source, traffic_source_medium, traffic_source_campaign,
       coalesce(nullif(traffic_source_source, ''), '(direct)') AS source,
       coalesce(nullif(traffic_source_medium, ''), '(none)') AS medium,
       coalesce(nullif(traffic_source_campaign, ''), '(not set)') AS campaign,
       count(*) AS rows
FROM landed_events GROUP BY 1, 2, 3"""

TO_EVENT_TIMESTAMP_SQL = """
SELECT DISTINCT event_timestamp, make_timestamp(event_timestamp) AS event_at,
       epoch_us(make_timestamp(event_timestamp)) AS event_timestamp_again
FROM landed_events WHERE event_timestamp IS NOT NULL"""

PAGE_FIELDS_SQL = """
WITH locs AS (
  SELECT CASE WHEN json_valid(event_params) THEN json_extract_string(event_params, '$.page_location') END AS loc
  FROM landed_events),
paths AS (
  SELECT DISTINCT CASE WHEN regexp_extract(loc, '^.*?://[^/?]*([^?]*)', 1) = '' THEN '/'
                       ELSE regexp_extract(loc, '^.*?://[^/?]*([^?]*)', 1) END AS path
  FROM locs WHERE contains(loc, '://'))
SELECT path, 'https://store.example.net' || path AS page_location,
       coalesce(nullif(replace(trim(path, '/'), '/', ' '), ''), 'home') AS page_title
FROM paths"""

ASSIGN_TRAFFIC_SOURCE_SQL = """
WITH sessions AS (
  SELECT DISTINCT md5(user_pseudo_id || '-' || CAST(ga_session_id AS VARCHAR)) AS session_key
  FROM landed_events WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL),
draws AS (
  SELECT session_key, CAST(('0x' || substr(md5('42:' || session_key), 1, 8)) AS BIGINT) / 4294967296.0 AS u FROM sessions),
mix AS (
  SELECT source, medium, campaign,
         sum(weight) OVER (ORDER BY source, medium, campaign ROWS UNBOUNDED PRECEDING) AS hi,
         row_number() OVER (ORDER BY source, medium, campaign DESC) AS from_end
  FROM traffic_mix),
picked AS (
  SELECT d.session_key, m.source, m.medium, m.campaign,
         row_number() OVER (PARTITION BY d.session_key ORDER BY m.hi) AS r
  FROM draws d JOIN mix m ON m.hi > d.u)
SELECT d.session_key,
       coalesce(p.source, (SELECT source FROM mix ORDER BY hi DESC LIMIT 1)) AS source,
       coalesce(p.medium, (SELECT medium FROM mix ORDER BY hi DESC LIMIT 1)) AS medium,
       coalesce(p.campaign, (SELECT campaign FROM mix ORDER BY hi DESC LIMIT 1)) AS campaign
FROM draws d LEFT JOIN (SELECT * FROM picked WHERE r = 1) p USING (session_key)"""

FLAG_ENGAGED_SESSIONS_SQL = """
WITH s AS (
  SELECT user_pseudo_id, ga_session_id, count(*) AS event_count,
         count(*) FILTER (WHERE session_engaged = 1) AS n1, count(*) FILTER (WHERE session_engaged = 0) AS n0
  FROM landed_events GROUP BY 1, 2)
SELECT user_pseudo_id, ga_session_id, event_count,
       CAST(event_count >= 3 AS BIGINT) AS engaged,
       event_count - CASE WHEN event_count >= 3 THEN n1 ELSE n0 END AS mismatched_rows
FROM s"""

PARTITION_ROW_COUNTS_SQL = "SELECT event_date, count(*) AS rows FROM landed_events GROUP BY event_date"
