"""Marketing and traffic reports over the marts.

The session fact is large and the dimension is small, so reports that need
a session's channel first reduce sessions to one row per traffic-source key
(map-side partial aggregation), then join that handful of rows to the
dimension and roll up per channel. The large side is never shuffled for the
join and the join result equals joining row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webmart.functions import columns as C
from webmart.operators import models as M
from webmart.session import ensure_checkpoint_dir


def _dim_channels(dim: DataFrame) -> DataFrame:
    return dim.select("traffic_source_key", "channel_group")


def channel_rollup(sessions: DataFrame, dim: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Sessions, engaged sessions and revenue per channel (and ``by`` columns)."""
    by = by or []
    per_key = sessions.groupBy("traffic_source_key", *by).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("is_engaged").alias("engaged"),
        F.sum("revenue").alias("revenue"),
    )
    joined = per_key.join(_dim_channels(dim), "traffic_source_key", "inner")
    return joined.groupBy(*by, "channel_group").agg(
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.sum("engaged").cast("bigint").alias("engaged"),
        C.money(F.sum("revenue")).alias("revenue"),
    )


def channel_report(sessions: DataFrame, dim: DataFrame) -> DataFrame:
    """Sessions, engagement and revenue by first-touch channel, top revenue first."""
    out = channel_rollup(sessions, dim).select("channel_group", "sessions", "engaged", "revenue")
    return out.orderBy(F.desc("revenue"), F.asc("channel_group"))


def without_bots(sessions: DataFrame, bot_labels: DataFrame) -> DataFrame:
    """Drop sessions of users a reviewer labelled as bots (exact id match).

    Labels hold one row per reviewed user; a left anti join keeps users
    without a label, users labelled 0 and sessions with a NULL user.
    """
    bots = bot_labels.where(F.col("is_bot") == 1).select("user_pseudo_id")
    return sessions.join(bots, "user_pseudo_id", "left_anti")


def channel_report_without_bots(sessions: DataFrame, dim: DataFrame, bot_labels: DataFrame) -> DataFrame:
    return channel_report(without_bots(sessions, bot_labels), dim)


def daily_channel_report(sessions: DataFrame, dim: DataFrame) -> DataFrame:
    """Channel report per session date (a session counts on its first date only)."""
    out = channel_rollup(sessions, dim, by=["session_date"])
    return out.select("session_date", "channel_group", "sessions", "engaged", "revenue").orderBy(
        "session_date", F.desc("revenue"), "channel_group"
    )


def channel_conversion_rates(sessions: DataFrame, dim: DataFrame) -> DataFrame:
    """Per session date and first-touch channel: sessions, converting sessions,
    conversion rate (4 places) and revenue per session (unrounded).

    Sessions are reduced per (key, date) before the dimension join, as in
    the channel report; rates are computed once per output row.
    """
    per_key = sessions.groupBy("traffic_source_key", "session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("purchases") > 0).alias("converting"),
        F.sum("revenue").alias("revenue"),
    )
    per_channel = (
        per_key.join(_dim_channels(dim), "traffic_source_key", "inner")
        .groupBy("session_date", "channel_group")
        .agg(
            F.sum("sessions").cast("bigint").alias("sessions"),
            F.sum("converting").cast("bigint").alias("converting_sessions"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return per_channel.select(
        "session_date",
        "channel_group",
        "sessions",
        "converting_sessions",
        F.round(F.col("converting_sessions") / F.col("sessions"), 4).alias("conversion_rate"),
        C.money("revenue").alias("revenue"),
        (F.col("revenue") / F.col("sessions")).alias("revenue_per_session"),
    )


def acquisition_channel_value(sessions: DataFrame, dim: DataFrame) -> DataFrame:
    """Users, buyers and lifetime revenue by the channel of each user's first session.

    One partial-aggregated pass per user finds the first session (start,
    then session id, missing ids last) and sums the user's sessions and
    revenue, so a user with very many sessions is collapsed map-side and no
    per-user join or window is needed.
    """
    s = M.sessions_with_channel(sessions, dim).where(
        F.col("user_pseudo_id").isNotNull() & F.col("session_start_at").isNotNull()
    )
    first = F.struct(
        F.col("session_start_at").alias("t"),
        F.col("ga_session_id").isNull().alias("no_sid"),
        F.col("ga_session_id").alias("sid"),
        F.col("channel_group").alias("channel_group"),
    )
    per_user = s.groupBy("user_pseudo_id").agg(
        F.min(first)["channel_group"].alias("channel_group"),
        F.count(F.lit(1)).alias("sessions"),
        F.max(F.col("purchases") > 0).alias("buyer"),
        F.sum("revenue").alias("revenue"),
    )
    per_channel = per_user.groupBy("channel_group").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.count_if("buyer").alias("buyers"),
        F.sum("revenue").alias("revenue"),
    )
    return per_channel.select(
        "channel_group",
        "users",
        "sessions",
        "buyers",
        C.money("revenue").alias("revenue"),
        (F.col("revenue") / F.col("users")).alias("revenue_per_user"),
    )


def session_start_heatmap(sessions: DataFrame) -> DataFrame:
    """Sessions started per UTC weekday (1 = Sunday .. 7 = Saturday) and hour."""
    s = sessions.where(F.col("session_start_at").isNotNull())
    start_us = C.to_event_timestamp("session_start_at")
    day = F.date_from_unix_date(F.floor(start_us / F.lit(86_400_000_000)).cast("int"))
    hour = F.pmod(F.floor(start_us / F.lit(3_600_000_000)), F.lit(24)).cast("int")
    return s.groupBy(F.dayofweek(day).alias("weekday"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("is_engaged") == 1).alias("engaged_sessions"),
        F.count_if(F.col("purchases") > 0).alias("converting_sessions"),
    )


def campaign_report(stg: DataFrame, sessions: DataFrame) -> DataFrame:
    """Events, first-touch sessions, purchases and revenue per traffic triple.

    One aggregation of staging per normalized triple yields both the
    dimension rows and the event counts (an event's own key hashes its
    triple; triples sharing a key share its count), so staging is scanned
    once for both; sessions are reduced per key before the join.
    """
    triples = stg.groupBy("source", "medium", "campaign").agg(F.count(F.lit(1)).alias("n"))
    same_key = Window.partitionBy("traffic_source_key")
    dim = triples.withColumn("traffic_source_key", C.traffic_source_key()).select(
        "traffic_source_key",
        "source",
        "medium",
        "campaign",
        C.channel_group().alias("channel_group"),
        F.sum("n").over(same_key).alias("events"),
    )
    sess = sessions.groupBy("traffic_source_key").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("is_engaged").alias("engaged"),
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
    )
    joined = dim.join(sess, "traffic_source_key", "left")
    has_sessions = F.col("sessions").isNotNull()
    return joined.select(
        "source",
        "medium",
        "campaign",
        "channel_group",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.when(has_sessions, F.col("engaged")).otherwise(F.lit(0)).cast("bigint").alias("engaged"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.when(has_sessions, C.money("revenue")).otherwise(F.lit(0.0)).alias("revenue"),
    )


def landing_page_report(sessions: DataFrame) -> DataFrame:
    """Sessions, engaged and converting sessions and revenue per landing page."""
    return sessions.groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("is_engaged") == 1).alias("engaged_sessions"),
        F.count_if(F.col("purchases") > 0).alias("purchase_sessions"),
        C.money(F.sum("revenue")).alias("revenue"),
    )


FUNNEL_STEPS = ["page_view", "add_to_cart", "begin_checkout", "purchase"]


def purchase_funnel(stg: DataFrame, dim: DataFrame) -> DataFrame:
    """Per channel, sessions reaching each shop step (presence, not order).

    Step flags are computed in the same aggregation that finds each
    session's first touch, so staging is scanned and shuffled once.
    """
    flags = [
        F.max(F.when(F.col("event_name") == F.lit(step), F.lit(1)).otherwise(F.lit(0))).alias(f"with_{step}")
        for step in FUNNEL_STEPS
    ]
    ts = F.col("event_timestamp")
    touch = F.when(ts.isNotNull(), F.struct(ts.alias("t"), "source", "medium", "campaign"))
    per_session = stg.groupBy("user_pseudo_id", "ga_session_id").agg(F.min(touch).alias("touch"), *flags)
    keyed = per_session.select(
        C.traffic_source_key("touch.source", "touch.medium", "touch.campaign").alias("traffic_source_key"),
        *[f"with_{s}" for s in FUNNEL_STEPS],
    )
    per_key = keyed.groupBy("traffic_source_key").agg(
        F.count(F.lit(1)).alias("sessions"), *[F.sum(f"with_{s}").alias(f"with_{s}") for s in FUNNEL_STEPS]
    )
    joined = per_key.join(_dim_channels(dim), "traffic_source_key", "inner")
    return joined.groupBy("channel_group").agg(
        F.sum("sessions").cast("bigint").alias("sessions"),
        *[F.sum(f"with_{s}").cast("bigint").alias(f"with_{s}") for s in FUNNEL_STEPS],
    )


def _distinct_rollup(stg: DataFrame, by: list[str], extra: list) -> DataFrame:
    """Events, distinct users and distinct sessions per ``by`` without Expand.

    Rows are reduced to one per (by, user, session), then per (by, user),
    then per ``by``; each level is a partial-aggregated shuffle, so a hot
    user or session is collapsed on the map side.
    """
    purchase = C.is_purchase()
    lvl1 = stg.groupBy(*by, "user_pseudo_id", "ga_session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(purchase).alias("purchases"),
        F.sum(F.when(purchase, F.col("event_value"))).alias("revenue"),
    )
    both = F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
    lvl2 = lvl1.groupBy(*by, "user_pseudo_id").agg(
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
        F.count_if(both).alias("sessions"),
    )
    return lvl2.groupBy(*by).agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count("user_pseudo_id").alias("users"),
        F.sum("sessions").cast("bigint").alias("sessions"),
        *extra,
    )


def device_country_report(stg: DataFrame) -> DataFrame:
    """Events, users, sessions, purchases and revenue by device and country."""
    out = _distinct_rollup(
        stg,
        ["device_category", "country"],
        [
            F.sum("purchases").cast("bigint").alias("purchases"),
            F.coalesce(C.money(F.sum("revenue")), F.lit(0.0)).alias("revenue"),
        ],
    )
    return out.select("device_category", "country", "events", "users", "sessions", "purchases", "revenue")


def daily_active_users(raw: DataFrame) -> DataFrame:
    """Active users, sessions and events per load date."""
    out = _distinct_rollup(raw.withColumn("event_value", F.lit(None).cast("double")), ["event_date"], [])
    return out.select("event_date", "users", "sessions", "events")


def retention_cohorts(sessions: DataFrame) -> DataFrame:
    """Users per first-session date and the later days they return on.

    Sessions are reduced to distinct (user, session date) pairs, at most one
    row per user and day, so the per-user minimum is a window over a few
    rows per user even for a crawler. Every user has a session on their
    cohort date, so the cohort size is the day-0 count.
    """
    active = sessions.where(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id", "session_date").distinct()
    by_user = Window.partitionBy("user_pseudo_id")
    with_cohort = active.withColumn("cohort_date", F.min("session_date").over(by_user))
    offset = F.datediff("session_date", "cohort_date").cast("int")
    counts = with_cohort.groupBy("cohort_date", offset.alias("day_offset")).agg(F.count(F.lit(1)).alias("users"))
    by_cohort = Window.partitionBy("cohort_date")
    size = F.max(F.when(F.col("day_offset") == 0, F.col("users"))).over(by_cohort)
    return counts.select("cohort_date", "day_offset", "users", size.alias("cohort_size"))


def session_length_distribution(sessions: DataFrame, dim: DataFrame) -> DataFrame:
    """Sessions and revenue per (channel, event_count)."""
    per_key = sessions.groupBy("traffic_source_key", "event_count").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("revenue").alias("revenue")
    )
    joined = per_key.join(_dim_channels(dim), "traffic_source_key", "inner")
    return joined.groupBy("channel_group", "event_count").agg(
        F.sum("sessions").cast("bigint").alias("sessions"), C.money(F.sum("revenue")).alias("revenue")
    )


def revenue_by_hour(stg: DataFrame) -> DataFrame:
    """Purchases and revenue per UTC hour of day (zone independent)."""
    purchases = stg.where(C.is_purchase() & F.col("event_timestamp").isNotNull())
    hour = F.pmod(F.floor(F.col("event_timestamp") / F.lit(3_600_000_000)), F.lit(24)).cast("int")
    return purchases.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count("event_value").alias("valued_purchases"),
        C.money(F.sum("event_value")).alias("revenue"),
    )


def top_pages_by_channel(fct_events: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most viewed pages of each channel (ties: page ascending).

    Views are counted per (source key, page) before the dimension join;
    the rank filter lets Spark apply a per-partition group limit before the
    final shuffle, so each channel ships at most ``k`` rows per task.
    """
    views = fct_events.where((F.col("event_name") == "page_view") & F.col("page_location").isNotNull())
    per_key = views.groupBy("traffic_source_key", "page_location").agg(F.count(F.lit(1)).alias("views"))
    per_channel = (
        per_key.join(_dim_channels(dim), "traffic_source_key", "inner")
        .groupBy("channel_group", "page_location")
        .agg(F.sum("views").cast("bigint").alias("views"))
    )
    w = Window.partitionBy("channel_group").orderBy(F.desc("views"), F.asc("page_location"))
    ranked = per_channel.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("channel_group", F.col("rank").cast("int").alias("rank"), "page_location", "views")


def top_users_by_events(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with most rows (ties: user id ascending)."""
    users = raw.where(F.col("user_pseudo_id").isNotNull())
    per_session = users.groupBy("user_pseudo_id", "ga_session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_timestamp").alias("first_us"),
        F.max("event_timestamp").alias("last_us"),
    )
    per_user = per_session.groupBy("user_pseudo_id").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count("ga_session_id").alias("sessions"),
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
    )
    top = per_user.orderBy(F.desc("events"), F.asc("user_pseudo_id")).limit(k)
    w = Window.orderBy(F.desc("events"), F.asc("user_pseudo_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_pseudo_id",
        "events",
        "sessions",
        C.event_time("first_us").alias("first_seen"),
        C.event_time("last_us").alias("last_seen"),
    )


def new_vs_returning_sessions(sessions: DataFrame) -> DataFrame:
    """Per session date, first sessions of users versus returning sessions.

    Each user's first session comes from a partial-aggregated ``min`` per
    user joined back on the user id; adaptive skew-join handling splits a
    hot user's rows instead of sorting them all in one window task.
    """
    s = sessions.where(
        F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull() & F.col("session_start_at").isNotNull()
    ).select("user_pseudo_id", "ga_session_id", "session_date", "session_start_at", "revenue")
    # Read twice (per-user minimum and the join back); build the sessions once.
    ensure_checkpoint_dir(s.sparkSession)
    s = s.checkpoint()
    order = F.struct("session_start_at", "ga_session_id")
    firsts = s.groupBy("user_pseudo_id").agg(F.min(order).alias("first"))
    flagged = s.join(firsts, "user_pseudo_id").withColumn("is_new", order == F.col("first"))
    new = F.col("is_new")
    return flagged.groupBy("session_date").agg(
        F.count_if(new).alias("new_sessions"),
        F.count_if(~new).alias("returning_sessions"),
        C.money(F.sum(F.when(new, F.col("revenue")))).alias("new_revenue"),
        C.money(F.sum(F.when(~new, F.col("revenue")))).alias("returning_revenue"),
    )


def attribution_disagreement(stg: DataFrame) -> DataFrame:
    """Event-level channel versus the session's first-touch channel.

    Both keys hash a triple the dimension holds, so the channel is derived
    from the triple directly and the event fact is never joined to the
    session fact: events are reduced to one row per (session, own channel)
    with that subgroup's earliest touch, and the session's first touch is
    the minimum over its few subgroups.
    """
    ts = F.col("event_timestamp")
    touch = F.when(ts.isNotNull(), F.struct(ts.alias("t"), "source", "medium", "campaign"))
    keyed = stg.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    sub = keyed.groupBy("user_pseudo_id", "ga_session_id", C.channel_group().alias("event_channel")).agg(
        F.count(F.lit(1)).alias("events"), F.min(touch).alias("touch")
    )
    w = Window.partitionBy("user_pseudo_id", "ga_session_id")
    with_first = sub.withColumn("first", F.min("touch").over(w))
    session_channel = F.when(F.col("first").isNotNull(), C.channel_group("first.source", "first.medium"))
    return with_first.groupBy(session_channel.alias("session_channel"), "event_channel").agg(
        F.sum("events").cast("bigint").alias("events"), F.count(F.lit(1)).alias("sessions")
    )


_SESSION_ROLLUP = """
  SELECT channel_group, count(*) AS sessions, CAST(sum(is_engaged) AS BIGINT) AS engaged,
         round(sum(revenue), 2) AS revenue
  FROM session_channels"""

CHANNEL_REPORT_SQL = M.MARTS_CTE_SQL + _SESSION_ROLLUP + " GROUP BY channel_group ORDER BY revenue DESC, channel_group"

CHANNEL_REPORT_WITHOUT_BOTS_SQL = (
    M.MARTS_CTE_SQL
    + _SESSION_ROLLUP
    + """ WHERE user_pseudo_id IS NULL OR user_pseudo_id NOT IN (SELECT user_pseudo_id FROM bot_labels WHERE is_bot = 1)
  GROUP BY channel_group ORDER BY revenue DESC, channel_group"""
)

CHANNEL_CONVERSION_RATES_SQL = (
    M.MARTS_CTE_SQL
    + """
SELECT session_date, channel_group, count(*) AS sessions, count(*) FILTER (WHERE purchases > 0) AS converting_sessions,
       round(count(*) FILTER (WHERE purchases > 0) / count(*), 4) AS conversion_rate,
       round(sum(revenue), 2) AS revenue, sum(revenue) / count(*) AS revenue_per_session
FROM session_channels GROUP BY session_date, channel_group"""
)

ACQUISITION_CHANNEL_VALUE_SQL = (
    M.MARTS_CTE_SQL
    + """
, u AS (
  SELECT user_pseudo_id,
         arg_min(channel_group, (session_start_at, ga_session_id IS NULL, ga_session_id)) AS channel_group,
         count(*) AS sessions, bool_or(purchases > 0) AS buyer, sum(revenue) AS revenue
  FROM session_channels WHERE user_pseudo_id IS NOT NULL AND session_start_at IS NOT NULL
  GROUP BY user_pseudo_id)
SELECT channel_group, count(*) AS users, CAST(sum(sessions) AS BIGINT) AS sessions,
       count(*) FILTER (WHERE buyer) AS buyers, round(sum(revenue), 2) AS revenue,
       sum(revenue) / count(*) AS revenue_per_user
FROM u GROUP BY channel_group"""
)

SESSION_START_HEATMAP_SQL = (
    M.MARTS_CTE_SQL
    + """
SELECT CAST(dayofweek(session_start_at) + 1 AS INTEGER) AS weekday, CAST(hour(session_start_at) AS INTEGER) AS hour,
       count(*) AS sessions, count(*) FILTER (WHERE is_engaged = 1) AS engaged_sessions,
       count(*) FILTER (WHERE purchases > 0) AS converting_sessions
FROM fct_sessions WHERE session_start_at IS NOT NULL GROUP BY 1, 2"""
)

DAILY_CHANNEL_REPORT_SQL = (
    M.MARTS_CTE_SQL
    + """
SELECT session_date, channel_group, count(*) AS sessions, CAST(sum(is_engaged) AS BIGINT) AS engaged,
       round(sum(revenue), 2) AS revenue
FROM session_channels GROUP BY session_date, channel_group"""
)

CAMPAIGN_REPORT_SQL = (
    M.MARTS_CTE_SQL
    + """
SELECT d.source, d.medium, d.campaign, d.channel_group,
       coalesce(e.events, 0) AS events, coalesce(s.sessions, 0) AS sessions,
       CASE WHEN s.sessions IS NULL THEN 0 ELSE s.engaged END AS engaged,
       coalesce(s.purchases, 0) AS purchases,
       CASE WHEN s.sessions IS NULL THEN 0.0 ELSE round(s.revenue, 2) END AS revenue
FROM dim_traffic_source d
LEFT JOIN (SELECT traffic_source_key, count(*) AS events FROM fct_events GROUP BY 1) e USING (traffic_source_key)
LEFT JOIN (SELECT traffic_source_key, count(*) AS sessions, CAST(sum(is_engaged) AS BIGINT) AS engaged,
                  CAST(sum(purchases) AS BIGINT) AS purchases, sum(revenue) AS revenue
           FROM fct_sessions GROUP BY 1) s USING (traffic_source_key)"""
)

LANDING_PAGE_REPORT_SQL = (
    M.MARTS_CTE_SQL
    + """
SELECT landing_page, count(*) AS sessions, count(*) FILTER (WHERE is_engaged = 1) AS engaged_sessions,
       count(*) FILTER (WHERE purchases > 0) AS purchase_sessions, round(sum(revenue), 2) AS revenue
FROM fct_sessions GROUP BY landing_page"""
)

PURCHASE_FUNNEL_SQL = (
    M.MARTS_CTE_SQL
    + """
, flags AS (
  SELECT user_pseudo_id, ga_session_id,
         max(CASE WHEN event_name = 'page_view' THEN 1 ELSE 0 END) AS pv,
         max(CASE WHEN event_name = 'add_to_cart' THEN 1 ELSE 0 END) AS atc,
         max(CASE WHEN event_name = 'begin_checkout' THEN 1 ELSE 0 END) AS bc,
         max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS pu
  FROM stg_events GROUP BY user_pseudo_id, ga_session_id)
SELECT c.channel_group, count(*) AS sessions, CAST(sum(f.pv) AS BIGINT) AS with_page_view,
       CAST(sum(f.atc) AS BIGINT) AS with_add_to_cart, CAST(sum(f.bc) AS BIGINT) AS with_begin_checkout,
       CAST(sum(f.pu) AS BIGINT) AS with_purchase
FROM session_channels c
JOIN flags f ON c.user_pseudo_id IS NOT DISTINCT FROM f.user_pseudo_id
            AND c.ga_session_id IS NOT DISTINCT FROM f.ga_session_id
GROUP BY c.channel_group"""
)

DEVICE_COUNTRY_REPORT_SQL = (
    M.MARTS_CTE_SQL
    + """
SELECT device_category, country, count(*) AS events, count(DISTINCT user_pseudo_id) AS users,
       count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
                           THEN (user_pseudo_id, ga_session_id) END) AS sessions,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       coalesce(round(sum(event_value) FILTER (WHERE event_name = 'purchase'), 2), 0.0) AS revenue
FROM stg_events GROUP BY device_category, country"""
)

DAILY_ACTIVE_USERS_SQL = """
SELECT event_date, count(DISTINCT user_pseudo_id) AS users,
       count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
                           THEN (user_pseudo_id, ga_session_id) END) AS sessions,
       count(*) AS events
FROM landed_events GROUP BY event_date"""

RETENTION_COHORTS_SQL = (
    M.MARTS_CTE_SQL
    + """
, active AS (SELECT DISTINCT user_pseudo_id, session_date FROM fct_sessions WHERE user_pseudo_id IS NOT NULL),
cohorts AS (SELECT user_pseudo_id, min(session_date) AS cohort_date FROM active GROUP BY 1),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_date, CAST(a.session_date - c.cohort_date AS INTEGER) AS day_offset,
       count(*) AS users, any_value(z.cohort_size) AS cohort_size
FROM active a JOIN cohorts c USING (user_pseudo_id) JOIN sizes z USING (cohort_date)
GROUP BY 1, 2"""
)

SESSION_LENGTH_DISTRIBUTION_SQL = (
    M.MARTS_CTE_SQL
    + """
SELECT channel_group, event_count, count(*) AS sessions, round(sum(revenue), 2) AS revenue
FROM session_channels GROUP BY channel_group, event_count"""
)

REVENUE_BY_HOUR_SQL = (
    M.MARTS_CTE_SQL
    + """
SELECT CAST(hour(event_at) AS INTEGER) AS hour, count(*) AS purchases, count(event_value) AS valued_purchases,
       round(sum(event_value), 2) AS revenue
FROM stg_events WHERE event_name = 'purchase' AND event_timestamp IS NOT NULL GROUP BY 1"""
)

TOP_PAGES_BY_CHANNEL_SQL = (
    M.MARTS_CTE_SQL
    + """
, views AS (
  SELECT d.channel_group, e.page_location, count(*) AS views
  FROM fct_events e JOIN dim_traffic_source d USING (traffic_source_key)
  WHERE e.event_name = 'page_view' AND e.page_location IS NOT NULL GROUP BY 1, 2)
SELECT channel_group, CAST(rank AS INTEGER) AS rank, page_location, views FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_group ORDER BY views DESC, page_location) AS rank FROM views)
WHERE rank <= 5"""
)

TOP_USERS_BY_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_pseudo_id) AS INTEGER) AS rank, * FROM (
  SELECT user_pseudo_id, count(*) AS events, count(DISTINCT ga_session_id) AS sessions,
         make_timestamp(min(event_timestamp)) AS first_seen, make_timestamp(max(event_timestamp)) AS last_seen
  FROM landed_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1
  ORDER BY events DESC, user_pseudo_id LIMIT 20)"""

NEW_VS_RETURNING_SESSIONS_SQL = (
    M.MARTS_CTE_SQL
    + """
, s AS (SELECT *, row_number() OVER (PARTITION BY user_pseudo_id ORDER BY session_start_at, ga_session_id) = 1 AS is_new
        FROM fct_sessions
        WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AND session_start_at IS NOT NULL)
SELECT session_date, count(*) FILTER (WHERE is_new) AS new_sessions, count(*) FILTER (WHERE NOT is_new) AS returning_sessions,
       round(sum(revenue) FILTER (WHERE is_new), 2) AS new_revenue,
       round(sum(revenue) FILTER (WHERE NOT is_new), 2) AS returning_revenue
FROM s GROUP BY session_date"""
)

ATTRIBUTION_DISAGREEMENT_SQL = (
    M.MARTS_CTE_SQL
    + """
SELECT ds.channel_group AS session_channel, de.channel_group AS event_channel,
       count(*) AS events, count(DISTINCT e.session_key) AS sessions
FROM fct_events e JOIN fct_sessions s USING (session_key)
LEFT JOIN dim_traffic_source de ON de.traffic_source_key = e.traffic_source_key
LEFT JOIN dim_traffic_source ds ON ds.traffic_source_key = s.traffic_source_key
WHERE e.session_key IS NOT NULL GROUP BY 1, 2"""
)
