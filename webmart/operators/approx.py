"""Approximate answers with stated error bounds, and reproducible sampling.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's Greenwald-Khanna sketch (``percentile_approx``); both merge
partial sketches map-side. Heavy hitters use Spark's frequent-items sketch
(``approx_top_k``), so raw page values are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.functions import columns as C
from webmart.operators import models as M
from webmart.session import ensure_checkpoint_dir

# Relative standard deviation of the distinct-count sketch (estimates are
# required within 5%, i.e. five standard deviations).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Pages that one frequent-items sketch follows.
TRACKED_PAGES = 10_000
# Groups of tasks whose sketches are merged first.
MERGE_GROUPS = 1_000
# Pages at or above this share of views are reported.
REPORT_SHARE = 0.0075
SAMPLE_SEED = 42


def approx_users_by_channel(stg: DataFrame) -> DataFrame:
    """Estimated distinct users per channel of each event's own source.

    The event's channel follows from its own normalized triple, which the
    dimension holds by construction, so no join is needed.
    """
    users = stg.where(F.col("user_pseudo_id").isNotNull())
    return users.groupBy(C.channel_group().alias("channel_group")).agg(
        F.approx_count_distinct("user_pseudo_id", DISTINCT_RSD).cast("double").alias("users_estimate")
    )


def approx_daily_users(raw: DataFrame) -> DataFrame:
    """Estimated distinct users per load date."""
    users = raw.where(F.col("user_pseudo_id").isNotNull())
    return users.groupBy("event_date").agg(
        F.approx_count_distinct("user_pseudo_id", DISTINCT_RSD).cast("double").alias("users_estimate")
    )


def approx_session_duration_quantiles(sessions: DataFrame, dim: DataFrame) -> DataFrame:
    """Exact session counts and estimated duration quantiles per channel."""
    s = M.sessions_with_channel(sessions, dim).where(
        F.col("session_start_at").isNotNull() & F.col("session_end_at").isNotNull()
    )
    duration = (C.to_event_timestamp("session_end_at") - C.to_event_timestamp("session_start_at")) / F.lit(1e6)
    q = F.percentile_approx(duration, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = s.groupBy("channel_group").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
    return out.select("channel_group", "sessions", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_pages(stg: DataFrame, tracked: int = TRACKED_PAGES, share: float = REPORT_SHARE) -> DataFrame:
    """Pages with at least ~1% of page views and their estimated view counts.

    A frequent-items sketch of ``tracked`` pages misses a count by about
    3.5 / ``tracked`` of all views N, so 0.035% of N with 10,000. Reporting
    estimates of at least 0.75% of N then includes every page of 1% and none
    under 0.5%. Sketches are merged in two steps, so that no task has to take
    those of all others.
    """
    views = stg.where((F.col("event_name") == F.lit("page_view")) & F.col("page_location").isNotNull())
    parts = views.select("page_location", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("part")).groupBy("part").agg(
        F.expr(f"approx_top_k_accumulate(page_location, {tracked})").alias("sketch"), F.count("*").alias("views")
    )
    merged = parts.agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("views").alias("views")).where("views > 0")
    top = merged.select("views", F.explode(F.expr(f"approx_top_k_estimate(sketch, {int(2 / share)})")).alias("page"))
    return top.where(F.col("page.count") >= F.col("views") * share).select(
        F.col("page.item").alias("page_location"), F.col("page.count").cast("double").alias("views_estimate")
    )


def sampled_sessions(sessions: DataFrame, dim: DataFrame, fraction: float = 0.1, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each session kept independently with probability ``fraction``.

    The draw hashes the seed with the session's ids, so the sample is the
    same on every run and every partitioning, and it is stratified by
    channel in expectation.
    """
    s = M.sessions_with_channel(sessions, dim)
    h = F.xxhash64(F.lit(seed), F.col("user_pseudo_id"), F.col("ga_session_id"))
    u = F.pmod(h, F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    return s.where(u < F.lit(fraction)).select(*[c for c in sessions.columns], "channel_group")


def volume_anomalies(stg: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Per channel and day, event volume and its z-score against the channel's days.

    Days run from the first to the last load date; a channel with no events
    on a day gets 0 for it. The grid is one exploded date sequence per
    channel, so it has (channels x days) rows.
    """
    per_day = stg.groupBy("event_date", C.channel_group().alias("channel_group")).agg(
        F.count(F.lit(1)).alias("events")
    )
    # One row per (day, channel): read three times below, built once. Every
    # row has a channel, so its dates span every load date.
    ensure_checkpoint_dir(per_day.sparkSession)
    per_day = per_day.checkpoint()
    bounds = per_day.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).collect()[0]
    channels = per_day.select("channel_group").distinct()
    grid = channels.select(
        "channel_group", F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).alias("event_date")
    )
    filled = grid.join(per_day, ["event_date", "channel_group"], "left").select(
        "event_date", "channel_group", F.coalesce("events", F.lit(0)).cast("bigint").alias("events")
    )
    stats = filled.groupBy("channel_group").agg(F.avg("events").alias("mean"), F.stddev_pop("events").alias("sd"))
    z = F.when(F.col("sd") != 0, (F.col("events") - F.col("mean")) / F.col("sd"))
    return filled.join(stats, "channel_group").select(
        "event_date",
        "channel_group",
        "events",
        z.alias("z"),
        F.coalesce(F.abs(z) >= F.lit(z_limit), F.lit(False)).alias("is_anomaly"),
    )


VOLUME_ANOMALIES_SQL = (
    M.MARTS_CTE_SQL
    + """
, per_day AS (
  SELECT e.event_date, d.channel_group, count(*) AS events
  FROM fct_events e JOIN dim_traffic_source d USING (traffic_source_key) GROUP BY 1, 2),
grid AS (
  SELECT channel_group,
         CAST(unnest(generate_series((SELECT min(event_date) FROM landed_events),
                                     (SELECT max(event_date) FROM landed_events), INTERVAL 1 DAY)) AS DATE) AS event_date
  FROM (SELECT DISTINCT channel_group FROM per_day)),
filled AS (
  SELECT g.event_date, g.channel_group, coalesce(p.events, 0) AS events
  FROM grid g LEFT JOIN per_day p USING (event_date, channel_group)),
z AS (
  SELECT *, CASE WHEN stddev_pop(events) OVER w <> 0
                 THEN (events - avg(events) OVER w) / stddev_pop(events) OVER w END AS z
  FROM filled WINDOW w AS (PARTITION BY channel_group))
SELECT event_date, channel_group, events, z, coalesce(abs(z) >= 3, false) AS is_anomaly FROM z"""
)
