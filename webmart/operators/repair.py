"""Repair of events that lost their session id on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_PAUSE_US = 1_800 * 1_000_000


def _nearest_sessions(lost: DataFrame, known: DataFrame, max_pause_us: int) -> DataFrame:
    """For each (user, time) in ``lost``, the session id of the nearest row in ``known``.

    Time is cut into slices as long as the largest pause, so the nearest row lies
    in the same slice or one beside it. A user's slices are separate groups, which
    spreads a crawler over many tasks, and only slices near a lost id are looked at.
    """
    keys, t = ["user_pseudo_id", "slice"], F.col("event_timestamp")
    own = F.expr(f"event_timestamp div {max_pause_us}")
    probes = lost.select("user_pseudo_id", "event_timestamp").distinct().withColumn("slice", F.explode(F.array(own - 1, own, own + 1)))
    near = known.select("user_pseudo_id", "event_timestamp", "ga_session_id").withColumn("slice", own)
    near = near.join(probes.select(*keys).distinct(), keys, "left_semi")
    rows = near.unionByName(probes, allowMissingColumns=True)
    # Of rows at the same time the smallest id counts; ~id puts it last, and unlike -id never overflows.
    has_id = F.col("ga_session_id").isNotNull()
    before = F.max(F.when(has_id, F.struct(t.alias("t"), (F.bitwise_not("ga_session_id")).alias("id")))).over(Window.partitionBy(*keys).orderBy(t))
    after = F.min(F.when(has_id, F.struct(t.alias("t"), F.col("ga_session_id").alias("id")))).over(Window.partitionBy(*keys).orderBy(t.desc()))
    rows = rows.withColumn("before", before).withColumn("after", after).where(~has_id)
    nearest = F.least(
        F.when(F.col("before").isNotNull(), F.struct((t - F.col("before.t")).alias("pause"), F.bitwise_not(F.col("before.id")).alias("id"))),
        F.when(F.col("after").isNotNull(), F.struct((F.col("after.t") - t).alias("pause"), F.col("after.id").alias("id"))),
    )
    found = rows.groupBy("user_pseudo_id", "event_timestamp").agg(F.min(nearest).alias("nearest"))
    return found.where(F.col("nearest.pause") <= max_pause_us).select("user_pseudo_id", "event_timestamp", F.col("nearest.id").alias("found_id"))


def repair_session_ids(raw: DataFrame, max_pause_us: int = MAX_PAUSE_US) -> DataFrame:
    """All raw rows; a missing session id is taken from the user's nearest row in time.

    That row is at most ``max_pause_us`` away, earlier or later; of equally near
    rows the smallest id counts. ``session_repaired`` tells which ids were filled
    in. Rows without user or time keep no id. Only the few rows without an id are
    shuffled whole; all others pass straight through.
    """
    complete = F.col("user_pseudo_id").isNotNull() & F.col("event_timestamp").isNotNull()
    is_lost = complete & F.col("ga_session_id").isNull()
    lost = raw.where(is_lost)
    found = _nearest_sessions(lost, raw.where(complete & F.col("ga_session_id").isNotNull()), max_pause_us)
    repaired = lost.join(found, ["user_pseudo_id", "event_timestamp"], "left").withColumn("ga_session_id", F.col("found_id"))
    repaired = repaired.select(*raw.columns, F.col("found_id").isNotNull().alias("session_repaired"))
    return raw.where(~is_lost).withColumn("session_repaired", F.lit(False)).unionByName(repaired)


REPAIR_SESSION_IDS_SQL = """
WITH numbered AS (SELECT *, row_number() OVER () AS n FROM landed_events),
near AS (
  SELECT l.n, arg_min(k.ga_session_id, struct_pack(pause := abs(k.event_timestamp - l.event_timestamp), id := k.ga_session_id)) AS found
  FROM numbered l JOIN numbered k ON k.user_pseudo_id = l.user_pseudo_id AND abs(k.event_timestamp - l.event_timestamp) <= 1800000000
  WHERE l.ga_session_id IS NULL AND k.ga_session_id IS NOT NULL GROUP BY 1)
SELECT * EXCLUDE (n, found) REPLACE (coalesce(ga_session_id, found) AS ga_session_id), found IS NOT NULL AS session_repaired
FROM numbered LEFT JOIN near USING (n)"""
