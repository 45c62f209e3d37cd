"""Multi-touch attribution over users' sessions.

All models start from sessions joined to their first-touch channel (the
session fact is already one row per session, so per-user work is over
sessions, not events).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart.functions import columns as C
from webmart.operators import models as M
from webmart.operators.ordered import prefix_sums_at, with_last_non_null, with_previous
from webmart.session import ensure_checkpoint_dir

DAY_US = 86_400 * 1_000_000
LOOKBACK_DAYS = 30
# Sort key that puts sessions without a start after every real start.
NO_START_LAST = 9_223_372_036_854_775_807


def channel_sessions(sessions: DataFrame, dim: DataFrame) -> DataFrame:
    """Sessions with their channel (inner join on the traffic-source key)."""
    return M.sessions_with_channel(sessions, dim)


def last_touch_attribution(sessions: DataFrame, dim: DataFrame) -> DataFrame:
    """Credit each converting session to the user's latest non-direct channel.

    The latest non-direct channel up to each session is a running
    "last non-NULL" scan over the user's sessions, split by day so that a
    crawler with very many sessions is spread over many tasks.
    """
    s = channel_sessions(sessions, dim).where(
        F.col("user_pseudo_id").isNotNull() & F.col("session_start_at").isNotNull()
    ).select(
        "user_pseudo_id",
        "ga_session_id",
        C.to_event_timestamp("session_start_at").alias("start_us"),
        F.col("ga_session_id").isNull().alias("no_sid"),
        "channel_group",
        "purchases",
        "revenue",
    )
    s = s.withColumn("non_direct", F.when(F.col("channel_group") != F.lit("direct"), F.col("channel_group")))
    # The scan reads the sessions twice; without this they would be built twice.
    ensure_checkpoint_dir(s.sparkSession)
    s = s.checkpoint()
    scanned = with_last_non_null(
        s, ["user_pseudo_id"], "start_us", ["start_us", "no_sid", "ga_session_id"], "non_direct", "last_non_direct"
    )
    converting = scanned.where(F.col("purchases") > 0)
    credited = F.coalesce("last_non_direct", "channel_group")
    return converting.groupBy(credited.alias("channel_group")).agg(
        F.count(F.lit(1)).alias("conversions"), C.money(F.sum("revenue")).alias("revenue")
    )


def linear_attribution(sessions: DataFrame, dim: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Split each conversion equally over the user's sessions in the prior ``days``.

    A touch T belongs to conversion S when T starts in [S - days, S]. The
    number of touches of S is count(start <= S) - count(start < S - days),
    and the credit T receives is the sum of 1/n over conversions starting
    in [T, T + days], again a difference of two prefix sums. Both are
    bucketed prefix sums evaluated at probe times, so no (touch, conversion)
    pair is materialized and a user with very many sessions is split by day.
    """
    keys = ["user_pseudo_id"]
    s = channel_sessions(sessions, dim).where(
        F.col("user_pseudo_id").isNotNull() & F.col("session_start_at").isNotNull()
    ).select(
        "user_pseudo_id",
        "ga_session_id",
        C.to_event_timestamp("session_start_at").alias("t_us"),
        "channel_group",
        (F.col("purchases") > 0).alias("converts"),
        "revenue",
    )
    # Four prefix passes read these sessions; materialize them once in the
    # shared checkpoint folder instead of rebuilding the session fact four times.
    ensure_checkpoint_dir(s.sparkSession)
    s = s.checkpoint()
    # Users without a conversion get no credit; most users are such.
    s = s.join(s.where("converts").select(*keys).distinct(), keys, "left_semi").checkpoint()
    span = days * DAY_US
    ids = [*keys, "ga_session_id"]
    all_sessions = s.select(*keys, "t_us", F.lit(1).cast("bigint").alias("n"))
    conv = s.where("converts").select(*ids, "t_us", "revenue")
    # Touches of S: sessions with start <= S minus those with start < S - span.
    window_ends = conv.select(*ids, "t_us", F.lit(True).alias("inclusive"), "revenue").unionByName(
        conv.select(*ids, (F.col("t_us") - F.lit(span)).alias("t_us"), F.lit(False).alias("inclusive"), "revenue")
    )
    counted = prefix_sums_at(all_sessions, window_ends, keys, ["n"])
    signed = F.when(F.col("inclusive"), F.col("n")).otherwise(-F.col("n"))
    touches_of = counted.groupBy(*ids).agg(
        F.max(F.when(F.col("inclusive"), F.col("t_us"))).alias("t_us"),
        F.max("revenue").alias("revenue"),
        F.sum(signed).alias("touches"),
    )
    shares = touches_of.select(
        *keys,
        "t_us",
        F.lit(1).cast("bigint").alias("c"),
        (F.lit(1.0) / F.col("touches")).alias("share"),
        (F.col("revenue") / F.col("touches")).alias("rev_share"),
    )
    weights = ["c", "share", "rev_share"]
    # Credit of T: conversions with start <= T + span minus those with start < T.
    touch_ends = s.select(*ids, (F.col("t_us") + F.lit(span)).alias("t_us"), F.lit(True).alias("inclusive"), "channel_group")
    touch_ends = touch_ends.unionByName(s.select(*ids, "t_us", F.lit(False).alias("inclusive"), "channel_group"))
    summed = prefix_sums_at(shares, touch_ends, keys, weights)
    sign = F.when(F.col("inclusive"), F.lit(1)).otherwise(F.lit(-1))
    credited = (
        summed.groupBy(*ids, "channel_group")
        .agg(*[F.sum(sign * F.col(w)).alias(w) for w in weights])
        .where(F.col("c") > 0)
        .select("channel_group", F.col("share").alias("conversion_credit"), F.col("rev_share").alias("revenue_credit"))
    )
    return credited.groupBy("channel_group").agg(
        F.sum("conversion_credit").alias("conversions"), C.money(F.sum("revenue_credit")).alias("revenue")
    )


def user_journeys(sessions: DataFrame, dim: DataFrame) -> DataFrame:
    """Each user's ordered channel path, session count, conversion and revenue.

    Sessions are ordered by start, then session id; a missing start or id
    sorts last.

    The path is one array per user by definition; it is assembled by a
    partial-aggregated ``collect_list`` of small structs and sorted once.
    """
    s = channel_sessions(sessions, dim).where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id",
        "ga_session_id",
        C.to_event_timestamp("session_start_at").alias("start_us"),
        "channel_group",
        "purchases",
        "revenue",
    )
    step = F.struct(
        F.col("start_us").isNull().alias("no_start"),
        F.col("start_us").alias("start_us"),
        F.col("ga_session_id").isNull().alias("no_sid"),
        F.col("ga_session_id").alias("ga_session_id"),
        F.col("channel_group").alias("channel_group"),
    )
    per_user = s.groupBy("user_pseudo_id").agg(
        F.sort_array(F.collect_list(step)).alias("steps"),
        F.count(F.lit(1)).alias("sessions"),
        F.max(F.col("purchases") > 0).alias("converted"),
        C.money(F.sum("revenue")).alias("revenue"),
    )
    return per_user.select(
        "user_pseudo_id",
        F.transform("steps", lambda x: x["channel_group"]).alias("path"),
        "sessions",
        "converted",
        "revenue",
    )


START, CONVERSION, NULL_STATE = "start", "conversion", "null"


def journey_transitions(sessions: DataFrame, dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(transition counts, converting-journey count) of journeys cut at the
    first converting session.

    Transitions are counted directly from each session and its predecessor
    in the user's order (a bucketed scan), plus one start step and one end
    step per user, so no path array is built.
    """
    s = channel_sessions(sessions, dim).where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id",
        "ga_session_id",
        F.coalesce(C.to_event_timestamp("session_start_at"), F.lit(NO_START_LAST)).alias("k_us"),
        F.col("ga_session_id").isNull().alias("no_sid"),
        "channel_group",
        (F.col("purchases") > 0).alias("converts"),
    )
    ensure_checkpoint_dir(s.sparkSession)
    s = s.checkpoint()
    order = F.struct("k_us", "no_sid", "ga_session_id")
    cut = s.groupBy("user_pseudo_id").agg(
        F.min(F.when(F.col("converts"), order)).alias("cutoff"), F.max(order).alias("last_key")
    )
    kept = s.join(cut, "user_pseudo_id").where(F.col("cutoff").isNull() | (order <= F.col("cutoff")))
    kept = kept.select("user_pseudo_id", "ga_session_id", "k_us", "no_sid", "channel_group", "cutoff", "last_key")
    prev = with_previous(kept, ["user_pseudo_id"], "k_us", ["k_us", "no_sid", "ga_session_id"], ["channel_group"])
    inner = prev.select(F.coalesce("prev_channel_group", F.lit(START)).alias("src"), F.col("channel_group").alias("dst"))
    end_key = F.coalesce(F.col("cutoff"), F.col("last_key"))
    ends = prev.where(order == end_key).select(
        F.col("channel_group").alias("src"),
        F.when(F.col("cutoff").isNotNull(), F.lit(CONVERSION)).otherwise(F.lit(NULL_STATE)).alias("dst"),
    )
    counts = inner.unionByName(ends).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    converting = cut.where(F.col("cutoff").isNotNull()).agg(F.count(F.lit(1)).alias("journeys"))
    return counts, converting


def _conversion_probability(states: list[str], prob: np.ndarray, removed: str | None = None) -> float:
    """Probability of absorbing in ``conversion`` from ``start``.

    ``prob`` is the row-stochastic transition matrix over ``states``. With
    ``removed``, every transition into that state goes to ``null`` instead.
    """
    p = prob.copy()
    idx = {s: i for i, s in enumerate(states)}
    if removed is not None:
        r = idx[removed]
        p[:, idx[NULL_STATE]] += p[:, r]
        p[:, r] = 0.0
    transient = [i for s, i in idx.items() if s not in (CONVERSION, NULL_STATE)]
    q = p[np.ix_(transient, transient)]
    b = p[transient, idx[CONVERSION]]
    x = np.linalg.solve(np.eye(len(transient)) - q, b)
    return float(x[transient.index(idx[START])])


def markov_channel_attribution(spark: SparkSession, sessions: DataFrame, dim: DataFrame) -> DataFrame:
    """Removal-effect attribution in a first-order Markov chain of journeys.

    Spark counts the transitions; the chain itself has one state per
    channel plus start, conversion and null, so only that small count
    matrix reaches the driver, where the absorption probabilities are
    solved exactly.
    """
    counts, converting = journey_transitions(sessions, dim)
    rows = counts.collect()
    journeys = converting.collect()[0]["journeys"]
    channels = sorted(({r["src"] for r in rows} | {r["dst"] for r in rows}) - {START, CONVERSION, NULL_STATE})
    states = [START, *channels, CONVERSION, NULL_STATE]
    idx = {s: i for i, s in enumerate(states)}
    prob = np.zeros((len(states), len(states)))
    for r in rows:
        prob[idx[r["src"]], idx[r["dst"]]] += r["n"]
    for absorbing in (CONVERSION, NULL_STATE):
        prob[idx[absorbing], idx[absorbing]] = 1.0
    totals = prob.sum(axis=1, keepdims=True)
    prob = np.divide(prob, totals, out=np.zeros_like(prob), where=totals > 0)
    base = _conversion_probability(states, prob) if journeys else 0.0
    effects = {c: (1.0 - _conversion_probability(states, prob, c) / base) if base > 0 else 0.0 for c in channels}
    total = sum(effects.values())
    out = [
        (c, float(effects[c]), float(journeys * effects[c] / total) if total > 0 else 0.0) for c in channels
    ]
    return spark.createDataFrame(out, "channel_group string, removal_effect double, attributed_conversions double")


LAST_TOUCH_ATTRIBUTION_SQL = (
    M.MARTS_CTE_SQL
    + """
, s AS (
  SELECT *, CASE WHEN channel_group <> 'direct' THEN channel_group END AS non_direct
  FROM session_channels WHERE user_pseudo_id IS NOT NULL AND session_start_at IS NOT NULL),
c AS (
  SELECT *, last_value(non_direct IGNORE NULLS) OVER (
           PARTITION BY user_pseudo_id ORDER BY session_start_at, ga_session_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_non_direct
  FROM s)
SELECT coalesce(last_non_direct, channel_group) AS channel_group, count(*) AS conversions,
       round(sum(revenue), 2) AS revenue
FROM c WHERE purchases > 0 GROUP BY 1"""
)

LINEAR_ATTRIBUTION_SQL = (
    M.MARTS_CTE_SQL
    + """
, s AS (SELECT * FROM session_channels WHERE user_pseudo_id IS NOT NULL AND session_start_at IS NOT NULL),
conv AS (
  SELECT a.user_pseudo_id, a.ga_session_id, a.revenue, a.session_start_at, count(*) AS n
  FROM s a JOIN s b ON a.user_pseudo_id = b.user_pseudo_id
   AND b.session_start_at BETWEEN a.session_start_at - INTERVAL 30 DAY AND a.session_start_at
  WHERE a.purchases > 0 GROUP BY 1, 2, 3, 4)
SELECT b.channel_group, sum(1.0 / c.n) AS conversions, round(sum(c.revenue / c.n), 2) AS revenue
FROM conv c JOIN s b ON b.user_pseudo_id = c.user_pseudo_id
 AND b.session_start_at BETWEEN c.session_start_at - INTERVAL 30 DAY AND c.session_start_at
GROUP BY 1"""
)

USER_JOURNEYS_SQL = (
    M.MARTS_CTE_SQL
    + """
SELECT user_pseudo_id,
       list(channel_group ORDER BY session_start_at NULLS LAST, ga_session_id) AS path,
       count(*) AS sessions, bool_or(purchases > 0) AS converted, round(sum(revenue), 2) AS revenue
FROM session_channels WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id"""
)
