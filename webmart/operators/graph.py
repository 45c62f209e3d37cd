"""Navigation graph of pages: transitions between viewed pages and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart.operators import models as M
from webmart.operators.ordered import with_previous
from webmart.session import ensure_checkpoint_dir

DAMPING = 0.85
TOLERANCE = 1e-4
MAX_ITERATIONS = 300
CHECK_EVERY = 10


def page_transitions(stg: DataFrame) -> DataFrame:
    """Counts of moves from one viewed page to the next within sessions.

    Views are ordered by timestamp, then page; the predecessor of each view
    comes from a minute-bucketed scan, so a very long session is split over
    many tasks.
    """
    keys = ["user_pseudo_id", "ga_session_id"]
    views = stg.where(
        F.col("user_pseudo_id").isNotNull()
        & F.col("ga_session_id").isNotNull()
        & F.col("event_timestamp").isNotNull()
        & (F.col("event_name") == F.lit("page_view"))
        & F.col("page_location").isNotNull()
    ).select(*keys, "event_timestamp", "page_location")
    prev = with_previous(views, keys, "event_timestamp", ["event_timestamp", "page_location"], ["page_location"])
    moves = prev.where(F.col("prev_page_location").isNotNull()).select(
        F.col("prev_page_location").alias("from_page"), F.col("page_location").alias("to_page")
    )
    return moves.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transitions"))


def page_rank(
    spark: SparkSession,
    transitions: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """PageRank of the transition graph (self-loops dropped, dangling mass spread).

    Teleport and dangling mass are both spread uniformly, so the rank vector
    is proportional to the solution of ``x = 1 + d * M x`` where ``M`` holds
    only the real, weight-normalized links. That iteration needs no global
    scalar per step: each step is one join and one aggregation, several
    steps are chained lazily, and the ranks are normalized once at the end.
    Every ``CHECK_EVERY`` steps the vector is checkpointed to the shared
    folder (cutting lineage, surviving lost executors) and the change is
    measured; iteration stops once the remaining change of every page,
    extrapolated from the observed geometric decay, is below a quarter of
    ``tolerance`` relative to its value.
    """
    ensure_checkpoint_dir(spark)
    transitions = transitions.checkpoint()
    pages = transitions.select(F.col("from_page").alias("page")).union(transitions.select("to_page")).distinct()
    # The steps shuffle short numbers; page texts come back at the end.
    nodes = pages.select("page", F.monotonically_increasing_id().alias("id")).checkpoint()
    edges = (
        transitions.where(F.col("from_page") != F.col("to_page"))
        .join(nodes.toDF("from_page", "src"), "from_page")
        .join(nodes.toDF("to_page", "dst"), "to_page")
        .select("src", "dst", "transitions")
        .checkpoint()
    )
    out_weight = edges.groupBy("src").agg(F.sum("transitions").alias("out"))
    links = edges.join(out_weight, "src").select("src", "dst", (F.col("transitions") / F.col("out")).alias("w")).checkpoint()
    # Only pages with in-links change; a page without in-links keeps x = 1.
    x = links.select(F.col("dst").alias("id")).distinct().select("id", F.lit(1.0).alias("x")).checkpoint()
    done, last_change = 0, None
    while done < max_iterations:
        prev = x
        for _ in range(min(CHECK_EVERY, max_iterations - done)):
            x = (
                links.join(x.select(F.col("id").alias("src"), "x"), "src", "left")
                .groupBy(F.col("dst").alias("id"))
                .agg((F.lit(1.0) + F.lit(damping) * F.sum(F.coalesce("x", F.lit(1.0)) * F.col("w"))).alias("x"))
            )
            done += 1
        x = x.checkpoint()
        stats = (
            x.join(prev.select("id", F.col("x").alias("before")), "id", "left")
            .select((F.col("x") - F.coalesce("before", F.lit(1.0))).alias("step"), "x")
            .agg(F.sum(F.abs("step")).alias("l1"), F.max(F.abs("step") / F.col("x")).alias("rel"))
            .collect()[0]
        )
        change, rel = stats["l1"] or 0.0, stats["rel"] or 0.0
        # Steps only add and shrink geometrically; the observed ratio between
        # successive chunks bounds what the remaining chunks can still add.
        ratio = min(change / last_change, damping**CHECK_EVERY) if last_change else damping**CHECK_EVERY
        if rel * ratio / (1.0 - ratio) <= tolerance / 4:
            break
        last_change = change
    else:
        raise RuntimeError(f"ranks still change after {max_iterations} steps; allow more or lower the damping")
    x = nodes.join(x, "id", "left").select("page", F.coalesce("x", F.lit(1.0)).alias("x"))
    total = x.agg(F.sum("x")).collect()[0][0]
    return x.select(F.col("page").alias("page_location"), (F.col("x") / F.lit(total)).alias("rank"))


PAGE_TRANSITIONS_SQL = (
    M.MARTS_CTE_SQL
    + """
, v AS (
  SELECT page_location AS to_page,
         lag(page_location) OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY event_timestamp, page_location) AS from_page
  FROM stg_events
  WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AND event_timestamp IS NOT NULL
    AND event_name = 'page_view' AND page_location IS NOT NULL)
SELECT from_page, to_page, count(*) AS transitions FROM v WHERE from_page IS NOT NULL GROUP BY 1, 2"""
)
