"""Shop reports: products viewed together, and what advertising brings in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webmart.functions import columns as C
from webmart.operators import models as M
from webmart.session import ensure_checkpoint_dir

PRODUCT = r"/product/([^/?#]*)"
TOP_PRODUCTS = 5
# A session's products are paired in blocks of about this many.
BLOCK_PRODUCTS = 500


def also_viewed_products(stg: DataFrame, top: int = TOP_PRODUCTS, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """For every product, those most often viewed in the same session.

    Each session counts once per pair. The products of a session are dealt into
    blocks, and every two blocks meet in a task of their own, so a crawler that
    has seen the whole shop is spread over the cluster. Pairs are added up before
    they are shuffled.
    """
    keys = ["user_pseudo_id", "ga_session_id"]
    seen = stg.where((F.col("event_name") == "page_view") & F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
    seen = seen.select(*keys, F.regexp_extract("page_location", PRODUCT, 1).alias("product")).where("product <> ''").distinct()
    # Each session's products are read several times from here on.
    ensure_checkpoint_dir(stg.sparkSession)
    seen = seen.checkpoint()
    blocks = seen.groupBy(*keys).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("products")).where("products > 1")
    rows = seen.join(blocks, keys).withColumn("own", F.pmod(F.xxhash64("product"), "blocks").cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    low = rows.select(*keys, F.col("own").alias("i"), F.explode(F.filter(every, lambda b: b >= F.col("own"))).alias("j"), F.col("product").alias("a"))
    high = rows.select(*keys, F.explode(F.filter(every, lambda b: b <= F.col("own"))).alias("i"), F.col("own").alias("j"), F.col("product").alias("b"))
    pairs = low.join(high, [*keys, "i", "j"]).where("i < j OR a < b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    together = pairs.groupBy("a", "b").agg(F.count("*").alias("sessions_together"))
    both = together.select(F.explode(F.array(F.struct(F.col("a").alias("product"), F.col("b").alias("also_viewed")), F.struct(F.col("b").alias("product"), F.col("a").alias("also_viewed")))).alias("p"), "sessions_together")
    place = F.row_number().over(Window.partitionBy("product").orderBy(F.desc("sessions_together"), "also_viewed"))
    return both.select("p.*", "sessions_together").withColumn("position", place).where(F.col("position") <= top).select("product", "position", "also_viewed", "sessions_together")


def ad_return_by_campaign(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Advertising cost against sessions and revenue, per date and traffic triple.

    Both sides are summed first and then brought together by one more sum, so
    each cost and session counts once, also where the other side has nothing.
    """
    triple = ["source", "medium", "campaign"]
    visits = sessions.where("source IS NOT NULL").groupBy(F.col("session_date").alias("report_date"), *triple).agg(
        F.count("*").alias("sessions"), F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")
    )
    spent = costs.groupBy(F.col("cost_date").alias("report_date"), *triple).agg(F.sum("clicks").alias("clicks"), F.sum("cost").alias("cost"))
    values = {"clicks": "bigint", "cost": "double", "sessions": "bigint", "purchases": "bigint", "revenue": "double"}
    both = visits.unionByName(spent, allowMissingColumns=True).groupBy("report_date", *triple).agg(*(F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in values.items()))
    both = both.withColumns({c: C.money(c) for c in ("cost", "revenue")})
    return both.select("report_date", *triple, *values, F.when(F.col("cost") > 0, F.col("revenue") / F.col("cost")).alias("return_on_cost"))


ALSO_VIEWED_PRODUCTS_SQL = M.MARTS_CTE_SQL + """,
seen AS (
  SELECT DISTINCT user_pseudo_id, ga_session_id, regexp_extract(page_location, '/product/([^/?#]*)', 1) AS product
  FROM stg_events WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL),
together AS (
  SELECT a.product, b.product AS also_viewed, count(*) AS sessions_together
  FROM seen a JOIN seen b USING (user_pseudo_id, ga_session_id) WHERE a.product <> b.product AND a.product <> '' AND b.product <> '' GROUP BY 1, 2)
SELECT product, CAST(position AS INTEGER) AS position, also_viewed, sessions_together
FROM (SELECT *, row_number() OVER (PARTITION BY product ORDER BY sessions_together DESC, also_viewed) AS position FROM together) WHERE position <= 5"""

AD_RETURN_BY_CAMPAIGN_SQL = M.MARTS_CTE_SQL + """,
visits AS (
  SELECT session_date AS report_date, source, medium, campaign, count(*) AS sessions, sum(purchases) AS purchases, sum(revenue) AS revenue
  FROM fct_sessions WHERE source IS NOT NULL GROUP BY ALL),
spent AS (SELECT cost_date AS report_date, source, medium, campaign, sum(clicks) AS clicks, sum(cost) AS cost FROM ad_costs GROUP BY ALL),
summed AS (
  SELECT report_date, source, medium, campaign, CAST(coalesce(clicks, 0) AS BIGINT) AS clicks, round(coalesce(cost, 0.0), 2) AS cost, coalesce(sessions, 0) AS sessions,
         CAST(coalesce(purchases, 0) AS BIGINT) AS purchases, round(coalesce(revenue, 0.0), 2) AS revenue
  FROM visits FULL JOIN spent USING (report_date, source, medium, campaign))
SELECT *, CASE WHEN cost > 0 THEN revenue / cost END AS return_on_cost FROM summed"""
