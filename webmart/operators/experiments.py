"""Results of A/B tests: conversion and revenue after exposure, per variant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webmart.functions import columns as C
from webmart.operators import models as M

CONTROL = "control"


def experiment_results(stg: DataFrame, exposures: DataFrame) -> DataFrame:
    """Users, buyers, revenue and the z-score against ``control`` for each variant.

    Users who saw several variants of a test are left out of it. A purchase counts
    for a test from the user's first exposure on. Users are summed up one by one
    before the variants are, so a user with very many purchases is combined in the
    tasks that read them.
    """
    keys = ["experiment", "variant", "user_pseudo_id"]
    seen = exposures.where("user_pseudo_id IS NOT NULL").groupBy("experiment", "user_pseudo_id").agg(
        F.min("variant").alias("variant"), F.max("variant").alias("other"), F.min("exposed_at").alias("since")
    )
    taking_part = seen.where("variant = other").select(*keys, "since")
    purchases = stg.where(C.is_purchase()).select("user_pseudo_id", "event_at", "event_value")
    bought = purchases.join(taking_part, "user_pseudo_id").where("event_at >= since").select(*keys, F.lit(1).alias("buyer"), "event_value")
    rows = bought.unionByName(taking_part.select(*keys, F.lit(0).alias("buyer"), F.lit(None).cast("double").alias("event_value")))
    by_user = rows.groupBy(*keys).agg(F.max("buyer").alias("buyer"), F.sum("event_value").alias("value"))
    variants = by_user.groupBy("experiment", "variant").agg(
        F.count("*").alias("users"), F.sum("buyer").alias("buyers"), C.money(F.coalesce(F.sum("value"), F.lit(0.0))).alias("revenue")
    ).withColumn("conversion_rate", F.col("buyers") / F.col("users"))
    # A window over a handful of variants.
    control = F.max(F.when(F.col("variant") == CONTROL, F.struct("users", "buyers", "conversion_rate"))).over(Window.partitionBy("experiment"))
    compared = variants.withColumn("control", control)
    users, buyers = F.col("users") + F.col("control.users"), F.col("buyers") + F.col("control.buyers")
    p = buyers / users
    error = F.sqrt(p * (1 - p) * (1 / F.col("users") + 1 / F.col("control.users")))
    z_score = F.when((F.col("variant") != CONTROL) & (buyers > 0) & (buyers < users), (F.col("conversion_rate") - F.col("control.conversion_rate")) / error)
    return compared.select("experiment", "variant", "users", "buyers", "conversion_rate", "revenue", z_score.alias("z_score"))


EXPERIMENT_RESULTS_SQL = M.MARTS_CTE_SQL + """,
exposed AS (
  SELECT experiment, user_pseudo_id, min(variant) AS variant, min(exposed_at) AS since FROM experiment_exposures
  WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT variant) = 1),
by_user AS (
  SELECT experiment, variant, e.user_pseudo_id, count(s.event_at) > 0 AS buyer, sum(event_value) AS value
  FROM exposed e LEFT JOIN stg_events s ON s.user_pseudo_id = e.user_pseudo_id AND event_name = 'purchase' AND event_at AT TIME ZONE 'UTC' >= since GROUP BY 1, 2, 3),
variants AS (
  SELECT experiment, variant, count(*) AS users, count(*) FILTER (WHERE buyer) AS buyers, round(coalesce(sum(value), 0.0), 2) AS revenue FROM by_user GROUP BY 1, 2),
compared AS (
  SELECT v.*, c.users AS m, v.buyers / v.users AS rate, c.buyers / c.users AS control_rate, (v.buyers + c.buyers) / (v.users + c.users) AS p
  FROM variants v LEFT JOIN variants c ON c.experiment = v.experiment AND c.variant = 'control')
SELECT experiment, variant, users, buyers, rate AS conversion_rate, revenue,
       CASE WHEN variant <> 'control' AND p > 0 AND p < 1 THEN (rate - control_rate) / sqrt(p * (1 - p) * (1 / users + 1 / m)) END AS z_score
FROM compared"""
