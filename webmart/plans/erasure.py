"""Erase users who asked for it from stored events, so that no reload brings them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webmart import schema as S
from webmart.operators import models as M
from webmart.plans.pipeline import mart_frames
from webmart.sources import dated
from webmart.sources.mart_store import MartStore


def erase_users(spark: SparkSession, root: str, requests: DataFrame, schema: StructType = S.RAW_SCHEMA) -> DataFrame:
    """Remove all rows of the users in ``requests`` (user_pseudo_id) from a folder of dates.

    Only dates that hold such rows are written again; rows without a user stay.
    Returns event_date, rows_erased and rows_left for every date that the folder
    held. A second run erases nothing; a run that was stopped is finished first.
    """
    dated.finish_rewrites(spark, root, schema)
    rows = dated.read_dates(spark, root, schema)
    users = requests.select("user_pseudo_id").where("user_pseudo_id IS NOT NULL").distinct().withColumn("erased", F.lit(True))
    marked = rows.join(users, "user_pseudo_id", "left").withColumn("erased", F.col("erased").isNotNull())
    counts = marked.groupBy("event_date").agg(F.count_if("erased").alias("rows_erased"), F.count_if(~F.col("erased")).alias("rows_left")).collect()
    touched = [r.event_date for r in counts if r.rows_erased]
    if touched:
        sizes = dated.count_files(spark, root)
        dated.replace_dates(marked.where(~F.col("erased")).select(rows.columns), root, {day: dated.files_for(sizes[day][1]) for day in touched})
    return spark.createDataFrame([tuple(r) for r in counts], "event_date date, rows_erased bigint, rows_left bigint")


def rebuild_marts(spark: SparkSession, root: str, store: MartStore) -> None:
    """Build the marts from what is left, whatever the checks say, and empty all former sets."""
    store.publish(store.write(mart_frames(M.stg_events(dated.read_dates(spark, root))), "erasure"))
    store.empty_former_sets()


ERASE_USERS_SQL = """
SELECT table_name, event_date, count(*) FILTER (WHERE erased) AS rows_erased, count(*) FILTER (WHERE NOT erased) AS rows_left
FROM (
  SELECT 'landed_events' AS table_name, event_date, coalesce(user_pseudo_id IN (SELECT user_pseudo_id FROM erasure_requests), false) AS erased FROM landed_events
  UNION ALL
  SELECT 'event_redeliveries', event_date, coalesce(user_pseudo_id IN (SELECT user_pseudo_id FROM erasure_requests), false) FROM event_redeliveries)
GROUP BY table_name, event_date"""
