"""Batch pipelines: build the marts with check gating, the daily run, and
the incremental rebuild of the session fact after re-exported days."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart.functions import columns as C
from webmart.operators import checks as Q
from webmart.operators import models as M
from webmart.operators import quality
from webmart.sources import landing, raw_table
from webmart.sources.mart_store import MartStore

REPORT_SCHEMA = "model string, column_name string, check_name string, failures bigint"


@dataclass
class MartNames:
    """Where a build publishes its view and tables."""

    stg_view: str
    events: str
    sessions: str
    dim: str
    location: str

    @classmethod
    def under(cls, location: str, prefix: str = "") -> "MartNames":
        return cls(
            stg_view=f"{prefix}stg_events",
            events=f"{prefix}fct_events",
            sessions=f"{prefix}fct_sessions",
            dim=f"{prefix}dim_traffic_source",
            location=location,
        )


def publish_staging(spark: SparkSession, raw_table_name: str, view: str) -> DataFrame:
    """Register staging as a temp view over a fresh read of the raw table.

    Re-registered on every build, so the view follows each reload.
    """
    stg = M.stg_events(raw_table.scan_table(spark, raw_table_name))
    stg.createOrReplaceTempView(view)
    return spark.table(view)


def mart_frames(stg: DataFrame) -> dict[str, DataFrame]:
    """The three marts over staging, by name."""
    return {"fct_events": M.fct_events(stg), "fct_sessions": M.fct_sessions(stg), "dim_traffic_source": M.dim_traffic_source(stg)}


def build_marts(spark: SparkSession, raw_table_name: str, names: MartNames) -> DataFrame:
    """Publish staging, check it, and only if it passes rebuild and check the marts.

    Returns one row per check that ran. When a staging check fails, the marts
    keep their previous contents and are not checked. The new marts are written
    aside, and readers switch to all three at once; the names then stand for
    the new ones.
    """
    stg = publish_staging(spark, raw_table_name, names.stg_view)
    rows = [tuple(r) for r in Q.staging_checks(stg).collect()]
    store = MartStore(spark, names.location)
    passed = not any(failures for *_, failures in rows)
    if passed:
        store.publish(store.write(mart_frames(stg)))
    marts = {mart: store.read(mart) for mart in ("fct_events", "fct_sessions", "dim_traffic_source")}
    for name, mart in zip((names.events, names.sessions, names.dim), marts.values(), strict=True):
        if mart is not None:
            mart.createOrReplaceTempView(name)
    if passed:
        rows += [tuple(r) for r in Q.mart_checks(*marts.values()).collect()]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def run_daily(
    spark: SparkSession,
    day: str | dt.date,
    delivery: DataFrame,
    landing_root: str,
    raw_table_name: str,
    names: MartNames,
) -> DataFrame:
    """Land day D, reload it into the raw table, rebuild and check the marts.

    Every step replaces rather than appends (dynamic overwrite of D in the
    landing and the raw table, full rebuild of the marts), so a repeat or a
    restart after a stop at any point ends in the same state as one clean run.
    """
    d = landing.parse_day(day)
    day_rows = delivery.where(C.on_event_date(d))
    landing.land_event_days(day_rows, landing_root)
    loaded = raw_table.load_raw_day(spark, raw_table_name, landing_root, d).collect()[0]["rows_loaded"]
    report = build_marts(spark, raw_table_name, names).collect()
    failed = sum(1 for r in report if r["failures"] > 0)
    built = not any(r["failures"] > 0 for r in report if r["model"] == "stg_events")
    return spark.createDataFrame(
        [(d, int(loaded), failed, built)], "event_date date, rows_loaded bigint, checks_failed bigint, marts_built boolean"
    )


def run_backfill(
    spark: SparkSession,
    days: list[str | dt.date],
    delivery: DataFrame,
    landing_root: str,
    raw_table_name: str,
    names: MartNames,
) -> DataFrame:
    """The daily run over several dates: one landing write, one raw-table
    write and one rebuild of the marts for all of them.

    Fails before writing when a requested date has no rows to land.
    Returns one row per date: event_date, rows_loaded, checks_failed,
    marts_built.
    """
    wanted = sorted({landing.parse_day(d) for d in days})
    rows = delivery.where(F.col("event_date").isin(wanted))
    present = {r["event_date"] for r in rows.select("event_date").distinct().collect()}
    missing = [d for d in wanted if d not in present]
    if missing:
        raise ValueError(f"no rows to land for {', '.join(d.isoformat() for d in missing)}")
    landing.land_event_days(rows, landing_root)
    landed = landing.scan_landing(spark, landing_root).where(F.col("event_date").isin(wanted))
    loaded = raw_table.backfill_raw_days(spark, raw_table_name, landed)
    report = build_marts(spark, raw_table_name, names).collect()
    failed = sum(1 for r in report if r["failures"] > 0)
    built = not any(r["failures"] > 0 for r in report if r["model"] == "stg_events")
    return loaded.select(
        "event_date",
        "rows_loaded",
        F.lit(failed).cast("bigint").alias("checks_failed"),
        F.lit(built).alias("marts_built"),
    )


def _null_safe_keys(left: DataFrame, right: DataFrame) -> list:
    return [left[c].eqNullSafe(right[c]) for c in ("user_pseudo_id", "ga_session_id")]


def affected_sessions(landed: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """(user, session id) pairs with rows on a replaced date, before or after."""
    dates = F.broadcast(quality.latest_deliveries(redeliveries).select("event_date"))
    before = landed.join(dates, "event_date", "left_semi").select("user_pseudo_id", "ga_session_id")
    after = quality.latest_delivery_rows(redeliveries).select("user_pseudo_id", "ga_session_id")
    return before.unionByName(after).distinct()


def store_sessions(sessions: DataFrame, table: str, location: str) -> None:
    """Store the session fact as a table partitioned by session_date."""
    sessions.hint("rebalance", "session_date").write.mode("overwrite").format("parquet").partitionBy("session_date").option("path", location).saveAsTable(
        table
    )


def update_stored_sessions(spark: SparkSession, table: str, merged_raw: DataFrame, affected: DataFrame) -> list[dt.date]:
    """Rewrite only the session_date partitions that hold an affected session
    before or after the merge; return those dates.

    The new content of those partitions (kept sessions plus rebuilt ones)
    is checkpointed first, so the overwrite never reads the files it
    replaces. Partitions that still hold rows are replaced by a dynamic
    overwrite; a partition left without sessions is overwritten with no
    rows. Every other partition keeps its files.
    """
    stored = spark.table(table)
    hit = stored.join(affected, _null_safe_keys(stored, affected), "left_semi")
    rows = merged_raw.join(affected, _null_safe_keys(merged_raw, affected), "left_semi")
    rebuilt = M.fct_sessions(M.stg_events(rows))
    touched = sorted(
        r["session_date"]
        for r in hit.select("session_date").unionByName(rebuilt.select("session_date")).distinct().collect()
        if r["session_date"] is not None
    )
    if not touched:
        return []
    in_touched = stored.where(F.col("session_date").isin(touched))
    kept = in_touched.join(affected, _null_safe_keys(in_touched, affected), "left_anti")
    fresh = kept.unionByName(rebuilt.where(F.col("session_date").isin(touched))).checkpoint()
    filled = {r["session_date"] for r in fresh.select("session_date").distinct().collect()}
    location = raw_table.table_location(spark, table)
    if filled:
        (
            fresh.hint("rebalance", "session_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("session_date")
            .parquet(location)
        )
    columns = [f for f in stored.schema.fields if f.name != "session_date"]
    no_rows = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in columns)
    for day in sorted(set(touched) - filled):
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (session_date = DATE '{day.isoformat()}') SELECT {no_rows} LIMIT 0")
    # Dates that the table did not hold before have new folders.
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return touched


# Reference SQL (DuckDB) for the pipelines, over ``landed_events`` and
# ``event_redeliveries`` views.
LATEST_DELIVERY_PRELUDE_SQL = """latest AS (
  SELECT event_date, arg_max(delivery_id, (delivered_at, delivery_id)) AS delivery_id
  FROM event_redeliveries GROUP BY event_date),
delivered AS (
  SELECT r.* EXCLUDE (delivery_id, delivered_at) FROM event_redeliveries r JOIN latest l USING (event_date, delivery_id)),
"""

MERGED_PRELUDE_SQL = (
    LATEST_DELIVERY_PRELUDE_SQL
    + """merged_events AS (
  SELECT * FROM landed_events WHERE event_date NOT IN (SELECT event_date FROM latest)
  UNION ALL SELECT * FROM delivered),
"""
)

INCREMENTAL_SESSION_REBUILD_SQL = M.marts_cte("merged_events", MERGED_PRELUDE_SQL) + "SELECT * FROM fct_sessions"

LOAD_RAW_DAY_SQL = (
    "WITH "
    + LATEST_DELIVERY_PRELUDE_SQL.rstrip().rstrip(",")
    + """
SELECT DATE '2025-03-11' AS event_date, count(*) AS rows_loaded FROM delivered WHERE event_date = DATE '2025-03-11'"""
)

BACKFILL_RAW_DAYS_SQL = (
    "WITH "
    + LATEST_DELIVERY_PRELUDE_SQL.rstrip().rstrip(",")
    + """
SELECT event_date, count(*) AS rows_loaded FROM delivered GROUP BY event_date"""
)

_GATED_CHECKS_SQL = f""", checks AS ({Q.RUN_CHECKS_BODY_SQL}),
ran AS (
  SELECT * FROM checks
  WHERE model = 'stg_events' OR NOT EXISTS (SELECT 1 FROM checks WHERE model = 'stg_events' AND failures > 0))
"""

BUILD_MARTS_SQL = M.MARTS_CTE_SQL + _GATED_CHECKS_SQL + "SELECT model, column_name, check_name, failures FROM ran"

RUN_DAILY_SQL = (
    M.marts_cte(
        "daily_events",
        LATEST_DELIVERY_PRELUDE_SQL
        + """daily_events AS (
  SELECT * FROM landed_events WHERE event_date <> DATE '2025-03-11'
  UNION ALL SELECT * FROM delivered WHERE event_date = DATE '2025-03-11'),
""",
    )
    + _GATED_CHECKS_SQL
    + """
SELECT DATE '2025-03-11' AS event_date,
       (SELECT count(*) FROM daily_events WHERE event_date = DATE '2025-03-11') AS rows_loaded,
       (SELECT count(*) FROM ran WHERE failures > 0) AS checks_failed,
       NOT EXISTS (SELECT 1 FROM ran WHERE model = 'stg_events' AND failures > 0) AS marts_built"""
)
