"""Daily runs over lasting tables, one for each export, and marts published only when all checks pass."""

from __future__ import annotations

import datetime as dt
import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart import schema as S
from webmart.operators import checks as Q
from webmart.operators import models as M
from webmart.operators import reports
from webmart.plans import pipeline
from webmart.sources import files, raw_table
from webmart.sources.mart_store import MartStore

LOG_SCHEMA = "exported_at timestamp, rows_loaded bigint, raw_rows bigint, checks_failed bigint, marts_built boolean, stored_sessions bigint"
MARTS = ["fct_events", "fct_sessions", "dim_traffic_source"]


def open_tables(spark: SparkSession, store: str) -> tuple[str, pipeline.MartNames]:
    """The raw table and the marts kept in the folder ``store``; made when absent, found again when there."""
    own = f"{zlib.crc32(store.encode()):08x}"
    table = f"raw_events_{own}"
    files.make_folder(spark, os.path.join(store, "raw"))
    raw_table.create_raw_table(spark, table, os.path.join(store, "raw"))
    # A catalog that is new to the folder doesn't know its dates yet.
    spark.catalog.recoverPartitions(table)
    return table, pipeline.MartNames.under(os.path.join(store, "marts"), prefix=f"m{own}_")


def export_times(exports: DataFrame) -> list[dt.datetime]:
    """When the exports arrived, in order."""
    return sorted(r.exported_at for r in exports.select("exported_at").distinct().collect())


def run_exports(spark: SparkSession, store: str, exports: DataFrame, times: list[dt.datetime] | None = None) -> DataFrame:
    """One daily run for each export (raw columns and ``exported_at``), in order; all of them by default.

    A run lands its rows, replaces their dates in the raw table, and rebuilds
    and checks the marts. Every step replaces, so the latest run can be repeated,
    also after a stop. Returns the log of all runs that ``store`` has seen.
    """
    table, names = open_tables(spark, store)
    for time in export_times(exports) if times is None else sorted(times):
        rows = exports.where(F.col("exported_at") == F.lit(time)).select(*S.RAW_COLUMNS)
        days = [r.event_date for r in rows.select("event_date").distinct().collect()]
        loaded = pipeline.run_backfill(spark, days, rows, os.path.join(store, "landing"), table, names).collect()
        sessions = MartStore(spark, names.location).read("fct_sessions")
        entry = (time, sum(r.rows_loaded for r in loaded), spark.table(table).count(), loaded[0].checks_failed, loaded[0].marts_built, sessions.count() if sessions else 0)
        # One folder for each run, so that a repeated run replaces its entry.
        path = os.path.join(store, "log", f"{time:%Y%m%dT%H%M%S.%f}")
        spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    return run_log(spark, store)


def run_log(spark: SparkSession, store: str) -> DataFrame:
    """What each run loaded, checked and published."""
    return spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(os.path.join(store, "log"))


def stored_channel_report(spark: SparkSession, store: str) -> DataFrame:
    """The channel report over the marts of ``store``; raw events are not read. No rows before the first build."""
    marts = MartStore(spark, os.path.join(store, "marts"))
    sessions, sources = marts.read("fct_sessions"), marts.read("dim_traffic_source")
    if sessions is None:
        nothing = M.stg_events(spark.createDataFrame([], S.RAW_SCHEMA))
        sessions, sources = M.fct_sessions(nothing), M.dim_traffic_source(nothing)
    return reports.channel_report(sessions, sources)


def publish_exports(spark: SparkSession, store: MartStore, exports: DataFrame, times: list[dt.datetime] | None = None) -> DataFrame:
    """Build a set of marts after each export and publish it only if all thirteen checks pass.

    A build sees the latest export of every date so far. Returns one row for each
    published set and mart: exported_at, model, row_count and is_current.
    """
    for time in export_times(exports) if times is None else sorted(times):
        so_far = exports.where(F.col("exported_at") <= F.lit(time))
        latest = so_far.groupBy("event_date").agg(F.max("exported_at").alias("exported_at"))
        rows = so_far.join(F.broadcast(latest), ["event_date", "exported_at"]).select(*S.RAW_COLUMNS)
        own = store.write(pipeline.mart_frames(M.stg_events(rows)), f"{time:%Y%m%dT%H%M%S%f}")
        failed = Q.run_checks(*(store.read(mart, own) for mart in MARTS)).where("failures > 0")
        if failed.isEmpty():
            store.publish(own)
    return published_sets(spark, store)


def published_sets(spark: SparkSession, store: MartStore) -> DataFrame:
    """The latest published set of each build, its marts and their rows."""
    sets = store.published()
    by_build = {own.split(".")[0]: own for own in sets}
    rows = [
        (dt.datetime.strptime(build, "%Y%m%dT%H%M%S%f"), mart, store.read(mart, own).count(), own == sets[-1])
        for build, own in by_build.items() for mart in MARTS
    ]
    return spark.createDataFrame(rows, "exported_at timestamp, model string, row_count bigint, is_current boolean")
