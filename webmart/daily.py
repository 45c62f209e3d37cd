"""Load days into lasting tables, and report from them.

    python -m webmart.daily load [--nested] STORE EVENTS DAY [DAY ...]
    python -m webmart.daily exports STORE EXPORTS
    python -m webmart.daily report STORE

STORE is a folder on shared storage that keeps the landing, the raw table and
the marts between runs. EVENTS holds raw events as Parquet, with --nested in the
tracker's native format. Loading a day again replaces it. EXPORTS has the column
exported_at too; each of its exports that STORE has not seen yet is one run. The
exit status is 1 when a check fails, so a scheduler sees it.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart import schema as S
from webmart.plans import exports, pipeline
from webmart.sources import files, nested_exports


def load_days(spark: SparkSession, store: str, events: DataFrame, days: list[str]) -> DataFrame:
    """Replace ``days`` in the raw table under ``store``, then rebuild and check the marts.

    Returns event_date, rows_loaded, checks_failed and marts_built for each day.
    """
    table, names = exports.open_tables(spark, store)
    return pipeline.run_backfill(spark, days, events, os.path.join(store, "landing"), table, names)


def run_new_exports(spark: SparkSession, store: str, rows: DataFrame) -> DataFrame:
    """Run for the exports that the log of ``store`` lacks; return their log entries."""
    seen = {r.exported_at for r in exports.run_log(spark, store).collect()} if files.exists(spark, os.path.join(store, "log")) else set()
    new = [time for time in exports.export_times(rows) if time not in seen]
    return exports.run_exports(spark, store, rows, new).where(F.col("exported_at").isin(new))


def main() -> int:
    parser = argparse.ArgumentParser(prog="python -m webmart.daily", description="Load days into lasting tables, and report from them.")
    commands = parser.add_subparsers(dest="command", required=True)
    load = commands.add_parser("load", help="replace days and rebuild the marts")
    load.add_argument("--nested", action="store_true", help="events are in the tracker's native nested format")
    load.add_argument("store")
    load.add_argument("events")
    load.add_argument("days", nargs="+", metavar="day")
    runs = commands.add_parser("exports", help="run once for each new export")
    runs.add_argument("store")
    runs.add_argument("exports")
    commands.add_parser("report", help="channel report over the stored marts").add_argument("store")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"webmart-daily-{args.command}").getOrCreate()
    if args.command == "report":
        exports.stored_channel_report(spark, args.store).show(truncate=False)
        return 0
    if args.command == "exports":
        new = run_new_exports(spark, args.store, spark.read.parquet(args.exports)).collect()
        for row in new:
            print(f"{row.exported_at}: {row.rows_loaded} rows, {row.checks_failed} failed checks, marts {'built' if row.marts_built else 'not built'}")
        return int(any(row.checks_failed for row in new))
    events = nested_exports.raw_events(spark.read.parquet(args.events)) if args.nested else spark.read.schema(S.RAW_SCHEMA).parquet(args.events)
    result = load_days(spark, args.store, events, args.days).collect()
    for row in result:
        print(f"{row.event_date}: {row.rows_loaded} rows, {row.checks_failed} failed checks, marts {'built' if row.marts_built else 'not built'}")
    return int(any(row.checks_failed for row in result))


if __name__ == "__main__":
    sys.exit(main())
