"""Date-partitioned landing folder: write days, read all days or one day.

Layout: ``<root>/event_date=YYYY-MM-DD/part-*.parquet``. The files hold the
13 other raw columns; the date lives only in the folder name. Writing uses
dynamic partition overwrite, so only the dates present in the input are
replaced and a failed write leaves the previous files of those dates.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart import schema as S
from webmart.sources import dated


def parse_day(day: str | dt.date) -> dt.date:
    """Validate a day given as ``YYYY-MM-DD`` (or a date)."""
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def write_days(events: DataFrame, root: str) -> None:
    """Write raw events under ``root``, replacing only the dates they carry."""
    dated.write_dates(events.select(*S.RAW_COLUMNS), root)


def land_event_days(events: DataFrame, root: str) -> None:
    """Land raw events as one sub-folder per event_date.

    Fails before writing when the input is empty: an empty dynamic
    overwrite would silently keep stale days.
    """
    if events.isEmpty():
        raise ValueError("refusing to land an empty set of events")
    write_days(events, root)


def scan_landing(spark: SparkSession, root: str) -> DataFrame:
    """Read every landed day with the declared schema, columns matched by name.

    ``event_date`` is parsed from the folder names; a declared column missing
    from a file reads as NULL and extra file columns are ignored.
    """
    return dated.read_dates(spark, root)


def compact_landing(spark: SparkSession, root: str, file_bytes: int = dated.FILE_BYTES) -> DataFrame:
    """Merge the files of each day into one for every ``file_bytes``, or fewer; a small day ends as one file.

    Days that are compact already keep their files. Returns event_date,
    row_count, files_before and files_after. Meant to run between batches of a
    landing stream, not during one.
    """
    dated.finish_rewrites(spark, root)
    before = dated.count_files(spark, root)
    # A file of half the size is full enough; so the next run finds nothing to do.
    crowded = {
        day: dated.files_for(size, file_bytes) for day, (number, size) in before.items()
        if number > dated.files_for(size, file_bytes) and size < number * file_bytes / 2
    }
    if crowded:
        dated.merge_files(spark, root, crowded)
    after = dated.count_files(spark, root)
    counts = spark.createDataFrame([(day, before[day][0], after[day][0]) for day in before], "event_date date, files_before bigint, files_after bigint")
    rows = scan_landing(spark, root).groupBy("event_date").agg(F.count("*").alias("row_count"))
    return counts.join(rows, "event_date", "left").select("event_date", F.coalesce("row_count", F.lit(0)).alias("row_count"), "files_before", "files_after")


def day_path(root: str, day: str | dt.date) -> str:
    return os.path.join(root, f"event_date={parse_day(day).isoformat()}")


def scan_landing_day(spark: SparkSession, root: str, day: str | dt.date) -> DataFrame:
    """Read one landed day, keeping ``event_date``.

    Reading the day's folder with ``basePath`` keeps the partition column
    and raises ``PATH_NOT_FOUND`` for a day that was never landed, instead
    of returning zero rows as a filter on the whole folder would.
    """
    return spark.read.schema(S.RAW_SCHEMA).option("basePath", root).parquet(day_path(root, day))
