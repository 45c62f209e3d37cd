"""Folders of events with one sub-folder per event_date, and safe rewrites of whole dates.

A rewrite first puts the new rows beside the folder's dates, under
``_rewrites``, and then marks them as ready. From then on readers take those
dates from there, so they see all of the rewrite or nothing of it. Only after
that are the dates themselves overwritten. A run that was stopped on the way is
finished by the next one.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webmart import schema as S
from webmart.sources import files

REWRITES = "_rewrites"
FILE_BYTES = 128 << 20
# Dates that are copied at the same time, each by a job of its own.
COPIES_AT_ONCE = 16


def write_dates(rows: DataFrame, root: str) -> None:
    """Write rows under ``root``, replacing only the dates they carry.

    Rows are brought together by date first, and large dates are split again,
    so the number of files follows the data and not tasks times dates.
    """
    _overwrite(rows.hint("rebalance", "event_date"), root)


def _overwrite(rows: DataFrame, root: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(root)


def _unfinished(spark: SparkSession, root: str) -> list[str]:
    """Rewrites that are ready but not yet in place."""
    folder = os.path.join(root, REWRITES)
    paths = [os.path.join(folder, name) for name in files.list_names(spark, folder)]
    return [p for p in paths if files.exists(spark, os.path.join(p, "ready")) and not files.exists(spark, os.path.join(p, "done"))]


def read_dates(spark: SparkSession, root: str, schema: StructType = S.RAW_SCHEMA) -> DataFrame:
    """All rows, columns matched by name; a declared column that a file lacks is NULL.

    ``event_date`` comes from the folder names.
    """
    rows = spark.read.schema(schema).parquet(root)
    for path in _unfinished(spark, root):
        days = [r.event_date for r in spark.read.parquet(os.path.join(path, "dates")).collect()]
        rows = rows.where(~F.col("event_date").isin(days)).unionByName(spark.read.schema(schema).parquet(os.path.join(path, "rows")))
    return rows


def count_files(spark: SparkSession, root: str) -> dict[dt.date, tuple[int, int]]:
    """Number of data files and bytes of each date."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(root)
    sizes = listed.groupBy(F.col("event_date").cast("date").alias("day")).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    return {r.day: (r.files, r.bytes) for r in sizes.collect()}


def files_for(size: int, file_bytes: int = FILE_BYTES) -> int:
    """How many files so many bytes should fill."""
    return max(1, size // file_bytes)


def _write_sized(rows: DataFrame, days: dict[dt.date, int], path: str) -> None:
    """Write each date into the number of files that ``days`` gives. Every file has a task of its own, so no task reads more than one file's rows."""
    firsts, total = [], 0
    for day, number in days.items():
        firsts.append((day, total, number))
        total += number
    places = rows.sparkSession.createDataFrame(firsts, "event_date date, first int, files int")
    place = (F.col("first") + F.pmod(F.xxhash64(*rows.columns), F.col("files"))).cast("int")
    _overwrite(rows.join(F.broadcast(places), "event_date").repartitionById(total, place).select(rows.columns), path)


def _copy_dates(stored: DataFrame, days: dict[dt.date, int], path: str) -> None:
    """Write dates that are stored as files again, each into at most the number of files that ``days`` gives.

    Each new file is written straight from old ones. As the date is a constant
    there, Spark neither shuffles nor sorts the rows, so a task needs little
    memory however large a date is.
    """

    @inheritable_thread_target(stored.sparkSession)
    def copy(day: dt.date) -> None:
        _overwrite(stored.where(F.col("event_date") == F.lit(day)).coalesce(days[day]).withColumn("event_date", F.lit(day)), path)

    with ThreadPoolExecutor(COPIES_AT_ONCE) as pool:
        list(pool.map(copy, days))


def _rewrite(rows: DataFrame, root: str, days: dict[dt.date, int], write: Callable[[DataFrame, dict[dt.date, int], str], None]) -> None:
    spark, path = rows.sparkSession, os.path.join(root, REWRITES, uuid.uuid4().hex)
    finish_rewrites(spark, root, rows.schema)
    sizes = spark.createDataFrame(list(days.items()), "event_date date, files int").coalesce(1)
    sizes.write.parquet(os.path.join(path, "dates"))
    # The schema is written even if no row is left.
    rows.limit(0).write.parquet(os.path.join(path, "rows"))
    write(rows.where(F.col("event_date").isin(list(days))), days, os.path.join(path, "rows"))
    files.create(spark, os.path.join(path, "ready"))
    _put_in_place(spark, root, path, rows.schema)
    for part in ("rows", "dates"):
        files.remove_own(spark, os.path.join(path, part))


def replace_dates(rows: DataFrame, root: str, days: dict[dt.date, int]) -> None:
    """Make ``rows`` all there is of ``days``, each in the given number of files. ``rows`` may come from ``root`` itself."""
    _rewrite(rows, root, days, _write_sized)


def merge_files(spark: SparkSession, root: str, days: dict[dt.date, int]) -> None:
    """Bring the rows of ``days`` into at most the given number of files, without changing a row."""
    _rewrite(read_dates(spark, root), root, days, _copy_dates)


def _put_in_place(spark: SparkSession, root: str, path: str, schema: StructType) -> None:
    rows = spark.read.schema(schema).parquet(os.path.join(path, "rows"))
    days = {r.event_date: r.files for r in spark.read.parquet(os.path.join(path, "dates")).collect()}
    filled = {r.event_date for r in rows.select("event_date").distinct().collect()}
    _copy_dates(rows, {day: number for day, number in days.items() if day in filled}, root)
    for day in days:
        if day not in filled:
            rows.drop("event_date").limit(0).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"event_date={day}"))
    files.create(spark, os.path.join(path, "done"))


def finish_rewrites(spark: SparkSession, root: str, schema: StructType = S.RAW_SCHEMA) -> None:
    """Put rewrites in place that a stopped run has left ready."""
    for path in _unfinished(spark, root):
        _put_in_place(spark, root, path, schema)
