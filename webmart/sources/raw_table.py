"""The raw events table: creation, idempotent day reloads and backfills.

The table is an external Parquet table partitioned by ``event_date``.
Reloads write the day's rows to the table location with dynamic partition
overwrite (only the written dates are replaced; a failed write keeps the old
files), then register new partitions and refresh cached file listings so
later readers see the new day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webmart import schema as S
from webmart.functions import columns as C
from webmart.sources import landing


def _ddl_columns(columns: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.fields)


def create_raw_table(spark: SparkSession, table: str, location: str, schema_location: str | None = None, columns: StructType = S.RAW_SCHEMA) -> DataFrame:
    """Create the schema and the empty partitioned table when absent.

    An existing table is left untouched, rows included; calling twice has
    the effect of calling once. Returns the table's rows.
    """
    if "." in table:
        db = table.split(".", 1)[0]
        where = f" LOCATION '{schema_location}'" if schema_location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{db}`{where}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl_columns(columns)}) USING parquet "
        f"PARTITIONED BY (event_date) LOCATION '{location}'"
    )
    return spark.table(table)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a raw table or a stored model by its catalog name."""
    return spark.table(name)


def materialize_table(df: DataFrame, name: str, path: str) -> None:
    """Store a model as a table at ``path``, rebuilt in full on every call."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def _refresh(spark: SparkSession, table: str) -> None:
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def replace_days(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace, in one write, every date present in ``rows``; other dates stay."""
    landing.write_days(rows, table_location(spark, table))
    _refresh(spark, table)


def day_counts(spark: SparkSession, table: str, days: list[dt.date]) -> DataFrame:
    """Rows per date in the table, for the given dates (0 when absent)."""
    wanted = spark.createDataFrame([(d,) for d in days], "event_date date")
    counts = scan_table(spark, table).where(F.col("event_date").isin(days)).groupBy("event_date").count()
    return wanted.join(counts, "event_date", "left").select(
        "event_date", F.coalesce("count", F.lit(0)).cast("bigint").alias("rows_loaded")
    )


def load_raw_day(spark: SparkSession, table: str, landing_root: str, day: str | dt.date) -> DataFrame:
    """Reload one date from its landing; return (event_date, rows_loaded).

    A missing landing raises before anything is written (``PATH_NOT_FOUND``),
    and so does an empty one; retries replace the same day again, so they
    never double count.
    """
    d = landing.parse_day(day)
    rows = landing.scan_landing_day(spark, landing_root, d)
    if rows.isEmpty():
        raise ValueError(f"landing for {d} is empty; raw table left unchanged")
    replace_days(spark, table, rows.where(C.on_event_date(d)))
    return day_counts(spark, table, [d])


def backfill_raw_days(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Replace every date present in ``rows`` in one write; return counts per date.

    The dates are read from a partial-aggregated distinct of the input,
    which has one row per date.
    """
    days = [r["event_date"] for r in rows.select("event_date").distinct().collect()]
    if not days:
        raise ValueError("nothing to backfill")
    replace_days(spark, table, rows)
    return day_counts(spark, table, sorted(days))
