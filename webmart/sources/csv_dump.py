"""CSV dump of raw events that reads back to exactly the same rows.

JSON payloads contain quotes and commas, so quotes are escaped by doubling;
NULL is written as ``\\N`` so it stays distinct from the empty string. A text
that starts with a backslash gets a second one, so the text ``\\N`` is no NULL.
Leading or trailing spaces are kept (the CSV writer trims them by default).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart import schema as S

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def _texts(change) -> list[Column]:
    """The raw columns, with ``change`` made to texts that start with a backslash."""
    columns = []
    for field in S.RAW_SCHEMA.fields:
        c = F.col(field.name)
        text = field.dataType.simpleString() == "string"
        columns.append(F.when(c.startswith("\\"), change(c)).otherwise(c).alias(field.name) if text else c)
    return columns


def export_events_csv(events: DataFrame, path: str) -> None:
    """Write raw events as CSV files with one header line each."""
    events.select(*_texts(lambda c: F.concat(F.lit("\\"), c))).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump written by ``export_events_csv`` with the raw schema."""
    dump = spark.read.schema(S.RAW_SCHEMA).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
    return dump.select(*_texts(lambda c: c.substr(F.lit(2), F.length(c))))
