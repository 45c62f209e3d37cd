"""Exports in the tracker's native nested format, turned into flat raw rows.

There every parameter of an event is an entry of a list, and its value stands in
one of three typed fields. All work is done row by row with built-in functions,
so an import is one scan without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart import schema as S
from webmart.functions.columns import col

# Where a parameter's value may stand; the first field that is filled counts.
VALUE_FIELDS = ["string_value", "int_value", "double_value"]


def compact_day(text: str | Column) -> Column:
    """A day written as ``20250406``; NULL for anything else."""
    c = col(text)
    dashed = F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    return F.when(c.rlike(r"^[0-9]{8}\z"), dashed.try_cast("date"))


def _whole_number(value: Column) -> Column:
    """A parameter's value as an integer, sent as number or text; NULL when it is none."""
    text, number = value["string_value"], value["double_value"]
    from_text = F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))
    from_number = F.coalesce(value["int_value"], F.when(number == F.rint(number), number.try_cast("bigint")))
    return F.when(text.isNotNull(), from_text).otherwise(from_number)


def raw_events(exports: DataFrame) -> DataFrame:
    """One raw row with the 14 declared columns for each exported event, repeats kept.

    The payload holds every parameter that has a value, strings as strings and
    numbers as numbers. Of a repeated key the first entry with a value counts.
    An empty list gives ``{}``, a missing one NULL. A day that is no date
    gives NULL. Texts stay as they are.
    """
    has_value = lambda e: F.coalesce(*(e["value"][f].cast("string") for f in VALUE_FIELDS)).isNotNull()
    filled = F.filter("event_params", lambda e: e["key"].isNotNull() & has_value(e))
    keys = F.array_distinct(F.transform("_filled", lambda e: e["key"]))
    first_values = F.transform("_keys", lambda k: F.filter("_filled", lambda e: e["key"] == k)[0]["value"])
    # One projection for each step, so that no list is worked out twice.
    rows = exports.withColumn("_filled", filled).withColumn("_keys", keys).withColumn("_params", F.map_from_arrays("_keys", first_values))
    any_type = F.transform_values("_params", lambda _, v: F.coalesce(*(v[f].cast("variant") for f in VALUE_FIELDS)))
    values = {
        "ga_session_id": _whole_number(F.col("_params")["ga_session_id"]),
        "session_engaged": _whole_number(F.col("_params")["session_engaged"]),
        "device_category": F.col("device.category"),
        "operating_system": F.col("device.operating_system"),
        "browser": F.col("device.web_info.browser"),
        "country": F.col("geo.country"),
        "traffic_source_source": F.col("traffic_source.source"),
        "traffic_source_medium": F.col("traffic_source.medium"),
        "traffic_source_campaign": F.col("traffic_source.name"),
        "event_params": F.to_json(any_type),
        "event_date": compact_day("event_date"),
    }
    return rows.select(*(values.get(c, F.col(c)).alias(c) for c in S.RAW_COLUMNS))
