"""Column expressions shared by the models.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen and needs no Python at execution time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from webmart import schema as S

MICROS_PER_SECOND = 1_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(micros: str | Column) -> Column:
    """Epoch microseconds (UTC) to a timestamp instant, fractions kept.

    ``timestamp_micros`` builds the instant directly, so the result does not
    depend on the session time zone.
    """
    return F.timestamp_micros(col(micros))


def to_event_timestamp(ts: str | Column) -> Column:
    """Timestamp instant back to UTC epoch microseconds (zone independent)."""
    return F.unix_micros(col(ts))


def default_if_blank(c: str | Column, default: str) -> Column:
    """NULL or '' becomes ``default``; nothing is trimmed or case folded."""
    return F.coalesce(F.nullif(col(c), F.lit("")), F.lit(default))


def normalized_source() -> Column:
    return default_if_blank("traffic_source_source", S.DEFAULT_SOURCE)


def normalized_medium() -> Column:
    return default_if_blank("traffic_source_medium", S.DEFAULT_MEDIUM)


def normalized_campaign() -> Column:
    return default_if_blank("traffic_source_campaign", S.DEFAULT_CAMPAIGN)


def channel_group(source: str | Column = "source", medium: str | Column = "medium") -> Column:
    """Marketing channel of a normalized traffic source; first rule wins."""
    s, m = col(source), col(medium)
    return (
        F.when(m.isin(*S.PAID_MEDIUMS), F.lit("paid search"))
        .when(m == F.lit("organic"), F.lit("organic search"))
        .when(m == F.lit("email"), F.lit("email"))
        .when(m == F.lit("social"), F.lit("social"))
        .when(s == F.lit(S.DEFAULT_SOURCE), F.lit("direct"))
        .otherwise(F.lit(S.CHANNEL_OTHER))
    )


def _joined_md5(*parts: str | Column) -> Column:
    # concat (not concat_ws) so that any NULL part makes the key NULL.
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("-"))
        pieces.append(col(p).cast("string"))
    return F.md5(F.concat(*pieces))


def session_key(user: str | Column = "user_pseudo_id", sid: str | Column = "ga_session_id") -> Column:
    """MD5 of ``user-session_id``; NULL when either part is NULL."""
    return _joined_md5(user, sid)


def event_key(
    user: str | Column = "user_pseudo_id",
    sid: str | Column = "ga_session_id",
    micros: str | Column = "event_timestamp",
    name: str | Column = "event_name",
) -> Column:
    """MD5 of user, session id, raw microsecond timestamp and event name."""
    return _joined_md5(user, sid, micros, name)


def traffic_source_key(
    source: str | Column = "source", medium: str | Column = "medium", campaign: str | Column = "campaign"
) -> Column:
    """MD5 of the normalized ``source-medium-campaign`` triple."""
    return _joined_md5(source, medium, campaign)


def payload(params: str | Column = "event_params") -> Column:
    """Parse the known payload keys in one strict pass; NULL unless the text is exactly one JSON object.

    ``from_json`` alone stops at the end of the first value and ignores what
    follows. So the text is read as the first of two list elements: only when
    the known second one comes right after it is the text a single value.
    """
    fields = f"array<struct<{S.PAYLOAD_SCHEMA}, _end string>>"
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), col(params), F.lit(',{"_end":"1"}]')), fields, strict)
    # The lambda names the parsed list, so that it is parsed once however often it is used.
    return F.transform(F.array(listed), lambda v: F.when((F.size(v) == 2) & (v[1]["_end"] == "1"), v[0]))[0]


def safe_double(c: str | Column) -> Column:
    """Decimal text to double; NULL for anything else, such as ``n/a``, ``NaN`` or ``5d``."""
    number = col(c).try_cast("double")
    plain = col(c).rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return F.when(plain & (F.abs(number) < float("inf")), number)


def is_json_object(params: str | Column = "event_params") -> Column:
    """True when the text is valid JSON whose top level is an object."""
    return payload(params).isNotNull()


def money(c: str | Column) -> Column:
    """Round a summed amount to cents, once, after summing."""
    return F.round(col(c), 2)


def on_event_date(day) -> Column:
    """Equality filter on the load label; on a partitioned table it prunes to one folder."""
    return F.col("event_date") == F.lit(day).cast("date")


def is_purchase(name: str | Column = "event_name") -> Column:
    return col(name) == F.lit("purchase")
