"""Declared data checks over staging and the marts, and table fingerprints.

Each check returns its offending rows (or their count) and passes when
there are none. ``run_checks`` evaluates all thirteen with one pass over each
mart: every row gives the values that the checks look at, and equal values are
counted together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmart import schema as S
from webmart.operators import models as M

NOT_NULL_COLUMNS = ["user_pseudo_id", "ga_session_id", "event_name"]
STG_FAILURE_COLUMNS = ["event_date", "event_timestamp", "event_name", "user_pseudo_id", "ga_session_id"]


def check_not_null(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """One row per (row, checked column) where that column is NULL.

    One scan: rows with any NULL checked column emit one row per NULL column.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return df.where(any_null).select(F.explode(names).alias("column_name"), *keep)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values found on more than one row, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (exact match), with their counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key is absent from the parent."""
    keys = parent.select(F.col(field).alias(column)).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


# What counts as a failure, by model, column and check.
STAGING_CHECKS = [("stg_events", column, "not_null") for column in NOT_NULL_COLUMNS] + [("stg_events", "event_name", "accepted_values")]
MART_CHECKS = [
    ("fct_events", "event_key", "not_null"), ("fct_events", "event_key", "unique"), ("fct_events", "session_key", "not_null"),
    ("fct_events", "traffic_source_key", "relationships"),
    ("fct_sessions", "session_key", "not_null"), ("fct_sessions", "session_key", "unique"), ("fct_sessions", "traffic_source_key", "relationships"),
    ("dim_traffic_source", "traffic_source_key", "not_null"), ("dim_traffic_source", "traffic_source_key", "unique"),
]


def _token(model: str, column: str, check: str, value: str | None = None) -> Column:
    """A value to count for one check."""
    value = F.col(value or column).cast("string")
    return F.struct(F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"), value.alias("value"))


def _null_token(model: str, column: str) -> Column:
    return F.when(F.col(column).isNull(), _token(model, column, "not_null"))


def _staging_tokens() -> list[Column]:
    wrong = F.col("event_name").isNotNull() & ~F.col("event_name").isin(*S.ACCEPTED_EVENT_NAMES)
    return [*(_null_token("stg_events", c) for c in NOT_NULL_COLUMNS), F.when(wrong, _token("stg_events", "event_name", "accepted_values"))]


def _event_tokens() -> list[Column]:
    key = "traffic_source_key"
    return [_token("fct_events", "event_key", "unique"), _null_token("fct_events", "session_key"), _token("fct_events", key, "relationships")]


def _count_tokens(df: DataFrame, tokens: list[Column]) -> DataFrame:
    """Each token with the number of its rows, in one pass over ``df``."""
    return df.select(F.explode(F.array_compact(F.array(*tokens))).alias("t")).select("t.*")


def _failures(tokens: DataFrame, checks: list[tuple[str, str, str]]) -> DataFrame:
    """One row per check from the tokens of all models.

    Equal tokens are counted before the shuffle, so a value that very many rows
    share is no burden. A key without a row of the dimension fails its rows.
    """
    per_value = tokens.groupBy("model", "column_name", "check_name", "value").agg(F.count("*").alias("n"))
    relation = F.col("check_name") == "relationships"
    parent = (F.col("model") == "dim_traffic_source") & (F.col("check_name") == "unique")
    # Keys of the facts and of the dimension meet by value; all other tokens stay by themselves.
    shared = F.when(relation | parent, F.lit("key")).otherwise(F.concat_ws(" ", "model", "column_name", "check_name"))
    met = per_value.groupBy(shared.alias("place"), "value").agg(F.collect_list(F.struct("model", "column_name", "check_name", "n")).alias("all"))
    known = F.exists("all", lambda t: t["model"] == "dim_traffic_source")
    met = met.select("value", known.alias("known"), F.explode("all").alias("t")).select("value", "known", "t.*")
    missing, check = F.col("value").isNull(), F.col("check_name")
    found = F.when(missing & check.isin("not_null", "unique"), F.struct(F.lit("not_null").alias("check_name"), F.col("n").alias("failures")))
    found = found.when(~missing & (check == "unique") & (F.col("n") > 1), F.struct(check, F.lit(1).cast("bigint").alias("failures")))
    found = found.when(check == "accepted_values", F.struct(check, F.lit(1).cast("bigint").alias("failures")))
    found = found.when(~missing & relation & ~F.col("known"), F.struct(check, F.col("n").alias("failures")))
    failed = met.select("model", "column_name", found.alias("f")).where("f IS NOT NULL").groupBy("model", "column_name", "f.check_name").agg(F.sum("f.failures").alias("failures"))
    listed = tokens.sparkSession.createDataFrame(checks, "model string, column_name string, check_name string")
    return listed.join(failed, ["model", "column_name", "check_name"], "left").select("model", "column_name", "check_name", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))


def staging_checks(stg: DataFrame) -> DataFrame:
    """The four staging checks: three not-null and one accepted-values."""
    return _failures(_count_tokens(stg, _staging_tokens()), STAGING_CHECKS)


def _mart_tokens(sessions: DataFrame, dim: DataFrame) -> DataFrame:
    key = "traffic_source_key"
    own = _count_tokens(sessions, [_token("fct_sessions", "session_key", "unique"), _token("fct_sessions", key, "relationships")])
    return own.union(_count_tokens(dim, [_token("dim_traffic_source", key, "unique")]))


def mart_checks(events: DataFrame, sessions: DataFrame, dim: DataFrame) -> DataFrame:
    """The nine mart checks, with one pass over each mart."""
    return _failures(_count_tokens(events, _event_tokens()).union(_mart_tokens(sessions, dim)), MART_CHECKS)


def run_checks(events: DataFrame, sessions: DataFrame, dim: DataFrame) -> DataFrame:
    """All thirteen checks: model, column_name, check_name, failures.

    The event fact has every staged row, so the staging checks are made on it in
    the same pass.
    """
    tokens = _count_tokens(events, _staging_tokens() + _event_tokens()).union(_mart_tokens(sessions, dim))
    return _failures(tokens, STAGING_CHECKS + MART_CHECKS)


def row_text(df: DataFrame, sep: str = "\u001f") -> "F.Column":
    """Row as text: values in column order, NULL as ``\\N``, joined by ``sep``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in df.columns]
    return F.concat_ws(sep, *parts)


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Row count and an order-free digest: sum of a 60-bit hash of each row.

    The digest is a plain sum, so it is computed by partial aggregation and
    is unaffected by partitioning, file layout or row order; every repeated
    row adds its hash again.
    """
    h = F.conv(F.substring(F.md5(row_text(df)), 1, 15), 16, 10).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(h), F.lit(0)).cast("decimal(38,0)").alias("digest"))


_ACCEPTED_SQL = ", ".join(f"'{v}'" for v in S.ACCEPTED_EVENT_NAMES)

CHECK_NOT_NULL_SQL = (
    M.MARTS_CTE_SQL
    + """
SELECT 'user_pseudo_id' AS column_name, event_date, event_timestamp, event_name, user_pseudo_id, ga_session_id
FROM stg_events WHERE user_pseudo_id IS NULL
UNION ALL
SELECT 'ga_session_id', event_date, event_timestamp, event_name, user_pseudo_id, ga_session_id
FROM stg_events WHERE ga_session_id IS NULL
UNION ALL
SELECT 'event_name', event_date, event_timestamp, event_name, user_pseudo_id, ga_session_id
FROM stg_events WHERE event_name IS NULL"""
)

CHECK_UNIQUE_SQL = (
    M.MARTS_CTE_SQL
    + """
SELECT event_key AS value, count(*) AS n_records FROM fct_events
WHERE event_key IS NOT NULL GROUP BY event_key HAVING count(*) > 1"""
)

CHECK_ACCEPTED_VALUES_SQL = (
    M.MARTS_CTE_SQL
    + f"""
SELECT event_name AS value, count(*) AS n_records FROM stg_events
WHERE event_name IS NOT NULL AND event_name NOT IN ({_ACCEPTED_SQL}) GROUP BY event_name"""
)

RUN_CHECKS_BODY_SQL = f"""
SELECT 'stg_events' AS model, 'user_pseudo_id' AS column_name, 'not_null' AS check_name,
       (SELECT count(*) FROM stg_events WHERE user_pseudo_id IS NULL) AS failures
UNION ALL SELECT 'stg_events', 'ga_session_id', 'not_null', (SELECT count(*) FROM stg_events WHERE ga_session_id IS NULL)
UNION ALL SELECT 'stg_events', 'event_name', 'not_null', (SELECT count(*) FROM stg_events WHERE event_name IS NULL)
UNION ALL SELECT 'stg_events', 'event_name', 'accepted_values',
  (SELECT count(DISTINCT event_name) FROM stg_events WHERE event_name NOT IN ({_ACCEPTED_SQL}))
UNION ALL SELECT 'fct_events', 'event_key', 'not_null', (SELECT count(*) FROM fct_events WHERE event_key IS NULL)
UNION ALL SELECT 'fct_events', 'event_key', 'unique',
  (SELECT count(*) FROM (SELECT event_key FROM fct_events WHERE event_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fct_events', 'session_key', 'not_null', (SELECT count(*) FROM fct_events WHERE session_key IS NULL)
UNION ALL SELECT 'fct_events', 'traffic_source_key', 'relationships',
  (SELECT count(*) FROM fct_events WHERE traffic_source_key IS NOT NULL
     AND traffic_source_key NOT IN (SELECT traffic_source_key FROM dim_traffic_source))
UNION ALL SELECT 'fct_sessions', 'session_key', 'not_null', (SELECT count(*) FROM fct_sessions WHERE session_key IS NULL)
UNION ALL SELECT 'fct_sessions', 'session_key', 'unique',
  (SELECT count(*) FROM (SELECT session_key FROM fct_sessions WHERE session_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fct_sessions', 'traffic_source_key', 'relationships',
  (SELECT count(*) FROM fct_sessions WHERE traffic_source_key IS NOT NULL
     AND traffic_source_key NOT IN (SELECT traffic_source_key FROM dim_traffic_source))
UNION ALL SELECT 'dim_traffic_source', 'traffic_source_key', 'not_null',
  (SELECT count(*) FROM dim_traffic_source WHERE traffic_source_key IS NULL)
UNION ALL SELECT 'dim_traffic_source', 'traffic_source_key', 'unique',
  (SELECT count(*) FROM (SELECT traffic_source_key FROM dim_traffic_source GROUP BY 1 HAVING count(*) > 1))"""

RUN_CHECKS_SQL = M.MARTS_CTE_SQL + RUN_CHECKS_BODY_SQL

_ROW_TEXT_SQL = " || chr(31) || ".join(f"coalesce(CAST({c} AS VARCHAR), '\\N')" for c in S.RAW_COLUMNS)

TABLE_FINGERPRINT_SQL = f"""
SELECT count(*) AS rows,
       CAST(coalesce(sum(CAST(('0x' || substr(md5({_ROW_TEXT_SQL}), 1, 15)) AS BIGINT)), 0) AS DECIMAL(38,0)) AS digest
FROM landed_events"""
