"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["landed_events", "event_redeliveries", "traffic_mix", "bot_labels", "daily_exports", "ad_costs", "erasure_requests", "logins", "experiment_exposures", "nested_exports"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of_spark(df, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall())


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 1)) if isinstance(v, float) else repr(v)) for v in row)


def _tolerant_equal(got: Counter, want: Counter, places: int) -> bool:
    """Multisets equal when floats may differ in their last bits around a
    rounding boundary (sums in a different order)."""
    a = sorted(got.elements(), key=_sort_key)
    b = sorted(want.elements(), key=_sort_key)
    return len(a) == len(b) and all(_close(x, y, 1.5 * 10.0**-places) for x, y in zip(a, b))


def assert_same(df, con, sql: str, places: int = 6) -> None:
    """Assert equal column names and equal rows as multisets."""
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == cols, (df.columns, cols)
    got, want = rows_of_spark(df, places), rows_of_duck(con, sql, places)
    if got != want and not _tolerant_equal(got, want, places):
        extra = list((got - want).items())[:3]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs duckdb {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}"
        )
