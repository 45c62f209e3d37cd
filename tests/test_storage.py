"""Landing, raw-table reloads, CSV round trips and fingerprints."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from webmart import schema as S
from webmart.operators import checks as Q
from webmart.sources import csv_dump, landing, raw_table
from webmart.session import new_workspace, read_raw_events

DAY = dt.date(2025, 3, 11)


def fingerprint(df):
    r = Q.table_fingerprint(df.select(*S.RAW_COLUMNS)).collect()[0]
    return r["rows"], r["digest"]


def per_day(df):
    return {r["event_date"]: r["count"] for r in df.groupBy("event_date").count().collect()}


@pytest.fixture()
def events(spark, tiny_dir):
    return read_raw_events(spark, tiny_dir)


def test_landing_twice_gives_the_same_folder(spark, events):
    root = os.path.join(new_workspace(spark, "t-land"), "events")
    landing.land_event_days(events, root)
    first = fingerprint(landing.scan_landing(spark, root))
    landing.land_event_days(events, root)
    assert fingerprint(landing.scan_landing(spark, root)) == first == fingerprint(events)
    days = sorted(d for d in os.listdir(root) if d.startswith("event_date="))
    assert days and all(len(d) == len("event_date=2025-03-01") for d in days)


def test_landing_replaces_only_written_days(spark, events):
    root = os.path.join(new_workspace(spark, "t-land"), "events")
    landing.land_event_days(events, root)
    smaller = events.where(F.col("event_date") == F.lit(DAY)).limit(3)
    landing.land_event_days(smaller, root)
    after = per_day(landing.scan_landing(spark, root))
    before = per_day(events)
    assert after[DAY] == 3
    assert {d: n for d, n in after.items() if d != DAY} == {d: n for d, n in before.items() if d != DAY}


def test_landing_refuses_empty_input(spark, events):
    root = os.path.join(new_workspace(spark, "t-land"), "events")
    with pytest.raises(ValueError):
        landing.land_event_days(events.limit(0), root)
    assert not os.path.exists(root)


def test_scanning_a_day_never_landed_fails(spark, events):
    root = os.path.join(new_workspace(spark, "t-land"), "events")
    landing.land_event_days(events.where(F.col("event_date") != F.lit(DAY)), root)
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        landing.scan_landing_day(spark, root, DAY).collect()


def _raw_table(spark, events):
    ws = new_workspace(spark, "t-raw")
    table = f"raw.events_{uuid.uuid4().hex[:8]}"
    raw_table.create_raw_table(spark, table, os.path.join(ws, "events"), os.path.join(ws, "raw.db"))
    raw_table.replace_days(spark, table, events)
    return table, ws


def test_create_raw_table_is_idempotent(spark, events):
    table, ws = _raw_table(spark, events)
    before = fingerprint(spark.table(table))
    again = raw_table.create_raw_table(spark, table, os.path.join(ws, "elsewhere"))
    assert fingerprint(again) == before
    empty = raw_table.create_raw_table(spark, f"raw.fresh_{uuid.uuid4().hex[:8]}", os.path.join(ws, "fresh"))
    assert empty.count() == 0
    assert [(f.name, f.dataType) for f in empty.schema.fields] == [(f.name, f.dataType) for f in S.RAW_SCHEMA.fields]


def test_reloading_a_day_twice_never_double_counts(spark, events):
    table, ws = _raw_table(spark, events)
    root = os.path.join(ws, "landing")
    landing.land_event_days(events.where(F.col("event_date") == F.lit(DAY)).limit(5), root)
    first = raw_table.load_raw_day(spark, table, root, DAY).collect()
    second = raw_table.load_raw_day(spark, table, root, DAY).collect()
    assert first == second and first[0]["rows_loaded"] == 5
    after = per_day(spark.table(table))
    assert after[DAY] == 5
    assert {d: n for d, n in after.items() if d != DAY} == {d: n for d, n in per_day(events).items() if d != DAY}


def test_missing_or_empty_landing_leaves_table_unchanged(spark, events):
    table, ws = _raw_table(spark, events)
    before = fingerprint(spark.table(table))
    with pytest.raises(Exception):
        raw_table.load_raw_day(spark, table, os.path.join(ws, "no-landing"), DAY)
    empty_root = os.path.join(ws, "empty-landing")
    events.limit(0).write.parquet(os.path.join(empty_root, f"event_date={DAY.isoformat()}"))
    with pytest.raises(ValueError):
        raw_table.load_raw_day(spark, table, empty_root, DAY)
    assert fingerprint(spark.table(table)) == before


def test_staging_view_follows_reloads(spark, events):
    from webmart.plans import pipeline

    table, ws = _raw_table(spark, events)
    view = f"stg_{uuid.uuid4().hex[:8]}"
    pipeline.publish_staging(spark, table, view)
    root = os.path.join(ws, "landing")
    landing.land_event_days(events.where(F.col("event_date") == F.lit(DAY)).limit(2), root)
    raw_table.load_raw_day(spark, table, root, DAY)
    pipeline.publish_staging(spark, table, view)
    assert spark.table(view).where(F.col("event_date") == F.lit(DAY)).count() == 2


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up rows with quotes, commas, spaces, Unicode, empty strings and NULLs.
    rows = [
        (1, " page_view ", "ué", 2, None, "", None, "Edge", "Côte d'Ivoire",
         "a,b", "email ", "x" * 250, '{"page_location": "https://x/?a=1,b=\\"2\\""}', DAY),
        (None, None, None, None, None, None, None, None, None, None, None, None, None, DAY),
    ]
    df = spark.createDataFrame(rows, S.RAW_SCHEMA)
    path = os.path.join(new_workspace(spark, "t-csv"), "dump")
    csv_dump.export_events_csv(df, path)
    back = csv_dump.read_events_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_fingerprint_ignores_order_but_sees_repeats(spark, events):
    a = fingerprint(events)
    b = fingerprint(events.repartition(5).orderBy(F.rand(seed=1)))
    c = fingerprint(events.unionByName(events.limit(1)))
    assert a == b
    assert c[0] == a[0] + 1 and c[1] != a[1]


def _clean_rows(spark, tiny_dir):
    """Landed rows that pass every staging check, so the marts get built."""
    from webmart import schema as S2

    raw = read_raw_events(spark, tiny_dir)
    ok = (
        F.col("user_pseudo_id").isNotNull()
        & F.col("ga_session_id").isNotNull()
        & F.col("event_name").isin(*S2.ACCEPTED_EVENT_NAMES)
    )
    return raw.where(ok)


def test_daily_run_is_safe_to_repeat_and_builds_checked_marts(spark, tiny_dir):
    from webmart.plans import pipeline

    clean = _clean_rows(spark, tiny_dir)
    table, ws = _raw_table(spark, clean)
    names = pipeline.MartNames.under(os.path.join(ws, "marts"), prefix=f"m{uuid.uuid4().hex[:6]}_")
    delivery = clean.where(F.col("event_date") == F.lit(DAY)).limit(7)
    first = pipeline.run_daily(spark, DAY, delivery, os.path.join(ws, "landing"), table, names).collect()
    state = [fingerprint(spark.table(table)), spark.table(names.sessions).count(), spark.table(names.events).count()]
    second = pipeline.run_daily(spark, DAY, delivery, os.path.join(ws, "landing"), table, names).collect()
    assert first == second
    assert first[0]["rows_loaded"] == 7 and first[0]["marts_built"]
    assert [fingerprint(spark.table(table)), spark.table(names.sessions).count(), spark.table(names.events).count()] == state
    assert spark.table(names.events).count() == spark.table(table).count()


def test_failed_staging_checks_leave_marts_untouched(spark, tiny_dir):
    from webmart.plans import pipeline

    clean = _clean_rows(spark, tiny_dir)
    table, ws = _raw_table(spark, clean)
    names = pipeline.MartNames.under(os.path.join(ws, "marts"), prefix=f"m{uuid.uuid4().hex[:6]}_")
    report = pipeline.build_marts(spark, table, names).collect()
    assert len(report) == 13
    assert all(r["failures"] == 0 for r in report if r["model"] == "stg_events")
    before = spark.table(names.sessions).count()
    # A made-up row without a user id fails the staging not-null check.
    bad = spark.createDataFrame(
        [(1, "page_view", None, 1, 0, None, None, None, None, None, None, None, "{}", DAY)], S.RAW_SCHEMA
    )
    raw_table.replace_days(spark, table, bad)
    report = pipeline.build_marts(spark, table, names).collect()
    assert len(report) == 4 and any(r["failures"] > 0 for r in report)
    assert spark.table(names.sessions).count() == before


def test_session_update_rewrites_only_touched_partitions(spark):
    from webmart.operators import models as M
    from webmart.operators import quality as QA
    from webmart.plans import pipeline

    d1, d2, d3 = dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 3)

    def ev(t, user, sid, day):
        return (t * 1_000_000, "page_view", user, sid, 1, None, None, None, None, "s", "m", "c", "{}", day)

    # Made-up rows: sessions a, b, c land on three dates; a re-export of d2
    # drops b and moves c's first row to d2, leaving d3 without sessions.
    landed = spark.createDataFrame(
        [ev(100, "a", 1, d1), ev(90_000, "b", 2, d2), ev(180_000, "c", 3, d3)], S.RAW_SCHEMA
    )
    redelivery = spark.createDataFrame(
        [(7, dt.datetime(2025, 3, 5), *ev(170_000, "c", 3, d2))], S.REDELIVERY_SCHEMA
    )
    ws = new_workspace(spark, "t-sessions")
    table = f"raw.sessions_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS raw LOCATION '{os.path.join(ws, 'raw.db')}'")
    location = os.path.join(ws, "fct_sessions")
    pipeline.store_sessions(M.fct_sessions(M.stg_events(landed)), table, location)
    untouched = sorted(os.listdir(os.path.join(location, f"session_date={d1}")))
    merged = QA.apply_redeliveries(landed, redelivery)
    touched = pipeline.update_stored_sessions(spark, table, merged, pipeline.affected_sessions(landed, redelivery))
    assert touched == [d2, d3]
    assert sorted(os.listdir(os.path.join(location, f"session_date={d1}"))) == untouched
    got = sorted(tuple(r) for r in spark.table(table).select(*S.FCT_SESSIONS_COLUMNS).collect())
    want = sorted(tuple(r) for r in M.fct_sessions(M.stg_events(merged)).collect())
    assert got == want
    assert {r["user_pseudo_id"] for r in spark.table(table).collect()} == {"a", "c"}


def test_backfill_runs_several_days_in_one_pass(spark, tiny_dir):
    from webmart.plans import pipeline

    clean = _clean_rows(spark, tiny_dir)
    table, ws = _raw_table(spark, clean)
    names = pipeline.MartNames.under(os.path.join(ws, "marts"), prefix=f"m{uuid.uuid4().hex[:6]}_")
    days = [dt.date(2025, 3, 4), DAY]
    delivery = clean.where(F.col("event_date") == F.lit(days[0])).limit(4).unionByName(
        clean.where(F.col("event_date") == F.lit(days[1])).limit(5)
    )
    first = sorted(tuple(r) for r in pipeline.run_backfill(spark, days, delivery, os.path.join(ws, "landing"), table, names).collect())
    again = sorted(tuple(r) for r in pipeline.run_backfill(spark, days, delivery, os.path.join(ws, "landing"), table, names).collect())
    assert first == again
    assert sum(r[1] for r in first) == 9 and all(r[3] for r in first)
    with pytest.raises(ValueError):
        pipeline.run_backfill(spark, [dt.date(2030, 1, 1)], delivery, os.path.join(ws, "landing"), table, names)
