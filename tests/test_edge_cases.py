"""Hand-worked cases for the models and checks.

The rows are made up for the tests. Timestamps are ``(1717200000 + t)``
seconds, so ``t`` counts seconds from 2024-06-01 00:00 UTC.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from webmart import schema as S
from webmart.operators import checks as Q
from webmart.operators import models as M
from webmart.operators import reports as R

D1, D2 = dt.date(2024, 6, 1), dt.date(2024, 6, 2)
BASE = 1_717_200_000


def row(day, t, name, user, sid, engaged, src, med, camp, params):
    return (
        (BASE + t) * 1_000_000, name, user, sid, engaged, "desktop", "macOS", "Chrome", "Canada",
        src, med, camp, params, day,
    )


BASE_ROWS = [
    row(D1, 10, "session_start", "u1", 1, 0, "google", "cpc", "sale", "{}"),
    row(D1, 20, "page_view", "u1", 1, 1, "bing", "organic", "x", '{"page_location":"/a"}'),
    row(D1, 30, "purchase", "u1", 1, 0, "bing", "organic", "x", '{"page_location":"/b","value":10.25}'),
    row(D1, 40, "purchase", "u1", 1, 0, "bing", "organic", "x", '{"value":"n/a"}'),
    row(D1, 50, "add_to_cart", "u2", 1, 0, "", None, "", '{"page_location":"/c","value":99}'),
    row(D1, 86390, "session_start", "u3", 2, 1, "(direct)", "email", "x", '{"page_location":"/d"}'),
    row(D2, 86410, "purchase", "u3", 2, 1, "(direct)", "email", "x", '{"value":"5.50"}'),
    row(D1, 86420, "page_view", "u4", 3, 0, "google", "CPC", "x", None),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, S.RAW_SCHEMA)


def sessions_by_user(spark, rows):
    stg = M.stg_events(frame(spark, rows))
    return {r["user_pseudo_id"]: r for r in M.fct_sessions(stg).collect()}


def check_failures(spark, rows):
    stg = M.stg_events(frame(spark, rows))
    report = Q.run_checks(M.fct_events(stg), M.fct_sessions(stg), M.dim_traffic_source(stg)).collect()
    return {(r["model"], r["column_name"], r["check_name"]): r["failures"] for r in report}


def test_sessions_first_touch_landing_page_and_revenue(spark):
    s = sessions_by_user(spark, BASE_ROWS)
    assert (s["u1"]["event_count"], s["u1"]["is_engaged"], s["u1"]["landing_page"]) == (4, 1, "/a")
    assert (s["u1"]["purchases"], s["u1"]["revenue"]) == (2, 10.25)
    assert (s["u1"]["source"], s["u1"]["medium"], s["u1"]["campaign"]) == ("google", "cpc", "sale")
    assert (s["u2"]["source"], s["u2"]["medium"], s["u2"]["campaign"]) == ("(direct)", "(none)", "(not set)")
    assert (s["u2"]["landing_page"], s["u2"]["revenue"]) == ("/c", 0.0)
    assert (s["u3"]["event_count"], s["u3"]["revenue"], s["u3"]["session_date"]) == (2, 5.5, D1)
    assert s["u4"]["landing_page"] is None
    assert all(r["session_date"] == D1 for r in s.values())


def test_channel_report_and_dimension(spark):
    stg = M.stg_events(frame(spark, BASE_ROWS))
    dim = M.dim_traffic_source(stg)
    assert dim.count() == 5
    report = {r["channel_group"]: r for r in R.channel_report(M.fct_sessions(stg), dim).collect()}
    assert set(report) == {"paid search", "direct", "email", "other"}
    assert report["paid search"]["revenue"] == 10.25
    assert report["email"]["revenue"] == 5.5


def test_all_checks_pass_on_clean_rows(spark):
    failures = check_failures(spark, BASE_ROWS)
    assert len(failures) == 13
    assert all(v == 0 for v in failures.values())


def test_repeated_row_fails_event_key_uniqueness(spark):
    rows = BASE_ROWS + [BASE_ROWS[1]]
    assert check_failures(spark, rows)[("fct_events", "event_key", "unique")] == 1
    assert sessions_by_user(spark, rows)["u1"]["event_count"] == 5


def test_null_user_fails_not_null_and_nulls_keys(spark):
    rows = list(BASE_ROWS)
    rows[4] = row(D1, 50, "add_to_cart", None, 1, 0, "", None, "", "{}")
    failures = check_failures(spark, rows)
    assert failures[("stg_events", "user_pseudo_id", "not_null")] == 1
    keys = M.fct_events(M.stg_events(frame(spark, rows))).where(F.col("user_pseudo_id").isNull()).collect()
    assert keys[0]["event_key"] is None and keys[0]["session_key"] is None


def test_unknown_event_name_fails_accepted_values(spark):
    rows = list(BASE_ROWS)
    rows[4] = row(D1, 50, "refund", "u2", 1, 0, "", None, "", "{}")
    assert check_failures(spark, rows)[("stg_events", "event_name", "accepted_values")] == 1


def test_key_collision_fails_dimension_uniqueness(spark):
    rows = BASE_ROWS + [
        row(D1, 60, "page_view", "u5", 5, 0, "a-b", "c", "d", "{}"),
        row(D1, 61, "page_view", "u6", 6, 0, "a", "b-c", "d", "{}"),
    ]
    assert check_failures(spark, rows)[("dim_traffic_source", "traffic_source_key", "unique")] == 1


def test_missing_dimension_row_fails_relationships(spark):
    stg = M.stg_events(frame(spark, BASE_ROWS))
    dim = M.dim_traffic_source(stg).where(F.col("medium") != "email")
    events = Q.check_relationships(M.fct_events(stg), "traffic_source_key", dim, "traffic_source_key")
    sessions = Q.check_relationships(M.fct_sessions(stg), "traffic_source_key", dim, "traffic_source_key")
    assert (events.count(), sessions.count()) == (2, 1)


def test_tied_first_touch_takes_smallest_triple(spark):
    rows = list(BASE_ROWS)
    rows[1] = row(D1, 10, "page_view", "u1", 1, 1, "bing", "organic", "x", '{"page_location":"/a"}')
    u1 = sessions_by_user(spark, rows)["u1"]
    assert (u1["source"], u1["medium"], u1["campaign"]) == ("bing", "organic", "x")


def test_malformed_payload_gives_null_fields(spark):
    rows = list(BASE_ROWS)
    rows[2] = row(D1, 30, "purchase", "u1", 1, 0, "bing", "organic", "x", "{bad")
    u1 = sessions_by_user(spark, rows)["u1"]
    assert (u1["purchases"], u1["revenue"]) == (2, 0.0)


def test_event_time_is_zone_independent(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        stg = M.stg_events(frame(spark, BASE_ROWS[:1]))
        back = stg.select(F.unix_micros("event_at")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert back == (BASE + 10) * 1_000_000


@pytest.mark.parametrize("partitions", [1, 7])
def test_sessions_survive_repartitioning(spark, partitions):
    raw = frame(spark, BASE_ROWS).repartition(partitions)
    stg = M.stg_events(raw)
    total = M.fct_sessions(stg).agg(F.sum("event_count")).collect()[0][0]
    assert total == len(BASE_ROWS)


def test_counts_add_up_on_the_landed_table(spark, small_dir):
    from webmart import jobs

    m = jobs.marts(spark, small_dir)
    staged = m.stg.count()
    sessions = m.sessions
    assert sessions.agg(F.sum("event_count")).collect()[0][0] == staged
    keyed = sessions.where(F.col("traffic_source_key").isNotNull()).count()
    assert R.channel_report(sessions, m.dim).agg(F.sum("sessions")).collect()[0][0] == keyed
    daily = R.daily_channel_report(sessions, m.dim).agg(F.sum("sessions")).collect()[0][0]
    assert daily == keyed
    disagreement = R.attribution_disagreement(m.stg).agg(F.sum("events")).collect()[0][0]
    assert disagreement == m.events.where(F.col("session_key").isNotNull()).count()
