"""People behind browsers, A/B tests, repaired sessions and nested exports on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from webmart import jobs
from webmart import schema as S
from webmart.operators import experiments, people, repair
from webmart.session import read_table
from webmart.sources import nested_exports

MINUTE = 60_000_000


def _people(spark, logins, visitors=(), **limits):
    events = spark.createDataFrame([(v,) for v in visitors], "user_pseudo_id string")
    rows = people.stitch_users(events, spark.createDataFrame(logins, "user_pseudo_id string, account_id bigint"), **limits).collect()
    assert len({r.user_pseudo_id for r in rows}) == len(rows)
    return {r.user_pseudo_id: (r.person_id, r.browsers, r.accounts) for r in rows}


def test_a_long_chain_is_one_person(spark):
    chain = [(f"b{i + step:04}", i) for i in range(600) for step in (0, 1)]
    for last_links in (100, 100_000):
        assert set(_people(spark, chain + chain[:50], last_links=last_links).values()) == {("b0000", 601, 600)}


def test_people_with_odd_logins(spark):
    star = [("hub", i) for i in range(100)] + [(f"s{i}", i) for i in range(100)]
    found = _people(spark, [*star, ("x", None), (None, 1), ("", 7000), ("alone", 8000), ("alone", 8000), ("alone ", None)], ["x", None, "visitor", "visitor"])
    assert found["s99"] == found["hub"] == ("hub", 101, 100)
    assert found["x"] == ("x", 1, 0) and found["visitor"] == ("visitor", 1, 0) and found["alone "] == ("alone ", 1, 0)
    assert found[""] == ("", 1, 1) and found["alone"] == ("alone", 1, 1)
    assert _people(spark, [], ["a"]) == {"a": ("a", 1, 0)}


def test_variants_of_a_test(spark):
    at = lambda hour: dt.datetime(2025, 3, 1, hour, tzinfo=dt.timezone.utc)
    exposures = [("t", "control", u, at(5)) for u in "abcd"] + [("t", "new", u, at(5)) for u in "efgh"]
    exposures += [("t", "new", "e", at(9)), ("t", "control", "h", at(6)), ("t", "new", None, at(5)), ("lonely", "new", "a", at(5))]
    bought = [("a", at(5), 10.0), ("a", at(6), None), ("b", at(4), 99.0), ("e", at(7), 1.005), ("e", at(7), 1.005), ("f", at(8), None), ("h", at(9), 5.0), (None, at(9), 5.0), ("g", None, 5.0)]
    stg = spark.createDataFrame([("purchase", *b) for b in bought] + [("Purchase", "g", at(9), 7.0)], "event_name string, user_pseudo_id string, event_at timestamp, event_value double")
    rows = experiments.experiment_results(stg, spark.createDataFrame(exposures, "experiment string, variant string, user_pseudo_id string, exposed_at timestamp"))
    found = {(r.experiment, r.variant): tuple(r)[2:] for r in rows.collect()}
    assert found["t", "control"] == (4, 1, 0.25, 10.0, None)
    assert found["lonely", "new"] == (1, 1, 1.0, 10.0, None)
    users, buyers, rate, revenue, z = found["t", "new"]
    p = 3 / 7
    assert (users, buyers, rate, revenue) == (3, 2, 2 / 3, 2.01)
    assert abs(z - (2 / 3 - 1 / 4) / (p * (1 - p) * (1 / 3 + 1 / 4)) ** 0.5) < 1e-12


def test_lost_session_ids_come_from_the_nearest_row(spark):
    def event(user, minute, session, name="page_view"):
        values = {"event_timestamp": None if minute is None else int(minute * MINUTE), "event_name": name, "user_pseudo_id": user, "ga_session_id": session, "event_date": dt.date(2025, 3, 1)}
        return tuple(values.get(c) for c in S.RAW_COLUMNS)

    known = [event("u", 0, 1), event("u", 100, 9), event("u", 100, -(2**63)), event("u", 110, 3), event("v", 40, 5)]
    lost = {
        ("u", 30): 1, ("u", 30.1): None, ("u", 70): -(2**63), ("u", 105): -(2**63), ("u", 106): 3, ("u", 100): -(2**63),
        ("u", -30): 1, ("u", 140): 3, ("u", 141): None, ("v", 30): 5, ("w", 30): None, (None, 0): None, ("u", None): None,
    }
    rows = known + 2 * [event(u, m, None, "lost") for u, m in lost]
    found = repair.repair_session_ids(spark.createDataFrame(rows, S.RAW_SCHEMA)).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.event_name == "lost":
            minute = None if r.event_timestamp is None else r.event_timestamp / MINUTE
            assert r.ga_session_id == lost[r.user_pseudo_id, minute], r
            assert r.session_repaired == (r.ga_session_id is not None)
        else:
            assert not r.session_repaired


def _flat(row) -> tuple:
    """What one nested row should give, worked out in plain Python."""
    params = None if row.event_params is None else {}
    for entry in row.event_params or []:
        filled = [v for v in (entry.value or []) if v is not None] if entry else []
        if filled and entry.key is not None:
            params.setdefault(entry.key, filled[0])
    number = lambda key: int(params[key]) if params and str(params.get(key)).isdigit() else None
    device, source = row.device, row.traffic_source
    return (
        row.event_timestamp, row.event_name, row.user_pseudo_id, number("ga_session_id"), number("session_engaged"),
        device and device.category, device and device.operating_system, device and device.web_info and device.web_info.browser, row.geo and row.geo.country,
        source and source.source, source and source.medium, source and source.name, params, dt.datetime.strptime(row.event_date, "%Y%m%d").date(),
    )


def _sorted(rows) -> list[str]:
    return sorted(json.dumps(r, default=str, sort_keys=True) for r in rows)


def test_nested_exports_become_raw_rows(spark, tiny_dir):
    landed = jobs.import_nested_exports(spark, tiny_dir)
    assert landed.schema == S.RAW_SCHEMA
    got = [tuple(json.loads(v) if c == "event_params" and v is not None else v for c, v in zip(S.RAW_COLUMNS, r, strict=True)) for r in landed.collect()]
    assert _sorted(got) == _sorted(_flat(r) for r in read_table(spark, tiny_dir, "nested_exports").collect())


def test_odd_nested_rows(spark, tiny_dir):
    schema = read_table(spark, tiny_dir, "nested_exports").schema
    entry = lambda key, text=None, whole=None, real=None: (key, (text, whole, real))
    params = [
        [entry("value"), entry("value", "", 3), entry("value", "later"), entry("say", 'a "quote"\n\\ é'), entry("ga_session_id", None, None, 17.0), entry("session_engaged", "1.5"), ("none", None), entry(None, "x"), None],
        [entry("ga_session_id", "9" * 30), entry("session_engaged", "-1"), entry("value", None, None, 12.5)],
        [],
        None,
    ]
    days = ["20250406", "20250230", "2025-04-06", None]
    names = schema.fieldNames()
    rows = [tuple({"event_date": d, "event_params": p, "event_timestamp": i}.get(c) for c in names) for i, (d, p) in enumerate(zip(days, params, strict=True))]
    first, second, empty, missing = nested_exports.raw_events(spark.createDataFrame(rows, schema)).orderBy("event_timestamp").collect()
    assert json.loads(first.event_params) == {"value": "", "say": 'a "quote"\n\\ é', "ga_session_id": 17.0, "session_engaged": "1.5"}
    assert (first.ga_session_id, first.session_engaged, first.event_date) == (17, None, dt.date(2025, 4, 6))
    assert (second.ga_session_id, second.session_engaged, second.event_date) == (None, -1, None)
    assert json.loads(second.event_params)["value"] == 12.5
    assert (empty.event_params, missing.event_params, empty.event_date, missing.event_date) == ("{}", None, None, None)
