"""Days loaded one after another stay in one set of tables."""

from __future__ import annotations

import datetime as dt

from webmart import daily
from webmart import schema as S
from webmart.plans import exports
from webmart.session import new_workspace


def _event(day: int, user: str, name: str):
    at = dt.datetime(2025, 3, day, 12, tzinfo=dt.UTC)
    return (int(at.timestamp() * 1e6), name, user, day, 1, "desktop", "Linux", "Firefox", "France", "a", "cpc", "c", '{"page_location":"p","value":"5"}', at.date())


def test_two_days_in_turn_and_a_repeat(spark):
    store = new_workspace(spark, "daily")
    events = spark.createDataFrame([_event(1, "u", "page_view"), _event(2, "u", "purchase"), _event(2, "v", "page_view")], S.RAW_SCHEMA)
    for day, rows in (("2025-03-01", 1), ("2025-03-02", 2), ("2025-03-02", 2)):
        # A new process starts without the tables of the last one in its catalog.
        table, _ = exports.open_tables(spark, store)
        spark.sql(f"DROP TABLE {table}")
        [loaded] = daily.load_days(spark, store, events, [day]).collect()
        assert (loaded.rows_loaded, loaded.checks_failed, loaded.marts_built) == (rows, 0, True)
    [report] = exports.stored_channel_report(spark, store).collect()
    assert (report.channel_group, report.sessions, report.revenue) == ("paid search", 3, 5.0)
