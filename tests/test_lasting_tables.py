"""Tables that outlast a run: marts, exports, erasure and compaction, with runs that stop on the way."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from webmart import daily
from webmart import schema as S
from webmart.operators import commerce, models
from webmart.plans import erasure, exports, pipeline
from webmart.session import new_workspace, read_raw_events
from webmart.sources import dated, landing
from webmart.sources.mart_store import MartStore
from webmart.streaming import streams


def event(day: int, user: str | None, name: str = "page_view", session: int = 1, page: str = "p"):
    at = dt.datetime(2025, 3, day, 12, tzinfo=dt.UTC)
    return (int(at.timestamp() * 1e6), name, user, session, 1, "desktop", "Linux", "Firefox", "France", "a", "cpc", "c", f'{{"page_location":"{page}","value":"5"}}', at.date())


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def data_files(root: str) -> dict[str, set[str]]:
    return {day: {n for n in os.listdir(os.path.join(root, day)) if n.endswith(".parquet")} for day in os.listdir(root) if day.startswith("event_date=")}


class Stop(Exception):
    """A stop in the middle of a run."""


def stop(*_args, **_kwargs):
    raise Stop


# --- marts ------------------------------------------------------------------------


def test_a_build_stopped_between_two_marts_changes_nothing_for_readers(spark):
    store = MartStore(spark, os.path.join(new_workspace(spark, "t-marts"), "marts"))
    assert store.read("fct_events") is None
    frames = pipeline.mart_frames(models.stg_events(spark.createDataFrame([event(1, "u")], S.RAW_SCHEMA)))
    first = store.write(frames)
    store.publish(first)
    more = pipeline.mart_frames(models.stg_events(spark.createDataFrame([event(1, "u"), event(2, "v")], S.RAW_SCHEMA)))
    broken = models.stg_events(spark.createDataFrame([event(1, "u")], S.RAW_SCHEMA)).selectExpr("raise_error('stop') AS x")
    with pytest.raises(Exception, match="stop"):
        store.write({"fct_events": more["fct_events"], "fct_sessions": broken})
    assert [store.read(m).count() for m in frames] == [1, 1, 1]
    second = store.write(more)
    assert store.read("fct_events").count() == 1
    store.publish(second)
    assert [store.read(m).count() for m in frames] == [2, 2, 1]
    store.publish(first)  # back to a former set without a rebuild
    assert store.read("fct_events").count() == 1
    assert store.published() == [second, first]


# --- exports -----------------------------------------------------------------------


def export_rows(spark):
    def at(hour):
        return dt.datetime(2025, 4, 1, hour)

    made = [
        (at(1), *event(1, "u")), (at(1), *event(1, "u")), (at(1), *event(1, "v", "purchase")),
        (at(2), *event(2, "u", "refund")), (at(2), *event(2, "w")),
        (at(3), *event(2, "w")), (at(3), *event(3, "w", "purchase", 2)),
    ]
    return spark.createDataFrame(made, S.EXPORT_SCHEMA)


def test_runs_for_exports_last_and_can_be_repeated(spark, monkeypatch):
    store, made = new_workspace(spark, "t-exports"), export_rows(spark)
    assert exports.stored_channel_report(spark, store).count() == 0
    log = {r.exported_at.hour: tuple(r)[1:] for r in exports.run_exports(spark, store, made, exports.export_times(made)[:2]).collect()}
    # Two equal rows share an event key; an unknown event name keeps the marts as they were.
    assert log == {1: (3, 3, 1, True, 2), 2: (2, 5, 1, False, 2)}
    assert [tuple(r) for r in exports.stored_channel_report(spark, store).collect()] == [("paid search", 2, 2, 5.0)]
    with monkeypatch.context() as patch:
        patch.setattr(pipeline, "build_marts", stop)
        with pytest.raises(Stop):
            exports.run_exports(spark, store, made, exports.export_times(made)[2:])
    for _ in range(2):
        new = daily.run_new_exports(spark, store, made).collect()
        log = {r.exported_at.hour: tuple(r)[1:] for r in exports.run_exports(spark, store, made, exports.export_times(made)[2:]).collect()}
        assert log[3] == (2, 5, 1, True, 4) and len(log) == 3
    assert new == []


def test_exports_equal_reference_sql(spark, tiny_dir):
    from webmart import jobs

    found = {r.exported_at: tuple(r)[1:] for r in jobs.run_daily_exports(spark, tiny_dir).collect()}
    con, stored, report = duckdb.connect(), 0, []
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE TABLE daily_exports AS SELECT * FROM '{tiny_dir}/daily_exports.parquet'")
    con.execute("CREATE TABLE landed_events AS SELECT * EXCLUDE exported_at FROM daily_exports LIMIT 0")
    for (time,) in con.execute("SELECT DISTINCT exported_at FROM daily_exports ORDER BY 1").fetchall():
        con.execute("DELETE FROM landed_events WHERE event_date IN (SELECT event_date FROM daily_exports WHERE exported_at = ?)", [time])
        con.execute("INSERT INTO landed_events SELECT * EXCLUDE exported_at FROM daily_exports WHERE exported_at = ?", [time])
        checks = con.execute(pipeline.BUILD_MARTS_SQL).fetchall()
        built = len(checks) == 13
        if built:
            stored = con.execute(models.FCT_SESSIONS_QUERY_SQL.replace("SELECT * FROM fct_sessions", "SELECT count(*) FROM fct_sessions")).fetchall()[0][0]
        counts = con.execute("SELECT (SELECT count(*) FROM daily_exports WHERE exported_at = ?), (SELECT count(*) FROM landed_events)", [time]).fetchall()[0]
        assert found.pop(time.replace(tzinfo=None)) == (*counts, sum(c[3] > 0 for c in checks), built, stored)
        if built and not any(c[3] for c in checks):
            report.append(time.replace(tzinfo=None))
    assert not found
    published = jobs.publish_marts(spark, tiny_dir).collect()
    assert sorted({r.exported_at for r in published}) == report
    assert {r.exported_at for r in published if r.is_current} == {report[-1]}


# --- erasure and compaction -----------------------------------------------------------


def test_erasure_touches_only_dates_with_the_user(spark):
    root = os.path.join(new_workspace(spark, "t-erase"), "events")
    made = [event(1, "u"), event(1, "u"), event(1, None), event(2, "v"), event(3, "u"), event(3, "U"), event(4, "u")]
    dated.write_dates(spark.createDataFrame(made, S.RAW_SCHEMA), root)
    store = MartStore(spark, os.path.join(root, "..", "marts"))
    store.publish(store.write(pipeline.mart_frames(models.stg_events(dated.read_dates(spark, root)))))
    before = data_files(root)
    requests = spark.createDataFrame([("u", 1), ("u", 2), (None, 1)], "user_pseudo_id string, requested_at int")
    report = {r.event_date.day: (r.rows_erased, r.rows_left) for r in erasure.erase_users(spark, root, requests).collect()}
    assert report == {1: (2, 1), 2: (0, 1), 3: (1, 1), 4: (1, 0)}
    after = data_files(root)
    assert after["event_date=2025-03-02"] == before["event_date=2025-03-02"]
    assert rows(landing.scan_landing(spark, root)) == Counter(r for r in made if r[2] != "u")
    assert erasure.erase_users(spark, root, requests).where("rows_erased > 0").isEmpty()
    assert data_files(root) == after
    erasure.rebuild_marts(spark, root, store)
    assert {r.user_pseudo_id for own in store.published() for r in store.read("fct_sessions", own).collect()} == {None, "v", "U"}


def test_compaction_survives_a_stop_at_any_point(spark, tiny_dir, monkeypatch):
    events, root = read_raw_events(spark, tiny_dir), os.path.join(new_workspace(spark, "t-compact"), "events")
    events.repartition(5).write.partitionBy("event_date").parquet(root)
    wanted, many = rows(events), data_files(root)
    with monkeypatch.context() as patch:
        patch.setattr(dated, "_put_in_place", stop)  # the new files are ready but not in place
        with pytest.raises(Stop):
            landing.compact_landing(spark, root)
    assert data_files(root) == many
    assert rows(landing.scan_landing(spark, root)) == wanted
    # Made-up damage: a date is gone, as when the overwrite stops between removing and renaming.
    lost = os.path.join(root, sorted(many)[0])
    os.rename(lost, os.path.join(root, "..", "lost"))
    assert rows(landing.scan_landing(spark, root)) == wanted
    report = landing.compact_landing(spark, root).collect()
    assert all(r.files_after == 1 for r in report) and sum(r.row_count for r in report) == events.count()
    assert rows(landing.scan_landing(spark, root)) == rows(spark.read.schema(S.RAW_SCHEMA).parquet(root)) == wanted
    once = data_files(root)
    assert all(r.files_before == r.files_after == 1 for r in landing.compact_landing(spark, root).collect())
    assert data_files(root) == once


def test_a_streamed_landing_is_compacted_between_batches(spark):
    ws = new_workspace(spark, "t-landing")
    source, root, checkpoint = (os.path.join(ws, part) for part in ("source", "landing", "checkpoint"))
    made = [event(day, f"u{i}") for i in range(6) for day in (1, 2)]
    for i in range(0, 12, 4):
        spark.createDataFrame(made[i : i + 4], S.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        streams.land_all(streams.event_stream(spark, source, max_files_per_trigger=1), root, checkpoint)
        if i == 4:
            assert {r.files_before for r in landing.compact_landing(spark, root).collect()} == {2}
    assert rows(landing.scan_landing(spark, root)) == Counter(made)
    assert {len(names) for names in data_files(root).values()} == {2}


# --- shop reports -----------------------------------------------------------------------


def test_products_seen_by_a_crawler_are_paired_in_blocks(spark):
    made = [event(1, "crawler", page=f"x/product/{i:03}?q") for i in range(150)] * 2
    made += [event(1, "u", page=f"/product/{i:03}/more") for i in (7, 3, 149)] + [event(1, "v", page=p) for p in ("/product/007", "/product/", "/product/a#b", "/products/003")]
    stg = models.stg_events(spark.createDataFrame(made, S.RAW_SCHEMA))
    found = {}
    for r in commerce.also_viewed_products(stg, block=20).orderBy("product", "position").collect():
        found.setdefault(r["product"], []).append((r.also_viewed, r.sessions_together))
    assert found["007"] == [("003", 2), ("149", 2), ("000", 1), ("001", 1), ("002", 1)]
    assert found["050"] == [(f"{i:03}", 1) for i in range(5)]
    assert found["a"] == [("007", 1)]
    assert len(found) == 151


def test_costs_and_sessions_without_each_other_stay(spark):
    sessions = models.fct_sessions(models.stg_events(spark.createDataFrame([event(1, "u", "purchase"), event(1, "v")], S.RAW_SCHEMA)))
    day = dt.date(2025, 3, 1)
    costs = [(day, "a", "cpc", "c", 5, 4.004), (day, "a", "cpc", "c", -1, -1.0), (day, "a", "cpc", "C", 2, None), (dt.date(2025, 3, 2), "a", "cpc", "c", None, 1.0)]
    frame = spark.createDataFrame(costs, "cost_date date, source string, medium string, campaign string, clicks long, cost double")
    found = {(r.report_date.day, r.campaign): tuple(r)[4:] for r in commerce.ad_return_by_campaign(sessions, frame).collect()}
    assert found == {(1, "c"): (4, 3.0, 2, 1, 5.0, 5 / 3), (1, "C"): (2, 0.0, 0, 0, 0.0, None), (2, "c"): (0, 1.0, 0, 0, 0.0, 0.0)}


def test_a_late_purchase_takes_a_session_off_the_cart_list(spark):
    ws = new_workspace(spark, "t-carts")
    source, log, checkpoint = (os.path.join(ws, part) for part in ("source", "log", "checkpoint"))
    listed = []
    for batch in ([event(2, "u", "add_to_cart"), event(2, "v", "add_to_cart"), event(3, "w", "begin_checkout")], [event(1, "u", "purchase"), event(3, "v", "purchase")], [event(4, "v", "add_to_cart")]):
        spark.createDataFrame(batch, S.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        streams._run(streams.start_update_log(streams.cart_rollup(streams.event_stream(spark, source)), log, checkpoint))
        latest = streams.latest_rows(spark, log, ["user_pseudo_id", "ga_session_id"], streams.CART_VALUES)
        listed.append({(r.user_pseudo_id, r.cart_adds) for r in streams.abandoned_carts(latest).collect()})
    assert listed == [{("u", 1), ("v", 1)}, {("u", 1)}, {("u", 1), ("v", 2)}]
