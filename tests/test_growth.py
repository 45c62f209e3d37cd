"""Inputs that outgrow the usual: long mixes, new dates, many tasks, folders given by URI."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from webmart import jobs
from webmart import schema as S
from webmart.functions import columns as C
from webmart.operators import approx, graph, learn, models, ordered, prepare, quality
from webmart.plans import pipeline
from webmart.session import new_workspace, read_raw_events
from webmart.sources import csv_dump, landing, raw_table


def test_only_plain_numbers_count(spark):
    texts = ["12.50", " 7 ", "-1e3", ".5", "NaN", "Infinity", "5d", "1e999", "n/a", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(C.safe_double("t")).collect()
    assert [r[0] for r in rows] == [12.5, 7.0, -1000.0, 0.5] + [None] * 7


@pytest.mark.parametrize("length", [1, 7, 3000])
def test_weighted_choice_for_any_length(spark, length):
    weights = [(f"{i:05}", 0.5 if i == 0 and length > 1 else 0.5 / max(1, length - 1)) for i in range(length)]
    keys = spark.range(2000).selectExpr("cast(id as string) AS k")
    chosen = prepare.assign_weighted(keys, "k", spark.createDataFrame(weights, "name string, weight double"), ["name"]).collect()
    draws = {r.k: r.u for r in keys.select("k", prepare.draw("k").alias("u")).collect()}
    assert len(chosen) == 2000
    for r in chosen:
        running = 0.0
        for name, weight in weights:
            running += weight
            if draws[r.k] < running - 1e-9:
                assert r.name <= name
                break
        assert draws[r.k] >= sum(w for n, w in weights if n < r.name) - 1e-9


def test_landed_files_follow_the_data(spark, tiny_dir):
    events = read_raw_events(spark, tiny_dir).repartition(8)
    root = new_workspace(spark, "files")
    landing.land_event_days(events, root)
    files = landing.scan_landing(spark, root).inputFiles()
    assert len(files) <= 2 * events.select("event_date").distinct().count()
    assert landing.scan_landing(spark, root).count() == events.count()


def test_streams_find_a_folder_by_uri(spark, tiny_dir):
    folder = new_workspace(spark, "stream-input")
    events = read_raw_events(spark, tiny_dir)
    events.repartition(3).write.mode("overwrite").parquet(os.path.join(folder, "landed_events.parquet"))
    plain = folder.removeprefix("file://").removeprefix("file:")
    assert jobs.stream_land_events(spark, plain).count() == events.count()
    assert jobs.stream_land_events(spark, f"file://{plain}").count() == events.count()


def test_rebuild_shows_sessions_of_a_new_date(spark):
    # Made-up sessions: one stored, one that only a later export brings.
    def raw(user: str, day: int):
        at = dt.datetime(2025, 3, day, 12, tzinfo=dt.timezone.utc)
        values = {"event_timestamp": int(at.timestamp() * 1e6), "event_name": "page_view", "user_pseudo_id": user, "ga_session_id": 1, "event_date": at.date()}
        return tuple(values.get(c) for c in S.RAW_COLUMNS)

    first, second = (spark.createDataFrame([raw(u, d)], S.RAW_SCHEMA) for u, d in (("a", 1), ("b", 2)))
    table = "sessions_of_a_new_date"
    pipeline.store_sessions(models.fct_sessions(models.stg_events(first)), table, os.path.join(new_workspace(spark, "new-date"), table))
    spark.sparkContext.setCheckpointDir(new_workspace(spark, "checkpoints"))
    pipeline.update_stored_sessions(spark, table, first.union(second), second.select("user_pseudo_id", "ga_session_id"))
    assert {r.user_pseudo_id for r in spark.table(table).collect()} == {"a", "b"}


def test_page_rank_reports_unfinished_ranks(spark):
    spark.sparkContext.setCheckpointDir(new_workspace(spark, "checkpoints"))
    moves = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "a", 1), ("a", "c", 3)], "from_page string, to_page string, transitions long")
    with pytest.raises(RuntimeError, match="still change"):
        graph.page_rank(spark, moves, max_iterations=2)


def test_a_payload_is_exactly_one_json_object(spark):
    # Made-up payloads, some broken on purpose.
    good = ['{"page_location":"a"}', ' {"page_location":"a"} ', '{"page_location":"a","ga_session_id":"17"}', '{"value":{"x":1},"page_location":"a"}']
    bad = ["{'page_location':'a'}", '{"page_location":"a"} more', '{"page_location":"a"}{}', '{"page_location":"a"},{}]', '{"page_location":"a"}] x',
           '{"value":NaN}', '{"page_location":"a",}', '[{"page_location":"a"}]', "12", "null", '"a"', "", " "]
    day = dt.date(2025, 3, 1)
    rows = [(i, "purchase", "u", 1, 1, *[None] * 7, text, day) for i, text in enumerate(good + bad)]
    raw = spark.createDataFrame(rows, S.RAW_SCHEMA)
    places = [r.page_location for r in models.stg_events(raw).orderBy("event_timestamp").collect()]
    assert places == ["a"] * len(good) + [None] * len(bad)
    unpacked = prepare.extract_event_params(raw).orderBy("event_timestamp").collect()
    assert [r.payload_valid for r in unpacked] == [True] * len(good) + [False] * len(bad)
    assert {r.payload_session_id for r in unpacked} == {None}
    assert {r.event_timestamp for r in quality.split_quarantine(raw)[1].collect()} == set(range(len(good), len(rows)))
    assert quality.payload_quality_report(raw).collect()[0].bad_payload == len(bad)


def test_csv_dump_keeps_backslashes(spark):
    texts = ["\\N", "\\", "\\\\N", "a\\N", "", " x ", 'say "hi", \\n', None]
    raw = spark.createDataFrame([(i, t, t, *[None] * 10, None) for i, t in enumerate(texts)], "event_timestamp long, event_name string, user_pseudo_id string, " + ", ".join(f"c{i} string" for i in range(11)))
    raw = raw.select("event_timestamp", "event_name", "user_pseudo_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in S.RAW_SCHEMA.fields[3:]])
    path = os.path.join(new_workspace(spark, "csv"), "dump")
    csv_dump.export_events_csv(raw, path)
    assert [r.event_name for r in csv_dump.read_events_csv(spark, path).orderBy("event_timestamp").collect()] == texts


def test_hot_groups_are_split_before_ordered_scans(spark):
    rows = spark.range(1000).selectExpr("id % 3 AS k", "id * 1000000 AS t").repartition("k")
    plan = ordered.with_previous(rows, ["k"], "t", ["t"], ["t"])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k" in plan and "_bucket" in plan.split("hashpartitioning(k", 1)[1].split(")")[0]


def test_propensity_ignores_the_engagement_flag(spark, tiny_dir):
    staged = jobs.marts(spark, tiny_dir).stg
    blind = learn.propensity_features(staged.withColumn("session_engaged", F.lit(None).cast("long")))
    assert learn.propensity_features(staged).exceptAll(blind).isEmpty()


def test_top_pages_when_pages_outnumber_the_sketch(spark):
    # Every second view is of one of ten pages; the others are all different.
    views = spark.range(0, 100_000, 1, 16).select(
        F.lit("page_view").alias("event_name"), F.when(F.col("id") % 2 == 0, F.col("id") % 20).otherwise(F.col("id") + 1000).cast("string").alias("page_location")
    )
    found = {r.page_location: r.views_estimate for r in approx.approx_top_pages(views).collect()}
    assert sorted(found, key=int) == [str(i) for i in range(0, 20, 2)]
    assert all(abs(n - 5000) <= 100 for n in found.values())


def test_staging_view_follows_its_table(spark):
    table, place = f"raw_{os.urandom(4).hex()}", new_workspace(spark, "follow")
    raw_table.create_raw_table(spark, table, os.path.join(place, "events"))
    view = pipeline.publish_staging(spark, table, f"{table}_staged")
    assert view.isEmpty()
    row = (1, "purchase", "u", 1, 1, *[None] * 8, dt.date(2025, 3, 1))
    raw_table.replace_days(spark, table, spark.createDataFrame([row], S.RAW_SCHEMA))
    assert spark.table(f"{table}_staged").count() == 1


def made_event(day: int, user: str | None, device: str | None = "desktop", system: str | None = "Linux"):
    at = dt.datetime(2025, 3, day, 12, tzinfo=dt.UTC)
    return (int(at.timestamp() * 1e6), "page_view", user, 1, 1, device, system, "Firefox", "France", "a", "cpc", "c", "{}", at.date())


def test_rows_that_differ_in_the_place_of_a_null_are_no_repeats(spark):
    once = [made_event(1, "u", "x", None), made_event(1, "u", None, "x"), made_event(1, None), made_event(2, None)]
    often = [made_event(3, None, None)] * 3 + [made_event(3, "v")] * 2
    found = quality.repeated_rows(spark.createDataFrame(once + often, S.RAW_SCHEMA)).collect()
    assert {tuple(r) for r in found} == {(*made_event(3, None, None), 3), (*made_event(3, "v"), 2)}


def test_arriving_files_stay_small_as_the_events_grow(spark, monkeypatch):
    folders = []

    def workspace(session, label):
        folders.append(new_workspace(session, label))
        return folders[-1]

    data = new_workspace(spark, "t-arrivals")
    made = [made_event(day, f"u{i}") for i in range(300) for day in (1, 2, 3)]
    spark.createDataFrame(made, S.RAW_SCHEMA).coalesce(1).write.parquet(os.path.join(data, "landed_events.parquet"))
    monkeypatch.setattr(jobs, "new_workspace", workspace)
    monkeypatch.setattr(jobs, "ARRIVAL_ROWS", 100)
    report = jobs.compact_landing(spark, data).collect()
    assert [(r.row_count, r.files_before, r.files_after) for r in report] == [(300, jobs.SLICES, 1)] * 3
    arrived = spark.read.parquet(os.path.join(next(f for f in folders if "arrivals" in f), "events"))
    assert max(r["count"] for r in arrived.groupBy(F.input_file_name()).count().collect()) <= 100
