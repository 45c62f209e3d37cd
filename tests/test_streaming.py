"""Streaming jobs: many micro-batches, restarts and replays equal the batch answer."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from webmart import schema as S
from webmart.session import new_workspace, read_raw_events
from webmart.streaming import streams as ST

FILES = 4


@pytest.fixture(scope="module")
def source(spark, tiny_dir):
    """The small landed table split into several files, in a shuffled order."""
    events = read_raw_events(spark, tiny_dir)
    root = new_workspace(spark, "t-stream-src")
    parts = events.withColumn("_p", F.pmod(F.xxhash64(*S.RAW_COLUMNS), F.lit(FILES)))
    for i in range(FILES):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(root, f"part{i}"))
    return root, events


def _files(root, upto):
    return [os.path.join(root, f"part{i}") for i in range(upto)]


def _stage(ws, root, upto):
    """A stream source folder that holds the first ``upto`` parts."""
    src = os.path.join(ws, "incoming")
    os.makedirs(src, exist_ok=True)
    for i, part in enumerate(_files(root, upto)):
        for name in os.listdir(part):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(src, f"{i}-{name}")):
                os.link(os.path.join(part, name), os.path.join(src, f"{i}-{name}"))
    return src


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_channel_counts_over_many_batches_and_a_restart(spark, source):
    root, events = source
    ws = new_workspace(spark, "t-stream")
    log, ck = os.path.join(ws, "updates"), os.path.join(ws, "checkpoint")
    for upto in (2, FILES):
        src = _stage(ws, root, upto)
        stream = ST.event_stream(spark, src, max_files_per_trigger=1)
        ST._run(ST.start_update_log(ST.channel_counts(stream), log, ck))
    got = ST.channel_counts_result(ST.latest_rows(spark, log, ["event_date", "channel_group"], ["events", "purchases"]))
    want = ST.channel_counts(events)
    assert rows(got) == rows(want.select("event_date", "channel_group", "events", "purchases"))
    assert len(os.listdir(os.path.join(ck, "commits"))) >= FILES


def test_replayed_batch_is_not_counted_twice(spark, source):
    root, events = source
    ws = new_workspace(spark, "t-stream")
    log, ck = os.path.join(ws, "updates"), os.path.join(ws, "checkpoint")
    src = _stage(ws, root, FILES)
    ST._run(ST.start_update_log(ST.session_rollup(ST.event_stream(spark, src, max_files_per_trigger=1)), log, ck))
    # Forget the last commit, as after a stop between writing and committing.
    commits = os.path.join(ck, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    ST._run(ST.start_update_log(ST.session_rollup(ST.event_stream(spark, src, max_files_per_trigger=1)), log, ck))
    keys = ["user_pseudo_id", "ga_session_id"]
    values = ["event_count", "start_us", "end_us", "purchases", "revenue_sum"]
    got = ST.session_rollup_result(ST.latest_rows(spark, log, keys, values))
    want = ST.session_rollup_result(ST.session_rollup(events))
    assert rows(got) == rows(want)


def test_landing_stream_stores_each_row_once_across_restarts(spark, source):
    root, events = source
    ws = new_workspace(spark, "t-stream")
    out, ck = os.path.join(ws, "landing"), os.path.join(ws, "checkpoint")
    for upto in (1, 3, FILES):
        src = _stage(ws, root, upto)
        ST._run(ST.land_stream(ST.event_stream(spark, src, max_files_per_trigger=1), out, ck))
    back = spark.read.schema(S.RAW_SCHEMA).parquet(out)
    assert rows(back) == rows(events)
    assert all(d.startswith("event_date=") for d in os.listdir(out) if not d.startswith("_"))


def test_dedup_stream_emits_each_distinct_row_once(spark, source):
    root, events = source
    ws = new_workspace(spark, "t-stream")
    out, ck = os.path.join(ws, "distinct"), os.path.join(ws, "checkpoint")
    for upto in (2, FILES):
        src = _stage(ws, root, upto)
        ST._run(ST.dedup_stream(ST.event_stream(spark, src, max_files_per_trigger=1), out, ck))
    back = rows(spark.read.schema(S.RAW_SCHEMA).parquet(out))
    assert back == Counter(set(rows(events)))
    assert max(back.values()) == 1


def test_burst_windows_align_to_ten_minutes(spark, tiny_dir):
    got = ST.burst_users_result(ST.burst_counts(read_raw_events(spark, tiny_dir))).collect()
    assert all(r["window_start"].minute % 10 == 0 and r["window_start"].second == 0 for r in got)
    assert all(r["events"] > 100 for r in got)
