"""Bucketed ordered scans against brute force, on random rows and tiny buckets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from webmart.operators import ordered as O

WIDTH = 5  # tiny buckets, so most neighbours sit in different buckets


def random_rows(seed: int, n: int = 200):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = rng.choice(["a", "b", "c"])
        ts = rng.randrange(0, 120)
        value = rng.choice([None, "x", "y", "z", "w"])
        rows.append((key, ts, i, value, rng.randrange(0, 4)))
    return rows


SCHEMA = "k string, ts bigint, id bigint, v string, w bigint"


@pytest.mark.parametrize("seed", [1, 2])
def test_previous_row_matches_brute_force(spark, seed):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["id"]: r["prev_v"] for r in O.with_previous(df, ["k"], "ts", ["ts", "id"], ["v"], WIDTH).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for before, row in zip([None, *ordered], ordered):
            want[row[2]] = before[3] if before else None
    assert got == want


@pytest.mark.parametrize("seed", [3, 4])
def test_last_non_null_matches_brute_force(spark, seed):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["id"]: r["last_v"] for r in O.with_last_non_null(df, ["k"], "ts", ["ts", "id"], "v", "last_v", WIDTH).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        last = None
        for row in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])):
            last = row[3] if row[3] is not None else last
            want[row[2]] = last
    assert got == want


@pytest.mark.parametrize("seed", [5, 6])
def test_running_totals_count_strictly_earlier_rows(spark, seed):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    out = O.with_running_totals(df, ["k"], "ts", {"n": F.lit(1), "s": F.col("w")}, WIDTH).collect()
    got = {r["id"]: (r["n"], r["s"]) for r in out}
    want = {
        row[2]: (
            sum(1 for o in rows if o[0] == row[0] and o[1] < row[1]),
            sum(o[4] for o in rows if o[0] == row[0] and o[1] < row[1]),
        )
        for row in rows
    }
    assert got == want


@pytest.mark.parametrize("seed", [7, 8])
def test_prefix_sums_at_probes_match_brute_force(spark, seed):
    rows = random_rows(seed)
    rng = random.Random(seed)
    probes = [(rng.choice(["a", "b", "c", "d"]), rng.randrange(-10, 130), i, rng.random() < 0.5) for i in range(80)]
    data = spark.createDataFrame([(r[0], r[1], r[4]) for r in rows], "k string, t_us bigint, w bigint")
    probe_df = spark.createDataFrame(probes, "k string, t_us bigint, pid bigint, inclusive boolean")
    got = {r["pid"]: r["w"] for r in O.prefix_sums_at(data, probe_df, ["k"], ["w"], WIDTH).collect()}
    want = {
        pid: sum(r[4] for r in rows if r[0] == key and (r[1] <= t if inclusive else r[1] < t))
        for key, t, pid, inclusive in probes
    }
    assert got == want
