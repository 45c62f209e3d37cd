"""Physical plans: pushdown, pruning, shuffle counts and no Python in the hot path."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from webmart import jobs
from webmart.operators import models as M
from webmart.operators import quality
from webmart.session import new_workspace, read_raw_events
from webmart.sources import landing


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_session_fact_shuffles_once(spark, tiny_dir):
    text = plan(M.fct_sessions(M.stg_events(read_raw_events(spark, tiny_dir))))
    assert text.count("Exchange hashpartitioning") == 1


def test_filters_and_columns_reach_the_scan(spark, tiny_dir):
    stg = M.stg_events(read_raw_events(spark, tiny_dir)).where(F.col("event_name") == "purchase")
    text = plan(stg.select("event_name", "event_value"))
    assert "PushedFilters: [IsNotNull(event_name), EqualTo(event_name,purchase)]" in text
    assert "device_category" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_date_filter_prunes_landed_partitions(spark, tiny_dir):
    root = os.path.join(new_workspace(spark, "t-plan"), "events")
    landing.land_event_days(read_raw_events(spark, tiny_dir), root)
    text = plan(landing.scan_landing(spark, root).where(F.col("event_date") == F.lit("2025-03-11").cast("date")))
    assert "PartitionFilters: [isnotnull(event_date" in text


def test_reports_run_without_python(spark, tiny_dir):
    for job in (jobs.channel_report, jobs.campaign_report, jobs.purchase_funnel, jobs.page_transitions):
        text = plan(job(spark, tiny_dir))
        assert "Python" not in text, job.__name__


def test_only_rows_that_may_repeat_are_grouped_whole(spark, tiny_dir):
    whole = "HashAggregate(keys=[event_timestamp"
    above, below = plan(quality.repeated_rows(read_raw_events(spark, tiny_dir))).split("LeftSemi")
    assert whole in above and whole not in below
