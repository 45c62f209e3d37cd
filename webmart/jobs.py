"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of Parquet tables named ``<table>.parquet``
(``landed_events``, ``event_redeliveries``, ``daily_exports``, ``traffic_mix``,
``bot_labels``, ``ad_costs``, ``erasure_requests``, ``logins``,
``experiment_exposures``, ``nested_exports``).
Jobs that write take a fresh folder under the shared checkpoint root.
"""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmart import schema as S
from webmart.operators import approx as X
from webmart.operators import attribution as A
from webmart.operators import checks as Q
from webmart.operators import commerce as CO
from webmart.operators import experiments as E
from webmart.operators import graph as G
from webmart.operators import learn as L
from webmart.operators import models as M
from webmart.operators import people
from webmart.operators import prepare as P
from webmart.operators import quality as QA
from webmart.operators import repair
from webmart.operators import reports as R
from webmart.plans import erasure, exports, pipeline
from webmart.sources import csv_dump, dated, landing, nested_exports, raw_table
from webmart.sources.mart_store import MartStore
from webmart.streaming import streams as ST
from webmart.session import ensure_checkpoint_dir, is_folder, new_workspace, read_raw_events, read_redeliveries, read_table, unique_name

# The day reloaded by the single-day load and daily-run jobs.
RELOAD_DAY = dt.date(2025, 3, 11)
# Site origin used to rebuild page locations from paths.
SITE_ORIGIN = "https://store.example.net"
# Files that one batch of a stream takes, so that a backlog is worked off in steps.
BATCH_FILES = 1000
# Batches in which events arrive before their landing folder is compacted.
SLICES = 4
# Rows in each file of such a batch, at most.
ARRIVAL_ROWS = 1_000_000


class Marts:
    """Lazily built models over one raw-events DataFrame."""

    def __init__(self, raw: DataFrame):
        self.raw = raw
        self.stg = M.stg_events(raw)
        self.dim = M.dim_traffic_source(self.stg)
        self.events = M.fct_events(self.stg)
        self.sessions = M.fct_sessions(self.stg)


def marts(spark: SparkSession, data_dir: str) -> Marts:
    """Staging and the three marts over ``data_dir``'s landed_events."""
    return Marts(read_raw_events(spark, data_dir))


# --- models -----------------------------------------------------------------


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging, published as a view over a table of the raw rows, so that it follows a refresh of that table."""
    table = unique_name("landed_events")
    spark.catalog.createTable(table, os.path.join(data_dir, "landed_events.parquet"), "parquet", S.RAW_SCHEMA)
    return pipeline.publish_staging(spark, table, unique_name("stg_events"))


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a model as a table, rebuilt in full, and read it back."""
    table = unique_name(name)
    raw_table.materialize_table(df, table, os.path.join(new_workspace(spark, name), name))
    return spark.table(table)


def dim_traffic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic-source dimension, written as a table and read back."""
    return _stored(spark, marts(spark, data_dir).dim, "dim_traffic_source")


def fct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event fact, written as a table and read back."""
    return _stored(spark, marts(spark, data_dir).events, "fct_events")


def fct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session fact, written as a table and read back."""
    return _stored(spark, marts(spark, data_dir).sessions, "fct_sessions")


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension, written as a table and read back."""
    return _stored(spark, M.dim_users(marts(spark, data_dir).stg), "dim_users")


def stitch_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind each browser id, written as a table and read back."""
    people_of_browsers = people.stitch_users(read_raw_events(spark, data_dir), read_table(spark, data_dir, "logins"))
    return _stored(spark, people_of_browsers, "stitch_users")


# --- reports ----------------------------------------------------------------


def channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, engaged sessions and revenue by first-touch channel, largest revenue first."""
    m = marts(spark, data_dir)
    return R.channel_report(m.sessions, m.dim)


def channel_report_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel report without the sessions of users reviewed as bots."""
    m = marts(spark, data_dir)
    return R.channel_report_without_bots(m.sessions, m.dim, read_table(spark, data_dir, "bot_labels"))


def daily_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel report per session date, for daily dashboards."""
    m = marts(spark, data_dir)
    return R.daily_channel_report(m.sessions, m.dim)


def channel_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, conversion rate and revenue per session by date and channel."""
    m = marts(spark, data_dir)
    return R.channel_conversion_rates(m.sessions, m.dim)


def acquisition_channel_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, buyers and lifetime revenue by the channel that first brought each user."""
    m = marts(spark, data_dir)
    return R.acquisition_channel_value(m.sessions, m.dim)


def session_start_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, engaged and converting sessions by UTC weekday and hour of start."""
    return R.session_start_heatmap(marts(spark, data_dir).sessions)


def campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, first-touch sessions, purchases and revenue for every traffic triple."""
    m = marts(spark, data_dir)
    return R.campaign_report(m.stg, m.sessions)


def landing_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, engagement, converting sessions and revenue by landing page."""
    return R.landing_page_report(marts(spark, data_dir).sessions)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per channel reaching page view, add to cart, checkout and purchase."""
    m = marts(spark, data_dir)
    return R.purchase_funnel(m.stg, m.dim)


def device_country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, users, sessions, purchases and revenue by device category and country."""
    return R.device_country_report(marts(spark, data_dir).stg)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users, sessions and events per load date."""
    return R.daily_active_users(read_raw_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per first-session date and how many return on each later day."""
    return R.retention_cohorts(marts(spark, data_dir).sessions)


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and revenue per channel and session length."""
    m = marts(spark, data_dir)
    return R.session_length_distribution(m.sessions, m.dim)


def revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue by UTC hour of day."""
    return R.revenue_by_hour(marts(spark, data_dir).stg)


def top_pages_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most viewed pages of each channel."""
    m = marts(spark, data_dir)
    return R.top_pages_by_channel(m.events, m.dim)


def top_users_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty users with most events, which exposes crawlers."""
    return R.top_users_by_events(read_raw_events(spark, data_dir))


def new_vs_returning_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's sessions and revenue split into first and returning sessions."""
    return R.new_vs_returning_sessions(marts(spark, data_dir).sessions)


def attribution_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's own channel against its session's first-touch channel."""
    return R.attribution_disagreement(marts(spark, data_dir).stg)


def also_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, the five products most often viewed in the same session."""
    return CO.also_viewed_products(marts(spark, data_dir).stg)


def ad_return_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertising cost against sessions and revenue, per date and campaign."""
    return CO.ad_return_by_campaign(marts(spark, data_dir).sessions, read_table(spark, data_dir, "ad_costs"))


# --- checks -----------------------------------------------------------------


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen checks, with one pass over the raw rows for each mart."""
    m = marts(spark, data_dir)
    return Q.run_checks(m.events, m.sessions, m.dim)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows failing the not-null checks on user, session id and event name."""
    return Q.check_not_null(marts(spark, data_dir).stg, Q.NOT_NULL_COLUMNS, Q.STG_FAILURE_COLUMNS)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event keys found on more than one event-fact row, with their counts."""
    return Q.check_unique(marts(spark, data_dir).events, "event_key")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging event names outside the accepted list, with their counts."""
    return Q.check_accepted_values(marts(spark, data_dir).stg, "event_name", S.ACCEPTED_EVENT_NAMES)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event fact of the merged raw table against a dimension built before the merge."""
    landed = read_raw_events(spark, data_dir)
    merged = QA.apply_redeliveries(landed, read_redeliveries(spark, data_dir))
    child = M.fct_events(M.stg_events(merged))
    parent = M.dim_traffic_source(M.stg_events(landed))
    bad = Q.check_relationships(child, "traffic_source_key", parent, "traffic_source_key")
    return bad.select("event_key", "session_key", "traffic_source_key", "event_date")


def experiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion and revenue after exposure for each variant of each A/B test."""
    return E.experiment_results(marts(spark, data_dir).stg, read_table(spark, data_dir, "experiment_exposures"))


def repair_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events with lost session ids taken from the user's nearest event."""
    return repair.repair_session_ids(read_raw_events(spark, data_dir))


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and order-free content digest of the landed rows."""
    return Q.table_fingerprint(read_raw_events(spark, data_dir))


# --- data quality -----------------------------------------------------------


def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean rows into a raw table and bad rows, with their reason, into a
    quarantine table; return the quarantine table."""
    ws = new_workspace(spark, "quarantine")
    clean, bad = QA.split_quarantine(read_raw_events(spark, data_dir))
    table = f"raw.{unique_name('events')}"
    raw_table.create_raw_table(spark, table, os.path.join(ws, "events"), os.path.join(ws, "raw.db"))
    raw_table.replace_days(spark, table, clean)
    quarantine = f"raw.{unique_name('quarantine')}"
    bad.write.mode("overwrite").option("path", os.path.join(ws, "quarantine")).saveAsTable(quarantine)
    return spark.table(quarantine).select(*S.RAW_COLUMNS, "reason")


def payload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload and purchase-value quality counts per load date."""
    return QA.payload_quality_report(read_raw_events(spark, data_dir))


def repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows delivered more than once, with their number of copies."""
    return QA.repeated_rows(read_raw_events(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per load date and days between load date and event date."""
    return QA.late_arrival_report(read_raw_events(spark, data_dir))


def cross_date_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose rows were landed under more than one date."""
    return QA.cross_date_sessions(read_raw_events(spark, data_dir))


def session_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with a pause of more than 30 minutes between consecutive events."""
    return QA.session_gap_audit(read_raw_events(spark, data_dir))


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each re-exported day differs from what was landed for it."""
    return QA.redelivery_diff(read_raw_events(spark, data_dir), read_redeliveries(spark, data_dir))


# --- row shaping ------------------------------------------------------------


def extract_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON payload of every raw row as typed columns, malformed payloads tolerated."""
    return P.extract_event_params(read_raw_events(spark, data_dir))


def normalize_traffic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw traffic triple with its normalized triple and row count."""
    return P.normalize_traffic_source(read_raw_events(spark, data_dir))


def pack_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged event's JSON payload rebuilt from its typed fields."""
    return P.pack_event_params(marts(spark, data_dir).stg)


def to_event_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event timestamps as UTC instants and back, independent of the session time zone."""
    return P.to_event_timestamp(read_raw_events(spark, data_dir))


def page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location and title of every page path, under the site origin."""
    return P.page_fields(P.paths_of_locations(marts(spark, data_dir).stg), SITE_ORIGIN)


def assign_traffic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reproducible traffic triple per session, in the proportions of the mix."""
    return P.assign_traffic_source(read_raw_events(spark, data_dir), read_table(spark, data_dir, "traffic_mix"))


def flag_engaged_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement derived from each session's row count, and rows whose flag disagrees."""
    return P.flag_engaged_sessions(read_raw_events(spark, data_dir))


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per load date."""
    return P.partition_row_counts(read_raw_events(spark, data_dir))


# --- landing, raw table and loads --------------------------------------------


def land_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all raw events into a fresh folder and read the folder back."""
    root = os.path.join(new_workspace(spark, "landing"), "events")
    landing.land_event_days(read_raw_events(spark, data_dir), root)
    return landing.scan_landing(spark, root)


def import_nested_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten exports in the tracker's nested format, land them by date and read the folder back."""
    root = os.path.join(new_workspace(spark, "nested"), "events")
    landing.land_event_days(nested_exports.raw_events(read_table(spark, data_dir, "nested_exports")), root)
    return landing.scan_landing(spark, root)


def scan_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all raw events, then read the whole landing folder with the declared schema."""
    root = os.path.join(new_workspace(spark, "landing"), "events")
    landing.land_event_days(read_raw_events(spark, data_dir), root)
    return landing.scan_landing(spark, root)


def scan_landing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all raw events, then read back the reload day only."""
    root = os.path.join(new_workspace(spark, "landing"), "events")
    landing.land_event_days(read_raw_events(spark, data_dir), root)
    return landing.scan_landing_day(spark, root, RELOAD_DAY)


def create_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create ``raw.events`` with the columns of the landed events when absent (its files under the shared folder)."""
    ws = new_workspace(spark, "raw")
    columns = read_table(spark, data_dir, "landed_events").schema
    return raw_table.create_raw_table(spark, "raw.events", os.path.join(ws, "events"), os.path.join(ws, "raw.db"), columns)


def _raw_table_with_landed(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """A fresh raw table holding every landed row; returns (table, workspace)."""
    ws = new_workspace(spark, "raw")
    table = f"raw.{unique_name('events')}"
    raw_table.create_raw_table(spark, table, os.path.join(ws, "events"), os.path.join(ws, "raw.db"))
    raw_table.replace_days(spark, table, read_raw_events(spark, data_dir))
    return table, ws


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each re-exported date's latest delivery."""
    return QA.latest_delivery_rows(read_redeliveries(spark, data_dir))


def load_raw_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest re-export of the reload day, then reload that day."""
    table, ws = _raw_table_with_landed(spark, data_dir)
    root = os.path.join(ws, "landing")
    day_rows = _deliveries(spark, data_dir).where(F.col("event_date") == F.lit(RELOAD_DAY))
    landing.land_event_days(day_rows, root)
    return raw_table.load_raw_day(spark, table, root, RELOAD_DAY)


def backfill_raw_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every re-exported date with its latest delivery in one write."""
    table, _ = _raw_table_with_landed(spark, data_dir)
    return raw_table.backfill_raw_days(spark, table, _deliveries(spark, data_dir))


def apply_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged raw table and read it back."""
    path = os.path.join(new_workspace(spark, "merged"), "raw_events")
    merged = QA.apply_redeliveries(read_raw_events(spark, data_dir), read_redeliveries(spark, data_dir))
    landing.write_days(merged, path)
    return landing.scan_landing(spark, path)


def export_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the landed rows as CSV with a header and read the dump back."""
    path = os.path.join(new_workspace(spark, "csv"), "events")
    csv_dump.export_events_csv(read_raw_events(spark, data_dir), path)
    return csv_dump.read_events_csv(spark, path)


def compact_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the small files that a landing stream has left for each date, and report files and rows."""
    root = os.path.join(new_workspace(spark, "compact"), "landing")
    # Many small batches: the stream takes the landed rows in slices, each of as many files as its rows need.
    pieces, events = os.path.join(new_workspace(spark, "arrivals"), "events"), read_raw_events(spark, data_dir)
    files = max(1, math.ceil(events.count() / (SLICES * ARRIVAL_ROWS)))
    events.repartition(SLICES * files).write.parquet(pieces)
    ST.land_all(ST.event_stream(spark, pieces, max_files_per_trigger=files), root, os.path.join(new_workspace(spark, "compact"), "checkpoint"))
    return landing.compact_landing(spark, root)


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the users who asked for it from landed events, re-exports and marts; report rows per table and date."""
    ws, requests, reports = new_workspace(spark, "erasure"), read_table(spark, data_dir, "erasure_requests"), []
    tables = {"landed_events": (read_raw_events(spark, data_dir), S.RAW_SCHEMA), "event_redeliveries": (read_redeliveries(spark, data_dir), S.REDELIVERY_SCHEMA)}
    for name, (rows, schema) in tables.items():
        dated.write_dates(rows, os.path.join(ws, name))
        report = erasure.erase_users(spark, os.path.join(ws, name), requests, schema)
        reports.append(report.select(F.lit(name).alias("table_name"), "event_date", "rows_erased", "rows_left"))
    erasure.rebuild_marts(spark, os.path.join(ws, "landed_events"), MartStore(spark, os.path.join(ws, "marts")))
    return reports[0].union(reports[1])


# --- pipelines --------------------------------------------------------------


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging and the marts from a raw table and run the gated checks."""
    table, ws = _raw_table_with_landed(spark, data_dir)
    names = pipeline.MartNames.under(os.path.join(ws, "marts"), prefix=unique_name("m") + "_")
    return pipeline.build_marts(spark, table, names)


def run_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the reload day's latest re-export, reload it, rebuild and check the marts."""
    table, ws = _raw_table_with_landed(spark, data_dir)
    names = pipeline.MartNames.under(os.path.join(ws, "marts"), prefix=unique_name("m") + "_")
    return pipeline.run_daily(spark, RELOAD_DAY, _deliveries(spark, data_dir), os.path.join(ws, "landing"), table, names)


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(S.EXPORT_SCHEMA).parquet(os.path.join(data_dir, "daily_exports.parquet"))


def run_daily_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily run for each export over lasting tables, and the log of all runs."""
    return exports.run_exports(spark, new_workspace(spark, "exports"), _exports(spark, data_dir))


def stored_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel report from the marts that the daily runs have left, without reading raw events again."""
    store = new_workspace(spark, "exports")
    exports.run_exports(spark, store, _exports(spark, data_dir))
    return exports.stored_channel_report(spark, store)


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marts built after each export and published only if they pass all checks; the published sets."""
    store = MartStore(spark, os.path.join(new_workspace(spark, "publish"), "marts"))
    return exports.publish_exports(spark, store, _exports(spark, data_dir))


def incremental_session_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the session fact of the landed rows partitioned by session date,
    merge the re-exports, and rewrite only the partitions of affected sessions."""
    ws = new_workspace(spark, "sessions")
    ensure_checkpoint_dir(spark)
    landed = read_raw_events(spark, data_dir)
    redeliveries = read_redeliveries(spark, data_dir)
    table = f"raw.{unique_name('fct_sessions')}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS raw LOCATION '{os.path.join(ws, 'raw.db')}'")
    pipeline.store_sessions(M.fct_sessions(M.stg_events(landed)), table, os.path.join(ws, "fct_sessions"))
    merged = QA.apply_redeliveries(landed, redeliveries)
    pipeline.update_stored_sessions(spark, table, merged, pipeline.affected_sessions(landed, redeliveries))
    return spark.table(table).select(*S.FCT_SESSIONS_COLUMNS)



# --- attribution and navigation ---------------------------------------------


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions credited to the user's latest non-direct channel."""
    m = marts(spark, data_dir)
    return A.last_touch_attribution(m.sessions, m.dim)


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions split equally over the user's sessions in the 30 days before."""
    m = marts(spark, data_dir)
    return A.linear_attribution(m.sessions, m.dim)


def user_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ordered channel path with conversion and revenue."""
    m = marts(spark, data_dir)
    return A.user_journeys(m.sessions, m.dim)


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions attributed to channels by Markov-chain removal effects."""
    m = marts(spark, data_dir)
    return A.markov_channel_attribution(spark, m.sessions, m.dim)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of moves from one viewed page to the next within sessions."""
    return G.page_transitions(marts(spark, data_dir).stg)


def page_rank_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of pages in the navigation graph of page transitions."""
    return G.page_rank(spark, G.page_transitions(marts(spark, data_dir).stg))


# --- streaming ----------------------------------------------------------------


def _event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed_events table of ``data_dir`` read as a file stream.

    A table stored as a folder of part files is streamed from that folder;
    a table stored as one file is picked out of ``data_dir`` by name.
    """
    folder = os.path.join(data_dir, "landed_events.parquet")
    if is_folder(spark, folder):
        return ST.event_stream(spark, folder, max_files_per_trigger=BATCH_FILES)
    return ST.event_stream(spark, data_dir, file_glob="landed_events.parquet", max_files_per_trigger=BATCH_FILES)


def stream_land_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed events streamed into a date-partitioned landing folder, exactly once."""
    return ST.run_land(spark, _event_stream(spark, data_dir), new_workspace(spark, "stream-land"))


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event stream with repeated deliveries of a row dropped."""
    return ST.run_dedup(spark, _event_stream(spark, data_dir), new_workspace(spark, "stream-dedup"))


def stream_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running event and purchase counts per load date and channel."""
    events = _event_stream(spark, data_dir)
    latest = ST.run_update_log(
        spark, ST.channel_counts(events), new_workspace(spark, "stream-channels"),
        ["event_date", "channel_group"], ["events", "purchases"],
    )
    return ST.channel_counts_result(latest)


def stream_session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session aggregates maintained incrementally from the event stream."""
    events = _event_stream(spark, data_dir)
    latest = ST.run_update_log(
        spark, ST.session_rollup(events), new_workspace(spark, "stream-sessions"),
        ["user_pseudo_id", "ga_session_id"], ["event_count", "start_us", "end_us", "purchases", "revenue_sum"],
    )
    return ST.session_rollup_result(latest)


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue in hourly event-time windows from the event stream."""
    events = _event_stream(spark, data_dir)
    latest = ST.run_update_log(
        spark, ST.hourly_revenue(events), new_workspace(spark, "stream-hourly"),
        ["window_start"], ["window_end", "purchases", "revenue_sum"],
    )
    return ST.hourly_revenue_result(latest)


def stream_check_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running check-failure counts per load date from the event stream."""
    events = _event_stream(spark, data_dir)
    latest = ST.run_update_log(
        spark, ST.check_alerts(events), new_workspace(spark, "stream-alerts"),
        ["event_date"], ["null_user", "null_session_id", "null_event_name", "unknown_event_name"],
    )
    return ST.check_alerts_result(latest)


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live list of sessions that filled a cart and did not buy since."""
    updates = ST.cart_rollup(_event_stream(spark, data_dir))
    return ST.abandoned_carts(ST.run_update_log(spark, updates, new_workspace(spark, "stream-carts"), ["user_pseudo_id", "ga_session_id"], ST.CART_VALUES))


def stream_burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users sending more than 100 events within a ten-minute window."""
    events = _event_stream(spark, data_dir)
    latest = ST.run_update_log(
        spark, ST.burst_counts(events), new_workspace(spark, "stream-bursts"),
        ["user_pseudo_id", "window_start"], ["events"],
    )
    return ST.burst_users_result(latest)


# --- sketches, sampling and anomalies -----------------------------------------


def approx_users_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per channel of each event's own source (within 5%)."""
    return X.approx_users_by_channel(marts(spark, data_dir).stg)


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per load date (within 5%)."""
    return X.approx_daily_users(read_raw_events(spark, data_dir))


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile session duration per channel."""
    m = marts(spark, data_dir)
    return X.approx_session_duration_quantiles(m.sessions, m.dim)


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most viewed pages and their estimated views, in one pass."""
    return X.approx_top_pages(marts(spark, data_dir).stg)


def sampled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible ten-percent sample of sessions, stratified by channel in expectation."""
    m = marts(spark, data_dir)
    return X.sampled_sessions(m.sessions, m.dim)


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose event volume per channel departs strongly from its usual level."""
    return X.volume_anomalies(marts(spark, data_dir).stg)


# --- learned models -------------------------------------------------------------


def bot_user_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot score for every user, learned from reviewed labels."""
    return L.bot_user_classifier(read_raw_events(spark, data_dir), read_table(spark, data_dir, "bot_labels"))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability, at session start, that the session ends with a purchase."""
    return L.purchase_propensity(marts(spark, data_dir).stg)


def session_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behavioural segments of sessions by k-means."""
    return L.session_clusters(marts(spark, data_dir).sessions)


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next seven days of revenue per channel."""
    m = marts(spark, data_dir)
    return L.daily_revenue_forecast(m.sessions, m.dim)
