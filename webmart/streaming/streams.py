"""Structured Streaming jobs over arriving raw events.

Raw events are read as an unbounded Parquet file stream with the declared
schema. Aggregations keep their running state in Spark's state store
(checkpointed), emit changed rows each micro-batch ("update" mode) and a
``foreachBatch`` sink writes them under ``batch_id=<n>``, replacing that
batch's folder on a replay, so a restart after a failure never double
counts. The current result is the latest row per key across batch folders.
No watermark is set: every row counts, however late it arrives, so state
is bounded by the number of keys (dates, channels, hours, sessions).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webmart import schema as S
from webmart.functions import columns as C
from webmart.operators import models as M
from webmart.sources import files, landing


def event_stream(
    spark: SparkSession, source: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw events arriving as Parquet files in the folder ``source``.

    ``file_glob`` limits the stream to matching file names, for folders
    that hold other tables too.
    """
    reader = spark.readStream.schema(S.RAW_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def start_update_log(updates: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregation, logging each batch's changed rows to ``path``."""
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        _batch_writer(path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_rows(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest logged row of every key (the running result)."""
    logged = spark.read.parquet(path)
    latest = logged.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _with_channel(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "channel_group", C.channel_group(C.normalized_source(), C.normalized_medium())
    )


# --- the running aggregations -------------------------------------------------


def channel_counts(events: DataFrame) -> DataFrame:
    """Running events and purchases per (load date, channel of the row's own source)."""
    return _with_channel(events).groupBy("event_date", "channel_group").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(C.is_purchase()).alias("purchases")
    )


def session_rollup(events: DataFrame) -> DataFrame:
    """Running per-session aggregates for sessions with both ids."""
    stg = M.stg_events(events.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()))
    purchase = C.is_purchase()
    return stg.groupBy("user_pseudo_id", "ga_session_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("event_timestamp").alias("start_us"),
        F.max("event_timestamp").alias("end_us"),
        F.count_if(purchase).alias("purchases"),
        F.sum(F.when(purchase, F.col("event_value"))).alias("revenue_sum"),
    )


def hourly_revenue(events: DataFrame) -> DataFrame:
    """Running purchases and revenue per one-hour event-time window (UTC aligned)."""
    stg = M.stg_events(events.where(C.is_purchase() & F.col("event_timestamp").isNotNull()))
    return stg.groupBy(F.window("event_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("event_value").alias("revenue_sum")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "purchases", "revenue_sum")


def check_alerts(events: DataFrame) -> DataFrame:
    """Running check-failure counts per load date."""
    name = F.col("event_name")
    return events.groupBy("event_date").agg(
        F.count_if(F.col("user_pseudo_id").isNull()).alias("null_user"),
        F.count_if(F.col("ga_session_id").isNull()).alias("null_session_id"),
        F.count_if(name.isNull()).alias("null_event_name"),
        F.count_if(name.isNotNull() & ~name.isin(*S.ACCEPTED_EVENT_NAMES)).alias("unknown_event_name"),
    )


def cart_rollup(events: DataFrame) -> DataFrame:
    """Running cart and purchase times per session."""
    name, at = F.col("event_name"), F.col("event_timestamp")
    known = F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull() & at.isNotNull()
    rows = events.where(known & name.isin("add_to_cart", "begin_checkout", "purchase"))
    return rows.groupBy("user_pseudo_id", "ga_session_id").agg(
        F.max(F.when(name == "add_to_cart", at)).alias("last_cart_us"),
        F.count_if(name == "add_to_cart").alias("cart_adds"),
        F.max(F.when(name == "purchase", at)).alias("last_purchase_us"),
        F.count_if(name == "begin_checkout").alias("checkouts"),
    )


CART_VALUES = ["last_cart_us", "cart_adds", "last_purchase_us", "checkouts"]


def abandoned_carts(latest: DataFrame) -> DataFrame:
    """Sessions with something in the cart and no purchase since. A purchase that arrives late takes its session off the list."""
    bought = F.coalesce(F.col("last_purchase_us") >= F.col("last_cart_us"), F.lit(False))
    return latest.where(F.col("last_cart_us").isNotNull() & ~bought).select(
        "user_pseudo_id", "ga_session_id", C.event_time("last_cart_us").alias("last_cart_at"), "cart_adds", (F.col("checkouts") > 0).alias("reached_checkout")
    )


BURST_WINDOW = "10 minutes"
BURST_THRESHOLD = 100


def burst_counts(events: DataFrame) -> DataFrame:
    """Running rows per (user, ten-minute event-time window)."""
    rows = events.where(F.col("user_pseudo_id").isNotNull() & F.col("event_timestamp").isNotNull())
    return (
        rows.withColumn("event_at", C.event_time("event_timestamp"))
        .groupBy("user_pseudo_id", F.window("event_at", BURST_WINDOW).alias("w"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select("user_pseudo_id", F.col("w.start").alias("window_start"), "events")
    )


# --- jobs: run a stream to the end of its input and read the result ---------


def _landing_writer(landing_root: str, stream: str) -> Callable[[DataFrame, int], None]:
    """Land one batch: write its files aside, then move them to their dates under names of their own.

    A batch that is run again after a stop finds its files written and moves
    those that are left, so no row is lost or stored twice.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        spark, aside = batch.sparkSession, os.path.join(landing_root, "_batches", f"{stream}-{batch_id}")
        if not files.exists(spark, os.path.join(aside, "_SUCCESS")):
            batch.select(*S.RAW_COLUMNS).hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(aside)
        for day in files.list_names(spark, aside):
            if day.startswith("event_date="):
                files.make_folder(spark, os.path.join(landing_root, day))
                for name in files.list_names(spark, os.path.join(aside, day)):
                    files.move(spark, os.path.join(aside, day, name), os.path.join(landing_root, day, f"{stream}-{batch_id}-{name}"))

    return land


def land_stream(events: DataFrame, landing_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append arriving events to the date-partitioned landing folder, each row once.

    Each batch brings its rows together by date, so it leaves one file a date,
    or more for a large one. The folder is a plain one, which other jobs can
    read, reload and compact.
    """
    stream = f"stream{zlib.crc32(checkpoint.encode()):08x}"
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_landing_writer(landing_root, stream))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def dedup_stream(events: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Emit each distinct raw row once, the first time it arrives.

    State holds a 32-byte digest of every distinct row and not the row itself;
    there is no watermark, because a repeat may come at any time. The digest
    covers all columns, with NULL apart from every text. The file sink's commit
    log keeps emitted rows unique across restarts.
    """
    whole = F.to_json(F.struct(*S.RAW_COLUMNS), {"ignoreNullFields": "false"})
    writer = (
        events.withColumn("row_digest", F.unhex(F.sha2(whole, 256)))
        .dropDuplicates(["row_digest"])
        .select(*S.RAW_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def land_all(events: DataFrame, landing_root: str, checkpoint: str) -> None:
    """Land everything that has arrived so far."""
    _run(land_stream(events, landing_root, checkpoint))


def run_land(spark: SparkSession, events: DataFrame, workspace: str) -> DataFrame:
    root = os.path.join(workspace, "landing")
    land_all(events, root, os.path.join(workspace, "checkpoint"))
    return landing.scan_landing(spark, root)


def run_dedup(spark: SparkSession, events: DataFrame, workspace: str) -> DataFrame:
    out = os.path.join(workspace, "distinct")
    _run(dedup_stream(events, out, os.path.join(workspace, "checkpoint")))
    return spark.read.schema(S.RAW_SCHEMA).parquet(out)


def run_update_log(
    spark: SparkSession, updates: DataFrame, workspace: str, keys: list[str], values: list[str]
) -> DataFrame:
    log = os.path.join(workspace, "updates")
    _run(start_update_log(updates, log, os.path.join(workspace, "checkpoint")))
    return latest_rows(spark, log, keys, values)


def channel_counts_result(latest: DataFrame) -> DataFrame:
    return latest.select("event_date", "channel_group", "events", "purchases")


def session_rollup_result(latest: DataFrame) -> DataFrame:
    return latest.select(
        "user_pseudo_id",
        "ga_session_id",
        C.session_key().alias("session_key"),
        "event_count",
        C.event_time("start_us").alias("session_start_at"),
        C.event_time("end_us").alias("session_end_at"),
        "purchases",
        F.coalesce("revenue_sum", F.lit(0.0)).alias("revenue"),
    )


def hourly_revenue_result(latest: DataFrame) -> DataFrame:
    return latest.select("window_start", "window_end", "purchases", C.money("revenue_sum").alias("revenue"))


def check_alerts_result(latest: DataFrame) -> DataFrame:
    cols = ["null_user", "null_session_id", "null_event_name", "unknown_event_name"]
    any_failure = F.greatest(*[F.col(c) for c in cols]) > 0
    return latest.where(any_failure).select("event_date", *cols)


def burst_users_result(latest: DataFrame, threshold: int = BURST_THRESHOLD) -> DataFrame:
    return latest.where(F.col("events") > threshold).select("user_pseudo_id", "window_start", "events")


STREAM_CHANNEL_COUNTS_SQL = """
SELECT event_date, CASE WHEN coalesce(nullif(traffic_source_medium, ''), '(none)') IN ('cpc', 'ppc', 'paid') THEN 'paid search'
            WHEN coalesce(nullif(traffic_source_medium, ''), '(none)') = 'organic' THEN 'organic search'
            WHEN coalesce(nullif(traffic_source_medium, ''), '(none)') = 'email' THEN 'email'
            WHEN coalesce(nullif(traffic_source_medium, ''), '(none)') = 'social' THEN 'social'
            WHEN coalesce(nullif(traffic_source_source, ''), '(direct)') = '(direct)' THEN 'direct'
            ELSE 'other' END AS channel_group,
       count(*) AS events, count(*) FILTER (WHERE event_name = 'purchase') AS purchases
FROM landed_events GROUP BY 1, 2"""

STREAM_SESSION_ROLLUP_SQL = (
    M.MARTS_CTE_SQL
    + """
SELECT user_pseudo_id, ga_session_id, session_key, event_count, session_start_at, session_end_at, purchases, revenue
FROM fct_sessions WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL"""
)

STREAM_HOURLY_REVENUE_SQL = (
    M.MARTS_CTE_SQL
    + """
SELECT time_bucket(INTERVAL 1 HOUR, event_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS purchases, round(sum(event_value), 2) AS revenue
FROM stg_events WHERE event_name = 'purchase' AND event_timestamp IS NOT NULL GROUP BY 1, 2"""
)

_ACCEPTED_SQL = ", ".join(f"'{v}'" for v in S.ACCEPTED_EVENT_NAMES)

STREAM_CHECK_ALERTS_SQL = f"""
SELECT * FROM (
  SELECT event_date, count(*) FILTER (WHERE user_pseudo_id IS NULL) AS null_user,
         count(*) FILTER (WHERE ga_session_id IS NULL) AS null_session_id,
         count(*) FILTER (WHERE event_name IS NULL) AS null_event_name,
         count(*) FILTER (WHERE event_name IS NOT NULL AND event_name NOT IN ({_ACCEPTED_SQL})) AS unknown_event_name
  FROM landed_events GROUP BY event_date)
WHERE null_user + null_session_id + null_event_name + unknown_event_name > 0"""

STREAM_BURST_USERS_SQL = """
SELECT user_pseudo_id, time_bucket(INTERVAL 10 MINUTE, make_timestamp(event_timestamp)) AS window_start, count(*) AS events
FROM landed_events WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 100"""

STREAM_DEDUP_EVENTS_SQL = "SELECT DISTINCT * FROM landed_events"

STREAM_LAND_EVENTS_SQL = "SELECT * FROM landed_events"

STREAM_ABANDONED_CARTS_SQL = """
SELECT user_pseudo_id, ga_session_id, make_timestamp(last_cart) AS last_cart_at, cart_adds, reached_checkout
FROM (
  SELECT user_pseudo_id, ga_session_id, max(event_timestamp) FILTER (WHERE event_name = 'add_to_cart') AS last_cart,
         count(*) FILTER (WHERE event_name = 'add_to_cart') AS cart_adds,
         max(event_timestamp) FILTER (WHERE event_name = 'purchase') AS last_purchase,
         count(*) FILTER (WHERE event_name = 'begin_checkout') > 0 AS reached_checkout
  FROM landed_events WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AND event_timestamp IS NOT NULL
  GROUP BY 1, 2)
WHERE last_cart IS NOT NULL AND (last_purchase IS NULL OR last_purchase < last_cart)"""
