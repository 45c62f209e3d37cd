"""Ordered scans over groups that may be very large.

A plain ``Window.partitionBy(group)`` sends a whole group to one task, so a
crawler's session or user holding a large share of all rows would be sorted
by a single task. These helpers split each group into time buckets: the
window runs per (group, bucket), one summary row per bucket carries the
bucket's boundary values to the next bucket, and a join on (group, bucket)
stitches the two. The per-group summary window holds one row per bucket,
so its size is bounded by the group's time span, not by its row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket width for event-level scans: one minute of event time.
EVENT_BUCKET_US = 60 * 1_000_000
# Default bucket width for session-level scans over a user: one day.
SESSION_BUCKET_US = 86_400 * 1_000_000


def _bucket(ts_us: str, width_us: int) -> Column:
    return F.floor(F.col(ts_us) / F.lit(width_us)).cast("bigint")


def _spread(df: DataFrame, keys: list[str], bucket: str) -> DataFrame:
    """Distribute rows by group and bucket.

    Rows that come distributed by group alone would satisfy the bucket windows
    as they are, and a hot group would stay in one task.
    """
    return df.repartition(*keys, bucket)


def with_previous(
    df: DataFrame,
    keys: list[str],
    ts_us: str,
    order: list[str],
    carry: list[str],
    width_us: int = EVENT_BUCKET_US,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: the value on the previous
    row of the same ``keys`` group in ``order`` (which must start with the
    non-NULL microsecond column ``ts_us``); NULL on a group's first row.

    Keys must be non-NULL. Rows that tie on every ``order`` column are
    placed in an arbitrary but consistent order.
    """
    b = "_bucket"
    d = _spread(df.withColumn(b, _bucket(ts_us, width_us)), keys, b)
    w_in = Window.partitionBy(*keys, b).orderBy(*order)
    whole = w_in.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The packed value is a column before the windows, so the row pass and
    # the bucket summary share one shuffle of the input.
    d = d.withColumn("_packed", F.struct(*[F.col(c).alias(c) for c in carry]))
    d = (
        d.withColumn("_prev_in", F.lag("_packed", 1).over(w_in))
        .withColumn("_rank_in", F.row_number().over(w_in))
        .withColumn("_bucket_last", F.last("_packed").over(whole))
    )
    # One row per bucket, taken from the same windowed pass (no second scan).
    w_b = Window.partitionBy(*keys).orderBy(b)
    summary = d.where(F.col("_rank_in") == 1).select(
        *keys, b, F.lag("_bucket_last", 1).over(w_b).alias("_prev_bucket")
    )
    joined = d.join(summary, [*keys, b], "left")
    prev = F.when(F.col("_rank_in") == 1, F.col("_prev_bucket")).otherwise(F.col("_prev_in"))
    joined = joined.withColumn("_prev", prev)
    return joined.select(
        *[c for c in df.columns], *[F.col(f"_prev.{c}").alias(f"prev_{c}") for c in carry]
    )


def with_last_non_null(
    df: DataFrame,
    keys: list[str],
    ts_us: str,
    order: list[str],
    value: str,
    out: str,
    width_us: int = SESSION_BUCKET_US,
) -> DataFrame:
    """Add ``out`` = the last non-NULL ``value`` at or before each row of
    its ``keys`` group in ``order`` (starting with non-NULL ``ts_us``)."""
    b = "_bucket"
    d = _spread(df.withColumn(b, _bucket(ts_us, width_us)), keys, b)
    w_order = Window.partitionBy(*keys, b).orderBy(*order)
    w_in = w_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = (
        d.withColumn("_in", F.last(F.col(value), ignorenulls=True).over(w_in))
        .withColumn("_rank_in", F.row_number().over(w_order))
        .withColumn("_bucket_last", F.last(F.col(value), ignorenulls=True).over(whole))
    )
    # One row per bucket from the same windowed pass (no second scan).
    w_b = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    summary = d.where(F.col("_rank_in") == 1).select(
        *keys, b, F.last("_bucket_last", ignorenulls=True).over(w_b).alias("_carried")
    )
    joined = d.join(summary, [*keys, b], "left")
    return joined.select(*df.columns, F.coalesce("_in", "_carried").alias(out))


def with_running_totals(
    df: DataFrame,
    keys: list[str],
    ts_us: str,
    sums: dict[str, Column],
    width_us: int = SESSION_BUCKET_US,
) -> DataFrame:
    """Add, for each name in ``sums``, the total of its expression over the
    rows of the same group whose non-NULL ``ts_us`` is strictly earlier
    (rows at the same instant are not counted; 0 when none)."""
    b = "_bucket"
    d = _spread(df.withColumn(b, _bucket(ts_us, width_us)), keys, b)
    for name, expr in sums.items():
        d = d.withColumn(f"_x_{name}", expr)
    w_order = Window.partitionBy(*keys, b).orderBy(ts_us)
    w_in = w_order.rangeBetween(Window.unboundedPreceding, -1)
    whole = w_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for name in sums:
        d = d.withColumn(f"_in_{name}", F.coalesce(F.sum(f"_x_{name}").over(w_in), F.lit(0)))
        d = d.withColumn(f"_t_{name}", F.sum(f"_x_{name}").over(whole))
    d = d.withColumn("_rank_in", F.row_number().over(w_order))
    # One row per bucket from the same windowed pass (no second scan).
    w_b = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    summary = d.where(F.col("_rank_in") == 1).select(
        *keys, b, *[F.coalesce(F.sum(f"_t_{n}").over(w_b), F.lit(0)).alias(f"_before_{n}") for n in sums]
    )
    joined = d.join(summary, [*keys, b], "left")
    return joined.select(*df.columns, *[(F.col(f"_in_{n}") + F.col(f"_before_{n}")).alias(n) for n in sums])


def prefix_sums_at(
    data: DataFrame,
    probes: DataFrame,
    keys: list[str],
    weights: list[str],
    width_us: int = SESSION_BUCKET_US,
) -> DataFrame:
    """For every probe row, the totals of ``weights`` over the data rows of
    the same ``keys`` whose time ``t_us`` is at or before the probe's
    ``t_us`` (when the probe's boolean ``inclusive`` holds) or strictly
    before it (otherwise).

    ``data`` has ``keys``, ``t_us`` and the ``weights``; ``probes`` has
    ``keys``, ``t_us``, ``inclusive`` and any other columns, which are
    returned with one column per weight. Probes and data are merged and
    ordered per (keys, time bucket); bucket totals carried across buckets
    supply the part of each prefix before the probe's bucket, so a key with
    very many rows is spread over many tasks.
    """
    b = "_bucket"
    probe_cols = [c for c in probes.columns if c not in keys and c != "t_us"]
    # At equal times: strict probes, then data, then inclusive probes.
    d = data.select(
        *keys, "t_us", F.lit(1).alias("_kind"), *weights,
        *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in probe_cols],
    )
    p = probes.select(
        *keys, "t_us", F.when(F.col("inclusive"), F.lit(2)).otherwise(F.lit(0)).alias("_kind"),
        *[F.lit(0).cast(data.schema[w].dataType).alias(w) for w in weights],
        *probe_cols,
    )
    u = _spread(d.unionByName(p).withColumn(b, _bucket("t_us", width_us)), keys, b)
    w_order = Window.partitionBy(*keys, b).orderBy("t_us", "_kind")
    w_in = w_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for w in weights:
        u = u.withColumn(f"_in_{w}", F.sum(w).over(w_in)).withColumn(f"_t_{w}", F.sum(w).over(whole))
    u = u.withColumn("_rank_in", F.row_number().over(w_order))
    # One row per bucket from the same windowed pass (no second scan).
    w_b = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    summary = u.where(F.col("_rank_in") == 1).select(
        *keys, b, *[F.coalesce(F.sum(f"_t_{w}").over(w_b), F.lit(0)).alias(f"_before_{w}") for w in weights]
    )
    probed = u.where(F.col("_kind") != F.lit(1)).join(summary, [*keys, b], "left")
    return probed.select(
        *keys, "t_us", *probe_cols, *[(F.col(f"_in_{w}") + F.col(f"_before_{w}")).alias(w) for w in weights]
    )
