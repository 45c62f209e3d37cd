"""Jump consistent hashing: stable keys to numbered shards without a ring table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webmart.llm.tables import free_name, store

# Rows of a shard are numbered in this many bins, so that no task holds a whole shard.
SLOT_BINS = 4096
# A key jumps about ln(shards) times; almost none need more steps than this.
USUAL_JUMPS = 48


def jump_shard(keys: list[str], shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a row with these key columns.

    A key starts in shard 0. From shard b it jumps to the next shard beyond b
    that would have taken it as shards were appended one by one, and it stays
    where the next jump leads past the last shard. The draw for a jump depends
    on the key and b alone. So one more shard only takes rows into itself, an
    even part of each. Equal keys always share a shard; NULL is a key as well.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(at: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(*keys, at), 33) + 1
        target = F.floor((at + 1) * float(1 << 31) / draw)
        return F.when(target < shards, target).otherwise(at)

    def jumps(start: Column, most: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(most)), start, lambda at, _: jump(at))

    shard = jumps(F.lit(0).cast("long"), min(shards, USUAL_JUMPS))
    if shards > USUAL_JUMPS:
        shard = F.when(jump(shard) == shard, shard).otherwise(jumps(shard, shards))
    return shard.cast("int")


def assign_shards(docs: DataFrame, shards: int, keys: list[str] | None = None, column: str = "shard") -> DataFrame:
    """``docs`` with a ``shard`` column, by ``doc_id`` unless other keys are given.

    No row moves between tasks. A column of that name is replaced; all others
    stay as they are.
    """
    return docs.withColumn(column, jump_shard(keys or ["doc_id"], shards))


def number_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``: the position of each row in its ``shard``, from 0 without gaps.

    Meant for narrow rows. Equal rows are interchangeable, so they are counted
    first and unfolded at the end; one repeated row can't overload a task.
    Every shard is numbered in bins, and a bin starts where the previous ends.
    """
    columns = rows.columns
    copies, part, before, start = (free_name(rows, n) for n in ("copies", "bin", "before", "start"))
    counted = rows.groupBy(*columns).agg(F.count("*").alias(copies))
    counted = store(counted.withColumn(part, F.pmod(F.xxhash64(*columns), F.lit(SLOT_BINS))), "slots")
    bins = counted.groupBy("shard", part).agg(F.sum(copies).alias(start))
    previous = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn(start, F.coalesce(F.sum(start).over(previous), F.lit(0)))
    within = Window.partitionBy("shard", part).orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn(before, F.coalesce(F.sum(copies).over(within), F.lit(0))).join(bins, ["shard", part])
    first = F.col(start) + F.col(before)
    return placed.select(*columns, F.explode(F.sequence(first, first + F.col(copies) - 1)).alias("slot"))
