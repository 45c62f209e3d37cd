"""Connected components of a graph held in tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.llm.tables import store

# So few links are joined up by one task; more are first merged in rounds.
LAST_LINKS = 10_000


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label the ends of all links of one task with the smallest node they reach."""
    parent: dict = {}

    def top(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            low, high = sorted((top(a), top(b)))
            parent[high] = low
        kind = batch.schema.field(0).type
    if parent:
        yield pa.RecordBatch.from_arrays([pa.array(parent, kind), pa.array([top(n) for n in parent], kind)], ["root", "new"])


def connected_components(links: DataFrame, last_links: int = LAST_LINKS) -> DataFrame:
    """Label the ends of ``links`` (columns ``a``, ``b``) so that connected ones share a label.

    Returns (node, root), one row per node. In each round every node moves to
    the neighbour of lowest rank, where ranks are drawn anew from a hash, and
    links within a merged node go. About half of the nodes or more vanish each
    time, also in long chains, so the rounds grow with the logarithm of the
    graph. Minima are combined before the shuffle, which keeps nodes with very
    many links cheap. Once at most ``last_links`` links are left, one task
    joins them up, which saves the many last rounds over almost nothing.
    Without links the result is empty.
    """
    links = store(links.select("a", "b").where("a <> b").distinct(), "links")
    roots = store(links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node")), "roots")
    turn = 0
    while links.limit(last_links + 1).count() > last_links:
        turn += 1
        ranked = [F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("id")) for c in ("a", "b")]
        low = F.least(*ranked)
        moves = (
            links.select(F.explode(F.array("a", "b")).alias("old"), low.alias("low"))
            .groupBy("old").agg(F.min("low").getField("id").alias("new"))
        )
        moves = store(moves, "moves")
        links = store(
            links.join(moves.toDF("a", "a2"), "a").join(moves.toDF("b", "b2"), "b")
            .where("a2 <> b2").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(),
            "links",
        )
        roots = store(roots.join(moves.toDF("root", "new"), "root", "left").select("node", F.coalesce("new", "root").alias("root")), "roots")
    kind = links.schema["a"].dataType.simpleString()
    last = store(links.coalesce(1).mapInArrow(_join_up, f"root {kind}, new {kind}"), "last_moves")
    # At most two rows for each of the last links.
    return store(roots.join(F.broadcast(last), "root", "left").select("node", F.coalesce("new", "root").alias("root")), "roots")
