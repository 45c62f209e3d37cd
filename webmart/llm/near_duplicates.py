"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its five-word runs. Two documents are linked when
their sets overlap by 75 percent or more of their union; linked documents
form groups. The steps:

1. Documents with equal sets become one node, so exact copies cost nothing
   later. Every node gets a MinHash signature.
2. The nodes are sorted by several parts of the signature. Neighbours in such
   an order share the longest prefix there, however crowded the region is:
   they are the first candidates, and their links join most of each group.
3. Nodes that share a prefix but are still in different groups are compared
   in full. Regions of one group are skipped, so a large family of copies
   does not cost its square.

Candidates are confirmed on the full sets. A pair at exactly 75 percent is
proposed with probability 0.998, closer pairs with more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.llm.components import connected_components
from webmart.llm.tables import hint_small, store
from webmart.llm.words import mix, shingle_sets

PERCENT = 75
HASHES = 256
TREES = 16
PREFIX = 4
SORTED_ORDERS = 4
ORDER_DEPTH = 8
NEXT = 2
# Signatures of sets at 75 percent differ in 32 of 256 bits on average; four standard deviations more are let through.
MAX_BITS = 54
MINHASH_LONGS = HASHES // 64
PARITY_BITS = 512

_RANDOM = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32)
MULTIPLY, ADD = _RANDOM[:HASHES] | np.uint32(1), _RANDOM[HASHES:]
TREE_SEEDS = mix(np.arange(TREES, dtype=np.uint64))

NODE_SCHEMA = "doc_id {id}, text_key long, n long, node binary, bits array<long>, regions array<long>, orders array<binary>"


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of 256 hash functions over a set of shingle hashes."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(low, (short[i : i + 2048, None] * MULTIPLY + ADD).min(axis=0), out=low)
    return low


def sketch(shingles: np.ndarray, low: np.ndarray) -> np.ndarray:
    """One bit of each MinHash value, then the parity of the set in each of 512 cells."""
    minhash_bits = (low * np.uint32(0x9E3779B1)) >> np.uint32(31)
    parity = np.bincount((shingles % PARITY_BITS).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(np.concatenate([minhash_bits, parity]).astype(np.uint8)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, bits, regions, orders = [], [], [], [], []
        for shingles in shingle_sets(batch.column(2)):
            sizes.append(len(shingles))
            if not len(shingles):
                for column in (nodes, bits, regions, orders):
                    column.append(None)
                continue
            low = minhash(shingles)
            trees = low.reshape(TREES, -1)
            region = TREE_SEEDS
            for k in range(PREFIX):
                region = mix(region + trees[:, k])
            nodes.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            bits.append(sketch(shingles, low))
            regions.append(region.view(np.int64))
            orders.append([bytes([t]) + (trees[t, :ORDER_DEPTH] >> np.uint32(16)).astype(">u2").tobytes() for t in range(SORTED_ORDERS)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(bits, pa.list_(pa.int64())),
             pa.array(regions, pa.list_(pa.int64())), pa.array(orders, pa.list_(pa.binary()))],
            ["doc_id", "text_key", "n", "node", "bits", "regions", "orders"],
        )


def _shingle_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each row of a sorted partition with the next ones."""
    tail = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if tail is not None:
            rows = pa.concat_tables([tail, rows])
        rows = rows.combine_chunks()
        for step in range(1, NEXT + 1):
            first = max(0, (tail.num_rows if tail is not None else 0) - step)
            count = rows.num_rows - step - first
            if count > 0:
                a, b = rows.slice(first, count), rows.slice(first + step, count)
                yield from pa.table([a["node"], b["node"], a["n"], b["n"], a["bits"], b["bits"]], ["a", "b", "n_a", "n_b", "bits_a", "bits_b"]).to_batches()
        tail = rows.slice(max(0, rows.num_rows - NEXT))


def _alike(a: str, b: str, n_a: str, n_b: str) -> F.Column:
    """Whether sizes and sketches leave room for a link.

    A shingle that only one of two sets has flips one parity bit, so the sets
    differ in at least as many shingles as parity bits differ. That test never
    turns a link away, and it sees small differences almost exactly.
    """
    def differing(first: int, last: int) -> F.Column:
        return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(first, last)), F.lit(0))

    total = F.col(n_a) + F.col(n_b)
    room = differing(MINHASH_LONGS, MINHASH_LONGS + PARITY_BITS // 64) * (100 + PERCENT) <= total * (100 - PERCENT)
    return (F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * PERCENT) & room & (differing(0, MINHASH_LONGS) <= MAX_BITS)


def _ordered(a: str, b: str) -> list[F.Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _confirm(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets overlap enough."""
    pairs = store(pairs.distinct(), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = store(nodes.join(wanted, "node").select("node", "doc_id", "text_key"), "wanted")
    texts = docs.alias("d").join(hint_small(wanted).alias("w"), F.expr("d.text_key = w.text_key AND d.doc_id <=> w.doc_id")).select("node", "text")
    sets = store(texts.mapInArrow(_shingle_arrays, "node binary, shingles array<long>").dropDuplicates(["node"]), "sets")
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(shared * 100 >= (F.size("set_a") + F.size("set_b") - shared) * PERCENT).select("a", "b")


def _sorted_candidates(nodes: DataFrame) -> DataFrame:
    """Neighbours in the sorted signature orders."""
    rows = nodes.select(F.explode("orders").alias("key"), "node", "n", "bits")
    rows = rows.repartitionByRange("key", "node").sortWithinPartitions("key", "node")
    pairs = rows.select("node", "n", "bits").mapInArrow(_neighbours, "a binary, b binary, n_a long, n_b long, bits_a array<long>, bits_b array<long>")
    return pairs.where("a <> b").where(_alike("bits_a", "bits_b", "n_a", "n_b")).select(_ordered("a", "b"))


def _split_region_candidates(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs that share a signature prefix but no group yet.

    In each region the group that is largest overall stays on one side of the
    join; only members of the other groups are compared with everyone.
    """
    placed = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = roots.groupBy("root").agg(F.count("*").alias("members"))
    placed = placed.join(sizes, "root", "left")
    rows = store(placed.select(F.explode("regions").alias("region"), "node", "root", F.coalesce("members", F.lit(1)).alias("members"), "n", "bits"), "regions")
    split = rows.groupBy("region").agg(F.max(F.struct("members", "root")).getField("root").alias("main"), F.min("root").alias("low"), F.max("root").alias("high"))
    split = store(split.where("low <> high").select("region", "main"), "split_regions")
    rows = rows.join(hint_small(split), "region")
    others = rows.where("root <> main").select("region", F.col("node").alias("a"), F.col("root").alias("root_a"), F.col("n").alias("n_a"), F.col("bits").alias("bits_a"))
    everyone = rows.select("region", F.col("node").alias("b"), F.col("root").alias("root_b"), F.col("n").alias("n_b"), F.col("bits").alias("bits_b"))
    return others.join(everyone, "region").where("root_a <> root_b").where(_alike("bits_a", "bits_b", "n_a", "n_b")).select(_ordered("a", "b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents (columns ``doc_id``, ``text``) whose texts are nearly the same.

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id of the group) and kept (whether this is that document).
    A NULL text or one without words has no shingles and stays alone. Rows
    with the same doc_id are taken for the same document and share ``kept``.
    A NULL doc_id never names a group that has other ids; where it has none,
    component_id is NULL and the row is kept. Other columns are ignored. An
    empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    described = store(docs.mapInArrow(_describe, NODE_SCHEMA.format(id=docs.schema["doc_id"].dataType.simpleString())), "signatures")
    texts = F.min(F.struct("doc_id", "text_key")).alias("text")
    nodes = described.where("node IS NOT NULL").groupBy("node").agg(texts, *(F.first(c).alias(c) for c in ("n", "bits", "regions", "orders")))
    nodes = store(nodes.select("node", "text.*", "n", "bits", "regions", "orders"), "nodes")

    near = store(_confirm(_sorted_candidates(nodes), nodes, docs), "links")
    roots = connected_components(near)
    rest = _confirm(_split_region_candidates(nodes, roots), nodes, docs)
    roots = connected_components(near.union(rest))

    grouped = described.select("doc_id", F.col("n").alias("n_shingles"), "node").join(hint_small(roots), "node", "left")
    grouped = store(grouped.select("doc_id", "n_shingles", F.coalesce("root", "node").alias("root")), "grouped")
    smallest = grouped.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("rows")).where("rows > 1")
    component = F.when(F.col("rows").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return (
        grouped.join(hint_small(store(smallest, "smallest")), "root", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
