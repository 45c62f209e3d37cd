"""Approximate nearest neighbours by cosine with robust-pruned graphs.

Vectors are spread over shards of bounded size. In each shard, a greedy search
proposes neighbours for every vector, and relaxed distance pruning keeps a few
diverse ones. A query walks every shard's graph with a beam. Equal vectors
share a node that knows the smallest ids, so a vector repeated very often
neither fills a shard nor hides ties.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webmart.llm.tables import store

# Every query walks every shard, so few large shards are searched sooner. One is built in a worker's memory.
SHARD_ROWS = 16_384
# With fewer vectors than that for each core, shards get smaller, down to this size, so that all cores build.
LEAST_SHARD_ROWS = 4096
DEGREE = 24
BUILD_BEAM = 48
SEARCH_BEAM = 128
RELAX = 1.2
BATCH = 256
# Queries that one search task holds; more are searched in further blocks.
QUERY_BLOCK = 20_000


def beam_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph for many queries at once; return nodes (-1: none) and cosines, nearest first.

    A search starts with the first nodes, which are in no order, so some lie on
    every side of a dense cluster. Each step opens the nearest unopened node in
    the beam of every query.
    """
    starts = min(beam, len(vectors))
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, :starts] = seen[:, -1] = True
    near = np.full((len(queries), beam), -np.inf, vectors.dtype)
    near[:, :starts] = queries @ vectors[:starts].T
    order = np.argsort(-near, axis=1, kind="stable")
    near, nodes = np.take_along_axis(near, order, axis=1), np.where(order < starts, order, -1)
    opened = nodes < 0
    while len(active := np.flatnonzero(~opened.all(axis=1))):
        at = np.argmin(opened[active], axis=1)
        opened[active, at] = True
        found = graph[nodes[active, at]]
        fresh = ~seen[active[:, None], found]
        seen[active[:, None], found] = True
        cosines = np.where(fresh, np.einsum("brd,bd->br", vectors[found], queries[active]), -np.inf)
        merged = np.concatenate([near[active], cosines], axis=1)
        order = np.argsort(-merged, axis=1, kind="stable")[:, :beam]
        near[active] = np.take_along_axis(merged, order, axis=1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], np.where(fresh, found, -1)], axis=1), order, axis=1)
        opened[active] = np.take_along_axis(np.concatenate([opened[active], ~fresh], axis=1), order, axis=1)
    return nodes, near


def prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray, relax: float) -> np.ndarray:
    """Choose up to ``DEGREE`` neighbours for each point, nearest first.

    A chosen neighbour rules out candidates that are nearer to it than to the
    point, by the factor ``relax``.
    """
    candidates = np.sort(candidates, axis=1)
    alive = (candidates >= 0) & (candidates != points[:, None])
    alive[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    there = vectors[candidates]
    away = np.where(alive, 1 - np.einsum("bcd,bd->bc", there, vectors[points]), np.inf)
    between = 1 - np.matmul(there, there.transpose(0, 2, 1))
    rows, chosen = np.arange(len(points)), np.full((len(points), DEGREE), -1)
    for k in range(DEGREE):
        best = np.argmin(away, axis=1)
        some = np.isfinite(away[rows, best])
        if not some.any():
            break
        chosen[some, k] = candidates[rows, best][some]
        # Squared distances are compared, so the factor is squared as well.
        covered = relax**2 * between[rows, best] <= away
        away[covered] = np.inf
        away[rows, best] = np.inf
    return chosen


def build_graph(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """The neighbours of every unit vector (-1: none)."""
    count, random = len(vectors), np.random.default_rng(seed)
    graph = random.integers(0, count, (count, DEGREE))
    for relax in (1.0, RELAX):
        order = random.permutation(count)
        for start in range(0, count, BATCH):
            points = order[start : start + BATCH]
            found, _ = beam_search(vectors, graph, vectors[points], BUILD_BEAM)
            graph[points] = prune(vectors, points, np.concatenate([found, graph[points]], axis=1), relax)
            # Links go both ways; a node with too many is pruned again.
            ends, starts = graph[points].ravel(), np.repeat(points, DEGREE)
            ends, starts = ends[ends >= 0], starts[ends >= 0]
            by_end = np.argsort(ends, kind="stable")
            ends, first, counts = np.unique(ends[by_end], return_index=True, return_counts=True)
            place = np.arange(counts.sum()) - np.repeat(first, counts)
            for lower in range(0, counts.max(initial=0), BUILD_BEAM):
                these = (place >= lower) & (place < lower + BUILD_BEAM)
                back = np.full((len(ends), BUILD_BEAM), -1)
                back[np.repeat(np.arange(len(ends)), counts)[these], place[these] - lower] = starts[by_end][these]
                some = np.flatnonzero(back[:, 0] >= 0)
                for part in np.array_split(some, -(-len(some) // BATCH)):
                    graph[ends[part]] = prune(vectors, ends[part], np.concatenate([back[part], graph[ends[part]]], axis=1), relax)
    return graph


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return np.asarray(values.flatten(), np.float64).reshape(len(values), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_shard(table: pa.Table) -> pa.Table:
    graph = build_graph(_unit(_matrix(table["embedding"])).astype(np.float32))
    return table.append_column("node", pa.array(np.arange(len(graph)))).append_column("near", pa.array(list(graph), pa.list_(pa.int64())))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, embedding, size) without NULL, zero or non-finite vectors."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & ~bad & some).select("vec_id", "embedding", F.size("embedding").alias("size")).distinct()


def build_index(vectors: DataFrame, ids: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Index (vec_id, embedding): one row for each distinct vector, with its shard and graph neighbours.

    ``vec_ids`` are the ``ids`` smallest ids that have this vector. Vectors of
    different sizes are in different shards and never compared.
    """
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    nodes = usable_vectors(vectors).withColumn("place", place).where(F.col("place") <= ids)
    nodes = store(nodes.groupBy("embedding", "size").agg(F.sort_array(F.collect_list("vec_id")).alias("vec_ids")), "nodes")
    count, cores = nodes.count(), vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(1, -(-count // shard_rows), min(cores, -(-count // LEAST_SHARD_ROWS)))
    nodes = nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)))
    element = vectors.schema["embedding"].dataType.simpleString()
    schema = f"embedding {element}, size int, vec_ids array<long>, shard long, node long, near array<long>"
    return store(nodes.groupBy("size", "shard").applyInArrow(_build_shard, schema), "index")


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest indexed ids of each query (vec_id, embedding), without its own id.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision; ties go to the smaller vec_id.
    """
    queries = store(usable_vectors(queries), "queries")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    shards = store(index.select("size", "shard").distinct(), "shards")
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).join(F.broadcast(shards), "size")
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(nodes: pa.Table, asked: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(nodes) and len(asked):
            nodes = nodes.sort_by("node")
            vectors, graph = _unit(_matrix(nodes["embedding"])), _matrix(nodes["near"]).astype(np.int64)
            ids = nodes["vec_ids"].to_pylist()
            wanted, short = _unit(_matrix(asked["embedding"])), vectors.astype(np.float32)
            for start in range(0, len(wanted), BATCH):
                part = wanted[start : start + BATCH]
                near, _ = beam_search(short, graph, part.astype(np.float32), SEARCH_BEAM)
                exact = np.where(near >= 0, np.einsum("bkd,bd->bk", vectors[near], part), -np.inf)
                for query, row, scores in zip(asked["vec_id"][start : start + BATCH].to_pylist(), near, exact, strict=True):
                    best = [j for j in np.argsort(-scores, kind="stable")[: k + 1] if row[j] >= 0]
                    hits = sorted((-scores[j], i) for j in best for i in ids[row[j]] if i != query)[:k]
                    found["query_id"] += [query] * len(hits)
                    found["vec_id"] += [i for _, i in hits]
                    found["score"] += [-s for s, _ in hits]
        return pa.table(found, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    keys = ["size", "shard", "block"]
    hits = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Index all ``vectors`` and search them for ``queries`` (both vec_id, embedding).

    NULL and zero vectors, and those with NULL or non-finite components, take no
    part; other columns are ignored. Rows equal in id and vector count once.
    With fewer than ``k`` candidates a query gets them all; an empty table gives
    an empty result.
    """
    return search_index(build_index(vectors, k + 1), queries, k)
