"""Stretches of text that repeat themselves: the same words again and again.

A run with period q is a longest stretch in which words q apart are equal. Short
periods can be seen in short windows, long ones need long windows, so texts are
cut into overlapping tiles once for every octave of periods. In a tile, all
periods of the octave are tested against one boundary: fingerprints say which
periods repeat the words behind it, and Z-functions to both sides measure how
far each repetition reaches. Tiles of a long text are spread over the cluster,
those of a short one are solved where they are. What the tiles find, fragments
of runs, is then brought together by text and period and joined up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webmart.llm.tables import BROADCAST_ROWS, store
from webmart.llm.words import EXACT, base_powers, find_words, hash_runs, hash_words, mix, running_sums, text_runs

LEAST_LENGTH = 24
LEAST_TIMES = 3
# The shortest periods share one octave: with 24 words they still fill one tile of this step.
FIRST_STEP = 8
# Texts of more words have their tiles spread over the cluster.
SPREAD_WORDS = 8192

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOUND_SCHEMA = "text_key string, period long, start long, end long, first_period long, offset long, words binary"


def octaves(words: int) -> Iterator[tuple[int, int, int]]:
    """The ranges of periods (from, up to) that a text of so many words has room for, and the step between boundaries."""
    low, high = 1, FIRST_STEP
    while low * LEAST_TIMES <= words:
        yield low, high, max(low, FIRST_STEP)
        low, high = high, 2 * high


def z_function(values: list) -> list[int]:
    """For each place, how many values from there on equal those from the start on."""
    n, left, right = len(values), 0, 0
    z = [n] + [0] * (n - 1)
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and values[k] == values[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


@lru_cache(maxsize=4)
def _least_factor(limit: int) -> np.ndarray:
    """The smallest prime factor of every number below ``limit``."""
    factor = np.arange(limit)
    for p in range(2, int(limit**0.5) + 1):
        if factor[p] == p:
            multiples = factor[p * p :: p]
            multiples[multiples == np.arange(p * p, limit, p)] = p
    return factor


def _repeats_inside(sums: np.ndarray, at: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Whether the ``period`` words from each place on are themselves a shorter stretch several times over."""
    inner, left = np.zeros(len(at), bool), periods.copy()
    factors = _least_factor(1 << int(periods.max(initial=1)).bit_length())
    while (left > 1).any():
        prime = factors[left]
        shorter = np.where(left > 1, periods // prime, periods)
        length = periods - shorter
        here, there = (sums[a + length] - sums[a] for a in (at, at + shorter))
        inner |= (left > 1) & (here * base_powers(shorter) == there)
        left = np.where(left > 1, left // prime, left)
    return inner


def find_fragments(words: np.ndarray, low: int, high: int, step: int, first: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fragments (period, start, end) of runs with periods from ``low`` to below ``high``.

    ``words`` are word hashes; boundaries lie at ``first`` and every ``step``
    words after it. From ``start`` to ``end``, each word equals the one a period
    later. A run that is long enough repeats at least ``step`` words behind some
    boundary, so fragments of it touch and cover it.
    """
    sums = running_sums(words)
    blocks = hash_runs(sums, step)
    bounds = np.arange(first, max(first, len(blocks) - low), step)
    later = bounds[:, None] + np.arange(low, high)
    tile, period = np.nonzero((blocks[np.minimum(later, len(blocks) - 1)] == blocks[bounds][:, None]) & (later < len(blocks))) if len(bounds) else (bounds, bounds)
    at, period = bounds[tile], period + low
    own = ~_repeats_inside(sums, at, period)
    at, period = at[own], period[own]
    found = []
    for bound in np.unique(at).tolist():
        after = z_function(words[bound : bound + high + 2 * step].tolist())
        begin = max(0, bound + low - step)
        before = words[max(0, bound - step) : bound][::-1].tolist()
        # None stands between the words before the boundary and those they are compared with.
        back = z_function([*before, None, *words[begin : bound + high - 1][::-1].tolist()])
        top = min(len(words), bound + high - 1)
        for p in period[at == bound].tolist():
            to_left = back[len(before) + 1 + top - bound - p] if before and bound + p <= top else 0
            found.append((p, bound - to_left, bound + min(after[p], 2 * step)))
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def _solver(spread_words: int):
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fragments of short texts, and the tiles of long ones."""
        for batch in batches:
            keys = batch.column(0)
            for row, data, offsets in text_runs(batch.column(1)):
                starts, ends, first_word = find_words(data, offsets)
                hashes, counts = hash_words(data, starts, ends, EXACT), np.diff(first_word)
                for text in np.flatnonzero(counts > spread_words).tolist():
                    yield from _cut_tiles(keys[row + text].as_py(), hashes[first_word[text] : first_word[text + 1]], spread_words)
                short = np.where(counts > spread_words, 0, counts)
                if short.max(initial=0) < LEAST_LENGTH:
                    continue
                # Short texts are solved in one go; a value that nothing equals stands after each.
                first = np.concatenate([[0], np.cumsum(short + 1)])
                joined = mix(np.arange(first[-1], dtype=np.uint64) + np.uint64(1 << 40))
                inside = np.repeat(counts <= spread_words, counts)
                text = np.repeat(np.arange(len(counts)), counts)[inside]
                joined[np.arange(len(text)) + text] = hashes[inside]
                for low, high, step in octaves(int(short.max())):
                    period, start, end = find_fragments(joined, low, high, step)
                    owner = np.searchsorted(first, start, "right") - 1
                    yield _fragments(keys.take(pa.array(row + owner)), period, start - first[owner], end - first[owner])

    return solve


def _fragments(keys: pa.Array, period: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    nothing = [pa.nulls(len(period), kind) for kind in (pa.int64(), pa.int64(), pa.binary())]
    return pa.RecordBatch.from_arrays([keys, pa.array(period), pa.array(start), pa.array(end), *nothing], FOUND_SCHEMA.replace(",", "").split()[::2])


def _cut_tiles(key: str, hashes: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    """The tiles of one text, neighbours in bundles of about ``size`` words; each has what its boundaries can see."""
    for low, high, step in octaves(len(hashes)):
        stride = max(step, size // step * step)
        for bound in range(0, len(hashes), stride):
            begin, end = max(0, bound - step), bound + stride + high + 2 * step
            values = [[key], [None], [bound - begin], [stride], [low], [begin], [hashes[begin:end].tobytes()]]
            kinds = [pa.string(), *[pa.int64()] * 5, pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, kinds, strict=True)], FOUND_SCHEMA.replace(",", "").split()[::2])


def _solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, _, first, stride, low, offset, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            step, high = max(low, FIRST_STEP), max(2 * low, FIRST_STEP)
            period, start, end = find_fragments(np.frombuffer(words, np.uint64), low, high, step, first)
            own = start < first + stride
            yield _fragments(pa.array([key] * int(own.sum()), pa.string()), period[own], start[own] + offset, end[own] + offset)


def find_runs(texts: DataFrame, spread_words: int = SPREAD_WORDS) -> DataFrame:
    """Runs of the distinct ``texts`` (text_key, text): text_key, start, length and period, in words.

    A run has the least period it can have, at least three periods and 24
    words. Equal texts are expected to have equal keys and give each run once.
    """
    found = store(texts.select("text_key", "text").mapInArrow(_solver(spread_words), FOUND_SCHEMA), "fragments")
    tiles = found.where("words IS NOT NULL")
    tiles = tiles.repartition(F.xxhash64("text_key", "first_period", "offset")).mapInArrow(_solve_tiles, FOUND_SCHEMA)
    fragments = found.where("words IS NULL").union(tiles).select("text_key", "period", "start", "end").distinct()
    # Fragments that touch or overlap belong to one run.
    group = Window.partitionBy("text_key", "period").orderBy("start", "end")
    reach = F.max("end").over(group.rowsBetween(Window.unboundedPreceding, -1))
    fragments = fragments.withColumn("new", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int")).withColumn("run", F.sum("new").over(group.rowsBetween(Window.unboundedPreceding, 0)))
    runs = fragments.groupBy("text_key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    runs = runs.select("text_key", "start", (F.col("end") - F.col("start") + F.col("period")).alias("length"), "period")
    return runs.where(F.col("length") >= F.greatest(F.lit(LEAST_LENGTH), LEAST_TIMES * F.col("period")))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out all words of a run after its first period."""
    for batch in batches:
        texts, counts = [], []
        for text, runs in zip(batch.column(1), batch.column(2), strict=True):
            words = WORD.findall(text.as_py() or "")
            counts.append(len(words))
            if runs.is_valid:
                keep = np.ones(len(words), bool)
                for run in runs.as_py():
                    keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
                words = [words[i] for i in np.flatnonzero(keep).tolist()]
            texts.append(" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), batch.column(2), pa.array(texts, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, spread_words: int = SPREAD_WORDS) -> DataFrame:
    """Find the runs of each document (doc_id, text) and cut each down to its first period.

    Returns one row per input row: doc_id, n_words, runs (start, period and
    length, in this order; an empty list if there are none) and collapsed, the words
    that are left, joined by single spaces. NULL and empty texts have no words.
    Documents with the same text have the same result, whatever their ids;
    other columns are ignored. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.md5("text").alias("text_key"), "text")
    runs = store(find_runs(docs.where("text IS NOT NULL"), spread_words), "runs")
    listed = runs.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    if runs.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        listed = F.broadcast(listed)
    kind = "array<struct<start:long,period:long,length:long>>"
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, runs {kind}, collapsed string"
    found = docs.join(listed, "text_key", "left").select("doc_id", "text", "runs").mapInArrow(_collapse, schema)
    return found.withColumn("runs", F.coalesce("runs", F.array().cast(kind)))


def strongest_run(runs: str = "runs") -> Column:
    """The run of a list that repeats most often, counted exactly; the first one of several."""
    def more(a: Column, b: Column) -> Column:
        return a["length"] * b["period"] > b["length"] * a["period"]

    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
