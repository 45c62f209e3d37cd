"""Collocations: phrases whose words stand together more often than apart.

Every run of one to four words gets a Rabin-Karp fingerprint from running sums
over the word hashes. Tasks count fingerprints, and the shuffle adds up the
counts; with each fingerprint goes a pointer to one text that holds it. Longer
phrases are counted only where both shorter ones inside are frequent. Only
frequent phrases are then read from the texts that the pointers name. There
each is checked: a second, independent hash, summed over all occurrences, must
fit the phrase that was read. Where it doesn't, two phrases share a
fingerprint, and those are counted again by their words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webmart.llm.tables import BROADCAST_ROWS, hint_small, store
from webmart.llm.words import LOWER, find_words, hash_runs, hash_words, mix, running_sums, text_runs

NO_LANGUAGE = "und"
MOST_WORDS = 4
LEAST_COUNT = 30
TOP = 2000
# A shorter phrase goes if a longer one around it has this percentage of its occurrences.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
# Frequent fingerprints are marked in this many bits (8 MB); more of them only mean more candidates.
MARK_BITS = 26
CHECK_BITS = 30

BREAK = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
GAP = BREAK | np.isin(np.arange(256), [9, 32])
# Letters of the second hash: no relation to those of the first.
OTHER_LETTERS = mix(LOWER + np.uint64(1000))
SMALL_LETTERS = bytes(LOWER.astype(np.uint8))


class Phrases:
    """Where the phrases of a run of texts stand, and their fingerprints."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, bits: int):
        self.data, self.bits = data, bits
        self.starts, self.ends, first = find_words(data, offsets, GAP)
        self.text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.language = languages[self.text]
        breaks = np.concatenate([[0], np.cumsum(BREAK[data])])
        # Whether the next word follows in the same piece of the same text.
        self.goes_on = (self.text[1:] == self.text[:-1]) & (breaks[self.starts[1:]] == breaks[self.ends[:-1]])
        self.sums = [running_sums(hash_words(data, self.starts, self.ends, letters)) for letters in (LOWER, OTHER_LETTERS)]

    def hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint and second hash of the ``size`` words from each word on. No words at all stand for the language."""
        first, second = (hash_runs(sums, size) if size else np.zeros(len(self.starts), np.uint64) for sums in self.sums)
        prints = mix(mix(first + np.uint64(size)) + self.language[: len(first)]) >> np.uint64(64 - self.bits)
        return prints, mix(second)

    def places(self, size: int, marks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First words of the phrases of this size, and how often each counts.

        With ``marks``, only those where both shorter phrases inside are marked.
        The phrase of no words stands at the first word of a text and counts for all.
        """
        if not size:
            _, first, counts = np.unique(self.text, return_index=True, return_counts=True)
            return first, counts
        count = max(0, len(self.starts) - size + 1)
        whole = np.ones(count, bool)
        for k in range(size - 1):
            whole &= self.goes_on[k : k + count]
        if marks is not None and size > 1:
            known = marked(marks, self.hashes(size - 1)[0])
            whole &= known[:count] & known[1 : count + 1]
        at = np.flatnonzero(whole)
        return at, np.ones(len(at), np.int64)

    def read(self, at: int, size: int) -> str:
        words = (self.data[a:b].tobytes() for a, b in zip(self.starts[at : at + size], self.ends[at : at + size], strict=True))
        return b" ".join(words).translate(SMALL_LETTERS).decode()


def marked(marks: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Which fingerprints may be frequent; every frequent one is among them."""
    place = mix(prints) >> np.uint64(64 - MARK_BITS)
    return (marks[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set the bits of all fingerprints of a task."""
    bits = np.zeros(1 << MARK_BITS - 6, np.uint64)
    for batch in batches:
        place = mix(batch.column(0).to_numpy().view(np.uint64)) >> np.uint64(64 - MARK_BITS)
        np.bitwise_or.at(bits, place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63)))
    some = np.flatnonzero(bits)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(bits[some].view(np.int64))], ["slot", "bits"])


def _collect_marks(prints: DataFrame) -> np.ndarray:
    """The marks of all ``prints``: a million numbers at most, however many phrases there are."""
    table = prints.select("fingerprint").mapInArrow(mark, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    marks = np.zeros(1 << MARK_BITS - 6, np.uint64)
    marks[table["slot"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return marks


def _runs(batch: pa.RecordBatch, bits: int) -> Iterator[tuple[int, Phrases]]:
    """The texts of a batch (language_key, text_key, text, ...) with the row of the first one."""
    languages = batch.column(0).to_numpy().view(np.uint64)
    for first, data, offsets in text_runs(batch.column(2)):
        yield first, Phrases(data, offsets, languages[first : first + len(offsets) - 1], bits)


def _counter(sizes: tuple[int, ...], marks, bits: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = batch.column(1).to_numpy(), []
            for first, phrases in _runs(batch, bits):
                for size in sizes:
                    at, times = phrases.places(size, marks and marks.value)
                    prints, second = phrases.hashes(size)
                    check = (second[at] >> np.uint64(64 - CHECK_BITS)).astype(np.int64)
                    found.append((prints[at].view(np.int64), times, times * check, keys[first + phrases.text[at]]))
            columns = [np.concatenate(part) for part in zip(*found, strict=True)] if found else 4 * [np.zeros(0, np.int64)]
            if len(columns[0]):
                order = np.argsort(columns[0])
                prints = columns[0][order]
                starts = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
                columns = [prints[starts], *(sums.reduceat(part[order], starts) for sums, part in zip((np.add, np.add, np.minimum), columns[1:], strict=True))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["fingerprint", "found", "checks", "text_key"])

    return count


def _reader(bits: int, most_words: int) -> Callable:
    """Read the wanted phrases (a list of fingerprints) of each text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            wanted = np.unique(batch.column(4).flatten().to_numpy().view(np.uint64))
            languages = batch.column(3)
            for first, phrases in _runs(batch, bits):
                for size in range(most_words + 1):
                    at, _ = phrases.places(size)
                    prints, second = phrases.hashes(size)
                    at = at[np.isin(prints[at], wanted)]
                    at = at[np.unique(prints[at], return_index=True)[1]]
                    for i in at.tolist():
                        rows.append((prints[i], second[i] >> np.uint64(64 - CHECK_BITS), languages[first + int(phrases.text[i])].as_py(), size, phrases.read(i, size)))
            yield _phrase_batch(rows, "check")

    return read


def _recounter(marks, bits: int, most_words: int) -> Callable:
    """Count the marked phrases by their words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, languages = [], batch.column(3)
            for first, phrases in _runs(batch, bits):
                for size in range(most_words + 1):
                    at, times = phrases.places(size)
                    prints, _ = phrases.hashes(size)
                    some = marked(marks.value, prints[at])
                    for i, n in zip(at[some].tolist(), times[some].tolist(), strict=True):
                        rows.append((prints[i], n, languages[first + int(phrases.text[i])].as_py(), size, phrases.read(i, size)))
            yield _phrase_batch(rows, "found")

    return count


def _phrase_batch(rows: list[tuple], second: str) -> pa.RecordBatch:
    prints, numbers, languages, sizes, texts = zip(*rows, strict=True) if rows else ((),) * 5
    columns = [pa.array(np.array(c, np.uint64).view(np.int64)) for c in (prints, numbers)] + [pa.array(languages, pa.string()), pa.array(sizes, pa.int64()), pa.array(texts, pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["fingerprint", second, "lang", "words", "phrase"])


def count_phrases(docs: DataFrame, most_words: int = MOST_WORDS, least: int = LEAST_COUNT, bits: int = 64) -> DataFrame:
    """How often each phrase of up to ``most_words`` words occurs in the texts of each language, if ``least`` times or more.

    Returns lang, words, phrase and found. The phrase of no words has the
    number of all words of its language. ``bits`` is the length of the
    fingerprints; short ones collide, which costs time but changes no count.
    """
    language = F.coalesce("lang", F.lit(NO_LANGUAGE))
    rows = docs.select(F.xxhash64(language).alias("language_key"), F.xxhash64(language, "text").alias("text_key"), "text", language.alias("lang"))
    spark, marks, levels = docs.sparkSession, None, []
    for size in range(1, most_words + 1):
        sizes = (0, 1) if size == 1 else (size,)
        counted = rows.mapInArrow(_counter(sizes, marks, bits), "fingerprint long, found long, checks long, text_key long")
        counted = counted.groupBy("fingerprint").agg(F.sum("found").alias("found"), F.sum("checks").alias("checks"), F.min("text_key").alias("text_key"))
        levels.append(store(counted.where(F.col("found") >= least), "frequent"))
        if size < most_words:
            marks = spark.sparkContext.broadcast(_collect_marks(levels[-1]))
    frequent = levels[0]
    for level in levels[1:]:
        frequent = frequent.union(level)
    # Short fingerprints may be the same at several sizes.
    frequent = store(frequent.groupBy("fingerprint").agg(F.sum("found").alias("found"), F.sum("checks").alias("checks"), F.min("text_key").alias("text_key")), "frequent_phrases")

    wanted = frequent.groupBy("text_key").agg(F.collect_list("fingerprint").alias("wanted"))
    wanted = F.broadcast(wanted) if frequent.count() <= BROADCAST_ROWS else wanted
    texts = rows.join(wanted, "text_key").select(*rows.columns, "wanted")
    read = texts.mapInArrow(_reader(bits, most_words), "fingerprint long, check long, lang string, words long, phrase string").dropDuplicates(["fingerprint"])
    read = store(frequent.join(read, "fingerprint", "left"), "phrases")
    sound = F.coalesce(F.col("found") * F.col("check") == F.col("checks"), F.lit(False))
    columns = ["lang", "words", "phrase", "found"]
    result, shared = read.where(sound).select(columns), read.where(~sound).select("fingerprint")
    if shared.isEmpty():
        return result
    marks = spark.sparkContext.broadcast(_collect_marks(shared))
    again = rows.mapInArrow(_recounter(marks, bits, most_words), "fingerprint long, found long, lang string, words long, phrase string")
    again = again.join(shared, "fingerprint", "left_semi").groupBy("lang", "words", "phrase").agg(F.sum("found").alias("found"))
    return result.union(again.where(F.col("found") >= least).select(columns))


def _part(first, size):
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def mine_phrases(docs: DataFrame, top: int = TOP, most_words: int = MOST_WORDS, least: int = LEAST_COUNT, bits: int = 64) -> DataFrame:
    """The ``top`` collocations of each language in ``docs`` (text, lang).

    A-Z count as a-z, and phrases never cross a sentence mark or line break.
    A phrase of two or more words is cut where its parts stand most often
    without each other: ``a`` is its count, ``l`` and ``r`` those of the parts,
    and the score is 2,000,000 a / (l + r), rounded down. A phrase that mostly
    occurs inside a longer one is left out. Returns lang, rank, phrase, a, l,
    r, n (words of the language) and score. A NULL language counts as ``und``
    and a NULL text as empty; repeated rows count each time, other columns are
    ignored, and an empty table gives an empty result.
    """
    counted = store(count_phrases(docs, most_words, least, bits), "phrase_counts")
    known = hint_small(counted.select("lang", "phrase", "found"))
    phrases = counted.where("words > 1").select("lang", "phrase", "words", F.col("found").alias("a"))

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part(F.lit(1), F.col("cut")).alias("left"), _part(F.col("cut") + 1, F.col("words").cast("int")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("found").alias(name)), ["lang", side])
    # Products can pass 64 bits.
    score = F.expr(f"CAST({SCORE_SCALE} AS DECIMAL(10, 0)) * CAST(a AS DECIMAL(19, 0)) DIV (CAST(l AS DECIMAL(19, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.*")

    inner = phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words").cast("int") - 1)))
    inner = inner.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - F.col("size") + 1)))
    around = inner.select("lang", _part(F.col("first"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.expr(f"CAST(100 AS DECIMAL(5, 0)) * longer >= CAST({COVERED_PERCENT} AS DECIMAL(5, 0)) * a")
    kept = scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    totals = counted.where("words = 0").select("lang", F.col("found").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
