"""Benchmark decontamination: find documents that hold test items.

Every passage of every document is a query against a BM25 index of the test
items. Scores are divided by the score an item gives itself, so 1 means that
all its words are there. The index keeps, for each term, its largest weight in
every block of items. As in block-max WAND, only blocks whose largest weights
could reach the threshold are scored; here the test is made for many passages
at once. All items above the threshold are then verified on the passage: most
five-word runs of question and answer must be there. A run never crosses from
the question into the answer, as documents often have words between the two. An
item whose score could stay below the threshold although enough of
its runs are there has a lower threshold of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.llm.tables import store
from webmart.llm.words import SHINGLE_WORDS, find_words, hash_shingles, hash_words, text_runs

THRESHOLD = 0.6
OVERLAP = 0.75
BLOCK_ITEMS = 4
INDEX_ITEMS = 1000
# Items that one pass over the documents looks for; their indexes take about 1 KB each.
PASS_ITEMS = 50_000
K1, B = 1.2, 0.75


@dataclass
class Item:
    item_id: object
    terms: np.ndarray
    weights: np.ndarray
    # The runs of question and answer, with the number of words in a run.
    parts: list[tuple[np.ndarray, int]]
    threshold: float

    def overlaps(self, words: np.ndarray) -> tuple[float, float, float]:
        """The shares of the question's, the answer's and all runs that a passage holds; 1 for a part without words."""
        found = [_found(runs, _runs(words, size)) for runs, size in self.parts]
        return *(float(part.mean()) if len(part) else 1.0 for part in found), float(np.concatenate(found).mean())


@dataclass
class Benchmark:
    """What the weights and passages of all items depend on, however many passes they are searched in."""

    items: int
    mean_words: float
    longest: dict[int, int]
    terms: np.ndarray
    found: np.ndarray

    def rarity(self, terms: np.ndarray) -> np.ndarray:
        found = self.found[np.searchsorted(self.terms, terms)]
        return np.log1p((self.items - found + 0.5) / (found + 0.5))


@dataclass
class Index:
    """Items of similar length, with the largest weight of each term in each block, as a share of the item's threshold."""

    items: list[Item]
    half: int
    vocabulary: np.ndarray
    first: np.ndarray
    blocks: np.ndarray
    largest: np.ndarray


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = find_words(data, np.array([0, len(data)]))
    return hash_words(data, starts, ends)


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    return np.unique(hash_shingles(hashes, np.array([0, len(hashes)]), size)[0])


def _least_score(parts: list[np.ndarray], terms: np.ndarray, weights: np.ndarray) -> float:
    """A score that every text reaches that holds enough runs of an item.

    A missing term takes all runs with it that it stands in. So its weight is
    dealt out over these runs, and the text lacks at most the weight of the
    heaviest runs that may be missing.
    """
    places, count = [], 0
    for words in parts:
        size = min(SHINGLE_WORDS, len(words))
        if size:
            runs, run = np.unique(hash_shingles(words, np.array([0, len(words)]), size)[0], return_inverse=True)
            term = np.searchsorted(terms, np.lib.stride_tricks.sliding_window_view(words, size))
            places.append(((run + count)[:, None] * len(terms) + term).ravel())
            count += len(runs)
    run, term = np.divmod(np.unique(np.concatenate(places)), len(terms))
    dealt = np.sort(np.bincount(run, (weights / np.bincount(term, minlength=len(terms)))[term]))
    return float(dealt[: int(np.ceil(count * OVERLAP))].sum()) - 1e-9


def _length_class(words: int) -> int:
    """Items of one class differ in length by a factor of four at most, short ones aside."""
    return max(3, int(np.ceil(np.log2(words) / 2)))


def _list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each item (part, question, answer) that is long enough."""
    for batch in batches:
        rows = []
        for part, question, answer in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            words = np.concatenate([_hashes(question or ""), _hashes(answer or "")])
            if len(words) >= SHINGLE_WORDS:
                rows.append((part, len(words), _length_class(len(words)), np.unique(words).view(np.int64)))
        if rows:
            parts, words, classes, terms = zip(*rows, strict=True)
            columns = [pa.array(parts, pa.int64()), pa.array(words, pa.int64()), pa.array(classes, pa.int64()), pa.array(terms, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "words", "class", "terms"])


def measure_items(items: DataFrame) -> Callable[[int], Benchmark]:
    """Count over all ``items`` (part, question, answer); the result gives the counts with the terms of one part."""
    listed = store(items.select("part", "question", "answer").mapInArrow(_list_terms, "part long, words long, class long, terms array<long>"), "item_terms")
    classes = listed.groupBy("class").agg(F.count("*").alias("items"), F.sum("words").alias("words"), F.max("words").alias("longest")).collect()
    number = sum(c["items"] for c in classes)
    mean, longest = sum(c["words"] for c in classes) / max(1, number), {c["class"]: c["longest"] for c in classes}
    found = store(listed.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("found")), "term_counts")

    def of_part(part: int) -> Benchmark:
        own = listed.where(F.col("part") == part).select(F.explode("terms").alias("term")).distinct()
        table = found.join(own, "term").toArrow()
        terms, counts = table["term"].to_numpy().view(np.uint64), table["found"].to_numpy()
        order = np.argsort(terms)
        return Benchmark(number, mean, longest, terms[order], counts[order])

    return of_part


def build_indexes(rows: list[tuple[object, str, str]], benchmark: Benchmark) -> list[Index]:
    """Index (item_id, question, answer). Items under five words can't be told from chance and are left out."""
    texts = [(i, _hashes(q or ""), _hashes(a or "")) for i, q, a in rows]
    texts = [(i, q, a) for i, q, a in texts if len(q) + len(a) >= SHINGLE_WORDS]
    groups: dict[int, list[Item]] = {}
    for item_id, q, a in texts:
        whole = np.concatenate([q, a])
        own, counts = np.unique(whole, return_counts=True)
        weights = benchmark.rarity(own) * counts * (K1 + 1) / (counts + K1 * (1 - B + B * len(whole) / benchmark.mean_words))
        weights = weights / weights.sum()
        # A question of a few common words proves nothing by itself, so its answer must follow at once.
        parts = [q, a] if len(q) >= SHINGLE_WORDS else [whole, a[:0]]
        runs = [(_runs(part, size), size) for part in parts for size in [min(SHINGLE_WORDS, max(1, len(part)))]]
        item = Item(item_id, own, weights, runs, min(THRESHOLD, _least_score(parts, own, weights)))
        groups.setdefault(_length_class(len(whole)), []).append(item)
    return [_index(g[i : i + INDEX_ITEMS], benchmark.longest[c]) for c, g in groups.items() for i in range(0, len(g), INDEX_ITEMS)]


def _index(items: list[Item], longest: int) -> Index:
    items = sorted(items, key=lambda item: len(item.terms))
    terms = np.concatenate([item.terms for item in items])
    block = np.repeat(np.arange(len(items)) // BLOCK_ITEMS, [len(item.terms) for item in items])
    vocabulary, term = np.unique(terms, return_inverse=True)
    blocks = block.max() + 1
    places, posting = np.unique(term * blocks + block, return_inverse=True)
    largest = np.zeros(len(places))
    np.maximum.at(largest, posting, np.concatenate([item.weights / item.threshold for item in items]))
    first = np.searchsorted(places, np.arange(len(vocabulary) + 1) * blocks)
    return Index(items, longest + 2 * SHINGLE_WORDS, vocabulary, first, places % blocks, largest)


def search(index: Index, hashes: np.ndarray, first_word: np.ndarray) -> Iterator[tuple[int, Item, float, float, float]]:
    """Yield (text, item, score, question overlap, answer overlap) for every leak in a run of texts.

    A passage spans two half lengths and starts at every half, so each item
    that occurs lies within one.
    """
    term = np.minimum(np.searchsorted(index.vocabulary, hashes), len(index.vocabulary) - 1)
    known = np.flatnonzero(index.vocabulary[term] == hashes)
    counts = np.diff(first_word)
    passages = np.maximum(-(-counts // index.half) - 1, 1)
    first_passage = np.concatenate([[0], np.cumsum(passages)])
    text = np.searchsorted(first_word, known, "right") - 1
    half = (known - first_word[text]) // index.half
    size = len(index.vocabulary)
    keys = [((first_passage[text] + at) * size + term[known])[(at >= 0) & (at < passages[text])] for at in (half, half - 1)]
    keys = np.unique(np.concatenate(keys))
    passage, term = keys // size, keys % size

    # The most that each block of items can score in each passage.
    postings = np.diff(index.first)[term]
    at = np.arange(postings.sum()) + np.repeat(index.first[term] - np.cumsum(postings) + postings, postings)
    blocks = -(-len(index.items) // BLOCK_ITEMS)
    most = np.bincount(np.repeat(passage, postings) * blocks + index.blocks[at], index.largest[at], first_passage[-1] * blocks)
    for place in np.flatnonzero(most >= 1 - 1e-9):
        number, block = divmod(int(place), blocks)
        a, b = np.searchsorted(passage, [number, number + 1])
        there = index.vocabulary[term[a:b]]
        for item in index.items[block * BLOCK_ITEMS : (block + 1) * BLOCK_ITEMS]:
            score = item.weights[_found(item.terms, there)].sum()
            if score >= item.threshold:
                owner = int(np.searchsorted(first_passage, number, "right")) - 1
                start = first_word[owner] + (number - first_passage[owner]) * index.half
                question, answer, whole = item.overlaps(hashes[start : min(start + 2 * index.half, first_word[owner + 1])])
                if whole >= OVERLAP:
                    yield owner, item, float(score), question, answer


def _found(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values a sorted array holds."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _searcher(shared, id_type: pa.DataType):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], tuple] = {}
            for first, data, offsets in text_runs(batch.column(1)):
                starts, ends, first_word = find_words(data, offsets)
                hashes = hash_words(data, starts, ends)
                for index in shared.value if len(hashes) else ():
                    for text, item, *scores in search(index, hashes, first_word):
                        key = (first + text, id(item))
                        best[key] = max(best.get(key, ()), (*scores, item.item_id))
            if not best:
                continue
            ids = batch.column(0).take(pa.array([row for row, _ in best], pa.int64()))
            score, question, answer, item_ids = (list(x) for x in zip(*best.values(), strict=True))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(item_ids, id_type), pa.array(score, pa.float64()), pa.array(question, pa.float64()), pa.array(answer, pa.float64())],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
            )

    return find


def split_answer(items: DataFrame) -> DataFrame:
    """Take the last line of an item's ``text`` as its answer and the lines before as its question."""
    return items.select("item_id", F.regexp_extract("text", r"(?s)^(.*?)[^\n]*$", 1).alias("question"), F.regexp_extract("text", r"([^\n]*)$", 1).alias("answer"))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every pair of a document (doc_id, text) and a test item (item_id, question, answer) that it holds.

    Returns doc_id, item_id, score, question_overlap and answer_overlap, the
    shares of their runs that are there; a document without a leak has no row. A
    question counts without its answer if that is short. An item without an
    answer, or with a question under five words, is judged as one text and has
    answer_overlap 1. NULL and empty texts hold nothing, a
    NULL question or answer counts as empty, and other columns are ignored.
    Repeated documents each give their rows, repeated items too. Without
    documents or items the result is empty. More items than one pass takes are
    looked for in several passes.
    """
    spark, rows = docs.sparkSession, docs.select("doc_id", F.lower("text").alias("text"))
    types = [frame.schema[name].dataType.simpleString() for frame, name in ((docs, "doc_id"), (items, "item_id"))]
    schema = "doc_id {}, item_id {}, score double, question_overlap double, answer_overlap double".format(*types)
    id_type = items.select("item_id").limit(0).toArrow().schema.field(0).type
    passes = -(-items.count() // PASS_ITEMS)
    found = spark.createDataFrame([], schema)
    if not passes:
        return found
    part = F.pmod(F.xxhash64("item_id", "question"), F.lit(passes)).alias("part")
    items = items.select("item_id", F.lower("question").alias("question"), F.lower("answer").alias("answer"), part)
    benchmark = measure_items(items)
    for number in range(passes):
        own = items.where(F.col("part") == number).select("item_id", "question", "answer").collect()
        shared = spark.sparkContext.broadcast(build_indexes([tuple(r) for r in own], benchmark(number)))
        found = found.union(rows.mapInArrow(_searcher(shared, id_type), schema))
    return found
