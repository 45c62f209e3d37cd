"""Exact token counts with two tiers of remembered pre-token lengths.

A sentencepiece model never merges across the start of a run of spaces or
across a line break, so a text's length is the sum over its pre-tokens. Their
lengths are looked up in compact hash tables: one with the words most frequent
in the whole corpus, which is broadcast, and one that each worker fills as it
encodes the rest. Pre-tokens never go through a shuffle, only each task's
short list of frequent ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from webmart.llm.tables import store
from webmart.llm.words import EXACT, hash_words, text_runs

SPACE_MARK = "▁"
FREQUENT = 100_000
# Of each task, and of each run of text in it, so many pre-tokens stand for election.
TASK_FREQUENT = 20_000
RUN_FREQUENT = 2_000
# Steps of the histogram of counts for each doubling.
COUNT_STEPS = 8
FREQUENT_BITS = 18
CACHE_BITS = 20


class LengthTable:
    """Token counts by 64-bit hash; a newer entry replaces an older one in its place."""

    def __init__(self, bits: int):
        self.shift = np.uint64(64 - bits)
        self.keys, self.counts = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32)

    def put(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        at = hashes >> self.shift
        _, last = np.unique(at[::-1], return_index=True)
        last = len(at) - 1 - last
        self.keys[at[last]], self.counts[at[last]] = hashes[last], counts[last]

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """The counts, or -1 where the table has none."""
        at = hashes >> self.shift
        return np.where(self.keys[at] == hashes, self.counts[at], -1)


def find_pretokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each pre-token: a run of spaces with what follows it up to the next space or line break."""
    space, inner = data == 32, data != 10
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = edge[:-1] | space
    starts[1:] &= edge[1:-1] | ~space[:-1]  # only the first of a run of spaces
    starts[1:] |= ~inner[:-1]
    starts &= inner
    ends = edge[1:].copy()
    ends[:-1] |= starts[1:] | ~inner[1:]
    return np.flatnonzero(starts), np.flatnonzero(ends & inner) + 1


class TokenCounter:
    """Counts the tokens of texts as the model's own library does.

    Splitting is exact for BPE models that leave characters and spaces alone
    and have no piece with a space after another character or with a line
    break. With any other model, texts are encoded whole.
    """

    def __init__(self, model: bytes, frequent: LengthTable | None = None):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm, trainer = spec.normalizer_spec, spec.trainer_spec
        plain = not norm.precompiled_charsmap and norm.add_dummy_prefix and norm.escape_whitespaces and not norm.remove_extra_whitespaces
        whole_pieces = not any(SPACE_MARK in p.piece.lstrip(SPACE_MARK) or "\n" in p.piece for p in spec.pieces)
        self.splits = plain and whole_pieces and trainer.model_type == trainer.BPE and not trainer.treat_whitespace_as_suffix
        norm.add_dummy_prefix = norm.add_dummy_prefix and not self.splits
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.line_break = len(self.encoder.encode("\n"))
        self.frequent = frequent or LengthTable(1)
        self.cache = LengthTable(CACHE_BITS)

    def lengths(self, texts: list[str]) -> np.ndarray:
        return np.fromiter(map(len, self.encoder.encode(texts, num_threads=1)), np.int32, len(texts))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text. Where the model splits, texts must start with the space that the library puts there."""
        if not self.splits:
            return self.lengths([t or "" for t in texts.to_pylist()])
        totals = np.zeros(len(texts), np.int64)
        for first, data, offsets in text_runs(texts):
            starts, ends = find_pretokens(data, offsets)
            hashes = hash_words(data, starts, ends, EXACT)
            counts = self.frequent.get(hashes)
            rest = np.flatnonzero(counts < 0)
            counts[rest] = self.cache.get(hashes[rest])
            rest = rest[counts[rest] < 0]
            if len(rest):
                new, one, each = np.unique(hashes[rest], return_index=True, return_inverse=True)
                raw = data.tobytes()
                lengths = self.lengths([raw[a:b].decode() for a, b in zip(starts[rest[one]].tolist(), ends[rest[one]].tolist(), strict=True)])
                self.cache.put(new, lengths)
                counts[rest] = lengths[each]
            sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[np.searchsorted(starts, offsets)]
            breaks = np.concatenate([[0], np.cumsum(data == 10)])[offsets]
            totals[first : first + len(offsets) - 1] = np.diff(sums) + np.diff(breaks) * self.line_break
        return totals


@lru_cache(maxsize=1)
def worker_counter(model: bytes, frequent: LengthTable) -> TokenCounter:
    """The counter of this process; its cache lasts over tasks."""
    return TokenCounter(model, frequent)


def _task_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[bytes] = Counter()
    for batch in batches:
        for _, data, offsets in text_runs(batch.column(0)):
            starts, ends = find_pretokens(data, offsets)
            _, one, counts = np.unique(hash_words(data, starts, ends, EXACT), return_index=True, return_counts=True)
            top = np.argsort(-counts, kind="stable")[:RUN_FREQUENT]
            raw = data.tobytes()
            for a, b, n in zip(starts[one[top]].tolist(), ends[one[top]].tolist(), counts[top].tolist(), strict=True):
                seen[raw[a:b]] += n
            if len(seen) > 10 * TASK_FREQUENT:
                seen = Counter(dict(seen.most_common(5 * TASK_FREQUENT)))
    top = [(word, n) for word, n in seen.most_common(TASK_FREQUENT) if len(word) < 50]
    yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])


def frequent_lengths(texts: DataFrame, counter: TokenCounter) -> LengthTable:
    """Token counts of about the most frequent pre-tokens of all texts.

    They only decide what is looked up and what is encoded, never a count. At most
    100,000 words reach the driver, however many tasks there are.
    """
    table = LengthTable(FREQUENT_BITS)
    counted = store(texts.mapInArrow(_task_frequent, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "frequent_words")
    # A histogram of the counts says from which count on the words fit into the table.
    least, room = None, FREQUENT
    for step in counted.groupBy(F.floor(COUNT_STEPS * F.log2("n")).alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least")).orderBy(F.desc("step")).collect():
        room -= step["words"]
        if room < 0:
            break
        least = step["least"]
    words = [bytes(r.word) for r in counted.where(F.col("n") >= least).orderBy("n", "word").collect()] if least else []
    if words:
        data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words])
        table.put(hash_words(data, np.concatenate([[0], ends[:-1]]), ends, EXACT), counter.lengths([w.decode() for w in words]))
    return table


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokens of each whole text (columns ``doc_id``, ``text``) under a sentencepiece model.

    Returns doc_id, n_bytes (UTF-8) and n_tokens, one row per input row, without
    begin, end or added special tokens. A NULL text counts as empty: 0 and 0.
    Other columns are ignored. ``model_file`` is read on the driver only.
    """
    model = Path(model_file).read_bytes()
    counter = TokenCounter(model)
    text = F.coalesce("text", F.lit(""))
    if counter.splits:  # the library reads its space mark as a space and puts one before a text
        text = F.when(text != "", F.concat(F.lit(" "), F.replace(text, F.lit(SPACE_MARK), F.lit(" ")))).otherwise("")
    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), text.alias("text"))
    frequent = frequent_lengths(rows.select("text"), counter) if counter.splits else LengthTable(1)
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pa.array(worker_counter(*shared.value).count(batch.column(2)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), tokens], ["doc_id", "n_bytes", "n_tokens"])

    return rows.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
