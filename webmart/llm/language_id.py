"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its byte sequences of 2 to 4
characters; a linear softmax turns the average into languages. Both are
trained with stochastic gradient descent. As the model is linear after the
lookup, scoring needs one table of language scores for each hashed sequence.
The probabilities are calibrated on rows set aside, and a text whose best
language is more likely wrong than right is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.llm.samples import sample_every_label
from webmart.llm.words import LOWER, SPACE, text_runs

UNKNOWN = "und"
ROWS_PER_LANGUAGE = 1500
# Characters of a text that are trained on; of a longer text, a piece from somewhere inside.
EXAMPLE_CHARS = 2000
BUCKET_BITS = 16
SIZES = (2, 3, 4)
DIMENSIONS = 16
EPOCHS = 6
RATE = 0.5
REJECT_BELOW = 0.5
# Text is scored in pieces of this many bytes, which bounds memory for texts of any length.
PIECE = 1 << 17

_LETTERS = np.where(SPACE, 32, LOWER).astype(np.uint32)


def subwords(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of every byte sequence of this size."""
    count = max(0, len(data) - size + 1)
    value = np.full(count, size, np.uint32)
    for k in range(size):
        value = value * np.uint32(0x01000193) ^ _LETTERS[data[k : k + count]]
    return (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """A score for each text and language."""
        result = np.zeros((len(texts), len(self.languages)))
        for first, data, offsets in text_runs(texts, PIECE):
            sums, counts = np.zeros((len(offsets) - 1, len(self.languages))), np.zeros(len(offsets) - 1)
            for start in range(0, len(data), PIECE):
                for size in SIZES:
                    buckets = subwords(data[start : start + PIECE + size - 1], size)
                    # Sequences that begin in a text but end beyond it don't count.
                    begin = np.clip(offsets[:-1] - start, 0, len(buckets))
                    end = np.clip(np.maximum(offsets[1:] - size + 1, offsets[:-1]) - start, 0, len(buckets))
                    some = np.flatnonzero(end > begin)
                    if len(some):
                        spans = np.stack([begin[some], end[some]], axis=1).ravel()
                        rows = np.concatenate([self.table[buckets], self.table[:1]])
                        sums[some] += np.add.reduceat(rows, spans, axis=0)[::2]
                        counts[some] += (end - begin)[some]
            result[first : first + len(counts)] = sums / np.maximum(counts, 1)[:, None] + self.bias
        return result

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _softmax(self.logits(texts) * self.sharpness)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], seed: int = 0) -> LanguageModel:
    """Fit the embeddings and the softmax; every fifth text is kept for calibration."""
    languages = sorted(set(labels))
    answers = np.array([languages.index(x) for x in labels], np.int64)
    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    bags = []
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        found, counts = np.unique(np.concatenate([subwords(data, n) for n in SIZES]), return_counts=True)
        bags.append((found, (counts / max(1, counts.sum())).astype(np.float32)))
    held = np.arange(len(texts)) % 5 == 4
    fit = np.flatnonzero(~held)
    for epoch in range(EPOCHS):
        rate = np.float32(RATE * (1 - epoch / EPOCHS))
        for i in random.permutation(fit):
            found, share = bags[i]
            mean = share @ embedding[found]
            error = _softmax(mean @ weights + bias)
            error[answers[i]] -= 1
            step = weights @ error
            weights -= rate * np.outer(mean, error)
            bias -= rate * np.float32(0.1) * error
            # A sequence's share of a text is small; without the factor embeddings would hardly move.
            embedding[found] -= (rate * 20) * np.outer(share, step)
    model = LanguageModel(languages, embedding @ weights, bias)
    check = np.flatnonzero(held) if held.any() else fit
    logits = model.logits(pa.array([texts[i] for i in check]))
    losses = {s: -np.log(_softmax(logits * s)[np.arange(len(check)), answers[check]] + 1e-12).mean() for s in np.geomspace(0.25, 16, 25)}
    model.sharpness = float(min(losses, key=losses.get))
    return model


def fit_languages(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE, example_chars: int = EXAMPLE_CHARS) -> LanguageModel | None:
    """Train on about ``rows_per_language`` texts of each language; None without any.

    ``labelled`` has doc_id, text and lang; rows without text or language teach
    nothing. Every language is learned, however rare it is and however long its
    texts are. At most ``example_chars`` characters of each text reach the driver.
    """
    rows = labelled.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text <> ''")
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - example_chars, F.lit(0)) + 1) + 1
    pieces = sample_every_label(rows, "lang", rows_per_language, ["doc_id", "text"]).withColumn("text", F.substring("text", start.cast("int"), F.lit(example_chars)))
    sample = pieces.toPandas().sort_values(["doc_id", "text"], kind="stable")
    return train(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None


def identify_languages(docs: DataFrame, model: LanguageModel | None, column: str = "language") -> DataFrame:
    """``docs`` with a struct column (``language`` by default): lang_pred, score and rejected.

    Whole texts are read. A NULL text and one without a letter get ``und``,
    score 0 and are rejected. Other texts are rejected when the calibrated
    probability of the best language is below one half. Without a model
    (nothing to learn from) they get ``und`` and score 0 but are not rejected. A
    column of the same name is replaced; all others stay.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        best = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    else:
        shared = docs.sparkSession.sparkContext.broadcast(model)

        @F.arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            found = shared.value.probabilities(texts)
            names = pa.array([shared.value.languages[i] for i in found.argmax(axis=1)], pa.string())
            return pa.StructArray.from_arrays([names, pa.array(found.max(axis=1))], ["lang_pred", "score"])

        best = predict("text")
    docs = docs.withColumn(column, best)
    found = F.struct(
        F.when(has_letter, F.col(column)["lang_pred"]).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(has_letter, F.col(column)["score"]).otherwise(0.0).alias("score"),
        (~has_letter | (F.lit(model is not None) & (F.col(column)["score"] < REJECT_BELOW))).alias("rejected"),
    )
    return docs.withColumn(column, found)
