"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities of two word lists, how near their words are to a
second person, and rates of capitals, marks and disguised words. One list is
given; the other is learned from the labelled texts, so that languages the
given list lacks are covered. Isotonic regression on rows set aside turns the
trees' output into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.llm.samples import hash_share, sample_labels
from webmart.llm.tables import hint_small, store
from webmart.llm.text_features import NOT_WORD, fold_capitals, letter_rates, sum_by_text
from webmart.llm.words import find_words, hash_words, text_runs

ROWS_PER_LABEL = 15_000
LEARNED_WORDS = 5_000
# Words of the learned list are this many standard errors more frequent in toxic texts.
LEAST_EVIDENCE = 3.5
NEAR_WORDS = 5
CALIBRATION_SHARE = 0.25
TREES, DEPTH, STEP = 30, 4, 0.2

# Common English insults.
INSULTS = (
    "asshole bastard bitch clown coward creep crap cretin degenerate disgusting dumb dumbass fool freak garbage idiot idiotic "
    "imbecile jerk liar loser lowlife maggot moron moronic parasite pathetic pig pervert scum scumbag shit sick slut stupid trash "
    "ugly useless vermin weirdo whore worthless"
).split()
# "You" and "your" in English, French, German and Spanish.
SECOND_PERSON = "you your yours yourself u ur tu toi te ton ta tes vous votre vos du dich dir dein deine ihr euch sie ti tus usted ustedes vosotros".split()


def _word_hashes(words: list[str]) -> np.ndarray:
    data = fold_capitals(np.frombuffer(" ".join(words).encode(), np.uint8))
    starts, ends, _ = find_words(data, np.array([0, len(data)]), NOT_WORD)
    return np.unique(hash_words(data, starts, ends))


def toxicity_features(texts: pa.Array, learned: np.ndarray) -> np.ndarray:
    """One row of features for each text; ``learned`` has the hashes of the learned list."""
    given, you = _word_hashes(INSULTS), _word_hashes(SECOND_PERSON)
    rows = []
    for _, data, offsets in text_runs(texts):
        folded = fold_capitals(data)
        starts, ends, first = find_words(folded, offsets, NOT_WORD)
        hashes, words = hash_words(folded, starts, ends), np.maximum(np.diff(first), 1)
        insult, taught, second = (np.isin(hashes, part) for part in (given, learned, you))
        near = np.concatenate([[0], np.cumsum(second)])
        at = np.arange(len(hashes))
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        low, high = np.maximum(at - NEAR_WORDS, first[text]), np.minimum(at + NEAR_WORDS + 1, first[text + 1])
        bad = insult | taught
        aimed = bad & (near[high] > near[low])
        # A digit or mark straight between two letters, as in "id1ot", cuts a word in two.
        joined = np.zeros(len(hashes), bool)
        joined[1:] = (starts[1:] - ends[:-1] == 1) & np.isin(data[np.minimum(ends[:-1], len(data) - 1)], list(b"0134578@$*#_")) & (text[1:] == text[:-1])
        counts = [sum_by_text(x, first) for x in (insult, taught, aimed, joined)]
        rows.append(np.column_stack([*(c / words for c in counts), *(np.log1p(c) for c in counts[:3]), letter_rates(data, offsets), np.log(words)]))
    return np.concatenate(rows) if rows else np.zeros((0, 12))


def learn_words(labelled: DataFrame, most: int = LEARNED_WORDS) -> list[str]:
    """Words that stand in clearly more toxic texts than others (text, toxic 0 or 1), strongest first."""
    totals = labelled.agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")).first()
    bad, good = (totals["bad"] or 0) + 1, totals["all"] - (totals["bad"] or 0) + 1
    words = labelled.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")).where("word <> ''")
    counts = words.groupBy("word").agg(F.sum("toxic").alias("n"), F.count("*").alias("seen")).where("n >= 3")
    odds = F.log((F.col("n") + 0.5) / bad) - F.log((F.col("seen") - F.col("n") + 0.5) / good)
    evidence = odds / F.sqrt(1 / (F.col("n") + 0.5) + 1 / (F.col("seen") - F.col("n") + 0.5))
    # With no or few clean uses the standard error is about 1.5, so the odds alone must be high as well.
    strong = (odds >= 2) & ((evidence >= LEAST_EVIDENCE) | ((F.col("seen") - F.col("n") <= 1) & (odds >= 3)))
    return [r["word"] for r in counts.where(strong).orderBy(F.desc("n"), "word").limit(most).collect()]


@dataclass
class ToxicityModel:
    learned: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float


def _features(docs: DataFrame, learned: np.ndarray, column: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(toxicity_features(texts, shared.value)), pa.list_(pa.float64()))

    return docs.withColumn(column, array_to_vector(features("text")))


def _raw(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> ToxicityModel:
    """Train on about ``rows_per_label`` texts of each label.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; other rows
    are left out). The labels are sampled before they meet the texts. With fewer
    than ten texts of either label there is no model, and every text gets the
    share of toxic ones.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)").distinct()
    labels = hint_small(store(sample_labels(labels, "toxic", rows_per_label), "labels"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(labels, "doc_id")
    rows = store(rows.withColumn("held", hash_share("doc_id", seed=1) < CALIBRATION_SHARE), "labelled")
    counts = {(r["toxic"], r["held"]): r["count"] for r in rows.groupBy("toxic", "held").count().collect()}
    total = sum(counts.values())
    prior = sum(n for (toxic, _), n in counts.items() if toxic) / total if total else 0.0
    if min(counts.get((toxic, False), 0) for toxic in (0, 1)) < 10:
        return ToxicityModel(np.zeros(0, np.uint64), None, None, prior)
    learned = _word_hashes(learn_words(rows.where("NOT held")))
    known = store(_features(rows, learned, "features").select("features", F.col("toxic").cast("double").alias("label"), "held"), "features").coalesce(8)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, maxBins=64, minInstancesPerNode=5, seed=1).fit(known.where("NOT held"))
    checked = _raw(trees, known.where("held")).select("raw", "label")
    calibration = None if checked.isEmpty() else IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(checked)
    return ToxicityModel(learned, trees, calibration, prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The toxicity of each whole text (doc_id, text), from 0 to 1, one row per input row.

    NULL and empty texts are scored like texts without words. Other columns are
    ignored. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if model.trees is None:
        return docs.select("doc_id", F.lit(float(model.prior)).alias("score"))
    scored = _raw(model.trees, _features(docs, model.learned, "features").select("doc_id", "features")).select("doc_id", "raw")
    if model.calibration is None:
        return scored.select("doc_id", F.col("raw").alias("score"))
    # Calibration gives whole ranges one value; a thousandth of the raw output keeps their order.
    return model.calibration.transform(scored).select("doc_id", (F.col("calibrated") * 0.999 + F.col("raw") * 0.001).alias("score"))
