"""Document quality by co-training two classifiers.

One classifier sees the text (marks, repetition, word shape), the other only
page metadata (source, language, length and layout). Each starts from the
labelled rows. In every round each labels the pool rows it is sure about, and
the other learns from them. At the end both are calibrated on rows set aside
and combined, and all documents are scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmart.llm.samples import hash_share, sample_labels
from webmart.llm.tables import hint_small, store
from webmart.llm.text_features import LINE_BREAK, letter_rates, sum_by_text, word_shape
from webmart.llm.words import text_runs

ROWS_PER_LABEL = 10_000
# Unlabelled rows that the classifiers may label for each other.
POOL_ROWS = 20_000
ROUNDS = 3
SURE = 0.95
BINS = 12
RIDGE = 3.0


def text_view(texts: pa.Array) -> np.ndarray:
    """What the text classifier sees of each text."""
    rows = [np.hstack([letter_rates(data, offsets), word_shape(data, offsets)]) for _, data, offsets in text_runs(texts)]
    return np.concatenate(rows) if rows else np.zeros((0, 9))


def layout(texts: pa.Array) -> np.ndarray:
    """Length (log of bytes), lines and mean line length of each text."""
    rows = []
    for _, data, offsets in text_runs(texts):
        size, lines = np.diff(offsets), sum_by_text(LINE_BREAK[data], offsets) + 1
        rows.append(np.column_stack([np.log1p(size), np.log(lines), np.log1p(size / lines)]))
    return np.concatenate(rows) if rows else np.zeros((0, 3))


@dataclass
class Scorer:
    """Logistic regression over binned features, which follows any smooth or stepped shape of each."""

    edges: list[np.ndarray]
    weights: np.ndarray

    @staticmethod
    def _bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        steps = [np.searchsorted(e, features[:, i], "right") for i, e in enumerate(edges)]
        first = np.concatenate([[1], 1 + np.cumsum([len(e) + 1 for e in edges])])
        return np.stack([np.zeros(len(features), np.int64), *(s + a for s, a in zip(steps, first, strict=False))], axis=1)

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Scorer:
        edges = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) for column in features.T]
        places = cls._bins(features, edges)
        size = 1 + sum(len(e) + 1 for e in edges)
        design = np.zeros((len(features), size), np.float32)
        np.put_along_axis(design, places, 1, axis=1)
        weights, penalty = np.zeros(size), np.full(size, RIDGE)
        penalty[0] = 1e-3
        for _ in range(12):
            chance = _chance(design @ weights)
            slope = design.T @ (chance - labels) + penalty * weights
            curve = (design * (chance * (1 - chance) + 1e-6)[:, None].astype(np.float32)).T @ design + np.diag(penalty)
            weights = weights - np.linalg.solve(curve, slope)
        return cls(edges, weights)

    def logit(self, features: np.ndarray) -> np.ndarray:
        return self.weights[self._bins(features, self.edges)].sum(axis=1)


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _line(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights and offset that turn one or more logits into a calibrated one."""
    design = np.column_stack([logits, np.ones(len(labels))])
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        chance = _chance(design @ weights)
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + 0.05 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, design.T @ (chance - labels) + 0.05 * weights)
    return weights


@dataclass
class QualityModel:
    views: list[Scorer]
    single: list[np.ndarray]
    both: np.ndarray
    sources: dict[tuple[str, str | None], float]
    prior: float

    def scores(self, views: list[np.ndarray]) -> list[np.ndarray]:
        """Calibrated probabilities of good quality: by text, by page, by both."""
        logits = [v.logit(x) for v, x in zip(self.views, views, strict=True)]
        return [*(_chance(w[0] * x + w[1]) for w, x in zip(self.single, logits, strict=True)), _chance(np.column_stack([*logits, np.ones(len(logits[0]))]) @ self.both)]


def _page_view(texts: pa.Array, names: list[tuple[str, pa.Array]], known: dict, prior: float) -> np.ndarray:
    rates = [[known.get((kind, value), prior) for value in values.to_pylist()] for kind, values in names]
    return np.column_stack([layout(texts), *rates])


def co_train(views: list[np.ndarray], labels: np.ndarray, pool: list[np.ndarray]) -> tuple[list[Scorer], list[np.ndarray], np.ndarray]:
    """Train both views in rounds; every fourth labelled row is kept for calibration."""
    held = np.arange(len(labels)) % 4 == 3
    extra: list[dict[int, int]] = [{}, {}]
    for turn in range(ROUNDS + 1):
        models = []
        for view, rows, more in zip(views, pool, extra, strict=True):
            taken = np.fromiter(more, np.int64, len(more))
            models.append(Scorer.fit(np.concatenate([view[~held], rows[taken]]), np.concatenate([labels[~held], np.fromiter(more.values(), float, len(more))])))
        single = [_line(m.logit(v[held]), labels[held]) for m, v in zip(models, views, strict=True)]
        if turn == ROUNDS:
            both = _line(np.column_stack([m.logit(v[held]) for m, v in zip(models, views, strict=True)]), labels[held])
            return models, single, both
        for i, other in ((0, 1), (1, 0)):
            chance = _chance(single[i][0] * models[i].logit(pool[i]) + single[i][1])
            extra[other] = {int(k): int(chance[k] > 0.5) for k in np.flatnonzero(np.maximum(chance, 1 - chance) >= SURE)}
    raise AssertionError


def _rate(good, rows, prior: float):
    """Share of good rows, drawn towards the overall share where there are few."""
    return (good + 20 * prior) / (rows + 20)


def _rates_without_own(found: pd.DataFrame, kind: str, fit: np.ndarray, prior: float) -> np.ndarray:
    """The rate of each row's language or source, leaving out the row itself.

    With its own label in it, the rate of a rare source would give the label away,
    and the page classifier would trust what unseen pages can't offer.
    """
    own = np.zeros(len(found))
    own[fit] = 1
    good = found["quality"].fillna(0).to_numpy() * own
    sums = [pd.Series(values).groupby(found[kind]).transform("sum").fillna(0).to_numpy() for values in (good, own)]
    return _rate(sums[0] - good, sums[1] - own, prior)


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL, pool_rows: int = POOL_ROWS) -> QualityModel | None:
    """Train on about ``rows_per_label`` documents of each quality label and a pool of ``pool_rows`` others.

    ``docs`` has doc_id, text, lang and source; ``labels`` has doc_id and quality
    (0 or 1). Returns None if either label has fewer than eight documents.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang", "source")
    labels = sample_labels(labels.where("quality IN (0, 1)").select("doc_id", "quality").distinct(), "quality", rows_per_label)
    labels = hint_small(store(labels, "labels"))
    share = pool_rows / max(1, docs.count())
    rows = docs.join(labels, "doc_id", "left").where(F.col("quality").isNotNull() | (hash_share("doc_id", seed=2) < share))

    @F.arrow_udf("text array<double>, layout array<double>")
    def views(texts: pa.Array) -> pa.Array:
        columns = [pa.array(list(view(texts)), pa.list_(pa.float64())) for view in (text_view, layout)]
        return pa.StructArray.from_arrays(columns, ["text", "layout"])

    found = rows.select("doc_id", "quality", "lang", "source", views("text").alias("view")).select("doc_id", "quality", "lang", "source", "view.*")
    found = found.toPandas().sort_values("doc_id", kind="stable", ignore_index=True)
    known = found["quality"].notna()
    if min((found["quality"] == q).sum() for q in (0, 1)) < 8:
        return None
    answers = found.loc[known, "quality"].to_numpy(float)
    prior, fit = answers.mean(), np.flatnonzero(known)[np.arange(known.sum()) % 4 != 3]
    rates = {}
    for kind in ("lang", "source"):
        stats = found.iloc[fit].groupby(kind)["quality"].agg(["sum", "count"])
        rates |= {(kind, name): _rate(r["sum"], r["count"], prior) for name, r in stats.iterrows()}
    text = np.stack(found["text"].to_numpy())
    page = np.column_stack([np.stack(found["layout"].to_numpy()), *(_rates_without_own(found, kind, fit, prior) for kind in ("lang", "source"))])
    models, single, both = co_train([text[known], page[known]], answers, [text[~known], page[~known]])
    return QualityModel(models, single, both, rates, prior)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The quality of every document (doc_id, text, lang, source), one row per input row.

    Returns doc_id, text_score, page_score and score (probabilities of good
    quality) and keep (score at least one half). A NULL text counts as empty;
    an unknown or NULL language or source counts as average. Other columns are
    ignored. Without a model all scores are NULL and all documents are kept.
    """
    if model is None:
        return docs.select("doc_id", *(F.lit(None).cast("double").alias(c) for c in ("text_score", "page_score", "score")), F.lit(True).alias("keep"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("text_score double, page_score double, score double")
    def score(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
        model = shared.value
        page = _page_view(texts, [("lang", langs), ("source", sources)], model.sources, model.prior)
        return pa.StructArray.from_arrays([pa.array(s) for s in model.scores([text_view(texts), page])], ["text_score", "page_score", "score"])

    scored = docs.select("doc_id", score(F.coalesce("text", F.lit("")), "lang", "source").alias("found"))
    return scored.select("doc_id", "found.*", (F.col("found.score") >= 0.5).alias("keep"))
