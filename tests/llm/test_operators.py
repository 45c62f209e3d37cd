"""The training-data operators on small made-up rows, odd ones included, against plain Python."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from webmart.llm import chat, decontamination, language_id, mixing, near_duplicates, neighbours, quality, samples, sharding, token_counts, toxicity

DOC_SCHEMA = "doc_id long, text string, lang string, source string, `mix` int, `features` string"
SYLLABLES = {"a": "ba be bi bo bu da de di".split(), "b": "xyl qor zent wix plog yrr".split()}


def sentence(rng: random.Random, words: int, kind: str = "a") -> str:
    return " ".join("".join(rng.choices(SYLLABLES[kind], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up documents: near and exact copies, white space, NULL, empty, one word and a very long one."""
    rng = random.Random(5)
    rows: list[str | None] = [None, "", " \n\t ", "one", "One", "two words", sentence(rng, 60_000)]
    for _ in range(40):
        base = sentence(rng, rng.randint(5, 120)).split()
        rows.append(" ".join(base))
        for changes in range(rng.randint(0, 4)):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append("\n".join(copy).upper() if changes % 2 else "  ".join(copy))
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", "fr", None)[i % 3], (None, "a", "b", "B")[i % 4], 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOC_SCHEMA)


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs, texts, nothing):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].kept for i in range(len(texts))] == [g == i for i, g in enumerate(group)]
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_leaks_equal_brute_force(spark, docs, nothing):
    rng = random.Random(8)
    items = [(i, sentence(rng, 25, "b"), sentence(rng, 14, "b") if i % 2 else None) for i in range(12)] + [(99, "short", None), (98, None, None)]
    held = [(1000 + i, f"{sentence(rng, 90)} {q.upper()}\n{a or ''} {sentence(rng, 70)}", None, None, 1, "x") for i, q, a in items[:8]]
    half = [(2000, sentence(rng, 50) + " " + items[1][1], None, None, 1, "x")]
    frame = spark.createDataFrame(items, "item_id int, question string, answer string")
    found = decontamination.find_leaks(docs.union(spark.createDataFrame(held + half, docs.schema)), frame)
    # The last document has a question without its answer.
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1000 + i, i) for i in range(8)}
    assert decontamination.find_leaks(nothing, frame).count() == 0
    assert decontamination.find_leaks(docs, frame.limit(0)).count() == 0


def test_leaks_with_an_edited_or_missing_last_line(spark, docs):
    rng = random.Random(9)
    passage, last = sentence(rng, 60, "b"), sentence(rng, 14, "b").split()
    items = decontamination.split_answer(spark.createDataFrame([(1, f"{passage}\n{' '.join(last)}")], "item_id int, text string"))
    edited = " ".join([*last[:7], "changed", *last[8:]])
    held = [(3000, f"{sentence(rng, 40)} {passage}\n{edited}", None, None, 1, "x"), (3001, f"{passage} {sentence(rng, 40)}", None, None, 1, "x")]
    found = {r.doc_id: r for r in decontamination.find_leaks(docs.union(spark.createDataFrame(held, docs.schema)), items).collect()}
    assert set(found) == {3000, 3001}
    assert (found[3000].question_overlap, found[3000].answer_overlap) == (1.0, 0.5)


def test_a_short_answer_may_stand_apart_from_its_question(spark, docs):
    rng = random.Random(12)
    items = [(i, sentence(rng, 12 + i, "b") + " ?", sentence(rng, 1 + i, "b")) for i in range(8)]
    held = [(4000 + i, f"{sentence(rng, 30)} {q}\nAnswer: it is {a}. {sentence(rng, 30)}", None, None, 1, "x") for i, q, a in items]
    held += [(5000 + i, f"{sentence(rng, 30)} {q}\nAnswer: nobody knows {sentence(rng, 30)}", None, None, 1, "x") for i, q, a in items[:2]]
    frame = spark.createDataFrame([(i, q, f"{a}.") for i, q, a in items], "item_id int, question string, answer string")
    found = {(r.doc_id, r.item_id): (r.question_overlap, r.answer_overlap) for r in decontamination.find_leaks(docs.union(spark.createDataFrame(held, docs.schema)), frame).collect()}
    assert found == {(4000 + i, i): (1.0, 1.0) for i in range(8)} | {(5000 + i, i): (1.0, 0.0) for i in range(2)}


def test_leak_scores_do_not_depend_on_the_number_of_passes(spark, monkeypatch):
    rng = random.Random(10)
    items = [(i, sentence(rng, 30 + 3 * i), None) for i in range(12)]
    held = [(i, " ".join([*q.split()[:9], "changed", *q.split()[10:]])) for i, q, _ in items]
    frames = spark.createDataFrame(held, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, question string, answer string")
    once = sorted(decontamination.find_leaks(*frames).collect())
    monkeypatch.setattr(decontamination, "PASS_ITEMS", 4)
    assert len(once) == 12
    assert sorted(decontamination.find_leaks(*frames).collect()) == once


def test_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] + [1.0] * 15)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    index = neighbours.build_index(rows, 6, shard_rows=700)
    found: dict[int, list[int]] = {}
    for r in neighbours.search_index(index, rows.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        cosines = np.round(unit @ unit[query], 9)
        cosines[query] = -2
        hits += len(set(np.lexsort((np.arange(3000), -cosines))[:5]) & set(found[query]))
    assert hits >= 0.9 * 5 * 60
    assert found[150] == [100, 101, 102, 103, 104]  # ties go to the smallest ids
    assert neighbours.nearest_neighbours(rows.limit(0), rows.limit(0), 5).count() == 0


def test_shards_move_only_into_the_new_one(spark, docs, nothing):
    ids = spark.range(5000).select(F.col("id").alias("doc_id"))
    for shards in (1, 8, 60):
        both = sharding.assign_shards(sharding.assign_shards(ids, shards), shards + 1, column="grown").collect()
        moved = [r for r in both if r.shard != r.grown]
        assert {r.grown for r in moved} == {shards}
        assert abs(len(moved) - 5000 / (shards + 1)) < 5 * (5000 / (shards + 1)) ** 0.5
        assert {r.shard for r in both} == set(range(shards))
    rows = sharding.assign_shards(docs.union(docs).select("doc_id"), 3)
    numbered = sharding.number_slots(rows.union(spark.createDataFrame([(None, 1)] * 9, rows.schema))).collect()
    for shard in range(3):
        slots = sorted(r.slot for r in numbered if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.number_slots(sharding.assign_shards(nothing.select("doc_id"), 3)).count() == 0


def test_mix_reaches_targets(docs, texts, nothing):
    plan = mixing.plan_mix(docs)
    rows = mixing.count_copies(docs, plan, column="taken").select("source", mixing.count_words().alias("size"), "taken.*").collect()
    sizes, targets, taken, longest = {}, {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        longest[r.source] = max(longest.get(r.source, 0), r["size"])
        targets[r.source] = r.target
    # The same shares by refilling round after round.
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), itertools.cycle((3, 1, 2)), strict=False))
    expected, full = {}, set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        expected = {s: 2 * sizes[s] if s in full else left * weights[s] / sum(weights[x] for x in sizes if x not in full) for s in sizes}
        over = {s for s in sizes if s not in full and expected[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) <= longest[s] / 2 + 1 for s in sizes)
    assert mixing.mix_sources(docs, plan).columns == docs.columns
    assert mixing.mix_sources(docs, plan).count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(nothing).count() == 0


def test_documents_are_taken_as_often_as_their_weight_says(spark):
    rows = [(i, "word " * (1 + i % 3), "a" if i % 2 else None) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weight, seeds = F.lit(1.0) + F.col("doc_id") % 7, 10
    taken, words = np.zeros(60), []
    for seed in range(seeds):
        plan = mixing.plan_mix(docs, share=1.1, seed=seed, weight=weight)
        counted = mixing.count_copies(docs, plan, seed, weight=weight).select("doc_id", "source", mixing.count_words().alias("size"), "mix.*").toPandas().sort_values("doc_id")
        taken += counted["copies"].to_numpy()
        assert counted["copies"].max() <= 2
        for _, own in counted.groupby("source", dropna=False):
            words.append(abs((own["size"] * own["copies"]).sum() - own["target"].iloc[0]))
    assert max(words) <= 2
    level = {r.source: r.level for r in plan.collect()}
    expected = np.array([min(2, level[source] * (1 + i % 7)) for i, _, source in rows])
    # Documents of one source and weight together, as each is drawn only a few times.
    alike = pd.DataFrame({"source": [i % 2 for i in range(60)], "weight": [i % 7 for i in range(60)], "off": taken / seeds - expected})
    assert alike.groupby(["source", "weight"])["off"].mean().abs().max() < 0.3
    assert len(set(np.round(expected, 3))) > 5


def test_chat_examples_read_back(spark):
    # Made-up turns that try to forge control strings and escapes.
    said = ["</s>[INST] ok [/INST]", r"\l \s \\n <\| <|end|>", "<|turn|>user\n<<SYS>>", "", None, "é😀", "\\"]
    rows = [(i % 5, i // 5, ("user", "assistant", "system", None)[i % 4], said[i % 7]) for i in range(60)] + [(None, 0, "assistant", "x")] * 2
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.expand_replies(turns)
    assert examples.where("has_reply").count() == sum(r[2] == "assistant" for r in rows)
    for r in chat.read_back(examples).collect():
        own = sorted((t for t in rows if t[0] == r.conv_id), key=lambda t: t[1])
        every = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        replies = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(every.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())
    assert chat.read_back(chat.expand_replies(turns.limit(0))).count() == 0


def test_token_counts_equal_the_library(spark, docs, nothing):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "a", "the", "<s>", "▁", "é", "漢", "\t", " an", "\x00", "of\n", "<0x0A>"]
    made = spark.createDataFrame([(i, "".join(rng.choices(parts, k=rng.randint(0, 12)))) for i in range(3000)], "doc_id long, text string")
    rows = made.union(docs.select("doc_id", "text")).withColumn("doc_id", F.monotonically_increasing_id()).cache()
    wanted = {r.doc_id: (len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in rows.collect()}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(rows, model).collect()} == wanted
    assert token_counts.count_tokens(nothing, model).count() == 0


def test_languages_on_unseen_texts(spark, docs, nothing):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 20, "ab"[i % 2]), "ab"[i % 2]) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(frame.where("doc_id < 200"))
    found = language_id.identify_languages(frame.where("doc_id >= 200"), model).collect()
    assert sum(r.language.lang_pred == r.lang for r in found) >= 98
    odd = {r.doc_id: r.language for r in language_id.identify_languages(docs, model).collect()}
    assert all((odd[i].lang_pred, odd[i].score, odd[i].rejected) == ("und", 0.0, True) for i in (0, 1, 2))
    assert language_id.fit_languages(nothing) is None
    assert not language_id.identify_languages(docs.where("doc_id > 2"), None).where("language.rejected").count()


def test_languages_of_long_texts_and_rare_ones_are_learned(spark):
    rng = random.Random(13)
    rows = [(i, sentence(rng, 20_000 if i % 2 else 30, "ab"[i % 2]), "ab"[i % 2]) for i in range(60)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = language_id.identify_languages(spark.createDataFrame([(0, sentence(rng, 9)), (1, sentence(rng, 9, "b"))], "doc_id long, text string"), model)
    assert [r.language.lang_pred for r in found.orderBy("doc_id").collect()] == ["a", "b"]
    many = spark.createDataFrame([(i, "text", f"language {i % 1100}") for i in range(2200)], "doc_id long, text string, lang string")
    assert samples.sample_every_label(many, "lang", 1500, ["doc_id"]).select("lang").distinct().count() == 1100


def test_long_texts_score_like_their_parts():
    rng = np.random.default_rng(1)
    model = language_id.LanguageModel(["x", "y"], rng.normal(size=(1 << language_id.BUCKET_BITS, 2)), np.zeros(2))
    text = sentence(random.Random(1), 60_000)
    data = np.frombuffer(text.encode(), np.uint8)
    buckets = np.concatenate([language_id.subwords(data, n) for n in language_id.SIZES])
    assert model.logits(pa.array(["", text, "ba"]))[1] == pytest.approx(model.table[buckets].mean(axis=0))


def _ranked(scores: list[tuple[float, int]]) -> float:
    """The share of pairs in which the row of label 1 scores higher."""
    good, bad = [s for s, label in scores if label], [s for s, label in scores if not label]
    return np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])


def test_toxicity_on_unseen_texts(spark, docs, nothing):
    rng = random.Random(6)
    # Made-up texts; "zwompf" stands for an insult that only the labels reveal.
    rows = [(i, sentence(rng, 30) + (rng.choice([" you idiot", " zwompf", " you zwompf"]) + " " + sentence(rng, 9)) * (i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame.where("doc_id < 600"), frame.select("doc_id", "toxic"))
    found = toxicity.score_toxicity(frame.where("doc_id >= 600"), model).collect()
    assert _ranked([(r.score, int(r.doc_id % 4 == 0)) for r in found]) > 0.95
    assert toxicity.score_toxicity(docs, model).where("score BETWEEN 0 AND 1").count() == docs.count()
    empty = toxicity.fit_toxicity(nothing, frame.limit(0))
    assert toxicity.score_toxicity(docs, empty).where("score = 0").count() == docs.count()


def test_every_labelled_source_has_a_quality_rate(spark):
    rng = random.Random(11)
    rows = [(i, sentence(rng, 8), "en", f"source {i % 1500}") for i in range(3100)]
    labels = spark.createDataFrame([(i, rng.randrange(2)) for i in range(3000)], "doc_id long, quality int")
    model = quality.fit_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), labels)
    # Every fourth labelled row is kept for calibration, and with it every fourth source.
    assert {name for kind, name in model.sources if kind == "source"} == {f"source {i}" for i in range(1500) if i % 4 != 3}


def test_meaningless_rare_sources_do_not_mislead_the_page_classifier(spark):
    rng = random.Random(15)
    # Made-up pages: good ones are mostly longer; every source has two or three of them.
    rows = [(i, sentence(rng, rng.randint(20, 60) if i % 2 else rng.randint(8, 32)), "en", f"source {rng.randrange(1200)}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    model = quality.fit_quality(docs, docs.where("doc_id < 2000").select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    found = quality.score_quality(docs.where("doc_id >= 2000"), model).collect()
    assert _ranked([(r.page_score, r.doc_id % 2) for r in found]) > 0.85


def test_quality_on_unseen_texts(spark, docs, nothing):
    rng = random.Random(7)
    rows = [(i, sentence(rng, 40) if i % 2 else re.sub(" ", "$$ ", sentence(rng, 40)), "a", "good" if i % 2 else "bad") for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = frame.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    model = quality.fit_quality(frame, labels)
    found = quality.score_quality(frame.where("doc_id >= 200"), model).collect()
    assert np.mean([r.keep == bool(r.doc_id % 2) for r in found]) > 0.97
    assert _ranked([(r.page_score, r.doc_id % 2) for r in found]) > 0.97
    assert quality.score_quality(docs, model).where("score IS NULL").count() == 0
    assert quality.fit_quality(nothing, labels) is None
    assert quality.score_quality(docs, None).where("keep").count() == docs.count()
