"""The stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.test_operators import sentence

SCHEMA = "doc_id long, text string, lang string, source string"


def test_rows_without_or_with_shared_ids_are_judged_one_by_one(spark, tmp_path):
    rng = random.Random(3)
    copied, repeated, clean, other, item = (sentence(rng, 60) for _ in range(5))
    rows = [
        (None, copied), (1, copied + " end"), (None, copied + " more"),
        (2, repeated), (2, repeated), (2, repeated),
        (3, copied), (3, clean),
        (None, f"{other} {item}"), (None, other), (4, item), (4, clean + " " + other),
    ]
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in rows], SCHEMA)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    left = corpus_pipeline.one_of_each(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    kept = [(r.doc_id, r.text) for r in left.collect()]
    assert sorted(kept, key=str) == sorted([(1, copied + " end"), (2, repeated), (3, clean), *rows[8:]], key=str)

    left = corpus_pipeline.no_test_items(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted([*rows[:8], rows[9], rows[11]], key=str)


def test_a_column_named_language_keeps_its_values(spark, tmp_path):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, sentence(rng, 30), "en", "a", f"own {i}") for i in range(10)], SCHEMA + ", language string")
    left = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert left.schema == docs.schema
    assert {(r.doc_id, r.language) for r in left.collect()} == {(i, f"own {i}") for i in range(10)}


def test_all_stages_over_odd_rows(spark, tmp_path):
    rng = random.Random(5)
    texts = {kind: [sentence(rng, 40, kind) for _ in range(60)] for kind in "ab"}
    rows = [(i, t, kind, kind, i) for kind, own in texts.items() for i, t in enumerate(own, 100 * ord(kind))]
    leak, copied = rows[3], rows[4]
    rows += [(1, None, "a", None, 1), (2, "", None, "a", 2), (3, copied[1] + " more", "a", "b", 3), copied, (None, sentence(rng, 40), "a", "a", 4)]
    docs = spark.createDataFrame(rows, SCHEMA + ", shard int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak[1])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all((r.shard, 0 <= r.shard_ < 8) == ({(row[0], row[1]): row[4] for row in rows}[r.doc_id, r.text], True) for r in found)
    ids = [r.doc_id for r in found]
    assert not {leak[0], 1, 2} & set(ids) and len({3, copied[0]} & set(ids)) <= 1
    assert max(ids.count(i) for i in ids) <= 2
    assert sum(40 for _ in found) == pytest.approx(1.5 * 40 * 119, rel=0.05)
