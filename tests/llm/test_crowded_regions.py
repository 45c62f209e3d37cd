"""Near-duplicates among many different texts that share one long passage. All texts are made up."""

from __future__ import annotations

import random

from webmart.llm import near_duplicates

PASSAGE = [f"p{i}" for i in range(100)]


def _texts(count: int, near: int) -> list[list[str]]:
    """Texts of which no two are alike, but for ``near`` further ones that equal an earlier text up to the last words."""
    words = random.Random(count)
    own = [PASSAGE + [f"w{words.randrange(10**9)}" for _ in range(70)] for _ in range(count)]
    # 166 runs each, of which 143 are shared: 143 of 189 in the union are 75.7 percent.
    return own + [text[:147] + [f"x{words.randrange(10**9)}" for _ in range(23)] for text in own[:near]]


def test_close_pairs_in_a_crowded_region_are_found(spark):
    texts = _texts(1500, 300)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    wrong = [i for i, c in found.items() if c != (i if i < 1500 else i - 1500)]
    assert len(wrong) <= 3
