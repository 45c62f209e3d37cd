"""Personal data, repeated stretches and collocations on small made-up rows, against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.test_operators import sentence
from webmart.llm import periodic_runs, personal_data, phrases

SCHEMA = "doc_id long, text string, lang string, `spans` int, `runs` string"
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def frame(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, 1, "x") for i, t in enumerate(texts)], SCHEMA)


# --- collocations ---------------------------------------------------------------


def brute_phrases(rows: list[tuple[str | None, str | None]], least: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            own.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    result = []
    for lang, own in counts.items():
        kept = []
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            inner = [q for q in candidates if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * own[q] >= 80 * a for q in inner):
                continue
            score, _, left, right = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(kept), 1):
            result.append((lang, rank, p.decode(), -a, left, right, own[()], -score))
    return sorted(result)


@pytest.mark.parametrize("bits", [64, 9])
def test_collocations_equal_brute_force(spark, bits):
    rng = random.Random(1)
    words = ["the", "The", "new", "york", "city", "é", "a\x1cb", "of", "\xa0", "漢"]
    gaps = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]
    rows = [("".join(w + rng.choice(gaps) for w in rng.choices(words, range(10, 0, -1), k=rng.randint(0, 40))), rng.choice(["en", "fr", None])) for _ in range(250)]
    rows += [(None, "en"), ("", "de"), (rows[0][0], rows[0][1]), ("new york " * 3000, "en")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = phrases.mine_phrases(docs, least=10, bits=bits).collect()
    # With nine bits most phrases share a fingerprint and are counted again.
    assert sorted(tuple(r) for r in found) == brute_phrases(rows, 10)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


# --- repeated stretches -----------------------------------------------------------


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    runs, n = {}, len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(24, 3 * q):
                runs.setdefault((i, j - i + q), q)  # a longer period of the same stretch is not its smallest
            i = j + 1
    return sorted((start, q, length) for (start, length), q in runs.items())


def periodic_texts(rng: random.Random) -> list[str | None]:
    texts: list[str | None] = [None, "", " \n ", "one", "ing " * 400, "a b " * 12, "a b " * 11 + "a", sentence(rng, 300), "x " * 23, "x\t" * 24]
    for size in (1, 2, 3, 7, 8, 9, 15, 16, 17, 40, 90, 200):
        part = [rng.choice("abc") for _ in range(size)]
        for times in (2.9, 3, 4.5):
            middle = (part * 5)[: int(size * times)]
            texts.append(" ".join([*sentence(rng, rng.randint(0, 50)).split(), *middle, *sentence(rng, rng.randint(0, 50)).split()]))
    inner = ["u", "v"] * 15 + ["w"]
    texts.append(" ".join(inner * 4))
    return [*texts, texts[-1]]


@pytest.mark.parametrize("spread", [periodic_runs.SPREAD_WORDS, 64])
def test_runs_equal_brute_force(spark, spread):
    texts = periodic_texts(random.Random(2))
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(frame(spark, texts), spread).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = brute_runs(words)
        assert [tuple(r) for r in found[i].runs] == runs, i
        dropped = {k for start, q, length in runs for k in range(start + q, start + length)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert found[i].n_words == len(words)
    assert periodic_runs.collapse_runs(frame(spark, []), spread).count() == 0


def test_the_strongest_run_is_the_first_of_equals(spark):
    rows = spark.createDataFrame([([(0, 7, 30), (40, 2, 60), (200, 1, 30)],), ([],)], "runs array<struct<start:long,period:long,length:long>>")
    assert [r[0] and tuple(r[0]) for r in rows.select(periodic_runs.strongest_run()).collect()] == [(40, 2, 60), None]


# --- personal data ------------------------------------------------------------------


def test_patterns_equal_plain_expressions():
    rng = random.Random(3)
    digits = lambda m: re.sub("[^0-9]", "", m)
    for _ in range(4000):
        text = "".join(rng.choices(["a", "7", "4", "12", "@", ".", "-", " ", "+", "(", ")", "x.y", "255", "1.2.", "é", "@a.b", "4111 1111 1111 1111"], k=rng.randint(0, 25)))
        wanted = [(0, *m.span()) for m in EMAIL.finditer(text)]
        wanted += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        wanted += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m[0])) <= 19 and personal_data.passes_luhn(digits(m[0]))]
        wanted += [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
        assert personal_data.match_patterns(text) == wanted, text
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


def test_patterns_take_long_texts_of_one_kind():
    for part in ("a", "1", "1.", "@", "+1 ", "1 ", " ", "a@", "."):
        personal_data.match_patterns(part * (300_000 // len(part)))


def made_documents(rng: random.Random, count: int) -> list[tuple[str, str, int]]:
    """Made-up texts: all data is invented. A phone number is there in full, then without its code; or only the latter."""
    rows = []
    for i in range(count):
        area, line = rng.randint(200, 999), f"555-{rng.randint(1000, 9999)}"
        full = f"+1 ({area}) {line}" if i % 2 else f"user{i}@mail{i}.example.com"
        again = f"({area}) {line}" if i % 2 else f"user{i}(at)mail{i}.example.com"
        first = full if i % 4 < 2 else "nothing"
        rows.append((f"{sentence(rng, 20)} {first} {sentence(rng, 9)} {rng.randint(1, 10**9)} and {again} {sentence(rng, 5)}", again, int(i % 4 < 2)))
    return rows


def test_further_mentions_are_found_where_the_data_is_known(spark):
    rows = made_documents(random.Random(4), 1200)
    odd = [None, "", "+1 (743) 555-3824" * 2, "7 " * 50_000, sentence(random.Random(5), 9)]
    docs = frame(spark, [t for t, _, _ in rows] + odd)
    model = personal_data.fit_consistency(docs.where("doc_id < 800"))
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs, model).collect()}
    right = []
    for i, (text, again, known) in enumerate(rows[800:], 800):
        own = [(s.start, s.end) for s in found[i] if not s.by_pattern]
        start = text.rindex(again)
        right.append(own == ([(start, start + len(again))] if known else []))
        assert [(s.start, s.end) for s in found[i] if s.by_pattern] == [(a, b) for _, a, b in personal_data.match_patterns(text)]
    assert np.mean(right) > 0.95
    assert found[len(rows)] == found[len(rows) + 1] == found[len(rows) + 4] == []
    assert len(found) == len(rows) + len(odd)
    assert personal_data.fit_consistency(docs.where("doc_id >= 1203")) is None
    assert personal_data.find_personal_data(docs, None).count() == docs.count()
    assert personal_data.find_personal_data(docs.limit(0), model).count() == 0
