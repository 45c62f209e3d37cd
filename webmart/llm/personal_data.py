"""Personal data in texts: addresses, numbers and their further mentions.

Patterns find e-mail and IP addresses, card numbers and phone numbers. People
mention the same data again in other forms: a phone number without its country
code, an address with ``(at)``. A skip-chain conditional random field finds
these. Its nodes are the pattern finds, whose labels are known, and all other
words with a digit or an at sign. Neighbours are linked, and so are repeated or
similar nodes anywhere in the document; messages go round these loops until the
labels of a document agree. It learns from finds of the corpus itself, which are
mentioned again in altered form in made-up documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webmart.llm.samples import hash_share
from webmart.llm.tables import store

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # the first label is: no personal data
FIT_DOCS = 20_000
# Finds of each kind, and other words, that made-up documents are put together from.
FIT_MENTIONS = 2000
LONGEST_MENTION = 100
EXAMPLES = 1000
STEPS = 80
ROUNDS = 8
PENALTY = 1e-3

WORD = re.compile(r"[^\x20\x09-\x0D]+")
OPEN = re.compile(r"[0-9@]|[(\[]at[)\]]")
# Possessive repeats and a fixed start keep the search linear in texts of any length.
BEFORE_AT = re.compile(r"[A-Za-z0-9._%+-]++")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
LINKS = ("next", "same", "tail", "name")
# Numbers that share so many last digits are similar.
TAIL = 7
DIGIT_STEPS = (1, 3, 5, 7, 9, 11, 13, 16, 20)
SIGNS = ("@", "(at)", "+", ".", "-", "/", "_", ":", "(", ",")
SPANS = "array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    digits = _digits(found)
    return 13 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def match_patterns(text: str) -> list[tuple[int, int, int]]:
    """All (kind, start, end) that the patterns find, by kind and start; kinds are numbered as in ``KINDS``."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        name = BEFORE_AT.match(text[end:at][::-1])
        domain = DOMAIN.match(text, at + 1)
        if name and domain:
            found.append((0, at - name.end(), domain.end()))
            end = domain.end()
        else:
            end = at + 1
        at = text.find("@", end)
    for number, kind in enumerate(KINDS[1:], 1):
        found += [(number, *m.span()) for m in NUMBERS[kind].finditer(text) if _valid(kind, m.group())]
    return found


@dataclass
class Graph:
    """The nodes of one or more documents; ``label`` is -1 where it is to be found."""

    place: np.ndarray  # text, start, end
    label: np.ndarray
    features: np.ndarray
    links: np.ndarray  # node, node, kind of link


def _features(text: str) -> list[float]:
    digits = sum(c.isdecimal() for c in text)
    letters = any(c.isalpha() for c in text)
    low = text.replace("[", "(").replace("]", ")")
    return [1.0, letters, *(digits >= n for n in DIGIT_STEPS), *(sign in low for sign in SIGNS)]


def _keys(text: str, last_digits: str) -> Iterator[tuple[int, str]]:
    """What a node shares with other mentions of the same data, by kind of link."""
    plain = "".join(c for c in text.casefold() if c.isalnum())
    if len(plain) >= 5:
        yield 1, plain
    if len(last_digits) == TAIL:
        yield 2, last_digits
    name = re.split(r"@|[(\[]at[)\]]", text.casefold(), maxsplit=1)
    if len(name) == 2 and len(name[0]) >= 3:
        yield 3, name[0].lstrip("<(\"'")


def build_graph(texts: list[str], found: list[list[tuple[int, int, int]]]) -> Graph:
    """Nodes and links of ``texts`` with their pattern finds.

    Mentions that share something are linked each to the next one, so that a
    number repeated very often costs no more than its length.
    """
    place, label, features, links = [], [], [], []
    for number, (text, spans) in enumerate(zip(texts, found, strict=True)):
        if not OPEN.search(text):
            continue
        known, nodes, at = sorted((a, b, kind + 1) for kind, a, b in spans), [], 0
        reach = 0
        for word in WORD.finditer(text):
            while at < len(known) and known[at][0] < word.end():
                reach = max(reach, known[at][1])
                nodes.append(known[at])
                at += 1
            if word.start() >= reach and OPEN.search(word.group()):
                nodes.append((*word.span(), -1))
        first, last, digits = len(place), {}, ""
        for i, (a, b, kind) in enumerate(nodes, first):
            if i > first and place[-1][2] <= a and not WORD.search(text, place[-1][2], a):
                links.append((i - 1, i, 0))
            else:
                digits = ""
            # A number may be written as several words.
            digits = (digits + _digits(text[a:b]))[-TAIL:]
            for key in _keys(text[a:b], digits):
                if key in last:
                    links.append((last[key], i, key[0]))
                last[key] = i
            place.append((number, a, b))
            label.append(kind)
            features.append(_features(text[a:b]))
    return Graph(
        np.array(place, np.int64).reshape(-1, 3), np.array(label, np.int64),
        np.array(features, np.float64).reshape(-1, 2 + len(DIGIT_STEPS) + len(SIGNS)), np.array(links, np.int64).reshape(-1, 3),
    )


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class ConsistencyModel:
    """Weights of node features, and for each kind of link how well two labels go together."""

    nodes: np.ndarray
    pairs: np.ndarray

    def infer(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of each node and of each linked pair, by loopy message passing."""
        own = graph.features @ self.nodes
        known = np.flatnonzero(graph.label >= 0)
        own[known] = -30.0
        own[known, graph.label[known]] = 0.0
        a, b, kind = graph.links.T
        count = len(kind)
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        table = np.concatenate([self.pairs[kind], self.pairs[kind].transpose(0, 2, 1)])
        messages = np.zeros((2 * count, LABELS))
        back = np.roll(np.arange(2 * count), count)
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, messages)
            new = _log_sum((belief[source] - messages[back])[:, :, None] + table, axis=1)
            messages = (messages + new - _log_sum(new, axis=1)[:, None]) / 2
        belief = own.copy()
        np.add.at(belief, target, messages)
        single = np.exp(belief - _log_sum(belief, axis=1)[:, None])
        both = (belief[a] - messages[count:])[:, :, None] + table[:count] + (belief[b] - messages[:count])[:, None, :]
        flat = both.reshape(count, LABELS**2)
        return single, np.exp(flat - _log_sum(flat, axis=1)[:, None]).reshape(both.shape)


def alter(kind: int, text: str, random: np.random.Generator) -> str:
    """The same data as someone might write it again, in a form that the patterns don't know."""
    if KINDS[kind] == "email":
        name, domain = text.split("@")
        return [f"{name}(at){domain}", f"{name}[at]{domain}", f"{name}@{domain.split('.')[0]}"][random.integers(3)]
    parts = re.findall(r"[0-9]+", text)
    if KINDS[kind] == "phone":
        whole = random.integers(2) or len(parts) < 3
        short = text[1:] if whole else text[1 + len(parts[0]) :].lstrip(" .-")
        return short if random.integers(2) else [" ", "-", ".", "/", ""][random.integers(5)].join(parts[0 if whole else 1 :])
    if KINDS[kind] == "card":
        digits = "".join(parts)
        parts = [digits[i : i + 4] for i in range(0, len(digits), 4)]
    return "_/,:"[random.integers(4)].join(parts)


def make_examples(mentions: dict[int, list[str]], others: list[str], count: int, random: np.random.Generator) -> tuple[Graph, np.ndarray]:
    """Made-up documents and the right labels of their nodes.

    An altered mention counts as personal data where its document also holds the
    original. Alone it can't be told from an order or part number.
    """
    texts, rights, kinds = [], [], sorted(mentions)

    def pick(values: list[str]) -> str:
        return values[random.integers(len(values))]

    for _ in range(count):
        kind = kinds[random.integers(len(kinds))]
        mention, whole = pick(mentions[kind]), bool(random.integers(2))
        parts = [(alter(kind, mention, random), kind + 1 if whole else 0)]
        parts += [(mention, kind + 1)] * int(whole)
        parts += [(pick(mentions[kinds[random.integers(len(kinds))]]), 0)] * int(random.integers(2))
        parts += [(pick(others), 0) for _ in range(random.integers(4)) if others]
        text, right = "", []
        for i in random.permutation(len(parts)):
            start = len(text)
            text += parts[i][0] + " " + "and " * int(random.integers(2))
            right.append((start, parts[i][1]))
        texts.append(text)
        rights.append(right)
    graph = build_graph(texts, [match_patterns(t) for t in texts])
    label = [max(r for r in rights[text] if r[0] <= start)[1] for text, start, _ in graph.place.tolist()]
    return graph, np.where(graph.label >= 0, graph.label, label)


def train(mentions: dict[int, list[str]], others: list[str], examples: int = EXAMPLES, seed: int = 0) -> ConsistencyModel:
    """Fit all weights to made-up documents by gradient steps on what the messages say."""
    graph, right = make_examples(mentions, others, examples, np.random.default_rng(seed))
    model = ConsistencyModel(np.zeros((graph.features.shape[1], LABELS)), np.zeros((len(LINKS), LABELS, LABELS)))
    hidden, (a, b, kind) = graph.label < 0, graph.links.T
    sure, speed = np.eye(LABELS)[right], [np.zeros_like(w) for w in (model.nodes, model.pairs)]
    mean = [np.zeros_like(w) for w in speed]
    for step in range(1, STEPS + 1):
        single, both = model.infer(graph)
        pairs = np.zeros_like(model.pairs)
        np.add.at(pairs, kind, sure[a][:, :, None] * sure[b][:, None, :] - both)
        slopes = [graph.features[hidden].T @ (sure - single)[hidden] / examples, (pairs + pairs.transpose(0, 2, 1)) / 2 / examples]
        for weights, slope, m, v in zip((model.nodes, model.pairs), slopes, mean, speed, strict=True):
            slope = slope - PENALTY * weights
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            weights += 0.15 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def _list_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pattern finds, and with kind -1 the other words that have a node."""
    for batch in batches:
        rows = set()
        for text in batch.column(0):
            text = text.as_py() or ""
            spans = match_patterns(text)
            graph = build_graph([text], [spans])
            rows |= {(kind - 1 if kind > 0 else -1, text[a:b]) for (_, a, b), kind in zip(graph.place.tolist(), graph.label.tolist(), strict=True) if b - a <= LONGEST_MENTION}
        kinds, texts = zip(*sorted(rows), strict=True) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int64()), pa.array(texts, pa.string())], ["kind", "mention"])


def fit_consistency(docs: DataFrame, sample_docs: int = FIT_DOCS, mentions: int = FIT_MENTIONS) -> ConsistencyModel | None:
    """Learn from about ``sample_docs`` documents (doc_id, text); None if no pattern finds anything there.

    At most ``mentions`` different finds of each kind, and as many other words,
    reach the driver; finds over 100 characters are not learned from.
    """
    share = sample_docs / max(1, docs.count())
    listed = docs.where(hash_share("doc_id", "text", seed=11) < share).select("text").mapInArrow(_list_mentions, "kind long, mention string").distinct()
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("mention"), "mention"))
    rows = store(listed.withColumn("place", place).where(F.col("place") <= mentions), "mentions").toPandas().sort_values(["kind", "place"])
    found = {int(kind): group["mention"].tolist() for kind, group in rows.groupby("kind")}
    others = found.pop(-1, [])
    return train(found, others) if found else None


def _added(graph: Graph, model: ConsistencyModel) -> Iterator[tuple[int, int, int, int]]:
    """Spans (text, kind, start, end) of nodes that the model labels; neighbours of one kind are one span."""
    chance, _ = model.infer(graph)
    label = np.where((graph.label < 0) & (chance.max(axis=1) > 0.5), chance.argmax(axis=1), 0)
    joined = {int(b) for a, b, kind in graph.links if kind == 0 and label[a] == label[b]}
    span = None
    for i in np.flatnonzero(label).tolist():
        text, start, end = graph.place[i].tolist()
        if span and i in joined:
            span[3] = end
            continue
        if span:
            yield tuple(span)
        span = [text, int(label[i]) - 1, start, end]
    if span:
        yield tuple(span)


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    """Leave out marks around a mention."""
    inner = re.search(r"[(+]*\w", text[start:end])
    while end > start and not text[end - 1].isalnum():
        end -= 1
    return start + (inner.start() if inner else 0), end


def find_personal_data(docs: DataFrame, model: ConsistencyModel | None) -> DataFrame:
    """Where each document (doc_id, text) holds personal data.

    Returns one row per input row: doc_id and spans, a list of (kind, start,
    end, by_pattern), by kind in the order of ``KINDS`` and start. Positions
    count characters from 0, the end is exclusive. Pattern finds always stay;
    without a model they are all there is. Finds of different kinds may overlap.
    NULL and empty texts have an empty list. Repeated rows each have their own,
    other columns are ignored, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            found = [match_patterns(text) for text in texts]
            spans = [[(*span, True) for span in own] for own in found]
            if shared.value is not None:
                for text, kind, start, end in _added(build_graph(texts, found), shared.value):
                    spans[text].append((kind, *_trim(texts[text], start, end), False))
            rows = [[{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for k, a, b, p in sorted(own)] for own in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")
