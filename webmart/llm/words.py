"""Hashes of words and word runs for whole Arrow text columns.

The functions work on the UTF-8 bytes of many texts at once, so no Python
object is made for a word. A word is a run of bytes other than the six ASCII
white-space characters; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in runs of about this many bytes; a longer text is a run of its own.
RUN_BYTES = 1 << 20
SHINGLE_WORDS = 5

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
EXACT = np.arange(256, dtype=np.uint64)
LOWER = np.where((EXACT >= 65) & (EXACT <= 90), EXACT + np.uint64(32), EXACT)
BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of consecutive texts; NULL counts as empty."""
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (one entry more than texts).

    ``gaps`` says which bytes stand between words, white space by default.
    """
    solid = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = solid & edge[:-1]
    starts[1:] |= solid[1:] & ~solid[:-1]
    ends = solid & edge[1:]
    ends[:-1] |= solid[:-1] & ~solid[1:]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(way: str, base: int, n: int) -> np.ndarray:
    if len(_powers[way]) < n:
        steps = np.full(1 << int(n - 1).bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[way] = np.cumprod(steps, dtype=np.uint64)
    return _powers[way][:n]


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray = LOWER) -> np.ndarray:
    """A 64-bit hash of each word: its bytes as digits of a number, taken from running sums.

    ``letters`` says what each byte counts as; by default capitals count as small.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((letters[data] + np.uint64(1)) * _power("up", BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", pow(BASE, -1, 1 << 64), len(data) + 1)[starts])


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums of a polynomial whose digits are the values: what any run of them adds is a difference of two sums."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", BASE, len(values)), out=sums[1:])
    return sums


def base_powers(exponents: np.ndarray) -> np.ndarray:
    """What running sums grow by when their values move so many places on."""
    return _power("up", BASE, int(exponents.max(initial=0)) + 1)[exponents]


def hash_runs(sums: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` values, from their running sums; equal runs have equal hashes wherever they stand."""
    count = max(0, len(sums) - n)
    return (sums[n:] - sums[:count]) * _power("down", pow(BASE, -1, 1 << 64), count)


def hash_shingles(hashes: np.ndarray, first_word: np.ndarray, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``n`` words within a text, and for each text the index of its first run.

    A text of fewer words has one run, all its words; a text without words has none.
    """
    counts = np.diff(first_word)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first_run = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first_run[-1]) + np.repeat(first_word[:-1] - first_run[:-1], runs)
    last = np.repeat(first_word[1:], runs)
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        inside = at + k < last
        word = hashes[np.where(inside, at + k, 0)] if len(at) else total
        total = np.where(inside, total * np.uint64(BASE) + word, total)
    return mix(total), first_run


def shingle_sets(column: pa.Array, n: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_runs(column):
        starts, ends, first_word = find_words(data, offsets)
        hashes, first_run = hash_shingles(hash_words(data, starts, ends), first_word, n)
        for a, b in zip(first_run[:-1], first_run[1:], strict=True):
            yield np.unique(hashes[a:b])
