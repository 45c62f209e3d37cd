"""Dense features of whole texts: rates of letters, marks and repeated words."""

from __future__ import annotations

import numpy as np

from webmart.llm.words import find_words, hash_words

_BYTES = np.arange(256)
CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
# The second bytes of characters don't count as letters of their own.
LETTER = CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 192)
SENTENCE_MARK = np.isin(_BYTES, list(b".,;:!?'\"()-"))
SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~LETTER & ~DIGIT & ~SENTENCE_MARK
LINE_BREAK = _BYTES == 10
NOT_WORD = ~(LETTER | (_BYTES >= 128))


def fold_capitals(data: np.ndarray) -> np.ndarray:
    """Small letters for the capitals À to Þ; A to Z are folded where words are hashed."""
    data = data.copy()
    data[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)] += 0x20
    return data


def sum_by_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a value for each byte or word, by text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.float64)])[offsets])


def letter_rates(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Capitals by letters, then digits, sentence marks and symbols by visible characters, for each text."""
    letters = np.maximum(sum_by_text(LETTER[data], offsets), 1)
    visible = np.maximum(sum_by_text((data > 32) & ~((data >= 128) & (data < 192)), offsets), 1)
    others = [sum_by_text(kind[data], offsets) / visible for kind in (DIGIT, SENTENCE_MARK, SYMBOL)]
    return np.stack([sum_by_text(CAPITAL[data], offsets) / letters, *others], axis=1)


def word_shape(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Word count (log), mean word length, share of distinct words, and shares of words equal to the last or the one before."""
    folded = fold_capitals(data)
    starts, ends, first = find_words(folded, offsets)
    hashes, counts = hash_words(folded, starts, ends), np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, text))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[1:] != text[:-1])
    some = np.maximum(counts, 1)
    columns = [np.log1p(counts), sum_by_text(ends - starts, first) / some, sum_by_text(new, first) / some]
    for step in (1, 2):
        same = np.zeros(len(hashes), bool)
        same[step:] = (hashes[step:] == hashes[:-step]) & (text[step:] == text[:-step])
        columns.append(sum_by_text(same, first) / some)
    return np.stack(columns, axis=1)
