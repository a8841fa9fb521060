"""Statistics of whole texts for quality rules and classifiers, computed for many texts at once."""

from __future__ import annotations

import numpy as np

from stationlab.llm import textscan

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(0x41, 0x5B))
_DIGIT = np.isin(np.arange(256), range(0x30, 0x3A))
_WIDE = np.arange(256) >= 0xC0  # first bytes of non-ASCII characters
_STOP = np.isin(np.arange(256), list(b".,;:!?"))
#: Words of a window whose repetition within a text counts as repeated words.
REPEAT_WINDOW = 8


def _count(texts: textscan.Texts, mask: np.ndarray) -> np.ndarray:
    """How many bytes of each text are in ``mask``."""
    total = np.concatenate(([0], np.cumsum(mask)))
    return np.diff(total[texts.starts])


def _repeated_words(found: textscan.Words) -> np.ndarray:
    """Words of each text inside a window of words that occurs at least twice in that text."""
    keys, at, first = textscan.windows(found, REPEAT_WINDOW)
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    marked = (text << textscan.KEY_BITS) | (keys >> np.uint64(16))
    ordered = np.sort(marked)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(first) - 1, np.int64)
    at = at[twice[np.minimum(np.searchsorted(twice, marked), len(twice) - 1)] == marked]
    edge = np.zeros(len(found.key) + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + REPEAT_WINDOW, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(edge[:-1]) > 0)))
    return np.diff(covered[found.first])


def statistics(texts: textscan.Texts) -> dict[str, np.ndarray]:
    """Counts per text; words are runs of anything but ASCII white space.

    ``word_chars``: characters in words; ``n_symbols``: characters among ``#*$%&|<>``; ``n_dup_lines``: lines with
    a word that equal an earlier line; ``n_repeat_words``: words inside an 8-word window found twice or more.
    """
    data = texts.data
    found = textscan.words(texts)
    head = (data & 0xC0) != 0x80  # first byte of a character
    start, end = textscan.spans(texts, data != 0x0A)
    worded = np.concatenate(([0], np.cumsum(textscan.SPACED_WORD[data])))
    filled = worded[end] > worded[start]
    start, end = start[filled], end[filled]
    lines = np.searchsorted(start, texts.starts)
    keys = textscan.range_keys(texts, start, end)
    again = np.zeros(len(found.key), bool)
    again[1:] = found.key[1:] == found.key[:-1]
    again[found.first[:-1][found.per_text > 0]] = False
    stutter = np.concatenate(([0], np.cumsum(again)))
    distinct_words = np.diff(textscan.distinct(found.key, found.first)[1])
    return {
        "n_words": found.per_text,
        "word_chars": _count(texts, head & textscan.SPACED_WORD[data]),
        "n_symbols": _count(texts, _SYMBOL[data]),
        "n_dup_lines": np.diff(lines) - np.diff(textscan.distinct(keys, lines)[1]),
        "n_repeat_words": _repeated_words(found),
        "n_lines": np.diff(lines),
        "n_stutter": np.diff(stutter[found.first]),  # words equal to the one before
        "n_distinct_words": distinct_words,
        "n_upper": _count(texts, _UPPER[data]),
        "n_digits": _count(texts, _DIGIT[data]),
        "n_wide": _count(texts, _WIDE[data]),
        "n_stops": _count(texts, _STOP[data]),
    }
