"""Numpy kernels over the bytes of many texts at once: words, word windows and shingle sets as 64-bit keys.

A *chunk* is a run of whole texts of about half a megabyte (one longer text is a chunk of its own), so memory stays
bounded by the longest text and no text is ever cut. Missing texts read as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1 << 14
# Shingle keys keep 48 hash bits; the 16 bits above them number the text within its chunk, so that one sort
# of a whole chunk yields every text's distinct shingles.
KEY_BITS = np.uint64(48)

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTES = np.arange(256)
#: Bytes of words that end at ASCII white space.
SPACED_WORD = ~_SPACE
#: Bytes of words made of ASCII letters, digits and every non-ASCII character.
PLAIN_WORD = (_BYTES >= 0x80) | np.isin(_BYTES, [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])

_rng = np.random.default_rng(20)
_EXACT = _rng.integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[0x41:0x5B] = _EXACT[0x61:0x7B]  # A-Z hash as a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse (modulo 2^64), at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES * 2)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit key."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Texts:
    """A chunk: rows ``lo`` to ``hi`` of a batch, their bytes end to end, and where each text starts."""

    lo: int
    hi: int
    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return self.hi - self.lo


def chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Split a string column into chunks of whole texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    if n == 0:
        return
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset: column.offset + n + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = int(np.searchsorted(starts, starts[lo] + chunk_bytes, "right")) - 1
        hi = min(max(hi, lo + 1), lo + CHUNK_ROWS, n)
        yield Texts(lo, hi, body[starts[lo]: starts[hi]], starts[lo: hi + 1] - starts[lo])
        lo = hi


@dataclass
class Words:
    """Words of a chunk in order: byte range and key of each, and where each text's words start."""

    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    first: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)


def spans(texts: Texts, inside: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every longest run of bytes for which ``inside`` holds; runs end at texts and at ``cuts``."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[texts.starts] = True
    if cuts is not None:
        edge[cuts] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def range_keys(texts: Texts, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit key of each byte range; equal bytes give equal keys wherever they stand."""
    power, inverse = _power_tables(len(texts.data) + 1)
    sums = np.zeros(len(texts.data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[texts.data] * power[: len(texts.data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def words(texts: Texts, word_bytes: np.ndarray = SPACED_WORD, fold_case: bool = False) -> Words:
    """The words of a chunk: longest runs of ``word_bytes``. ``fold_case`` reads A-Z as a-z."""
    start, end = spans(texts, word_bytes[texts.data])
    return Words(start, end, range_keys(texts, start, end, fold_case), np.searchsorted(start, texts.starts))


def windows(found: Words, size: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all runs of ``size`` words within a text, the first word of each, and where each text's runs start.

    With ``whole_if_short`` a text of fewer words (but not none) has one run, its whole sequence.
    """
    n, count = len(found.key), found.per_text
    keys = np.zeros(n, np.uint64)
    if n >= size:
        run = found.key[: n - size + 1].copy()
        for j in range(1, size):
            run = run * _BASE + found.key[j: n - size + 1 + j]
        keys[: n - size + 1] = run
    valid = np.arange(n) <= np.repeat(found.first[1:] - size, count)
    runs = np.maximum(count - size + 1, 0)
    if whole_if_short and len(short := np.flatnonzero((count > 0) & (count < size))):
        at, last = found.first[short], found.first[short + 1]
        run = found.key[at]
        for j in range(1, size):
            run = run * _BASE + np.where(at + j < last, found.key[np.minimum(at + j, n - 1)], np.uint64(0))
        keys[at] = run
        valid[at] = True
        runs[short] = 1
    at = np.flatnonzero(valid)
    return mix(keys[at]), at, np.concatenate(([0], np.cumsum(runs)))


def distinct(keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct keys, sorted, cut to 48 bits and marked with the text's number; and their starts."""
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    marked = np.sort((text << KEY_BITS) | (keys >> np.uint64(16)))
    if len(marked):
        marked = marked[np.concatenate(([True], marked[1:] != marked[:-1]))]
    return marked, np.searchsorted(marked, np.arange(len(first), dtype=np.uint64) << KEY_BITS)


def per_text(op: np.ufunc, values: np.ndarray, first: np.ndarray, empty=0) -> np.ndarray:
    """``op.reduceat`` over each text's values; ``empty`` for texts without any."""
    out = np.full(len(first) - 1, empty, values.dtype)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        out[filled] = op.reduceat(values, first[filled])
    return out


def word_shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` case-folded words of each text (a shorter text's whole sequence counts as one)."""
    keys, _, first = windows(words(texts, SPACED_WORD, fold_case=True), size, whole_if_short=True)
    return distinct(keys, first)


def sequence_keys(keys: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit key of each run of words, ``begin`` up to ``end``; equal sequences give equal keys anywhere."""
    power, inverse = _power_tables(len(keys) + 1)
    sums = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(keys * power[: len(keys)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))
