"""Periodic runs: stretches of words that repeat with one period, caught by dyadic blocks while the text goes on.

A *square* is a block of words twice in a row. For every power of two a text is cut into blocks of that many words. A
completed block is a catcher: it watches the words appended after it, and each new suffix of the block's length is
compared with it. Equal words at distance ``p`` are the start of a square of period ``p`` if the words around them
repeat at that distance too. Blocks of ``w`` words watch distances above ``2 w`` and up to ``4 w``, so every square has
a block that catches it, and a text of ``n`` words costs ``n log n`` comparisons whatever it repeats. Squares that
overlap and share their period merge into one run.

The catchers of one size advance together, over all texts of a chunk at once. Words and blocks compare as remainders of
two primes; the runs that are found are then checked word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.llm import textscan

_PRIMES = (np.uint64(2**31 - 1), np.uint64(2**31 - 19))
_BASES = (1_103_515_245, 1_664_525_013)
RUN = "struct<start:long,length:long,period:long>"


class Blocks:
    """Compares blocks of words anywhere in a sequence by their remainders modulo two primes.

    Unlike sums that wrap at a power of two, these tell structured sequences of few words apart.
    """

    def __init__(self, keys: np.ndarray):
        self.sums, self.inverses = [], []
        for prime, base in zip(_PRIMES, _BASES):
            sums = np.zeros(len(keys) + 1, np.uint64)
            np.cumsum(keys % prime * _powers(base, len(keys), prime) % prime, out=sums[1:])
            self.sums.append(sums % prime)
            self.inverses.append(_powers(pow(base, -1, int(prime)), len(keys) + 1, prime))

    def names(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """One number for each block from ``start`` up to ``end``; equal blocks have equal numbers."""
        parts = [(sums[end] + prime - sums[start]) % prime * inverse[start] % prime
                 for sums, inverse, prime in zip(self.sums, self.inverses, _PRIMES)]
        return parts[0] << np.uint64(32) | parts[1]

    def matching(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words from ``a`` on (or before ``a``) equal those from ``b`` on (before ``b``), up to ``most``."""
        found, step = np.zeros(len(a), np.int64), 1 << int(most.max(initial=0)).bit_length()
        while step:
            longer = np.flatnonzero(found + step <= most)
            size = found[longer] + step
            low = (lambda at: (at[longer] - size, at[longer])) if backwards else (lambda at: (at[longer], at[longer] + size))
            found[longer[self.names(*low(a)) == self.names(*low(b))]] += step
            step >>= 1
        return found


def _powers(base: int, n: int, prime: np.uint64) -> np.ndarray:
    """``base`` to the power of 0, 1, ... ``n - 1``, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate((out, out * np.uint64(pow(base, len(out), int(prime))) % prime))
    return out[:n]


def _caught(blocks: Blocks, n: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``width`` words and the distances at which they come again, from ``2 * width + 1`` to ``4 * width``.

    The smallest blocks watch every distance from 1 on.
    """
    first = 1 if width == 1 else 2 * width + 1
    names = blocks.names(slice(0, n - width + 1), slice(width, n + 1))
    reach = 4 * width - first + 1
    padded = np.concatenate((names, np.full(4 * width, np.iinfo(np.uint64).max)))
    suffixes = np.lib.stride_tricks.sliding_window_view(padded[first:], reach)[: len(names): width]
    block, step = np.nonzero(suffixes == names[::width, None])
    return block * width, step + first


def runs_of(keys: np.ndarray, first: np.ndarray, exponent: int, least_length: int) -> tuple[np.ndarray, ...]:
    """Runs in the texts whose words are ``keys[first[t]:first[t + 1]]``: text, start, length and period, in order.

    ``keys`` are equal for equal words. A run is as long as it can be and has its smallest period; it counts if it is
    at least ``exponent`` (2 or more) periods and ``least_length`` words long. Starts are numbered within ``keys``.
    """
    text, n = np.repeat(np.arange(len(first) - 1), np.diff(first)), len(keys)
    low, high = first[text], first[text + 1]
    longest = int(np.diff(first).max(initial=0))
    blocks, width = Blocks(keys), 1
    starts, ends, periods = (np.zeros(0, np.int64) for _ in range(3))
    while exponent * (1 if width == 1 else 2 * width + 1) <= longest:
        at, period = _caught(blocks, n, width)
        inside = at + period + width <= high[at]
        # Within a run of a divisor of the period nothing new can be found.
        if len(starts):
            order = np.argsort(starts, kind="stable")
            reach = np.full(n, -1, np.int64)
            np.maximum.at(reach, starts, ends * len(starts) + np.arange(len(starts)))
            reach = np.maximum.accumulate(reach)[at]
            run = reach % len(order)
            inside &= (reach < 0) | (reach // len(order) < at + period + width) | (period % periods[run] != 0)
        at, period = at[inside], period[inside]
        begin = at - blocks.matching(at, at + period, at - low[at], backwards=True)
        end = at + period + blocks.matching(at, at + period, high[at] - at - period)
        long = end - begin >= np.maximum(exponent * period, least_length)
        starts, ends, periods = (np.concatenate(x) for x in ((starts, begin[long]), (ends, end[long]), (periods, period[long])))
        # Squares of one run merge: it is found once for each of its blocks, and again at multiples of its period.
        order = np.lexsort((periods, ends, starts))
        starts, ends, periods = starts[order], ends[order], periods[order]
        new = np.append(True, (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1]))[: len(starts)]
        starts, ends, periods = starts[new], ends[new], periods[new]
        width *= 2
    order = np.lexsort((periods, starts))
    starts, ends, periods = starts[order], ends[order], periods[order]
    for a, b, p in zip(starts.tolist(), ends.tolist(), periods.tolist()):
        if not np.array_equal(keys[a: b - p], keys[a + p: b]):
            raise ArithmeticError("two different blocks of words have equal remainders")
    return text[starts], starts, ends - starts, periods


def periodic_runs(docs: DataFrame, exponent: int = 4, least_length: int = 6,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of every text, and the text without their repetitions.

    Words end at ASCII white space and are numbered from 0. Returns per row: the id, ``n_words``, ``runs`` (an array of
    start, length and period, by start and then period) and ``collapsed``: the words joined by one space, without those
    that a run contains after its first period. Nothing is cut or capped. A null or empty text has no words, no runs
    and an empty ``collapsed``. Repeated rows and null ids are judged each; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textscan.chunks(batch["text"]):
                words = textscan.words(texts)
                text, start, length, period = runs_of(words.key, words.first, exponent, least_length)
                own = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.first[text], length, period)],
                                                  ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(texts.lo, len(texts)), pa.array(words.per_text), pa.ListArray.from_arrays(own, runs),
                     _without(texts, words, start + period, start + length)], ["id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(scan, f"id {dict(rows.dtypes)['id']}, n_words long, runs array<{RUN}>, collapsed string")
            .withColumnRenamed("id", id_col))


def _without(texts: textscan.Texts, words: textscan.Words, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Each text's words joined by one space, without those in the given ranges."""
    edge = np.zeros(len(words.key) + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, end, -1)
    kept = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
    size = words.end[kept] - words.start[kept] + 1  # with the space after the word
    place = np.concatenate(([0], np.cumsum(size)))
    out = np.full(place[-1], 0x20, np.uint8)
    # Bytes of kept words move left; a space follows each word but the last of its text.
    source = np.repeat(words.start[kept] - place[:-1], size) + np.arange(place[-1])
    inside = np.ones(place[-1], bool)
    inside[place[1:] - 1] = False
    out[inside] = texts.data[source[inside]]
    first = np.searchsorted(kept, words.first)
    last = place[first[1:][np.diff(first) > 0]] - 1
    offsets = place[first] - np.concatenate(([0], np.cumsum(np.diff(first) > 0)))
    out = np.delete(out, last)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out))


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, exactly compared; of equal ones the first in the list. Null for no runs."""
    more = lambda r, best: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    return F.aggregate(runs, F.lit(None).cast(RUN), lambda best, r: F.when(more(r, best), r).otherwise(best))
