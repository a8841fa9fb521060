"""Find passages of benchmark items in documents by Wu-Manber search over words.

Patterns are all runs of ``window`` consecutive words of an item. The search looks at the last two words of the
window that ends at a text position: a shift table tells how far the window can move before those words could
line up with any pattern, so most positions are never looked at. Where the shift is zero, the pair of words
selects the patterns that end in it, the whole window's key selects among those, and comparing the words
themselves confirms the occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.llm import textscan

#: Benchmark characters searched for in one pass; a larger benchmark takes several passes.
PASS_CHARS = 4_000_000
#: Text positions that one lane of the vectorised search covers.
LANE = 512
TABLE_BITS = 20


def _item_words(texts: list[str]) -> tuple[textscan.Texts, textscan.Words]:
    column = pa.array(texts, pa.large_string())
    (chunk,) = textscan.chunks(column, 1 << 62) if texts else (None,)
    return chunk, textscan.words(chunk, textscan.PLAIN_WORD, fold_case=True)


def _pair_keys(keys: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Key of the last two words (the only word, in one-word patterns) of the window ending at each position."""
    return textscan.mix(keys[end] if size == 1 else keys[end - 1] * np.uint64(31) + keys[end])


def _window_keys(keys: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    out = keys[end - size + 1].copy()
    for j in range(size - 2, -1, -1):
        out = out * np.uint64(0x100000001B3) + keys[end - j]
    return textscan.mix(out)


class Patterns:
    """Search tables for the windows of ``size`` words among ``items`` (each a list of words)."""

    def __init__(self, size: int, owners: list[int], items: list[list[bytes]], keys: list[np.ndarray]):
        self.size, self.items = size, items
        flat = np.concatenate(keys)
        lengths = np.array([len(k) for k in keys])
        starts = np.cumsum(lengths) - lengths
        ends = np.concatenate([np.arange(s + size - 1, s + n) for s, n in zip(starts, lengths)])
        item = np.repeat(np.arange(len(keys)), lengths - size + 1)
        whole = _window_keys(flat, ends, size)
        order = np.argsort(whole, kind="stable")
        self.whole, self.owner = whole[order], np.array(owners)[item[order]]
        self.at = [(int(i), int(e)) for i, e in zip(item[order], (ends - starts[item] - size + 1)[order])]
        self.suffix = np.sort(_pair_keys(flat, ends, size))
        self.farthest = max(size - 1, 1)
        self.shift = np.full(1 << TABLE_BITS, self.farthest, np.int64)
        for back in range(self.farthest - 1, -1, -1):
            # A pair that stands ``back`` words before a pattern's end allows a move of ``back`` words only.
            pair = _pair_keys(flat, ends - back, size)
            self.shift[pair >> np.uint64(64 - TABLE_BITS)] = back

    def candidates(self, found: textscan.Words) -> np.ndarray:
        """Word positions at which a pattern's key ends."""
        count = found.per_text
        windows = np.maximum(count - self.size + 1, 0)
        lanes = -(-windows // LANE)
        text = np.repeat(np.arange(len(count)), lanes)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        position = found.first[text] + self.size - 1 + nth * LANE
        stop = np.minimum(position + LANE, found.first[text + 1])
        hits = []
        while len(position):
            pair = _pair_keys(found.key, position, self.size)
            move = self.shift[pair >> np.uint64(64 - TABLE_BITS)]
            zero = move == 0
            end, pair = position[zero], pair[zero]
            slot = np.minimum(np.searchsorted(self.suffix, pair), len(self.suffix) - 1)
            hits.append(end[self.suffix[slot] == pair])
            position = position + np.maximum(move, 1)
            inside = position < stop
            position, stop = position[inside], stop[inside]
        ends = np.sort(np.concatenate(hits)) if hits else np.zeros(0, np.int64)
        if not len(ends):
            return ends
        whole = _window_keys(found.key, ends, self.size)
        slot = np.minimum(np.searchsorted(self.whole, whole), len(self.whole) - 1)
        return ends[self.whole[slot] == whole]

    def occurrences(self, texts: textscan.Texts, found: textscan.Words) -> Iterator[tuple[int, set[int]]]:
        """Confirmed occurrences: the position of the last word, and the items that hold the window."""
        ends = self.candidates(found)
        if not len(ends):
            return
        keys = _window_keys(found.key, ends, self.size)
        left, right = np.searchsorted(self.whole, keys), np.searchsorted(self.whole, keys, "right")
        for end, lo, hi in zip(ends.tolist(), left.tolist(), right.tolist()):
            run = [texts.data[found.start[w]: found.end[w]].tobytes().lower() for w in range(end - self.size + 1, end + 1)]
            owners = {int(self.owner[k]) for k in range(lo, hi)
                      if self.items[self.at[k][0]][self.at[k][1]: self.at[k][1] + self.size] == run}
            if owners:
                yield end, owners


def search_tables(texts: list[str], window: int) -> list[Patterns]:
    """One set of tables per pattern length: ``window`` words, and the length of each shorter item."""
    if not texts:
        return []
    chunk, found = _item_words(texts)
    groups = defaultdict(lambda: ([], [], []))
    for k, (lo, hi) in enumerate(zip(found.first[:-1], found.first[1:])):
        if hi > lo:
            owners, items, keys = groups[min(window, int(hi - lo))]
            owners.append(k)
            items.append([chunk.data[found.start[w]: found.end[w]].tobytes().lower() for w in range(lo, hi)])
            keys.append(found.key[lo:hi])
    return [Patterns(size, *group) for size, group in sorted(groups.items())]


def _hits(docs: DataFrame, tables: list[Patterns], names: list[str | None], first_pass: bool) -> DataFrame:
    """Per row: word count (in the first pass), runs of hit words and the items found."""
    shipped = docs.sparkSession.sparkContext.broadcast((tables, names))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, names = shipped.value
        for batch in batches:
            for texts in textscan.chunks(batch["text"]):
                found = textscan.words(texts, textscan.PLAIN_WORD, fold_case=True)
                runs, items = [[] for _ in range(len(texts))], [set() for _ in range(len(texts))]
                for table in tables:
                    for end, owners in table.occurrences(texts, found):
                        text = int(np.searchsorted(found.first, end, "right")) - 1
                        low, high = int(end - table.size + 1 - found.first[text]), int(end + 1 - found.first[text])
                        if runs[text] and runs[text][-1]["start"] <= low <= runs[text][-1]["end"]:
                            runs[text][-1]["end"] = max(high, runs[text][-1]["end"])
                        else:
                            runs[text].append({"start": low, "end": high})
                        items[text].update(names[o] for o in owners if names[o] is not None)
                count = found.per_text if first_pass else np.zeros(len(texts), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(texts.lo, len(texts)), pa.array(count),
                     pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array([sorted(i) for i in items], pa.list_(pa.string()))], ["id", "n_words", "runs", "items"])

    return docs.mapInArrow(scan, "id long, n_words long, runs array<struct<start: long, end: long>>, items array<string>")


def _covered(runs: Column) -> Column:
    """Positions covered by at least one of the runs."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(F.array_sort(runs), start, lambda acc, run: F.struct(
        (acc.n + F.greatest(run.end - F.greatest(run.start, acc.reach), F.lit(0))).alias("n"),
        F.greatest(acc.reach, run.end).alias("reach"))).n


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Which words of each document stand inside a run of ``window`` words that a benchmark item also holds.

    Words are runs of ASCII letters and digits and of all non-ASCII characters, with A-Z read as a-z. An item of
    fewer words than the window is one run; an item without words has none. Returns per document: the id,
    ``n_words``, ``n_hit`` (words inside a found run), ``items`` (ids of the items found, sorted as strings) and
    ``contaminated``. A null or empty text has no words. Rows that share an id are reported together, with their
    words added up. Items that share an id count as one; an item without an id contaminates but is not listed.

    The benchmark is searched for in passes of ``PASS_CHARS`` characters, each broadcast by itself, so its size
    is bounded in memory but not in total.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).where("text is not null")
    passes = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS))
    part = F.pmod(F.xxhash64("id", "text"), F.lit(passes))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = []
    for k in range(passes):
        rows = items.where(part == k).collect()
        found.append(_hits(texts, search_tables([r.text for r in rows], window), [r.id for r in rows], k == 0))
    merged = reduce(DataFrame.union, found).groupBy("id").agg(
        F.sum("n_words").alias("n_words"), F.flatten(F.collect_list("runs")).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return merged.select(F.col("id").alias(id_col), "n_words", _covered(F.col("runs")).alias("n_hit"), "items",
                         (F.size("runs") > 0).alias("contaminated"))
