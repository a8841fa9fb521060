"""Remove passages that an earlier document already holds: digests of normalised runs of units, grouped globally.

Units are lines, cut further at sentence ends because passages are often joined into longer lines. Where ``WINDOW``
words in a row hold no sentence end, the one with the smallest key ends a unit, so that text without punctuation is
cut alike wherever it stands, and any passage of 49 words or more is seen. A single unit may be a common phrase; what
is compared is the shortest run of whole units, from each unit on and up to each unit, of at least ``least_words``
words. In scripts written without spaces every character is cut as a word, and counts as a part of one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm import textscan
from stationlab.llm.joins import with_lists
from stationlab.operators.common import checkpointed

WINDOW = 8
_ENDS = np.isin(np.arange(256), list(b".!?"))
_WIDE_ENDS = [int.from_bytes(c.encode(), "big") for c in "。！？"]
#: What a word, a Chinese or Japanese character, and a Thai, Lao, Khmer or Burmese one count.
WORD, IDEOGRAPH, LETTER = 8, 4, 2


def _words(texts: textscan.Texts) -> tuple[textscan.Words, np.ndarray, np.ndarray]:
    """Words and characters of scripts without spaces: what each counts, and whether it ends a sentence."""
    data, following = texts.data, np.append(texts.data[1:], np.uint8(0))
    between = lambda low, high: (following >= low) & (following <= high)
    count = np.full(len(data), WORD, np.int64)
    if len(data) and data.max() >= 0xE0:
        count[((data == 0xE0) & between(0xB8, 0xBB)) | ((data == 0xE1) & (between(0x80, 0x82) | between(0x9E, 0x9F)))] = LETTER
        count[((data >= 0xE3) & (data <= 0xE9)) | ((data == 0xEF) & (between(0xA4, 0xAB) | between(0xBC, 0xBE)))
              | ((data == 0xF0) & between(0xA0, 0xB3))] = IDEOGRAPH
    at = np.flatnonzero(count < WORD)
    start, end = textscan.spans(texts, textscan.SPACED_WORD[data], np.concatenate((at, at + np.where(data[at] == 0xF0, 4, 3))))
    found = textscan.Words(start, end, textscan.range_keys(texts, start, end, fold_case=True), np.searchsorted(start, texts.starts))
    closing = _ENDS[data[end - 1]]
    wide = np.flatnonzero((count[start] == IDEOGRAPH) & (end - start == 3))
    code = data[start[wide, None] + np.arange(3)].astype(np.int64) @ np.array([1 << 16, 1 << 8, 1])
    closing[wide] = np.isin(code, _WIDE_ENDS)
    return found, count[start], closing


def _least_of_window(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each key is the smallest in some run of ``WINDOW`` keys of one text."""
    if len(keys) < WINDOW:
        return np.zeros(len(keys), bool)
    least = np.lib.stride_tricks.sliding_window_view(keys, WINDOW).min(1)
    least[text[:len(least)] != text[WINDOW - 1:]] = 0
    around = np.pad(least, WINDOW - 1)
    return np.lib.stride_tricks.sliding_window_view(around, WINDOW).max(1) == keys


def _unit_runs(texts: textscan.Texts, least_words: int) -> tuple[np.ndarray, ...]:
    """Runs of units: digest, text, first word and the word after the last; and the chunk's words."""
    found, count, closing = _words(texts)
    n = len(found.key)
    if not n:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none, found
    breaks = np.concatenate(([0], np.cumsum(texts.data == 0x0A)))[found.start]
    last = np.append(breaks[1:] != breaks[:-1], True) | closing
    last |= _least_of_window(np.where(closing, np.uint64(0), found.key), np.repeat(np.arange(len(texts)), found.per_text))
    last[found.first[1:][found.per_text > 0] - 1] = True
    ends = np.flatnonzero(last) + 1
    starts = np.concatenate(([0], ends[:-1]))
    text = np.searchsorted(found.first, starts, "right") - 1
    low, high = found.first[text], found.first[text + 1]
    so_far, least = np.concatenate(([0], np.cumsum(count))), WORD * least_words
    onward = np.minimum(np.searchsorted(so_far[ends], so_far[starts] + least), len(ends) - 1)
    back = np.searchsorted(so_far[starts], so_far[ends] - least, "right") - 1
    onward_ok = (ends[onward] <= high) & (so_far[ends[onward]] - so_far[starts] >= least)
    back_ok = (back >= 0) & (starts[np.maximum(back, 0)] >= low)
    begin = np.concatenate((starts[onward_ok], starts[back[back_ok]]))
    end = np.concatenate((ends[onward][onward_ok], ends[back_ok]))
    both = np.sort(begin * (n + 1) + end)
    both = both[np.append(True, both[1:] != both[:-1])[: len(both)]]
    begin, end = both // (n + 1), both % (n + 1)
    return textscan.sequence_keys(found.key, begin, end), np.searchsorted(found.first, begin, "right") - 1, begin, end, found


class Earliest:
    """The earliest place of each run that a task has seen, in a table of fixed size.

    A passage that a third of all documents hold is then compared once or twice a task, not once a document.
    """

    BITS = 18

    def __init__(self):
        self.digests = np.zeros(1 << self.BITS, np.uint64)
        self.ids, self.starts = np.zeros(1 << self.BITS, np.int64), np.zeros(1 << self.BITS, np.int32)

    def repeats(self, digest: np.ndarray, ids: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Which runs surely repeat an earlier one (of a smaller id, or the same id and a smaller start)."""
        order = np.lexsort((start, ids, digest))
        digest, ids, start = digest[order], ids[order], start[order]
        first = np.flatnonzero(np.append(True, digest[1:] != digest[:-1])[: len(digest)])
        group = np.repeat(first, np.diff(np.append(first, len(digest))))
        slot = (digest[first] >> np.uint64(64 - self.BITS)).astype(np.int64)
        known = self.digests[slot] == digest[first]
        earlier = known & ((self.ids[slot] < ids[first]) | ((self.ids[slot] == ids[first]) & (self.starts[slot] < start[first])))
        copy = (ids != ids[group]) | (start != start[group])
        copy[first] = earlier
        copy |= np.repeat(earlier, np.diff(np.append(first, len(digest))))
        keep, slot = first[~earlier], slot[~earlier]
        self.digests[slot], self.ids[slot], self.starts[slot] = digest[keep], ids[keep], start[keep]
        out = np.empty(len(order), bool)
        out[order] = copy
        return out


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs but the earliest of each key; they come in the order of key, id and start."""
    key_before = id_before = start_before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, ids, start = (batch[c].to_numpy() for c in ("key", "id", "start"))
        begins = np.append(key[0] != key_before, key[1:] != key[:-1])
        first = np.maximum.accumulate(np.where(begins, np.arange(len(key)), -1))
        keeper = np.where(first < 0, id_before or 0, ids[np.maximum(first, 0)])
        kept_at = np.where(first < 0, start_before or 0, start[np.maximum(first, 0)])
        key_before, id_before, start_before = key[-1], keeper[-1], kept_at[-1]
        gone = (ids != keeper) | (start != kept_at) | batch["copy"].to_numpy(zero_copy_only=False)
        yield batch.select(["id", "start", "end"]).filter(pa.array(gone))


def repeated_passages(docs: DataFrame, least_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages that repeat an earlier one: ``id`` and ``removed``, a list of character ranges (start, end).

    Words compare with A-Z read as a-z and white space ignored. A run of units stays in the document of the
    smallest id that holds it, and there in its first place; everywhere else its range is listed. Ranges of a
    document are sorted and do not overlap. Two Chinese or Japanese characters count as a word, and four Thai, Lao,
    Khmer or Burmese ones.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest = Earliest()
        for batch in batches:
            for chunk in textscan.chunks(batch["text"]):
                digest, text, begin, end, found = _unit_runs(chunk, least_words)
                heads = np.concatenate(([0], np.cumsum((chunk.data & 0xC0) != 0x80)))
                base = heads[chunk.starts[text]]
                ids = np.asarray(batch["id"].slice(chunk.lo, len(chunk)))[text]
                start, stop = (heads[found.start[begin]] - base).astype(np.int32), (heads[found.end[end - 1]] - base).astype(np.int32)
                copy = earliest.repeats(digest, ids, start)
                # A run that repeats an earlier one of this task needs no comparison and goes anywhere.
                key = np.where(copy, textscan.mix(ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start.astype(np.uint64)), digest)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key.view(np.int64), ids, start, stop, copy)],
                                                 ["key", "id", "start", "end", "copy"])

    runs = texts.mapInArrow(scan, "key long, id long, start int, end int, copy boolean")
    copies = (runs.repartition("key").sortWithinPartitions("key", "id", "start").mapInArrow(_copies, "id long, start int, end int")
              .select("id", F.struct("start", "end").alias("range")))
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    merged = F.aggregate(F.array_sort(F.collect_set("range")), nothing, lambda acc, r: F.when(
        (F.size(acc) > 0) & (r.start <= F.element_at(acc, -1).end + 1),
        F.concat(F.slice(acc, 1, F.size(acc) - 1),
                 F.array(F.struct(F.element_at(acc, -1).start.alias("start"), F.greatest(F.element_at(acc, -1).end, r.end).alias("end"))))
    ).otherwise(F.concat(acc, F.array(r))))
    return copies.groupBy("id").agg(merged.alias("removed"))


def dedup_passages(docs: DataFrame, least_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated passages, plus ``removed``: their character ranges in the original text.

    What remains of a text keeps its order and its own white space; the ranges lead back to original offsets. All
    rows and other columns stay, also rows that lost their whole text; only a column that is itself called ``removed`` is
    replaced. A null text stays null; rows with a null id keep their text.
    """
    joined = with_lists(docs, checkpointed(repeated_passages(docs, least_words, id_col, text_col)), id_col)
    at = joined.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ranges = batch.column(at).to_pylist(), batch.column(batch.num_columns - 1)
            lists = ranges.to_pylist()
            for row, gone in enumerate(lists):
                if gone and texts[row] is not None:
                    parts, place = [], 0
                    for r in gone:
                        parts.append(texts[row][place: r["start"]])
                        place = r["end"]
                    texts[row] = "".join([*parts, texts[row][place:]])
            arrays = list(batch.columns)
            arrays[at] = pa.array(texts, batch.column(at).type)
            arrays[-1] = pa.array([g or [] for g in lists], ranges.type)
            yield pa.RecordBatch.from_arrays(arrays, names=batch.schema.names)

    return joined.mapInArrow(cut, joined.schema)
