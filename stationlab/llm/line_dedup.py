"""Remove lines that nearly repeat elsewhere in the corpus: MinHash over character shingles, exact check, union.

1. Every line's shingles give ``BANDS`` band keys. Lines that share one meet in a bucket. Only keys and digests travel:
   most lines meet no other, and nothing else of them leaves the scan.
2. Lines that met are read once more. Each is checked against the first line of its buckets on whole shingle sets, and
   the links are joined into components.
3. Where a bucket still holds several components, their lines are checked with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.llm import textscan
from stationlab.llm.components import components, contracted, labels
from stationlab.llm.joins import with_lists
from stationlab.llm.similarity import BLOCK, Layout, bucket_links, shared_shingles
from stationlab.operators.common import broadcast_if_small, checkpointed

SHINGLE_CHARS = 5
#: A pair at exactly 80 % similarity shares a band in 95 of 100 cases, one at 85 % in 99, one at 90 % in 9995 of 10,000.
BANDS, ROWS_PER_BAND = 10, 6
#: Lines whose digests a task remembers, so that a line that every document has is sent about once a task.
SEEN_BITS = 18
#: Shingles signed at a time: few enough to stay in a core's cache while all hash functions pass over them.
CACHED = 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**32, BANDS * ROWS_PER_BAND, dtype=np.uint32) | np.uint32(1)


def _shingles(texts: textscan.Texts, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the runs of ``SHINGLE_CHARS`` characters in each line, A-Z read as a-z, and where each line's keys start.

    A shorter line is one shingle.
    """
    codes = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    codes[(codes >= 0x41) & (codes <= 0x5A)] += np.uint64(0x20)
    if len(codes) == len(texts.data):
        low, high = start, end
    else:
        before = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))  # characters before each byte
        low, high = before[start], before[end]
    runs = np.zeros(len(codes), np.uint64)
    for k in range(SHINGLE_CHARS):
        runs[: max(len(codes) - k, 0)] += codes[k:]
        runs *= _BASE
    size = np.maximum(high - low - SHINGLE_CHARS + 1, 1)
    first = np.concatenate(([0], np.cumsum(size)))
    keys = runs[np.repeat(low - first[:-1], size) + np.arange(first[-1])]
    for line in np.flatnonzero(high - low < SHINGLE_CHARS).tolist():
        # As one run, with a mark in place of the characters that are missing.
        keys[first[line]] = sum(int(c) * int(_BASE) ** k for k, c in enumerate([0x110000, *codes[low[line]: high[line]]])) % 2**64
    return keys ^ (keys >> np.uint64(32)), first  # the last product left the upper half better mixed


def _line_sets(texts: textscan.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of texts that are one line each."""
    filled = np.flatnonzero(np.diff(texts.starts))
    keys, first = _shingles(texts, texts.starts[filled], texts.starts[filled + 1])
    counts = np.zeros(len(texts), np.int64)
    counts[filled] = np.diff(first)
    return textscan.distinct(keys, np.concatenate(([0], np.cumsum(counts))))


def band_keys(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The band keys of each line, one row a line: every band joins ``ROWS_PER_BAND`` MinHash values of the shingles.

    The last four bits of a key number the band.
    """
    out = np.zeros((BANDS, len(first) - 1), np.uint64)
    least = np.empty((len(_MULTIPLIERS), len(first) - 1), np.uint32)
    values, lo = keys.astype(np.uint32), 0
    while lo < len(first) - 1:
        hi = max(int(np.searchsorted(first, first[lo] + CACHED, "right")) - 1, lo + 1)
        part, starts = values[first[lo]: first[hi]], first[lo:hi] - first[lo]
        product = np.empty_like(part)
        for k, factor in enumerate(_MULTIPLIERS):
            np.minimum.reduceat(np.multiply(part, factor, out=product), starts, out=least[k, lo:hi])
        lo = hi
    for k, values in enumerate(least):
        out[k // ROWS_PER_BAND] = textscan.mix(out[k // ROWS_PER_BAND] * np.uint64(31) + values)
    return out.T << np.uint64(4) | np.arange(BANDS, dtype=np.uint64)


def _lines_of(texts: textscan.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, number within the text, start and end of every line that holds more than white space."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    start, end = np.sort(np.concatenate((texts.starts[:-1], breaks + 1))), np.sort(np.concatenate((breaks, texts.starts[1:])))
    filled = end > start
    # Only a line with white space at both ends can be nothing else.
    inner = np.flatnonzero(filled)
    inner = inner[~textscan.SPACED_WORD[texts.data[start[inner]]] & ~textscan.SPACED_WORD[texts.data[end[inner] - 1]]]
    filled[inner] = [textscan.SPACED_WORD[texts.data[a:b]].any() for a, b in zip(start[inner].tolist(), end[inner].tolist())]
    line = np.flatnonzero(filled)
    start, end = start[line], end[line]
    text = np.searchsorted(texts.starts, start, "right") - 1
    return text, line - text - np.searchsorted(breaks, texts.starts)[text], start, end


def _new_lines(digest: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """First places of digests that the task has not seen lately."""
    fresh = np.unique(digest, return_index=True)[1]
    slot = (digest[fresh] >> np.uint64(64 - SEEN_BITS)).astype(np.int64)
    fresh, slot = fresh[seen[slot] != digest[fresh]], slot[seen[slot] != digest[fresh]]
    seen[slot] = digest[fresh]
    return fresh


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (``band``, ``id``) in order to the lines of every band that hold two or more: all after the first, with
    the first as ``hub`` and their ``place`` after it. Of a band that a batch cuts, only its first and last line are kept."""
    band_before = id_before = hub_before = None
    place_before = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        band, line = batch["band"].to_numpy(), batch["id"].to_numpy()
        new = np.append(True, (band[1:] != band[:-1]) | (line[1:] != line[:-1]))
        new[0] = (band[0], line[0]) != (band_before, id_before)
        band, line = band[new], line[new]
        if not len(band):
            continue
        begins = np.append(band[0] != band_before, band[1:] != band[:-1])
        start = np.maximum.accumulate(np.where(begins, np.arange(len(band)), -1))
        carried = start < 0
        hub = np.where(carried, hub_before if hub_before is not None else 0, line[np.maximum(start, 0)])
        place = np.where(carried, place_before + 1 + np.arange(len(band)), np.arange(len(band)) - start)
        band_before, id_before, hub_before, place_before = band[-1], line[-1], hub[-1], int(place[-1])
        later = place > 0
        yield pa.RecordBatch.from_arrays([pa.array(x[later]) for x in (band, line, hub, place)], ["band", "id", "hub", "place"])


def similar_lines(texts: DataFrame, percent: int) -> DataFrame:
    """Components of the distinct lines of ``text`` that share ``percent`` % of their shingles: ``node`` and ``component``
    are line digests. Lines that are linked with no other are left out."""

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SEEN_BITS, np.uint64)
        for batch in batches:
            for chunk in textscan.chunks(batch["text"]):
                *_, start, end = _lines_of(chunk)
                digest = textscan.range_keys(chunk, start, end, fold_case=True)
                fresh = _new_lines(digest, seen)
                keys = band_keys(*_shingles(chunk, start[fresh], end[fresh]))
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(digest[fresh].view(np.int64), BANDS))],
                                                 ["band", "id"])

    buckets = texts.mapInArrow(bands, "band long, id long").repartition("band").sortWithinPartitions("band", "id")
    members = checkpointed(buckets.mapInArrow(_met, "band long, id long, hub long, place long"))
    members = members.union(members.where("place = 1").select("band", F.col("hub").alias("id"), "hub", F.lit(0)))
    met = broadcast_if_small(checkpointed(members.select("id").distinct()))

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SEEN_BITS, np.uint64)
        for batch in batches:
            for chunk in textscan.chunks(batch["text"]):
                *_, start, end = _lines_of(chunk)
                digest = textscan.range_keys(chunk, start, end, fold_case=True)
                fresh, raw = _new_lines(digest, seen), chunk.data.tobytes()
                body = [raw[a:b].decode() for a, b in zip(start[fresh].tolist(), end[fresh].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(digest[fresh].view(np.int64)), pa.array(body, pa.string())], ["id", "text"])

    lines = texts.mapInArrow(bodies, "id long, text string").join(met, "id", "left_semi")
    lines = checkpointed(lines.groupBy("id").agg(F.first("text").alias("text")))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both, either = shared_shingles(batch["text_a"], batch["text_b"], _line_sets)
            yield batch.select(["a", "b"]).filter(pa.array((100 * both >= percent * either) & (either > 0)))

    pairs = members.where("place > 0").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    whole = pairs.join(lines.toDF("b", "text_b"), "b").join(lines.toDF("a", "text_a"), "a")
    links = whole.mapInArrow(linked, "a long, b long")
    links = contracted(contracted(links))
    placed = members.join(labels(links).withColumnRenamed("node", "id"), "id", "left").select("band", "id", "place", F.coalesce("component", "id").alias("component"))
    bucket = Window.partitionBy("band")
    # Of a bucket's lines the first has been compared with every other, so two lines alone need no more.
    mixed = placed.select("band", "id", "component", F.min("component").over(bucket).alias("least"), F.max("component").over(bucket).alias("most"),
                          F.max("place").over(bucket).alias("last")).where("least < most and last > 1")
    waiting = checkpointed(mixed.select("band", "id", "component", F.ceil((F.col("last") + 1) / BLOCK).cast("int").alias("blocks")))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the comparison needs of each text; texts take less room on the way than their shingles."""
        for batch in batches:
            for chunk in textscan.chunks(batch["text"]):
                keys, first = _shingles(chunk, chunk.starts[:-1], chunk.starts[1:])
                keys, first = textscan.distinct(keys, first)
                keys &= (np.uint64(1) << textscan.KEY_BITS) - np.uint64(1)  # without the text's number
                rows = batch.slice(chunk.lo, len(chunk)).drop_columns(["text"])
                shingles = pa.array([keys[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())], pa.binary())
                yield rows.append_column("size", pa.array(np.diff(first))).append_column("shingles", shingles)

    # A bucket of n blocks gives every line to the n pairs of blocks that its own block is part of.
    dealt = (waiting.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("bucket"),
                     F.col("band").bitwiseAND(15).alias("nth"), "id", "component", "block", (F.col("block") != F.col("other")).alias("across"))
             .join(lines, "id"))
    layout = Layout(0, 0, 0, lambda a, b, size_a, size_b: np.ones(len(a), bool), percent, np.uint64)
    found = (dealt.repartition("bucket").sortWithinPartitions("bucket", "id")
             .mapInArrow(lambda batches: bucket_links(opened(batches), layout), "a long, b long"))
    return components(links.union(found))


def repeated_lines(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines that come after a nearly equal one: per document ``id`` the numbers of its ``removed_lines``.

    Lines (cut at ``\\n``, counted from 0) are linked when they share at least ``percent`` % of their distinct
    ``SHINGLE_CHARS``-character shingles, A-Z read as a-z; a shorter line is one shingle. Of each group linked directly or
    through others, the line of the smallest id, and there the first, stays. Lines of nothing but white space are left
    alone.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in textscan.chunks(batch["text"]):
                text, number, start, end = _lines_of(chunk)
                digest = pa.array(textscan.range_keys(chunk, start, end, fold_case=True).view(np.int64))
                ids = batch["id"].slice(chunk.lo, len(chunk)).take(pa.array(text))
                yield pa.RecordBatch.from_arrays([digest, ids, pa.array(number)], ["digest", "id", "line"])

    placed = texts.mapInArrow(places, "digest long, id long, line long")
    groups = similar_lines(texts.select("text"), percent)
    place = F.struct("id", "line")
    kinds = placed.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    kinds = kinds.join(groups.withColumnRenamed("node", "digest"), "digest", "left").where("n > 1 or component is not null")
    kinds = checkpointed(kinds.select("digest", "first", F.coalesce("component", "digest").alias("component")))
    earliest = kinds.groupBy("component").agg(F.min("first").alias("kept"))
    kept = broadcast_if_small(checkpointed(kinds.join(earliest, "component").select("digest", "kept")))
    copies = placed.join(kept, "digest").where(place != F.col("kept"))
    return copies.groupBy("id").agg(F.array_sort(F.collect_set("line")).alias("removed_lines"))


def dedup_lines(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines of :func:`repeated_lines`, plus ``removed_lines`` (an empty list if none).

    All other columns and all rows stay, also rows whose every line was removed (their text is then empty); only a column
    that is itself called ``removed_lines`` is replaced. A null text stays null. Rows with a null id keep their lines. Rows
    that share an id lose the same lines.
    """
    joined = with_lists(docs, checkpointed(repeated_lines(docs, percent, id_col, text_col)), id_col)
    columns, at = joined.columns, joined.columns.index(text_col)

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone, texts = batch.column(len(columns) - 1), batch.column(at)
            cut = pc.and_(gone.is_valid(), texts.is_valid())
            shorter = []
            for text, numbers in zip(texts.filter(cut).to_pylist(), gone.filter(cut).to_pylist()):
                drop = set(numbers)
                shorter.append("\n".join(x for k, x in enumerate(text.split("\n")) if k not in drop))
            arrays = [*batch.columns]
            arrays[at] = pc.replace_with_mask(texts, cut, pa.array(shorter, texts.type))
            arrays[-1] = pc.fill_null(gone, pa.scalar([], gone.type))
            yield pa.RecordBatch.from_arrays(arrays, names=batch.schema.names)

    schema = joined.schema
    return joined.mapInArrow(rebuild, schema)
