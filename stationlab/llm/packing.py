"""Pack documents into training sequences of a fixed length: shortest pack first over the length histogram.

Only the histogram of piece lengths (one count per possible length) is planned on the driver. The plan is a list
of *runs*: "the pieces of length l ranked r to r + n go to the sequences s to s + n, at offset o". Pieces find
their run by their rank among the pieces of equal length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.llm import textscan, tokens
from stationlab.operators.common import checkpointed


@dataclass
class Run:
    """``count`` pieces of one length, from ``rank`` on, placed at ``offset`` of the sequences from ``sequence`` on."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def plan_packs(histogram: dict[int, int], capacity: int) -> list[Run]:
    """Place all lengths, longest first, each into the emptiest sequences that can take it.

    Sequences that hold the same lengths are handled together as one range, so the work follows the number of
    different packs and not the number of pieces.
    """
    packs: list[tuple[int, int, int]] = []  # used tokens, first sequence, sequences: the emptiest on top
    runs, opened = [], 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            if packs and packs[0][0] + length <= capacity:
                used, sequence, size = heapq.heappop(packs)
                count = min(size, left)
                if count < size:
                    heapq.heappush(packs, (used, sequence + count, size - count))
            else:
                used, sequence, count = 0, opened, -(-left // (capacity // length))  # no more than equal pieces fill
                opened += count
            runs.append(Run(length, rank, count, sequence, used))
            if used + length < capacity:
                heapq.heappush(packs, (used + length, sequence, count))
            rank, left = rank + count, left - count
    return runs


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``capacity`` and a shorter last one.

    One row per piece: id, ``start`` and ``length`` in the document, ``ids_crc32``, ``doc_tokens``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer_json)
        for batch in batches:
            for texts in textscan.chunks(batch["text"]):
                ids, first = encoder.encode(texts)
                ids = np.insert(ids.astype("<u4"), first[1:], end_id)
                first = first + np.arange(len(first))
                size = np.diff(first)
                cuts = -(-size // capacity)
                row = np.repeat(np.arange(len(size)), cuts)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * capacity
                length = np.minimum(size[row] - start, capacity)
                begin = first[row] + start
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(texts.lo, len(texts)).take(pa.array(row)), pa.array(start), pa.array(length),
                     pa.array(crc, pa.int64()), pa.array(size[row])], ["id", "start", "length", "ids_crc32", "doc_tokens"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(scan, "id long, start long, length long, ids_crc32 long, doc_tokens long"))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to checkpointed ``pieces`` (column ``length``).

    A piece's rank is the number of equal lengths in earlier partitions plus its rank within its own partition,
    so no task ever holds all pieces of a length.
    """
    placed = pieces.withColumn("part", F.spark_partition_id())
    by_part = placed.groupBy("part", "length").agg(F.count("*").alias("here"))
    # One row per partition and length: a length's rows number the partitions, not the pieces.
    before = by_part.select("part", "length", (F.sum("here").over(Window.partitionBy("length").orderBy("part")) - F.col("here")).alias("before"))
    histogram = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("here").alias("n")).collect()}
    runs = sorted(plan_packs(histogram, capacity), key=lambda r: (r.length, r.rank))
    # A length has at most as many ranks as pieces; ranks of longer lengths are shifted past those of shorter ones.
    base, total = {}, 0
    for length in sorted(histogram):
        base[length], total = total, total + histogram[length]
    table = np.array([(base[r.length] + r.rank, r.sequence, r.offset) for r in runs], np.int64).reshape(-1, 3)
    bases = np.zeros(capacity + 1, np.int64)
    bases[list(base)] = list(base.values())
    shipped = pieces.sparkSession.sparkContext.broadcast((table, bases))

    ranked = placed.withColumn("local", F.row_number().over(Window.partitionBy("part", "length").orderBy("id", "start", "ids_crc32")))
    ranked = ranked.join(before, ["part", "length"]).withColumn("rank", F.col("before") + F.col("local") - 1)

    columns = pieces.columns
    names = [*columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bases = shipped.value
        for batch in batches:
            at = bases[batch["length"].to_numpy()] + batch["rank"].to_numpy()
            run = table[np.searchsorted(table[:, 0], at, "right") - 1]
            arrays = [batch[c] for c in columns] + [pa.array(run[:, 1] + at - run[:, 0]), pa.array(run[:, 2].copy())]
            yield pa.RecordBatch.from_arrays(arrays, names)

    schema = ", ".join(f"{c} long" for c in names)
    return ranked.select(*columns, "rank").mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack the token ids of all documents, each closed by ``end_id``, into sequences of at most ``capacity``.

    The tokenizer must drop white space and encode words by themselves (see :class:`tokens.WordEncoder`).
    Returns one row per piece: the document's id, ``start`` (its ids before the piece), ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (gapless from 0
    within a sequence). A null or empty text is one piece that holds ``end_id``. Repeated rows are packed as
    often as they occur; an empty table gives an empty result.
    """
    pieces = checkpointed(token_pieces(docs, tokens.tokenizer_text(tokenizer_path), end_id, capacity, id_col, text_col))
    return pack_pieces(pieces, capacity).withColumnRenamed("id", id_col)
