"""Token ids on disk: frequency-ranked, byte-aligned variable-length codes with their control bytes apart.

A token table is a Parquet dataset of *blocks* in ascending document order. A block holds whole documents, about
``BLOCK_TOKENS`` ids: ``ids_by_rank`` lists its distinct ids from the most frequent on, ``codes`` holds each id's
rank in as few bytes as it needs (little-endian), and ``controls`` says how many, in two bits per id, four ids to
the byte. Spark commits the files, so a lost executor leaves no half-written block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlab.llm import textscan, tokens
from stationlab.operators.common import broadcast_if_small, checkpointed

BLOCK_TOKENS = 1 << 21
#: Bytes per id that each value of a control byte stands for, first id in the lowest bits.
WIDTHS = np.array([[(c >> (2 * k) & 3) + 1 for k in range(4)] for c in range(256)], np.uint8)
SCHEMA = ("part long, block long, start_in_part long, doc_ids array<long>, doc_sizes array<long>, "
          "ids_by_rank binary, controls binary, codes binary")


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The three binary columns of a block: ids by rank, control bytes, codes."""
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    by_rank = used[np.argsort(-counts[used], kind="stable")]
    rank_of = np.zeros(len(counts), np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    ranks = rank_of[ids].astype("<u4")
    width = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    padded[: len(ids)] = width - 1
    controls = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    codes = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < width[:, None]]
    return by_rank.astype("<u4").tobytes(), controls.tobytes(), codes.tobytes()


def decode_ids(by_rank: bytes, controls: bytes, codes: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a block: widths by table lookup from the control bytes, then ranks, then ids."""
    width = WIDTHS[np.frombuffer(controls, np.uint8)].ravel()[:n].astype(np.int64)
    at = np.cumsum(width) - width
    data = np.frombuffer(codes, np.uint8)
    ranks = data[at].astype(np.uint32)
    for k in range(1, 4):
        wide = np.flatnonzero(width > k)
        if not len(wide):
            break
        ranks[wide] |= data[at[wide] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(by_rank, "<u4")[ranks]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, close it with ``end_id`` and write all ids at ``path`` in ascending id order.

    ``path`` must be on storage that all executors share; what an earlier run wrote there is replaced. A null or
    empty text is ``end_id`` alone; null ids come first; rows that share an id follow each other, shorter texts
    first. An empty table gives an empty dataset.
    """
    tokenizer_json = tokens.tokenizer_text(tokenizer_path)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = tokens.encoder(tokenizer_json), TaskContext.get().partitionId()
        held, sizes, names, count, number, start = [], [], [], 0, 0, 0

        def block() -> pa.RecordBatch:
            columns = [pa.array([part]), pa.array([number]), pa.array([start]), pa.array([names], pa.list_(pa.int64())),
                       pa.array([sizes], pa.list_(pa.int64())), *(pa.array([x], pa.binary()) for x in encode_ids(np.concatenate(held)))]
            return pa.RecordBatch.from_arrays(columns, ["part", "block", "start_in_part", "doc_ids", "doc_sizes",
                                                        "ids_by_rank", "controls", "codes"])

        for batch in batches:
            for texts in textscan.chunks(batch["text"]):
                ids, first = encoder.encode(texts)
                held.append(np.insert(ids, first[1:], end_id))
                sizes += (np.diff(first) + 1).tolist()
                names += batch["id"].slice(texts.lo, len(texts)).to_pylist()
                count += len(held[-1])
                if count >= BLOCK_TOKENS:
                    yield block()
                    start, number = start + count, number + 1
                    held, sizes, names, count = [], [], [], 0
        if count:
            yield block()

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", F.length("text"), "text"))
    ordered.mapInArrow(blocks, SCHEMA).write.mode("overwrite").parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Decode a token table: one row per document.

    Columns: the id, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers) and, with ``with_ids``, the ``ids`` themselves.
    """
    blocks = spark.read.schema(SCHEMA).parquet(path)
    # One row per written partition; blocks know their place within it.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("doc_sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    starts = checkpointed(sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = lambda c: batch[c][row].as_py()
                size = np.array(value("doc_sizes"), np.int64)
                ends = np.cumsum(size)
                ids = decode_ids(value("ids_by_rank"), value("controls"), value("codes"), int(ends[-1]))
                crc = [zlib.crc32(ids[b - n: b]) for n, b in zip(size.tolist(), ends.tolist())]
                columns = [batch["doc_ids"][row].values, pa.array(value("part_start") + value("start_in_part") + ends - size),
                           pa.array(size), pa.array(crc, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = [id_col, "start", "n_tokens", "ids_crc32", *(["ids"] if with_ids else [])]
    schema = f"`{id_col}` long, start long, n_tokens long, ids_crc32 long" + (", ids array<long>" if with_ids else "")
    return blocks.join(broadcast_if_small(starts), "part").mapInArrow(decode, schema)
