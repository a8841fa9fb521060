"""Near-duplicate documents by SetSketch: mergeable registers, banded, estimated by joint likelihood, then verified.

A register holds the smallest of a document's shingle values on an exponential scale, truncated to whole powers
of ``SCALE``. Registers of two documents merge by taking the larger value, so sketches of parts combine into the
sketch of the whole. Equal registers point to similar sets, and how often one document's registers exceed the
other's gives, with both set sizes, the likelihood of every possible similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm import textscan
from stationlab.llm.similarity import similar_links
from stationlab.operators.common import checkpointed

REGISTERS = 150
ROWS_PER_BAND = 5  # 30 bands: a pair at the 85 % threshold is missed less than once in 10 million
SCALE = 1.1
_RATE = 20.0  # keeps the registers of one-shingle documents above zero
_MULTIPLIERS = np.random.default_rng(3).integers(1, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)
#: Log-likelihood by which the best similarity must beat every linking one before a pair is ruled out unseen.
RULED_OUT = 12.0


def registers(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers of each text's shingle keys, one row of bytes per text; zeros for an empty set."""
    values = (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    filled = np.flatnonzero(np.diff(first))
    out = np.zeros((len(first) - 1, REGISTERS), np.uint8)
    if len(filled):
        least = np.empty((len(filled), REGISTERS), np.uint32)
        for k, factor in enumerate(_MULTIPLIERS):
            least[:, k] = np.minimum.reduceat(values * factor, first[filled])
        exponential = -np.log1p(-(least + 0.5) / 2.0**32) / _RATE
        out[filled] = np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE)), 0, 255)
    return out


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def _exceeds(share: np.ndarray) -> np.ndarray:
    """Chance that one register exceeds the other when ``share`` of the union is in the first set only."""
    return -np.log(np.maximum(1 - share * (SCALE - 1) / SCALE, 1e-12)) / np.log(SCALE)


def log_likelihood(above, below, equal, size_a, size_b, similarity):
    """Log-likelihood of a Jaccard similarity given how many registers of the first set lie above, below, equal."""
    u = size_a / (size_a + size_b)
    more, less = _exceeds(u - (1 - u) * similarity), _exceeds((1 - u) - u * similarity)
    safe = lambda p: np.log(np.maximum(p, 1e-9))
    return above * safe(more) + below * safe(less) + equal * safe(1 - more - less)


def possible_links(percent: int):
    """Tell which pairs may reach ``percent`` % similarity, from their registers and exact set sizes."""

    share = percent / 100

    def judge(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
        n = a.shape[1]
        smaller, larger = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
        # Registers agree at least as often as the sets overlap; most pairs fall far short and need no likelihood.
        close = ((a == b).sum(1) >= n * share - 7 * np.sqrt(n * share * (1 - share))) & (100 * smaller >= percent * larger)
        at = np.flatnonzero(close)
        above, below = (a[at] > b[at]).sum(1)[:, None], (a[at] < b[at]).sum(1)[:, None]
        size_a, size_b, most = size_a[at, None].astype(float), size_b[at, None].astype(float), (smaller / larger)[at, None]
        fit = lambda similarity: log_likelihood(above, below, n - above - below, size_a, size_b, similarity)
        # The best of all similarities against the best of those that make a link.
        linking = share + (most - share) * np.linspace(0, 1, 11)
        close[at] = fit(most * np.linspace(0, 1, 41)).max(1, initial=-np.inf) - fit(linking).max(1, initial=-np.inf) < RULED_OUT
        return close

    return judge


def sketches(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id``, ``size`` (distinct shingles), two digests of the set, and its registers."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textscan.chunks(batch["text"]):
                keys, first = textscan.word_shingles(texts, shingle_words)
                bare = keys & np.uint64(2**48 - 1)
                sums = [textscan.per_text(np.add, textscan.mix(bare ^ np.uint64(seed)), first).view(np.int64) for seed in (1, 2)]
                rows = registers(keys, first)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(texts.lo, len(texts)), pa.array(np.diff(first)), *map(pa.array, sums),
                     pa.array([r.tobytes() for r in rows], pa.binary())], ["id", "size", "digest", "digest2", "registers"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(scan, "id long, size long, digest long, digest2 long, registers binary"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked, directly or through others, by nearly equal sets of word shingles.

    Two documents are linked when they share at least ``percent`` % of the distinct ``shingle_words``-word
    shingles found in either. A shorter text's whole word sequence is its one shingle; a text without words, or
    a null one, is linked with nothing. Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (smallest id reachable) and ``kept`` (whether the row's id is that one). Rows that share an id count as one
    document that holds all their texts; rows with a null id are kept and linked with nothing. Other columns
    are ignored. An empty table gives an empty result.

    Documents with equal sets are one item from the first aggregation on, whatever their number.
    """
    found = checkpointed(sketches(docs, shingle_words, id_col, text_col))
    sets = (found.where("size > 0 and id is not null").groupBy("digest", "digest2")
            .agg(F.min("id").alias("item"), F.first("size").alias("size"), F.first("registers").alias("registers")))
    sets = checkpointed(sets)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    groups = similar_links(
        sets.select(F.col("item").alias("id"), "size", "registers"), lambda ids: texts.join(ids, "id", "left_semi"),
        width=REGISTERS, rows_per_band=ROWS_PER_BAND, percent=percent, estimate=possible_links(percent),
        shingles=lambda chunk: textscan.word_shingles(chunk, shingle_words))
    component = (sets.select("digest", "digest2", "item").join(groups.withColumnRenamed("node", "item"), "item", "left")
                 .select("digest", "digest2", F.coalesce("component", "item").alias("component")))
    joined = found.select("id", "size", "digest", "digest2").join(component, ["digest", "digest2"], "left")
    component_id = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component_id.alias("component_id"),
                         F.coalesce(F.col("id") == component_id, F.lit(True)).alias("kept"))
