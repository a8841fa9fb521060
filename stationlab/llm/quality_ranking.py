"""Document quality by Bradley-Terry ranking: learn from which of two documents is the better one.

Each preference pair joins a document marked good with one marked bad. The chance that the first wins is the
logistic function of the difference of their scores, and a score is linear in text statistics. The weights
minimise the logistic loss over the pairs; a quantile of the scores then sets the acceptance threshold.

All labelled documents take part. Comparing each good one with each bad one would cost the square of their number, so
each is compared with some of its block; every pass over the blocks is a Spark job that returns sums only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm import textscan
from stationlab.llm.textstats import statistics
from stationlab.operators.common import checkpointed

_BYTES = np.arange(0x21, 0x7F)
_PLACE = np.zeros(256, np.int64)
_PLACE[_BYTES] = np.arange(1, len(_BYTES) + 1)
_PLACE[0x80:] = len(_BYTES) + 1


def features(texts: textscan.Texts) -> np.ndarray:
    """One row of features per text: sizes on a log scale, shares of words and lines, and ASCII character shares."""
    s = {k: v.astype(float) for k, v in statistics(texts).items()}
    words, chars, lines = s["n_words"] + 1, s["word_chars"] + 1, s["n_lines"] + 1
    shares = [s["n_symbols"] / chars, s["n_upper"] / chars, s["n_digits"] / chars, s["n_stops"] / chars, s["n_wide"] / chars,
              s["n_repeat_words"] / words, s["n_stutter"] / words, s["n_distinct_words"] / words, s["n_dup_lines"] / lines]
    text = np.repeat(np.arange(len(texts)), np.diff(texts.starts))
    width = len(_BYTES) + 2
    kinds = np.bincount(text * width + _PLACE[texts.data], minlength=len(texts) * width).reshape(-1, width)[:, 1:]
    return np.column_stack([np.log(words), np.log(chars / words), np.log(words / lines), *(np.sqrt(x) for x in shares),
                            np.sqrt(kinds / chars[:, None])])


@dataclass
class Ranking:
    """Scores documents: ``weights`` on standardised features, then a logistic curve through the threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    slope: float
    accepted_from: float

    def standardised(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -8, 8)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the threshold scores ``accepted_from``."""
        raw = self.standardised(rows) @ self.weights
        at = self.slope * (raw - self.threshold) + np.log(self.accepted_from / (1 - self.accepted_from))
        return 1 / (1 + np.exp(-np.clip(at, -50, 50)))


@dataclass
class Block:
    """Labelled documents that are compared with each other. ``own`` is False for copies that also stand in another block."""

    number: int
    rows: np.ndarray
    good: np.ndarray
    own: np.ndarray

    def pairs(self, per_row: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``per_row`` good and bad documents per row. All take turns, in a new order each time."""
        rng, n = np.random.default_rng(self.number), per_row * len(self.rows)

        def turns(places: np.ndarray) -> np.ndarray:
            return np.concatenate([rng.permutation(places) for _ in range(-(-n // len(places)))])[:n]

        if self.good.all() or not self.good.any():
            return np.empty(0, int), np.empty(0, int)
        return turns(np.flatnonzero(self.good)), turns(np.flatnonzero(~self.good))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row in batch.to_pylist():
            good, own = (np.frombuffer(row[k], bool) for k in ("good", "own"))
            yield Block(row["block"], np.frombuffer(row["features"], "<f4").reshape(len(good), -1).astype(float), good, own)


def _summed(blocks: DataFrame, sums: Callable[[Block], np.ndarray]) -> np.ndarray:
    """``sums`` of all blocks: each task adds up its own, and Spark adds the tasks, one number at a time."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in _blocks(batches):
            total = sums(block) if total is None else total + sums(block)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    found = blocks.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return found.toPandas().sort_values("place")["value"].to_numpy()


def _slopes(x: np.ndarray, w: np.ndarray, target: np.ndarray | float, count: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the logistic loss at the weights ``w``; each row counts ``count`` times."""
    p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
    return x.T @ (count * (p - target)), (x * (count * p * (1 - p))[:, None]).T @ x


def _newton(slopes: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], width: int, ridge: float, steps: int = 25) -> np.ndarray:
    """The weights of a ridge logistic regression, from the loss's gradient and curvature at any weights."""
    w = np.zeros(width)
    for _ in range(steps):
        gradient, curvature = slopes(w)
        step = np.linalg.solve(curvature + ridge * np.eye(width), gradient + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def labelled_blocks(docs: DataFrame, marks: DataFrame, n_good: int, n_bad: int, block_rows: int = 2_000, fewest: int = 64) -> DataFrame:
    """Features and marks of all labelled documents, in blocks of about ``block_rows`` that their ids' hashes decide.

    If one kind is so rare that blocks would hold fewer than ``fewest`` of it, its documents stand in several blocks.
    """
    n_blocks = -(-(n_good + n_bad) // block_rows)
    rare, n_rare = (1, n_good) if n_good < n_bad else (0, n_bad)
    copies = min(n_blocks, -(-fewest * n_blocks // n_rare))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textscan.chunks(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["id"].slice(texts.lo, len(texts)), pa.array(
                    [r.astype("<f4").tobytes() for r in features(texts)], pa.binary())], ["id", "features"])

    def gather(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("id", "ascending"), ("features", "ascending")])
        return pa.table({"block": rows["block"][:1], "features": pa.array([b"".join(rows["features"].to_pylist())], pa.binary()),
                         **{k: pa.array([rows[k].to_numpy().astype(bool).tobytes()], pa.binary()) for k in ("good", "own")}})

    # Features are far smaller than texts, so they are taken before rows move.
    rows = docs.mapInArrow(scan, "id long, features binary").join(marks, "id")
    turn = F.explode(F.sequence(F.lit(0), F.when(F.col("good") == bool(rare), copies - 1).otherwise(0)))
    placed = rows.select("id", "features", "good", turn.alias("turn")).select(
        F.pmod(F.xxhash64("id") + F.col("turn"), F.lit(n_blocks)).alias("block"), "id", "features", "good", (F.col("turn") == 0).alias("own"))
    return placed.groupBy("block").applyInArrow(gather, "block long, features binary, good binary, own binary")


def fit_ranking(blocks: DataFrame, accepted_from: float = 0.3, pairs_per_row: int = 8, ridge: float = 5.0) -> Ranking:
    """Learn from all documents of :func:`labelled_blocks`, which hold both kinds of marks."""
    sums = _summed(blocks, lambda b: np.concatenate([[b.own.sum()], b.rows[b.own].sum(0), (b.rows[b.own] ** 2).sum(0)]))
    mean, squares = sums[1:].reshape(2, -1) / sums[0]
    width, upper = len(mean), np.triu_indices(len(mean))
    ranking = Ranking(mean, np.sqrt(np.maximum(squares - mean ** 2, 0)) + 1e-3, np.zeros(width), 0.0, 1.0, accepted_from)

    def slopes(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def of_block(block: Block) -> np.ndarray:
            (more, less), x = block.pairs(pairs_per_row), ranking.standardised(block.rows)
            gradient, curvature = _slopes(x[more] - x[less], w, 1.0)
            return np.concatenate([gradient, curvature[upper]])

        found, curvature = _summed(blocks, of_block), np.zeros((width, width))
        curvature[upper] = found[width:]
        return found[:width], curvature + np.triu(curvature, 1).T

    # Rounded, so that the order in which tasks are added up does not show.
    ranking.weights = np.round(_newton(slopes, width, ridge * pairs_per_row), 7)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _blocks(batches):
            raw = np.round(ranking.standardised(b.rows[b.own]) @ ranking.weights, 3)
            yield pa.RecordBatch.from_arrays([pa.array(raw), pa.array(b.good[b.own].astype(np.int64))], ["raw", "good"])

    # Features are clipped, so scores have bounds, and the steps of a thousandth do not grow in number with the documents.
    steps = (blocks.mapInArrow(scores, "raw double, good long").groupBy("raw").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
             .toPandas().sort_values("raw"))
    raw, n, good = (steps[k].to_numpy() for k in ("raw", "n", "good"))
    at = (n.sum() - 1) * (1 - good.sum() / n.sum())  # as many documents fall below the threshold as are marked bad
    below, above = raw[np.searchsorted(n.cumsum(), [np.floor(at), np.ceil(at)], side="right")]
    ranking.threshold = float(below + (above - below) * (at % 1))
    x = np.column_stack([raw - ranking.threshold, np.ones(len(raw))])
    ranking.slope = float(max(_newton(lambda w: _slopes(x, w, good / n, n), 2, 1.0)[0], 0.05))
    return ranking


def train_ranking(docs: DataFrame, labels: DataFrame, accepted_from: float = 0.3,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Ranking:
    """Fit a ranking on all labelled documents (label 1 good, 0 bad).

    Labels that are null, or whose document is missing, are left out. With one kind of mark only, every document scores
    alike; without any labelled document every text scores above the threshold.
    """
    marks = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), (F.col(label_col).cast("int") == 1).alias("good"))
    marks = marks.dropDuplicates(["id"])
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counts = {r.good: r.n for r in docs.select("id").join(marks, "id").groupBy("good").agg(F.count("*").alias("n")).collect()}
    n_good, n_bad = counts.get(True, 0), counts.get(False, 0)
    if not n_good or not n_bad:
        width = features(next(textscan.chunks(pa.array([""])))).shape[1]
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), 0.0 if n_bad else -1.0, 1.0, accepted_from)
    return fit_ranking(checkpointed(labelled_blocks(docs, marks, n_good, n_bad)), accepted_from)


def score_documents(docs: DataFrame, ranking: Ranking, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: the id, ``score`` and ``accepted`` (score at or above the threshold), row by row.

    A null text scores as an empty one. Other columns are ignored; repeated rows are scored each.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(ranking)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = shipped.value
        for batch in batches:
            for texts in textscan.chunks(batch["text"]):
                score = ranking.score(features(texts))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(texts.lo, len(texts)), pa.array(score),
                                                  pa.array(score >= ranking.accepted_from)], ["id", "score", "accepted"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(scan, "id long, score double, accepted boolean").withColumnRenamed("id", id_col))


def accepted_documents(docs: DataFrame, ranking: Ranking, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores at or above the threshold."""
    shipped, at = docs.sparkSession.sparkContext.broadcast(ranking), docs.columns.index(text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = shipped.value
        for batch in batches:
            for texts in textscan.chunks(batch.column(at)):
                good = ranking.score(features(texts)) >= ranking.accepted_from
                yield batch.slice(texts.lo, len(texts)).filter(pa.array(good))

    return docs.mapInArrow(scan, docs.schema)
