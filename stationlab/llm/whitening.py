"""Whitening of embeddings by shifted Cholesky QR: principal components of unit variance from orthogonalised rows.

Squaring badly scaled data loses its small components. The centred rows A are therefore orthogonalised first: each
pass sums the Gram matrix of the rows over all tasks, takes its Cholesky factor R and divides the rows by it, in the
tasks, by a triangular solve. A small shift keeps the first factors defined for rows of any scale or rank, and later
passes make up for it. The product of all factors then stands for A: its singular values and right singular vectors
are those of A, to double precision. Only sums of the size of one matrix reach Spark's driver, and no row moves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Passes that an orthogonal basis may take; three serve almost always.
MOST_PASSES = 8
ORTHOGONAL = 1e-12
#: Components whose standard deviation is a smaller part of the largest one are rounding, not data.
LEAST_SPREAD = 1e-11

Block = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """What turns a vector into whitened components: ``sums / count`` is the mean, and rows of ``components`` are unit
    eigenvectors of the covariance, with ``eigenvalues`` from the largest on. ``total`` is the covariance's trace."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total: float
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Differences from the mean; whole numbers lose nothing before the one division."""
        return (self.count * vectors - self.sums) / self.count

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components.T / np.sqrt(self.eigenvalues)


def _blocks(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, batch[column].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(vectors: DataFrame, size: int, sums: Block) -> np.ndarray:
    """``sums`` of all vectors: each task adds up its blocks, and Spark adds the tasks, one number at a time."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, block in _blocks(batches, "vector", size):
            total = sums(block) if total is None else total + sums(block)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    found = vectors.select("vector").mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    rows = found.toPandas().sort_values("place")
    return rows["value"].to_numpy()


def _gram(vectors: DataFrame, size: int, width: int, transform: Block) -> np.ndarray:
    """The Gram matrix of the transformed vectors; its upper half is summed."""
    upper = np.triu_indices(width)

    def products(block: np.ndarray) -> np.ndarray:
        rows = transform(block)
        return (rows.T @ rows)[upper]

    gram = np.zeros((width, width))
    gram[upper] = _summed(vectors, size, products)
    return gram + np.triu(gram, 1).T


def usable_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """``rows`` with ``vector`` as doubles, without those that are null or hold null, NaN or infinite entries.

    Vectors of another length than most (of equally many, than the longer ones) are left out too.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.withColumn("vector", vector).where(F.col("vector").isNotNull() & sound & (F.size("vector") > 0))
    lengths = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
    usual = lengths.agg(F.max(F.struct("n", "size"))["size"]).first()[0]
    return rows.where(F.size("vector") == F.lit(usual))


def fit_whitening(vectors: DataFrame, most_components: int = 32) -> Whitening | None:
    """The whitening of all rows of :func:`usable_vectors`; None if there are none.

    Directions in which the vectors do not vary have no component, so vectors that are all equal have no component at
    all. A component's sign makes its largest entry positive.
    """
    first = vectors.select(F.size("vector")).first()
    if first is None:
        return None
    size = first[0]
    totals = _summed(vectors, size, lambda block: np.append(block.sum(0), len(block)))
    count, sums = int(totals[-1]), totals[:-1]
    centre = Whitening(count, sums, np.empty((0, size)), np.empty(0), 0.0).centred

    def orthogonal(factors: list[np.ndarray]) -> Block:
        def divide(block: np.ndarray) -> np.ndarray:
            rows = centre(block).T
            for factor in factors:
                rows = np.linalg.solve(factor.T, rows)
            return rows.T
        return divide

    factors: list[np.ndarray] = []
    while len(factors) < MOST_PASSES:
        gram = _gram(vectors, size, size, orthogonal(factors))
        if not factors:
            total = float(np.trace(gram)) / count
            if total <= size * (LEAST_SPREAD * np.abs(sums / count).max()) ** 2:
                return Whitening(count, sums, np.empty((0, size)), np.empty(0), 0.0)
        spread, axes = np.linalg.eigh(gram)
        if factors and ((abs(spread - 1) < ORTHOGONAL) | (abs(spread) < ORTHOGONAL)).all():
            break
        shift = (4 if factors else 11 * (size + 1)) * size * np.finfo(float).eps * spread[-1]
        factors.append(np.linalg.cholesky(gram + shift * np.eye(size)).T)
    product = np.eye(size)
    # What is left of the last matrix: nothing but rounding, or zero where the vectors do not vary.
    for factor in [*factors, axes * np.sqrt(np.maximum(spread, 0)) @ axes.T]:
        product = factor @ product
    _, spreads, components = np.linalg.svd(product)
    kept = min(int((spreads > spreads[0] * LEAST_SPREAD).sum()), most_components)
    components = components[:kept] * np.sign(np.take_along_axis(
        components[:kept], np.abs(components[:kept]).argmax(1)[:, None], 1))
    model = Whitening(count, sums, components, spreads[:kept] ** 2 / count, total)
    covariance = _gram(vectors, size, kept, model.whitened) / count
    model.identity_error = float(np.abs(covariance - np.eye(kept)).max())
    return model


def whiten(vectors: DataFrame, model: Whitening, id_col: str) -> DataFrame:
    """Per row of :func:`usable_vectors`: the id and ``whitened``, its components from the strongest on."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in _blocks(batches, "vector", len(model.sums)):
            rows = model.whitened(block)
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(offsets, pa.array(rows.ravel())), batch["vector"]],
                                             ["id", "whitened", "vector"])

    rows = vectors.select(F.col(id_col).alias("id"), "vector")
    return (rows.mapInArrow(project, f"id {dict(rows.dtypes)['id']}, whitened array<double>, vector array<double>")
            .withColumnRenamed("id", id_col))
