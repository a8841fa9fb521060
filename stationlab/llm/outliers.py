"""Robust multivariate outliers: minimum-covariance-determinant estimates of text statistics per language and source.

The half of a group's documents that lies closest together says what is usual there. Each concentration step
measures every document's Mahalanobis distance from the current estimate and re-estimates mean and covariance
from the closest share. All documents take part in every step; a group's estimate is built from sums, so a
source with a third of all documents is no heavier than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.llm import textscan
from stationlab.llm.textstats import statistics
from stationlab.operators.common import broadcast_if_small, checkpointed

BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VECTOR = ("word_length", "symbols", "capitals", "stops", "digits", "repeats", "stutter", "line_copies")
#: Spread that every statistic has at least, so that one that never varies in a group still has a scale.
LEAST_SPREAD = (0.25, 0.04, 0.04, 0.04, 0.05, 0.05, 0.05, 0.05)
#: Share of a group that estimates are made from, and concentration steps (the estimates settle within a few).
CORE, STEPS = 0.6, 5


def _chi2_quantile(degrees: int, p: float) -> float:
    """Quantile of the chi-squared distribution (Wilson and Hilferty's approximation)."""
    from statistics import NormalDist

    c = 2 / (9 * degrees)
    return degrees * (1 - c + NormalDist().inv_cdf(p) * c**0.5) ** 3


def _vectors(s: dict[str, np.ndarray]) -> list[np.ndarray]:
    """Transformed statistics. Counts are eased towards the usual share so that short texts do not scatter."""
    words, chars = s["n_words"], s["word_chars"]
    ease = lambda n, total, prior, weight: np.sqrt((n + prior * weight) / (total + weight))
    return [(chars + 5.0 * 60) / (words + 60), ease(s["n_symbols"], chars, 0.0, 300), ease(s["n_upper"], chars, 0.03, 300),
            ease(s["n_stops"], chars, 0.03, 300), ease(s["n_digits"], chars, 0.0, 300),
            s["n_repeat_words"] / (words + 50.0), s["n_stutter"] / (words + 50.0), s["n_dup_lines"] / (s["n_lines"] + 5.0)]


def _measured(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textscan.chunks(batch["text"]):
                s = statistics(texts)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(texts.lo, len(texts)) for c in ("id", "lang", "source")),
                     *(pa.array(s[c], pa.int64()) for c in BASE), *(pa.array(v, pa.float64()) for v in _vectors(s))],
                    ["id", "lang", "source", *BASE, *VECTOR])

    columns = [F.col(id_col).cast("long").alias("id"), F.col(lang_col).cast("string").alias("lang"),
               F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text")]
    return docs.select(columns).mapInArrow(scan, "id long, lang string, source string, "
                                           + ", ".join(f"{c} long" for c in BASE) + ", " + ", ".join(f"{c} double" for c in VECTOR))


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of each row from its group's estimate."""
    size, joined = len(VECTOR), rows.join(broadcast_if_small(estimates), "group")
    joined = joined.select(*rows.columns, "precision", *((F.col(v) - F.col("mean")[i]).alias(f"off{i}") for i, v in enumerate(VECTOR)))
    terms = [F.col(f"off{i}") * F.col(f"off{j}") * F.col("precision")[i * size + j] * (1 if i == j else 2)
             for i in range(size) for j in range(i, size)]
    return joined.select(*rows.columns, sum(terms[1:], terms[0]).alias("distance"))


def _estimates(core: DataFrame) -> DataFrame:
    """Mean and inverse covariance of each group's rows, from their sums."""
    size = len(VECTOR)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = core.groupBy("group").agg(F.count("*").alias("n"), F.array(*(F.sum(v) for v in VECTOR)).alias("first"),
                                     F.array(*(F.sum(F.col(VECTOR[i]) * F.col(VECTOR[j])) for i, j in pairs)).alias("second"))

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = tuple(np.array(pairs).T)
        for frame in frames:
            means, precisions = [], []
            for n, first, second in zip(frame["n"], frame["first"], frame["second"]):
                mean, square = np.array(first) / n, np.zeros((size, size))
                square[at] = np.array(second) / n
                square[at[::-1]] = square[at]
                covariance = square - np.outer(mean, mean) + np.diag(np.square(LEAST_SPREAD))
                means.append(mean)
                precisions.append(np.linalg.inv(covariance).ravel())
            yield pd.DataFrame({"group": frame["group"], "mean": means, "precision": precisions})

    return checkpointed(sums.mapInPandas(invert, "group string, mean array<double>, precision array<double>"))


def _groups(rows: DataFrame, least_group: int) -> DataFrame:
    """Per language and source: the ``group`` whose estimate judges it, and all groups that it ``teaches``."""
    counted = rows.groupBy("lang", "source").agg(F.count(F.when(~F.col("base_failed"), 1)).alias("n"))
    of_lang = F.sum("n").over(Window.partitionBy("lang"))
    key = lambda *columns: F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    levels = F.array(key("lang", "source"), key("lang"), F.lit("all"))
    group = F.when(F.col("n") >= least_group, levels[0]).when(of_lang >= least_group, levels[1]).otherwise(levels[2])
    groups = checkpointed(counted.select("lang", "source", levels.alias("levels"), group.alias("group")))
    judging = groups.select("group").distinct()
    teaches = (groups.select("lang", "source", F.explode("levels").alias("group")).join(broadcast_if_small(judging), "group")
               .groupBy("lang", "source").agg(F.collect_list("group").alias("teaches")).withColumnsRenamed({"lang": "l", "source": "s"}))
    same = F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))
    return groups.join(teaches, same).select("lang", "source", "group", "teaches")


def text_outliers(docs: DataFrame, confidence: float = 0.99999, least_words: int = 20, most_repeated_percent: int = 30,
                  least_group: int = 200, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Judge every document by plain limits and by how far its statistics lie from those usual for its origin.

    Returns per row: the id, the counts of :data:`BASE`, ``base_failed`` (fewer than ``least_words`` words, or more
    than ``most_repeated_percent`` % of them in repeated windows), ``kept`` and ``distance`` (squared Mahalanobis
    distance). A document is kept if it does not fail the limits and its distance stays below the chi-squared
    quantile of ``confidence``. Null texts read as empty; null languages and sources form groups of their own;
    repeated rows are judged each. Estimates use the documents that pass the limits.

    An estimate from few documents would call anything usual. Sources with fewer than ``least_group`` documents of a
    language are therefore judged by the estimate of that language, made from all its documents, and languages with
    fewer by that of the whole corpus.
    """
    rows = _measured(docs, id_col, text_col, lang_col, source_col)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    rows = checkpointed(rows.withColumn("base_failed", failed))
    known = F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))
    named = checkpointed(_groups(rows, least_group).withColumnsRenamed({"lang": "l", "source": "s"}))
    rows = checkpointed(rows.join(broadcast_if_small(named), known).drop("l", "s"))
    usable = rows.where("not base_failed").select(F.explode("teaches").alias("group"), *VECTOR)

    # Start from medians and quartile spreads of each statistic, then concentrate.
    quartiles = usable.groupBy("group").agg(*(F.percentile_approx(v, [0.25, 0.5, 0.75], 1000).alias(v) for v in VECTOR))
    spread = [F.lit(1.0) / (F.pow((F.col(v)[2] - F.col(v)[0]) / 1.349, 2) + F.lit(e * e)) for v, e in zip(VECTOR, LEAST_SPREAD)]
    size = len(VECTOR)
    current = checkpointed(quartiles.select(
        "group", F.array(*(F.col(v)[1] for v in VECTOR)).alias("mean"),
        F.array(*(spread[i] if i == j else F.lit(0.0) for i in range(size) for j in range(size))).alias("precision")))
    for _ in range(STEPS):
        measured = _distance(usable, current)
        limits = measured.groupBy("group").agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
        current = _estimates(measured.join(broadcast_if_small(checkpointed(limits)), "group").where("distance <= limit"))
    # The core is narrower than the whole; scale distances so that their median is that of normal data.
    medians = checkpointed(_distance(usable, current).groupBy("group").agg(F.percentile_approx("distance", 0.5, 1000).alias("median")))
    known = _distance(rows.where("not base_failed"), current).join(broadcast_if_small(medians), "group")
    scale = F.greatest(F.col("median") / _chi2_quantile(size, 0.5), F.lit(1.0))
    judged = known.withColumn("distance", F.col("distance") / scale).withColumn("kept", F.col("distance") < _chi2_quantile(size, confidence))
    output = [F.col("id").alias(id_col), *BASE, "base_failed", "kept", "distance"]
    rest = rows.where("base_failed").withColumns({"kept": F.lit(False), "distance": F.lit(None).cast("double")})
    return judged.select(*output).unionByName(rest.select(*output))
