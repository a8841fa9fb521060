"""Robust outliers: plain counts against regular expressions, and junk from known and unknown sources; texts are made up."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from stationlab.llm.outliers import text_outliers
from tests.llm.test_corpus_operators import sentence


def brute_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_regular_expressions(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = ["a b c d e f g h " * 3, "x\nx\n \n \nx ", None, "", " é\t#日本 #\x0b*", "a\r\na\r\na"]
    rows = [(r.doc_id, r.text) for r in docs.collect()] + [(-k - 1, t) for k, t in enumerate(odd)]
    table = spark.createDataFrame([(i, t, None, None) for i, t in rows], "doc_id long, text string, lang string, source string")
    expected = {i: brute_counts(t) for i, t in rows}
    for r in text_outliers(table).collect():
        counts = expected[r.doc_id]
        assert tuple(r)[1:6] == counts
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0]) and not (r.base_failed and r.kept)


def test_junk_of_a_new_source_is_judged_by_its_language(spark):
    junk = " ".join("".join(np.random.default_rng(k).choice(list("#$%1234567890XQ"), 14)) for k in range(60))
    rows = [(k, sentence(k), "xx", "known" if k % 3 else None) for k in range(700)]
    rows += [(1000, junk, "xx", "known"), (1001, junk, "xx", "new"), (1002, junk, "xx", None), (1003, junk, None, None),
             (1004, sentence(9999), "xx", "new"), (1005, sentence(9998), None, "new")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.kept for r in text_outliers(table).where("doc_id >= 1000").collect()}
    assert found == {1000: False, 1001: False, 1002: False, 1003: False, 1004: True, 1005: True}
    assert text_outliers(table).where("doc_id < 1000").agg(F.avg(F.col("kept").cast("int"))).first()[0] > 0.99
