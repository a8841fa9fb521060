"""Line and passage dedup against slower versions that compare everything; all texts are made up or from the sample."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stationlab.llm import line_dedup, passage_dedup, textscan
from stationlab.llm.joins import with_lists

FOLDED = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_lines(texts: dict[int, str | None]) -> set[tuple[int, int]]:
    """(id, line) of every line that comes after one linked with it by 80 % of their 5-character shingles."""
    places = defaultdict(list)
    for i, text in sorted(texts.items()):
        for n, line in enumerate((text or "").split("\n")):
            if line.strip(" \t\r\x0b\x0c"):
                places[line.translate(FOLDED)].append((i, n))
    sets = [frozenset(k[j:j + 5] for j in range(max(1, len(k) - 4))) for k in places]
    often = Counter(x for s in sets for x in s)
    parent, holders = list(range(len(sets))), defaultdict(list)

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for k, own in enumerate(sets):
        # Sets that share 80 % share one of the rarest fifth of either's shingles.
        met = set()
        for x in sorted(own, key=lambda x: (often[x], x))[: len(own) // 5 + 1]:
            met.update(holders[x])
            holders[x].append(k)
        for other in met:
            both = len(own & sets[other])
            if 100 * both >= 80 * (len(own) + len(sets[other]) - both):
                low, high = sorted((root(k), root(other)))
                parent[high] = low
    groups = defaultdict(list)
    for k, where in enumerate(places.values()):
        groups[root(k)] += where
    return {place for where in groups.values() for place in sorted(where)[1:]}


def test_lines_equal_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    expected = brute_lines({r.doc_id: r.text for r in docs.collect()})
    found = {(r.doc_id, n) for r in line_dedup.dedup_lines(docs).collect() for n in r.removed_lines}
    assert found <= expected and len(found) > 0.99 * len(expected)


def test_bucket_members_across_batches():
    rng = np.random.default_rng(4)
    band, line = np.sort(rng.integers(0, 40, 500)), rng.integers(0, 9, 500)
    order = np.lexsort((line, band))
    rows = pa.RecordBatch.from_arrays([pa.array(band[order]), pa.array(line[order])], ["band", "id"])
    expected = {(b, i, min(line[band == b]), p) for b in set(band.tolist()) for p, i in enumerate(sorted(set(line[band == b].tolist()))) if p}
    for size in (1, 7, 500):
        met = line_dedup._met(iter([rows.slice(k, size) for k in range(0, 500, size)]))
        assert {tuple(r.values()) for b in met for r in b.to_pylist()} == expected


def test_passages_equal_a_plain_search(spark, sf001):
    """Every run of units but the earliest is removed: the same runs, compared in one dictionary."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()
    runs = defaultdict(set)
    for doc in docs:
        for chunk in textscan.chunks(pa.array([doc.text])):
            digest, _, begin, end, words = passage_dedup._unit_runs(chunk, 20)
            raw = chunk.data.tobytes()
            for d, a, b in zip(digest.tolist(), words.start[begin].tolist(), words.end[end - 1].tolist()):
                runs[d].add((doc.doc_id, len(raw[:a].decode()), len(raw[:b].decode())))
    gone = defaultdict(set)
    for places in runs.values():
        first = min(places)
        for i, a, b in places - {first}:
            gone[i].update(range(a, b))
    found = passage_dedup.dedup_passages(spark.createDataFrame(docs)).collect()
    assert sum(map(bool, gone.values())) > 50
    for doc in found:
        covered = {k for r in doc.removed for k in range(r.start, r.end)}
        # Neighbouring ranges merge over the one character between them.
        assert gone[doc.doc_id] <= covered and len(covered - gone[doc.doc_id]) <= len(doc.removed) * 50


def test_lists_reach_documents_by_both_ways(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a", 7), (2, "b", 8), (None, "c", 9)], "doc_id long, text string, gone int")
    lists = spark.createDataFrame([(2, [5])], "id long, gone array<long>")
    rows = lambda: sorted(map(str, with_lists(docs, lists, "doc_id").collect()))
    joined = rows()
    monkeypatch.setattr("stationlab.llm.joins.MOST_ENTRIES", 0)
    assert rows() == joined and "gone=[5]" in joined[1]


def test_clashing_result_columns_are_replaced(spark):
    docs = spark.createDataFrame([(1, "Some line that comes again and again.", "x", "y")] * 2, "doc_id long, text string, removed string, removed_lines string")
    assert {len(r) for r in line_dedup.dedup_lines(docs).select(F.size("removed_lines").alias("n")).collect()} == {1}
    assert passage_dedup.dedup_passages(docs).select("removed").count() == 2
