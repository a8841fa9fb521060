"""Token counts, periodic runs and whitening against the tokenizer, brute force and numpy; all texts are made up."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stationlab.llm import periodic_runs, queries, textscan, token_counts, whitening

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
SCHEMA = "doc_id long, text string, id string, n_tokens string, runs int"  # extra columns with the operators' own names


def table(spark, texts: list[str | None]):
    return spark.createDataFrame([(k, t, "clash", "clash", 1) for k, t in enumerate(texts)], SCHEMA)


def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER)


@needs_tokenizer
def test_token_counts_equal_the_tokenizer(spark, sf001):
    parts = ["'s", "'", "s", " ", "  ", "\n", "\t", " ", "'ll", "re", "don't", "'M", "12", "½", "٣", "日本", "語", "　", "é", "!?",
             "...", "_", "a", " x", "\U0001f600", "​", " ", "\x1c", "\x85", "\x00", "�", "Ⅷ",
             "<|endoftext|>", "<|endoftext", "|>"]
    rng = np.random.default_rng(0)
    texts = ["".join(parts[k] for k in rng.integers(0, len(parts), rng.integers(0, 30))) for _ in range(5000)]
    texts += [None, "", "x" * 300_000, " " * 100_000 + "a"]
    texts += [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    expected = [len(e.ids) for e in tokenizer().encode_batch_fast([t or "" for t in texts], add_special_tokens=False)]
    found = {r.doc_id: r for r in token_counts.token_counts(table(spark, texts), TOKENIZER).collect()}
    assert [found[k].n_tokens for k in range(len(texts))] == expected
    assert [found[k].n_bytes for k in range(len(texts))] == [len((t or "").encode()) for t in texts]
    assert token_counts.token_counts(table(spark, texts).limit(0), TOKENIZER).count() == 0


@needs_tokenizer
def test_shared_lengths_change_no_count(spark):
    texts = pa.array(["The quick brown fox, the quicker browner foxes. " * 9, "xqzt qzxt"])
    spec = token_counts.tokenizer_text(TOKENIZER)
    frequent = token_counts.frequent_lengths(spec)
    none = tuple(a[:1] for a in frequent)
    counts = [[token_counts.TokenCounter(spec, t).count(c).tolist() for c in textscan.chunks(texts)] for t in (frequent, none)]
    assert counts[0] == counts[1]


def test_only_byte_level_tokenizers_are_counted(tmp_path):
    path = tmp_path / "words.json"
    path.write_text('{"pre_tokenizer": {"type": "Whitespace"}, "normalizer": null, "added_tokens": []}')
    with pytest.raises(ValueError, match="byte-level"):
        token_counts._check(path.read_text())


def brute_runs(words: list, exponent: int, least: int) -> list[tuple[int, int, int]]:
    """Every longest stretch that repeats at some distance; the smallest distance of each."""
    found = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(exponent * period, least):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((a, b - a, p) for (a, b), p in found.items())


def collapsed(words: list[str], runs) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_brute_force(spark):
    rng, texts = np.random.default_rng(1), []
    for _ in range(600):
        kinds = rng.integers(1, 4)
        words = [str(x) for x in rng.integers(0, kinds, rng.integers(0, 40))]
        period = [str(x) for x in rng.integers(0, 6, rng.integers(1, 25))]
        words += (period * 8)[: rng.integers(0, 8 * len(period) + 1)] + [str(x) for x in rng.integers(0, kinds, rng.integers(0, 9))]
        texts.append(" ".join(words))
    texts += [None, "", " \n ", "é  é\té é é é é", "x " * 5000]
    for exponent, least in ((4, 6), (2, 2)):
        found = {r.doc_id: r for r in periodic_runs.periodic_runs(table(spark, texts), exponent, least).collect()}
        for k, text in enumerate(texts):
            words = (text or "").split()
            runs = brute_runs(words, exponent, least) if len(words) < 5000 else [(0, 5000, 1)]
            assert (found[k].n_words, [tuple(r) for r in found[k].runs]) == (len(words), runs), text
            assert found[k].collapsed == collapsed(words, runs)
    assert periodic_runs.periodic_runs(table(spark, texts).limit(0)).count() == 0


def test_sequences_of_two_words_without_long_runs():
    # The parity of binary digits holds squares but no cubes; sums that wrap at a power of two would see some.
    keys = textscan.mix(np.array([k.bit_count() & 1 for k in range(1 << 13)], np.uint64) + np.uint64(9))
    first = np.array([0, len(keys)])
    assert len(periodic_runs.runs_of(keys, first, 3, 3)[0]) == 0 < len(periodic_runs.runs_of(keys, first, 2, 2)[0])


def test_strongest_run_compares_exactly(spark):
    runs = "array(named_struct('start', 0L, 'length', 9L, 'period', 2L), named_struct('start', 9L, 'length', 18L, 'period', 4L), " \
           "named_struct('start', 40L, 'length', 4000000000000001L, 'period', 800000000000000L), " \
           "named_struct('start', 41L, 'length', 5L, 'period', 1L))"
    best = spark.sql(f"select {runs} as runs").select(periodic_runs.strongest_run(F.col("runs")).alias("r")).first().r
    assert best.start == 40


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(400, 6)) @ np.diag([1, 5, 0.2, 30, 3, 1e-4]) @ rng.normal(size=(6, 6)) + 100
    rows = [(k, [float(x) for x in v], "clash") for k, v in enumerate(data)]
    odd = [(900, None, ""), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (902, [float("nan")] * 6, ""), (903, [float("inf")] * 6, ""),
           (904, [1.0, 2.0], ""), (905, [], "")]
    vectors = whitening.usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, v array<double>, whitened string"), "v")
    model = whitening.fit_whitening(vectors)
    values, axes = np.linalg.eigh(np.cov(data.T, bias=True))
    assert model.count == 400 and np.allclose(model.eigenvalues[:5], values[::-1][:5], rtol=1e-9)
    assert np.allclose(np.abs((model.components * axes.T[::-1]).sum(1)), 1) and model.identity_error < 1e-5
    found = np.array([r.whitened for r in whitening.whiten(vectors, model, "vec_id").orderBy("vec_id").collect()])
    assert found.shape == (400, 6) and np.allclose(found.T @ found / 400, np.eye(6), atol=1e-5)


def test_whitening_without_variation(spark):
    rows = spark.createDataFrame([(k, [1.0, float(k % 5), 2.0 * (k % 5)]) for k in range(50)], "vec_id long, v array<double>")
    model = whitening.fit_whitening(whitening.usable_vectors(rows, "v"))
    assert np.allclose(model.eigenvalues, [10.0]) and np.allclose(model.components, [[0, 5**-0.5, 2 * 5**-0.5]])
    assert len(whitening.fit_whitening(whitening.usable_vectors(rows.where("vec_id % 5 = 1"), "v")).eigenvalues) == 0
    assert whitening.fit_whitening(whitening.usable_vectors(rows.limit(0), "v")) is None


def test_whitened_embeddings_of_a_folder(spark, sf001):
    raw = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    steps = {k: [math.floor(64 * c) + 1_000_000 for c in v] for k, v in raw.items() if v is not None and all(map(math.isfinite, v))}
    sums = [sum(column) for column in zip(*steps.values())]
    found = queries.whitened_embeddings(spark, sf001).collect()
    assert len(found) == 32 * len(steps) and {r.n for r in found} == {len(steps)}
    assert all(r.deviation == sum((r.n * x - s) ** 2 for x, s in zip(steps[r.vec_id], sums)) for r in found if r.component == 7)
    assert max(r.identity_error for r in found) < 1e-9
