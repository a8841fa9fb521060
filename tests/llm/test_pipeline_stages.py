"""The corpus pipeline: what each stage keeps and drops, and the whole run; short texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus_operators import needs_tokenizer, sentence

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


def table(spark, texts: dict):
    return spark.createDataFrame([(i, t, "xx", None, len(t or "")) for i, t in texts.items()], COLUMNS)


def test_bad_documents_go(spark, docs, sf001):
    kept = corpus_pipeline.good_documents(spark, docs, sf001)
    assert kept.columns == docs.columns
    labels = spark.read.parquet(f"{sf001}/labels.parquet").join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left")
    shares = {r.quality: r.share for r in labels.groupBy("quality").agg((F.count("kept") / F.count("*")).alias("share")).collect()}
    assert shares[1] > 0.95 and shares[0] < 0.05


def test_repeated_lines_and_emptied_documents_go(spark):
    line, other = sentence(400, 20), sentence(401, 20)
    found = corpus_pipeline.documents_with_own_lines(spark, table(spark, {1: line, 2: f"{other}\n{line}", 3: line, 4: None, 5: ""}), "")
    assert {r.doc_id: (r.text, r.n_chars) for r in found.collect()} == {1: (line, len(line)), 2: (other, len(other)), 4: (None, None), 5: ("", 0)}


def test_one_of_each_group_of_copies_stays(spark):
    copies = {10 * k + n: sentence(400 + k, 200) + " end" * n for k in range(1, 30) for n in range(2)}  # nearly the same
    found = corpus_pipeline.distinct_documents(spark, table(spark, copies | {5: sentence(403), 6: None}), "")
    assert {r.doc_id for r in found.collect()} == {5, 6, *range(10, 300, 10)}


@needs_tokenizer
def test_run_packs_what_the_stages_keep(spark, docs, sf001):
    pieces = corpus_pipeline.run(spark, sf001).select("doc_id", "length", "doc_tokens", "sequence_id", "offset").collect()
    tokens, ends = {}, {}
    for r in pieces:
        tokens[r.doc_id] = tokens.get(r.doc_id, 0) + r.length
        ends[r.sequence_id] = max(ends.get(r.sequence_id, 0), r.offset + r.length)
    assert all(tokens[r.doc_id] == r.doc_tokens for r in pieces) and max(ends.values()) <= 4096
    assert 0.4 * docs.count() < len(tokens) < docs.count()
