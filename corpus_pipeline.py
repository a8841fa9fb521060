"""From raw documents to packed training sequences, in five stages that each write a Parquet table.

Each stage takes (spark, docs, tables_dir), works on all documents that the one before kept, and returns the
columns of ``documents``; the last returns the packed pieces. ``run`` applies them to a folder of tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm.decontamination import contamination
from stationlab.llm.line_dedup import dedup_lines
from stationlab.llm.near_duplicates import near_duplicates
from stationlab.llm.packing import pack_documents
from stationlab.llm.quality_ranking import accepted_documents, train_ranking
from stationlab.llm.queries import read_table, tokenizer_path
from stationlab.operators.common import broadcast_if_small, checkpointed
from stationlab.session import shared_dir


def _without(docs: DataFrame, rejected: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose ``key`` is listed; rows with a null key stay."""
    return docs.join(broadcast_if_small(checkpointed(rejected.select(key).distinct())), key, "left_anti").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that a ranking learned from the quality labels accepts."""
    return accepted_documents(docs, train_ranking(docs, read_table(spark, tables_dir, "labels")))


def documents_with_own_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that nearly repeat elsewhere; a document that loses all of its text goes."""
    cleaned = dedup_lines(docs).where((F.size("removed_lines") == 0) | (F.trim("text") != ""))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def unseen_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of a benchmark item; those without an id are told by their text."""
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    found = contamination(keyed, read_table(spark, tables_dir, "benchmark"), id_col="_key").where("contaminated")
    return _without(keyed, found, "_key").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids of the remaining documents into sequences of 4,096."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", documents_with_own_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's table is written to the shared folder and read again."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
