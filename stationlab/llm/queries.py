"""The corpus operators over a folder of tables: each job takes (spark, tables_dir) and returns a DataFrame.

Jobs that tokenise read ``word_bpe_49k.json``, and the token counts ``byte_bpe_50k.json``, from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm.decontamination import contamination
from stationlab.llm.html_extraction import extract_articles
from stationlab.llm.line_dedup import dedup_lines
from stationlab.llm.near_duplicates import near_duplicates
from stationlab.llm.outliers import text_outliers
from stationlab.llm.packing import pack_documents
from stationlab.llm.passage_dedup import dedup_passages
from stationlab.llm.periodic_runs import periodic_runs, strongest_run
from stationlab.llm.quality_ranking import score_documents, train_ranking
from stationlab.llm.token_counts import token_counts
from stationlab.llm.token_files import read_token_files, write_token_files
from stationlab.llm.whitening import fit_whitening, usable_vectors, whiten
from stationlab.session import output_dir


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file that the jobs use."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def outlier_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents judged by plain limits and by robust distance from what is usual for their language and source."""
    return text_outliers(read_table(spark, tables_dir, "documents"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_articles(read_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "path")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by 85 % shared three-word shingles; the smallest id of each group is kept."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in ten-word passages of benchmark items, and in how many items."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document's token ids stands in sequences of 4,096."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that nearly equal an earlier one, and the numbers of the removed lines."""
    return dedup_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as files in document order, read them back, and index them by document."""
    path = output_dir(spark, "document_tokens", tables_dir)
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path())
    return read_token_files(spark, path)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds, and the removed character ranges."""
    return dedup_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a context of ``limit``."""
    counts = token_counts(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 32 whitened components of every embedding, one row each.

    Entries are read in steps of 1/64, as whole numbers (``floor(64 * c) + 1000000``), so that ``deviation``, the sum
    of ``(n * x - sum of x) ** 2`` over all dimensions, is exact; it is null where it exceeds a long. Embeddings that are
    null or hold null, NaN or infinite entries have no rows.
    """
    sound = usable_vectors(read_table(spark, tables_dir, "embeddings"), "embedding")
    steps = sound.select("vec_id", F.transform("vector", lambda c: F.floor(64 * c) + 1_000_000).alias("steps"))
    vectors = usable_vectors(steps, "steps")
    model = fit_whitening(vectors)
    explained = [] if model is None else (model.eigenvalues / model.total).tolist()
    if not explained:
        return spark.createDataFrame([], f"vec_id {dict(steps.dtypes)['vec_id']}, component int, n long, deviation long, "
                                         "whitened double, explained double, identity_error double")
    offsets = F.zip_with(F.col("vector").cast("array<long>"), F.lit([int(s) for s in model.sums]).cast("array<long>"),
                         lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.count).cast("long"), x), s))
    deviation = F.aggregate(offsets, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    rows = whiten(vectors, model, "vec_id").withColumn("deviation", deviation)  # once a vector, before it becomes many rows
    rows = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
                       "whitened", F.get(F.lit(explained), F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the one with most periods, and digests of all runs and of the rest.

    ``runs_sha256`` covers a line ``start,length,period`` for every run; ``collapsed_sha256`` the text without repetitions.
    """
    found = periodic_runs(docs).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
