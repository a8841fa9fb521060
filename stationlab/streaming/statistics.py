"""Station statistics that grow with the stream: moments and counts of gusts per station, added up batch by batch.

A station's counts are stored in two places in turn. A batch reads the newest counts older than itself and writes into
the other place, so a batch that is replayed after a failure finds what it found before and never counts rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlab.operators.common import checkpointed
from stationlab.operators.profile import merged_counts, value_counts
from stationlab.plans.io import read_stored
from stationlab.schema import STATION

COUNTS_SCHEMA = T.StructType([
    T.StructField(STATION, T.StringType()), T.StructField("place", T.IntegerType()), T.StructField("upto_batch", T.LongType()),
    T.StructField("measure", T.StringType()), T.StructField("value", T.DoubleType()), T.StructField("value_count", T.LongType()),
    *(T.StructField(name, T.DoubleType()) for name in ("squares", "lowest", "highest"))])


def _newest_before(spark: SparkSession, path: str, batch_id: int, touched: list[str]) -> DataFrame:
    """Stored counts of the ``touched`` stations as they were before the batch."""
    stored = read_stored(spark, path, COUNTS_SCHEMA).where(F.col(STATION).isin(touched) & (F.col("upto_batch") < batch_id))
    newest = F.max("upto_batch").over(Window.partitionBy(STATION))
    versions = stored.select(STATION, "place", "upto_batch").distinct().withColumn("newest", newest).where("upto_batch = newest")
    return stored.join(F.broadcast(versions.select(STATION, "place")), [STATION, "place"])  # one row a station


def add_batch(labelled: DataFrame, batch_id: int, path: str) -> tuple[list[str], DataFrame]:
    """Add a batch's rows to the stored counts; returns the stations that the batch touched and their whole counts."""
    added = checkpointed(value_counts(labelled))
    # At most one station per registered code plus the unknown label.
    touched = [r[0] for r in added.select(STATION).distinct().collect()]
    before = checkpointed(_newest_before(labelled.sparkSession, path, batch_id, touched))
    counts = checkpointed(merged_counts(before.drop("place", "upto_batch"), added))
    used = before.select(STATION, F.col("place").alias("used")).distinct()
    versioned = counts.join(F.broadcast(used), STATION, "left").withColumn("place", 1 - F.coalesce("used", F.lit(1)))
    _write(versioned.drop("used"), batch_id, path, "dynamic")
    return touched, counts


def rebuild(labelled: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Count the whole history anew, as after a change of the station registry."""
    counts = checkpointed(value_counts(labelled))
    _write(counts.withColumn("place", F.lit(0)), batch_id, path, "static")
    return counts


def _write(rows: DataFrame, batch_id: int, path: str, mode: str) -> None:
    (rows.withColumn("upto_batch", F.lit(batch_id).cast("long")).repartition(STATION).write.mode("overwrite")
     .option("partitionOverwriteMode", mode).partitionBy(STATION, "place").parquet(path))
