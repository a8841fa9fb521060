"""Streaming monitor: running count of raw readings per station and day as files land.

Each micro-batch stores its partial counts per file and day under its batch id; the monitor view labels the files
with their stations and sums the counts. Files are read once (the file source's checkpoint), so every readings row counts once however
late or often its file lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationlab.operators.labels import label_readings
from stationlab.plans.io import read_stored
from stationlab.schema import DATE, SOURCE_FILE, STATION, TIME
from stationlab.streaming.files import station_file_stream
from stationlab.streaming.ingest import append_batch

COUNTS_SCHEMA = T.StructType([T.StructField(SOURCE_FILE, T.StringType()), T.StructField(DATE, T.DateType()), T.StructField("n_rows", T.LongType())])


def count_batch(batch: DataFrame, batch_id: int, counts_path: str) -> None:
    counts = batch.groupBy(SOURCE_FILE, F.col(TIME).cast("date").alias(DATE)).agg(F.count("*").alias("n_rows"))
    append_batch(counts, batch_id, counts_path)


def station_day_counts(spark: SparkSession, counts_path: str, stations: DataFrame) -> DataFrame:
    """Rows and distinct files per (station, Date) over all batches so far."""
    return (
        label_readings(read_stored(spark, counts_path, COUNTS_SCHEMA), stations)
        .groupBy(STATION, DATE)
        .agg(F.sum("n_rows").alias("n_rows"), F.count_distinct(SOURCE_FILE).alias("n_files"))
    )


def start_monitor(spark: SparkSession, landing_dir: str, counts_path: str, checkpoint_path: str, *,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    writer = (
        station_file_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda b, i: count_batch(b, i, counts_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
