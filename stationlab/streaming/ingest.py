"""Streaming ingest: append each landed file's rows to the raw table, which labels them with their station.

Each micro-batch is written under its own ``batch_id`` partition with dynamic overwrite, so a batch replayed
after a failure replaces its own output instead of duplicating it: together with the file source's
checkpoint this gives exactly-once rows in the raw table. Stations are told from the file names when the table is
read, so a code registered later also labels what arrived before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlab.operators.labels import label_readings
from stationlab.plans.io import read_stored
from stationlab.schema import READINGS_SCHEMA
from stationlab.streaming.files import station_file_stream


def append_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write one batch's rows under its id; rewriting the same batch replaces it."""
    (
        rows.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_raw(spark: SparkSession, raw_path: str, stations: DataFrame) -> DataFrame:
    """The raw table as ingested so far, labelled by the given registry; empty before anything landed."""
    return label_readings(read_stored(spark, raw_path, READINGS_SCHEMA), stations)


def start_ingest(spark: SparkSession, landing_dir: str, raw_path: str, checkpoint_path: str, *,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start ingesting files from ``landing_dir`` into ``raw_path``; ``checkpoint_path`` records progress.

    With ``available_now`` the query processes what has landed and stops; otherwise it keeps running.
    """
    writer = (
        station_file_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda b, i: append_batch(b, i, raw_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
