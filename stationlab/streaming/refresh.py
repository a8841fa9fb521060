"""Tables kept current as station files land, late files included: the daily table and the board of latest values.

Cleaning depends on statistics of a station's whole history, so a new file can change any earlier day of its station: an
append-only windowed aggregate cannot equal the batch job. The statistics themselves are kept in a form that a
batch only adds to. Each micro-batch appends its rows to the raw table, brings the counts of the stations it touched up
to date, cleans those stations' rows and overwrites exactly their partitions of the stored table. When codes were
registered, dropped or reordered since the last batch, earlier files may belong to other stations, and everything is
derived anew. After every batch the stored table equals the batch job over everything received; replaying a batch
rewrites the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationlab.operators.common import registry_bound
from stationlab.operators.deliveries import latest_values
from stationlab.operators.labels import FEW_CODES, label_readings
from stationlab.operators.profile import profile_of_counts
from stationlab.operators.quality import clean_observations
from stationlab.operators.rollup import daily_rollup
from stationlab.plans.io import read_stored, write_table
from stationlab.schema import DAILY_SCHEMA, READINGS_SCHEMA, SOURCE_FILE, STATION
from stationlab.streaming import statistics
from stationlab.streaming.files import station_file_stream
from stationlab.streaming.ingest import append_batch

LATEST_SCHEMA = T.StructType([T.StructField(STATION, T.StringType()), T.StructField("measure", T.StringType()),
                              T.StructField("last_time", T.TimestampNTZType()), T.StructField("value", T.DoubleType())])
REGISTRY_SCHEMA = T.StructType([T.StructField("station_code", T.StringType()), T.StructField("match_order", T.LongType()),
                                T.StructField("batch_id", T.LongType())])
FILES_SCHEMA = T.StructType([T.StructField(SOURCE_FILE, T.StringType()), T.StructField("batch_id", T.LongType())])
STORED_SCHEMA = T.StructType([*READINGS_SCHEMA, T.StructField("batch_id", T.LongType())])

#: From the cleaned history of some stations to their rows of the stored table.
Derive = Callable[[DataFrame], DataFrame]

#: The daily table, and the newest valid value of each measure.
daily_of: Derive = daily_rollup
latest_of: Derive = latest_values


def received_files(received: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The files of all batches up to this one: the list stored at ``path``, after adding the batches that it lacks."""
    spark = received.sparkSession
    last = read_stored(spark, path, FILES_SCHEMA).where(F.col("batch_id") < batch_id).select(F.max("batch_id")).first()[0]
    new = received if last is None else received.where(F.col("batch_id") > last)
    (new.select(SOURCE_FILE, "batch_id").distinct().write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
    return read_stored(spark, path, FILES_SCHEMA)


def refresh_batch(batch: DataFrame, batch_id: int, stations: DataFrame, raw_path: str, table_path: str, derive: Derive) -> None:
    spark, bound = batch.sparkSession, registry_bound(stations)
    append_batch(batch, batch_id, raw_path)
    # From here on the batch is read from the raw table: opening thousands of small station files again takes far longer.
    received = read_stored(spark, raw_path, STORED_SCHEMA)
    # Many codes are looked up once a file. The files are listed batch by batch, so that the whole history isn't read for it.
    files = received_files(received, batch_id, f"{table_path}-files") if bound > FEW_CODES else None
    history = label_readings(received, stations, files=files)
    registry_path, counts_path = f"{table_path}-registry", f"{table_path}-counts"

    def rows_of(some: DataFrame, counts: DataFrame) -> DataFrame:
        return derive(clean_observations(some, profile_of_counts(counts, bound), bound))

    # The registry is stored with the batch that last derived everything (also in a row without a code), because a
    # replay of that batch must do so again.
    known = {tuple(r) for r in read_stored(spark, registry_path, REGISTRY_SCHEMA).collect()}
    codes = {(r.station_code, r.match_order) for r in stations.select("station_code", "match_order").collect()} | {(None, None)}
    if codes != {(code, order) for code, order, _ in known} or batch_id in {number for *_, number in known}:
        write_table(rows_of(history, statistics.rebuild(history, batch_id, counts_path)), table_path, [STATION], cluster=True)
        write_table(spark.createDataFrame([(*code, batch_id) for code in codes], REGISTRY_SCHEMA), registry_path)
        return
    touched, counts = statistics.add_batch(history.where(F.col("batch_id") == batch_id), batch_id, counts_path)
    if touched:
        rows = rows_of(history.where(F.col(STATION).isin(touched)), counts)
        (rows.repartition(STATION).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(STATION).parquet(table_path))


def read_daily(spark: SparkSession, daily_path: str) -> DataFrame:
    """The stored daily table."""
    return read_stored(spark, daily_path, DAILY_SCHEMA)


def read_latest(spark: SparkSession, board_path: str) -> DataFrame:
    """The stored board of latest values."""
    return read_stored(spark, board_path, LATEST_SCHEMA)


def start_refresh(spark: SparkSession, landing_dir: str, stations: DataFrame, raw_path: str, table_path: str,
                  checkpoint_path: str, derive: Derive = daily_of, *, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping ``table_path`` up to date with files landing in ``landing_dir``.

    The table is the daily one, or with ``derive=latest_of`` the board of latest values.
    """
    writer = (
        station_file_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda b, i: refresh_batch(b, i, stations, raw_path, table_path, derive))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
