"""Streaming alarms: sensors that have delivered no value for a day, and when they came back.

A batch stores, per file and day, when each sensor first and last delivered. Within a day no silence is long enough to
matter, so these two times say all, they combine in any order, and a file that lands twice changes nothing. After every
batch the silences are read off the stored days; those not reported before are appended to a log of alarms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationlab.operators.common import checkpointed
from stationlab.operators.labels import label_readings
from stationlab.plans.io import read_stored
from stationlab.schema import DATE, MEASURES, SOURCE_FILE, STATION, TIME, UNKNOWN_STATION
from stationlab.streaming.files import station_file_stream
from stationlab.streaming.ingest import append_batch

#: What loggers write when a sensor gives no value.
NO_VALUE = -9999.0

_TIMES = T.StructType([T.StructField("first", T.TimestampNTZType()), T.StructField("last", T.TimestampNTZType())])
DAYS_SCHEMA = T.StructType([T.StructField(SOURCE_FILE, T.StringType()), T.StructField(DATE, T.DateType()),
                            *[T.StructField(m, _TIMES) for m in MEASURES], T.StructField("newest", T.TimestampNTZType())])
ALARMS_SCHEMA = T.StructType([T.StructField(STATION, T.StringType()), T.StructField("measure", T.StringType()),
                              T.StructField("silent_since", T.TimestampNTZType()), T.StructField("batch_id", T.LongType())])


def delivery_days(readings: DataFrame) -> DataFrame:
    """Per file and day, the first and last time of a value of each measure, and the newest time of any row."""
    def times(measure: str):
        at = F.when(F.col(measure).isNotNull() & ~F.isnan(measure) & (F.col(measure) != NO_VALUE), F.col(TIME))
        return F.struct(F.min(at).alias("first"), F.max(at).alias("last")).alias(measure)

    return readings.groupBy(SOURCE_FILE, F.col(TIME).cast("date").alias(DATE)).agg(*map(times, MEASURES), F.max(TIME).alias("newest"))


def silences(days: DataFrame, stations: DataFrame, hours: int = 24) -> DataFrame:
    """Every span of more than ``hours`` hours (a day or more) without a value of a sensor, from its :func:`delivery_days`.

    ``resumed_at`` is NULL for a sensor that is silent up to the newest reading of the network. Sensors that never
    delivered, and files of no registered station, have no row.
    """
    if hours < 24:
        raise ValueError("silences are told from days, so they last a day at least")
    newest = days.agg(F.max("newest").alias("network_newest"))
    cells = F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m)["first"].alias("first"), F.col(m)["last"].alias("last")) for m in MEASURES)))
    by_day = (label_readings(days, stations).where(F.col(STATION) != UNKNOWN_STATION).select(STATION, DATE, cells)
              .groupBy(STATION, "measure", DATE).agg(F.min("first").alias("first"), F.max("last").alias("last")).where("last is not null"))
    following = F.lead("first").over(Window.partitionBy(STATION, "measure").orderBy(DATE))
    spans = by_day.select(STATION, "measure", F.col("last").alias("silent_since"), following.alias("resumed_at"))
    until = F.coalesce("resumed_at", F.lit(newest.first()[0]).cast("timestamp_ntz"))
    return spans.where(until > F.col("silent_since") + F.make_dt_interval(hours=F.lit(hours)))


def alarm_batch(batch: DataFrame, batch_id: int, stations: DataFrame, days_path: str, alarms_path: str, hours: int = 24) -> None:
    """Store the batch's days and append to the log the silences that no earlier batch reported."""
    spark = batch.sparkSession
    append_batch(delivery_days(batch), batch_id, days_path)
    logged = read_stored(spark, alarms_path, ALARMS_SCHEMA).where(F.col("batch_id") != batch_id)
    key = [STATION, "measure", "silent_since"]
    new = current_silences(spark, days_path, stations, hours).select(key).join(logged, key, "left_anti")
    append_batch(checkpointed(new), batch_id, alarms_path)


def current_silences(spark: SparkSession, days_path: str, stations: DataFrame, hours: int = 24) -> DataFrame:
    """The silences as all files so far tell them; one that a late file disproves is gone."""
    return silences(read_stored(spark, days_path, DAYS_SCHEMA), stations, hours)


def read_alarms(spark: SparkSession, alarms_path: str) -> DataFrame:
    """The log of alarms: each silence once, with the batch that raised it."""
    return read_stored(spark, alarms_path, ALARMS_SCHEMA)


def start_alarms(spark: SparkSession, landing_dir: str, stations: DataFrame, days_path: str, alarms_path: str, checkpoint_path: str, *,
                 hours: int = 24, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start watching the sensors of files that land in ``landing_dir``."""
    writer = (
        station_file_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda b, i: alarm_batch(b, i, stations, days_path, alarms_path, hours))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
