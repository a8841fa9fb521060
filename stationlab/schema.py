"""Column names, types and the declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql import types as T

STATION = "station"
TIME = "Time"
DATE = "Date"
SOURCE_FILE = "source_file"
RECORD = "RECORD"

# The eight measures of a station reading, in the canonical column order.
MEASURES: tuple[str, ...] = (
    "Temp_Avg",
    "WSpeed_Avg",
    "WSpeed_Max",
    "Rain_Tot",
    "Press_Avg",
    "Rad_Avg",
    "RH_Avg",
    "WDir_Avg",
)

# Label used for rows whose file name holds no registered station code.
UNKNOWN_STATION = "Unknown"

# Columns of a delivered readings row that the jobs use; logger extras are not read at all.
READINGS_SCHEMA = T.StructType(
    [
        T.StructField(SOURCE_FILE, T.StringType(), True),
        T.StructField(TIME, T.TimestampNTZType(), True),
        *[T.StructField(m, T.DoubleType(), True) for m in MEASURES],
        T.StructField(RECORD, T.LongType(), True),
    ]
)

# A station file as delivered: no file-name column, the station is only in the name of the file.
STATION_FILE_SCHEMA = T.StructType(
    [T.StructField(TIME, T.TimestampNTZType(), True), *[T.StructField(m, T.DoubleType(), True) for m in MEASURES],
     T.StructField(RECORD, T.LongType(), True)]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_code", T.StringType(), True),
        T.StructField("station_name", T.StringType(), True),
        T.StructField("network", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("elevation_m", T.DoubleType(), True),
        T.StructField("match_order", T.LongType(), True),
        T.StructField("commissioned", T.DateType(), True),
        T.StructField("sensors", T.ArrayType(T.StringType()), True),
    ]
)

LANDINGS_SCHEMA = T.StructType(
    [
        T.StructField("landing_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("byte_size", T.LongType(), True),
        T.StructField("checksum", T.StringType(), True),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("station_ref", T.StringType(), True),
        T.StructField("start_date", T.StringType(), True),
        T.StructField("end_date", T.StringType(), True),
        T.StructField("requested_at", T.TimestampNTZType(), True),
    ]
)

# Schema of the quality-controlled daily table.
DAILY_SCHEMA = T.StructType(
    [T.StructField(STATION, T.StringType(), True), T.StructField(DATE, T.DateType(), True)]
    + [T.StructField(m, T.DoubleType(), True) for m in MEASURES]
)


class MissingColumnError(ValueError):
    """Raised when an input lacks a column the jobs cannot do without."""


def require_columns(columns, required, what: str) -> None:
    """Fail with a clear message when any of ``required`` is absent from ``columns``."""
    missing = [c for c in required if c not in set(columns)]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s): {', '.join(missing)}")
