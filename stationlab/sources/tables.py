"""Declared-schema readers.

A folder of tables holds one Parquet dataset per table, named ``<table>.parquet``. Readers never infer
types: they apply the declared schema, so column pruning and filter pushdown reach the Parquet scan and a
file with an unexpected layout cannot silently change the result's types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions.expressions import file_base_name, nan_to_null
from stationlab.schema import (
    LANDINGS_SCHEMA,
    MEASURES,
    READINGS_SCHEMA,
    REQUESTS_SCHEMA,
    SOURCE_FILE,
    STATION_FILE_SCHEMA,
    STATIONS_SCHEMA,
    TIME,
    RECORD,
    require_columns,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _physical_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names stored in the dataset's Parquet footer (no data is read)."""
    return spark.read.parquet(path).columns


def read_readings(spark: SparkSession, tables_dir: str, *, raw_nan: bool = False) -> DataFrame:
    """Delivered readings: ``source_file``, ``Time``, the eight measures and ``RECORD``.

    Fails when a canonical measure column is missing from the stored data; extra logger columns are never
    read. NaN becomes NULL unless ``raw_nan`` is set (validation jobs that count NaN need the raw values).
    """
    path = table_path(tables_dir, "readings")
    require_columns(_physical_columns(spark, path), [SOURCE_FILE, TIME, RECORD, *MEASURES], f"readings at {path}")
    df = spark.read.schema(READINGS_SCHEMA).parquet(path)
    if raw_nan:
        return df
    return df.select(SOURCE_FILE, TIME, RECORD, *[nan_to_null(F.col(m)).alias(m) for m in MEASURES])


def read_station_files(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Station files as readings, with ``source_file`` taken from each file's name.

    ``location`` is a folder (every ``*.parquet`` file directly in it; an empty folder gives an empty frame with
    the full schema) or an explicit list of files. Columns missing from a file read as NULL; extra logger
    columns are not read. ``_metadata.file_path`` is URL-encoded, so the base name is decoded to match the
    delivered name exactly (spaces included).
    """
    reader = spark.read.schema(STATION_FILE_SCHEMA)
    if isinstance(location, str):
        df = reader.option("pathGlobFilter", "*.parquet").parquet(location)
    else:
        df = reader.parquet(*location)
    name = file_base_name(F.col("_metadata.file_path"))
    return df.select(
        name.alias(SOURCE_FILE), TIME, RECORD, *[nan_to_null(F.col(m)).alias(m) for m in MEASURES]
    )


def read_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station registry: one row per station code, with its matching priority ``match_order``."""
    return spark.read.schema(STATIONS_SCHEMA).parquet(table_path(tables_dir, "stations"))


def read_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per arrival of a file in the landing folder."""
    return spark.read.schema(LANDINGS_SCHEMA).parquet(table_path(tables_dir, "landings"))


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station report requests as typed by requesters."""
    return spark.read.schema(REQUESTS_SCHEMA).parquet(table_path(tables_dir, "report_requests"))
