"""Validation jobs over deliveries: file labels review, inventories, repeated and off-grid times, landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators import labels as L
from stationlab.operators import validation as V
from stationlab.plans.daily import labelled_readings
from stationlab.plans.sql_fragments import LABELLED_CTES, with_ctes
from stationlab.schema import MEASURES, SOURCE_FILE, STATION
from stationlab.sources import read_landings, read_readings, read_stations

# DuckDB SQL stating each job's result, used by the tests.
_RAW_NAN = """
rawn AS (SELECT l.station, r.* FROM readings r JOIN labels l USING (source_file))"""

_SAME = " AND ".join(
    f"""(count(*) FILTER (WHERE "{m}" IS NULL) = count(*) OR count(*) FILTER (WHERE isnan("{m}")) = count(*)
     OR (count(*) FILTER (WHERE "{m}" IS NULL) = 0 AND count(*) FILTER (WHERE isnan("{m}")) = 0
         AND min("{m}") = max("{m}")))""" for m in MEASURES)

DUPLICATE_TIME_CHECK_SQL = with_ctes(LABELLED_CTES, _RAW_NAN, body=f"""
SELECT station, "Time", count(*) AS n_rows, count(DISTINCT source_file) AS n_files, NOT ({_SAME}) AS conflicting
FROM rawn GROUP BY station, "Time" HAVING count(*) >= 2""")

OFF_GRID_READINGS_SQL = with_ctes(LABELLED_CTES, """
spans AS (SELECT station, min("Time") AS first_time FROM raw GROUP BY station)""", body="""
SELECT r.station, s.first_time, count(*) AS n_rows,
       count(*) FILTER (WHERE (epoch_us(r."Time") - epoch_us(s.first_time)) % 3600000000 <> 0) AS n_off_grid
FROM raw r JOIN spans s USING (station) GROUP BY r.station, s.first_time""")

FILE_INVENTORY_SQL = with_ctes(LABELLED_CTES, _RAW_NAN, body=f"""
SELECT source_file, any_value(station) AS station, count(*) AS n_rows, min("Time") AS first_time,
       max("Time") AS last_time,
       {", ".join(f'count("{m}") FILTER (WHERE NOT isnan("{m}")) AS "nn_{m}"' for m in MEASURES)}
FROM rawn GROUP BY source_file""")

LANDING_RECONCILIATION_SQL = """
WITH landed AS (SELECT file_name, count(*) AS n_landings, min(landed_at) AS first_landed_at,
                       max(landed_at) AS last_landed_at FROM landings GROUP BY file_name),
     read AS (SELECT source_file AS file_name, count(*) AS n_rows FROM readings GROUP BY source_file)
SELECT file_name, coalesce(n_landings, 0) AS n_landings, first_landed_at, last_landed_at,
       coalesce(n_rows, 0) AS n_rows
FROM landed FULL OUTER JOIN read USING (file_name)"""


def duplicate_time_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station hours delivered more than once, and whether the copies disagree."""
    return V.duplicate_times(labelled_readings(spark, tables_dir, raw_nan=True).readings)


def off_grid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, readings that are not a whole number of hours after the station's first reading."""
    lab = labelled_readings(spark, tables_dir)
    return V.off_grid_readings(lab.readings, lab.station_bound)


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: station, rows, time range and values held per measure."""
    readings = read_readings(spark, tables_dir, raw_nan=True)
    labels = L.file_labels(readings.select(SOURCE_FILE), read_stations(spark, tables_dir)).select(SOURCE_FILE, STATION)
    return V.file_inventory(readings, labels)


def landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files matched against files that yielded readings."""
    return V.landing_reconciliation(read_landings(spark, tables_dir), read_readings(spark, tables_dir))
