"""Jobs for running the network: outage log, registry check, climate anomalies, scatter points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.operators import network as N
from stationlab.operators.labels import label_readings
from stationlab.plans.daily import daily_table, labelled_readings
from stationlab.plans.sql_fragments import LABELLED_CTES, OUTAGES_CTE, with_ctes
from stationlab.schema import SOURCE_FILE, STATION, UNKNOWN_STATION
from stationlab.sources import read_readings, read_stations

# DuckDB SQL: every expected hour of every station as a row, grouped six ways.
COMPLETENESS_REPORT_SQL = with_ctes(LABELLED_CTES, OUTAGES_CTE, """
hours AS (
  SELECT DISTINCT station, date_trunc('hour', "Time") AS hour, 1 AS delivered FROM raw WHERE station <> 'Unknown'
  UNION ALL
  SELECT station, unnest(range(outage_start, outage_end, INTERVAL 1 HOUR)), 0 FROM outages
  WHERE station <> 'Unknown' AND missing_hours <= 8760)""", """
expected AS (
  SELECT s.network, h.station, CAST(date_trunc('month', h.hour) AS DATE) AS month, h.delivered
  FROM hours h JOIN stations s ON s.station_code = h.station)""", body="""
SELECT network, station, month, count(DISTINCT station) AS n_stations, count(*) AS expected_hours,
       CAST(sum(delivered) AS BIGINT) AS delivered_hours, 100 * sum(delivered) / count(*) AS percent
FROM expected GROUP BY GROUPING SETS ((network, station, month), (network, station), (network, month), (network), (month), ())
HAVING count(*) > 0""")


def station_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch of hours in which a station delivered no reading."""
    return N.station_outages(labelled_readings(spark, tables_dir).readings)


def completeness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of expected hours that were delivered, by network, station and month with all totals."""
    lab = labelled_readings(spark, tables_dir)
    return N.completeness_report(lab.readings.where(F.col(STATION) != UNKNOWN_STATION), lab.stations)


def station_registry_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered stations without files, and codes in file names that are not registered."""
    own = read_readings(spark, tables_dir).select(SOURCE_FILE)
    partners = spark.read.parquet(f"{tables_dir}/partner_readings.parquet").select(SOURCE_FILE)
    files, stations = own.union(partners).distinct(), read_stations(spark, tables_dir)
    return N.registry_check(files, label_readings(files, stations).select(STATION).distinct(), stations)


def monthly_climate_anomalies(spark: SparkSession, tables_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """How far each month at a station departs from the station's normal for that month of the year."""
    return N.monthly_anomalies(daily_table(spark, tables_dir, daily))


def temperature_humidity_points(spark: SparkSession, tables_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """Each station's days with their temperature and relative humidity."""
    return N.temperature_humidity_points(daily_table(spark, tables_dir, daily))
