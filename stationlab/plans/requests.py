"""Report request jobs: validation with quarantine, daily slices and per-request period reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.operators import requests as Q
from stationlab.operators.common import registry_bound
from stationlab.plans.daily import daily_table, labelled_readings
from stationlab.plans.io import read_table, write_table
from stationlab.plans.sql_fragments import DAILY_CTES, LABELLED_CTES, with_ctes
from stationlab.schema import MEASURES
from stationlab.session import output_dir
from stationlab.sources import read_landings, read_requests, read_stations

# DuckDB SQL stating each job's result, used by the tests.
_DAY = """CASE WHEN regexp_full_match(trim({c}, ' \t\n\r'), '\\d{{4}}-\\d{{2}}-\\d{{2}}(T([01]\\d|2[0-3]):[0-5]\\d(:[0-5]\\d(\\.\\d+)?)?(Z|[+-]\\d{{2}}:?\\d{{2}})?)?')
           THEN try_strptime(substr(trim({c}, ' \t\n\r'), 1, 10), '%Y-%m-%d')::DATE END"""

VALIDATED_CTE = f"""
validated AS (
  SELECT request_id, s.station_code AS station, start_day, end_day,
         CASE WHEN s.station_code IS NULL THEN 'bad_station'
              WHEN start_day IS NULL OR end_day IS NULL THEN 'bad_date'
              WHEN start_day > end_day THEN 'empty_period' ELSE 'ok' END AS status
  FROM (SELECT request_id, upper(trim(station_ref, ' \t\n\r')) AS ref,
               {_DAY.format(c="start_date")} AS start_day, {_DAY.format(c="end_date")} AS end_day
        FROM report_requests) r
  LEFT JOIN stations s ON s.station_code = r.ref)"""

REPORT_REQUEST_VALIDATION_SQL = with_ctes(VALIDATED_CTE, body="SELECT * FROM validated")

REQUEST_DAILY_SLICES_SQL = with_ctes(*DAILY_CTES, VALIDATED_CTE, body=f"""
SELECT v.request_id, d.station, d."Date", {", ".join(f'd."{m}"' for m in MEASURES)}
FROM validated v JOIN daily d ON d.station = v.station AND d."Date" BETWEEN v.start_day AND v.end_day
WHERE v.status = 'ok'""")

REQUESTED_PERIOD_REPORTS_SQL = with_ctes(*DAILY_CTES, VALIDATED_CTE, body="""
SELECT v.request_id, v.station, v.start_day AS first_day, v.end_day AS last_day, count(d."Date") AS total_days,
       avg(d."Temp_Avg") AS temp_mean, max(d."Temp_Avg") AS temp_max, min(d."Temp_Avg") AS temp_min,
       avg(d."RH_Avg") AS rh_mean, avg(d."WSpeed_Avg") AS wind_mean, max(d."WSpeed_Max") AS gust_max,
       coalesce(sum(d."Rain_Tot"), 0.0) AS rain_total
FROM validated v LEFT JOIN daily d ON d.station = v.station AND d."Date" BETWEEN v.start_day AND v.end_day
WHERE v.status = 'ok'
GROUP BY v.request_id, v.station, v.start_day, v.end_day""")

REPORTS_TO_REISSUE_SQL = with_ctes(LABELLED_CTES, VALIDATED_CTE, """
arrivals AS (SELECT file_name, min(landed_at) AS arrived_at FROM landings GROUP BY file_name)""", body="""
SELECT v.request_id, v.station, r.requested_at, count(DISTINCT x.source_file) AS n_late_files, max(a.arrived_at) AS last_arrival
FROM validated v JOIN report_requests r USING (request_id)
JOIN raw x ON x.station = v.station AND CAST(x."Time" AS DATE) BETWEEN v.start_day AND v.end_day
JOIN arrivals a ON a.file_name = x.source_file AND a.arrived_at > r.requested_at
WHERE v.status = 'ok' GROUP BY ALL""")


def _validated(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    stations = read_stations(spark, tables_dir)
    bound = registry_bound(stations)
    return Q.validate_requests(read_requests(spark, tables_dir), stations, bound), bound


def report_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every request; requests that cannot be served are written to a quarantine table."""
    validated, _ = _validated(spark, tables_dir)
    write_table(validated.where(F.col("status") != Q.STATUS_OK),
                output_dir(spark, "report_request_quarantine", tables_dir))
    return validated


def request_daily_slices(spark: SparkSession, tables_dir: str,
                         daily: DataFrame | None = None) -> DataFrame:
    """Daily rows inside each valid request's period."""
    validated, bound = _validated(spark, tables_dir)
    slices = Q.request_daily_slices(validated, daily_table(spark, tables_dir, daily, materialize=True), bound)
    return slices.orderBy("request_id", "Date")


def requested_period_reports(spark: SparkSession, tables_dir: str,
                             daily: DataFrame | None = None) -> DataFrame:
    """Write one report record per valid request (metrics over the requested period) and return them."""
    validated, bound = _validated(spark, tables_dir)
    reports = Q.requested_period_reports(validated, daily_table(spark, tables_dir, daily, materialize=True), bound)
    path = output_dir(spark, "requested_period_reports", tables_dir)
    write_table(reports, path)
    return read_table(spark, path, reports.schema)


def reports_to_reissue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested reports whose period has since received further station files, so that their figures are out of date."""
    validated, bound = _validated(spark, tables_dir)
    asked = validated.join(read_requests(spark, tables_dir).select("request_id", "requested_at"), "request_id")
    return Q.reports_to_reissue(asked, labelled_readings(spark, tables_dir).readings, read_landings(spark, tables_dir), bound)
