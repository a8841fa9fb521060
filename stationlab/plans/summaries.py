"""Jobs over the daily table: station summaries, dashboard indicators, smoothed and long series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators import smoothing as M
from stationlab.operators import summary as S
from stationlab.plans.daily import daily_table
from stationlab.plans.sql_fragments import DAILY_CTES, with_ctes
from stationlab.schema import DATE, MEASURES, STATION

# DuckDB SQL stating each job's result, used by the tests.
DISTINCT_STATIONS_SQL = with_ctes(*DAILY_CTES, body="SELECT DISTINCT station FROM daily")

DAILY_ROW_COUNTS_SQL = with_ctes(*DAILY_CTES, body="SELECT station, count(*) AS n_days FROM daily GROUP BY ROLLUP (station)")

STATION_PERIOD_SQL = with_ctes(*DAILY_CTES, body="""
SELECT station, min("Date") AS first_day, max("Date") AS last_day FROM daily GROUP BY station""")

_HEADLINE = """count(*) AS total_days, avg("Temp_Avg") AS temp_mean, max("Temp_Avg") AS temp_max,
       min("Temp_Avg") AS temp_min, avg("RH_Avg") AS rh_mean"""

STATION_SUMMARY_SQL = with_ctes(*DAILY_CTES, body=f"""
SELECT station, min("Date") AS first_day, max("Date") AS last_day, {_HEADLINE},
       coalesce(sum("Rain_Tot"), 0.0) AS rain_total
FROM daily GROUP BY station""")

MONTHLY_STATION_SUMMARY_SQL = with_ctes(*DAILY_CTES, body=f"""
SELECT station, CAST(date_trunc('month', "Date") AS DATE) AS month, {_HEADLINE},
       coalesce(sum("Rain_Tot"), 0.0) AS rain_total
FROM daily GROUP BY station, CAST(date_trunc('month', "Date") AS DATE)""")

ANNUAL_STATION_SUMMARY_SQL = with_ctes(*DAILY_CTES, body=f"""
SELECT station, CAST(year("Date") AS INTEGER) AS year, {_HEADLINE}, avg("WSpeed_Avg") AS wind_mean,
       max("WSpeed_Max") AS gust_max, coalesce(sum("Rain_Tot"), 0.0) AS rain_total
FROM daily GROUP BY station, year("Date")""")

PERIOD_SUMMARY_SQL = with_ctes(*DAILY_CTES, body=f"""
SELECT station, {_HEADLINE}, avg("WSpeed_Avg") AS wind_mean, max("WSpeed_Max") AS gust_max,
       coalesce(sum("Rain_Tot"), 0.0) AS rain_total
FROM daily WHERE "Date" BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY station""")

# Ordinary least squares over complete pairs.
_OLS = ("""
pairs AS (SELECT station, "Temp_Avg" AS x, "RH_Avg" AS y FROM daily
          WHERE "Temp_Avg" IS NOT NULL AND "RH_Avg" IS NOT NULL)""", """
ols AS (
  SELECT station, count(*) AS n_pairs, var_pop(x) AS vx, var_pop(y) AS vy,
         covar_pop(x, y) / nullif(var_pop(x), 0) AS slope, avg(x) AS mx, avg(y) AS my,
         corr(x, y) AS r
  FROM pairs GROUP BY station)""")

DASHBOARD_STATION_PANEL_SQL = with_ctes(*DAILY_CTES, *_OLS, body="""
SELECT d.station, count(*) AS total_days, avg("Temp_Avg") AS temp_mean, avg("RH_Avg") AS rh_mean,
       coalesce(sum("Rain_Tot"), 0.0) AS rain_total, coalesce(any_value(o.n_pairs), 0) AS n_pairs,
       any_value(CASE WHEN o.vx > 0 THEN o.slope END) AS slope,
       any_value(CASE WHEN o.vx > 0 THEN o.my - o.slope * o.mx END) AS intercept
FROM daily d LEFT JOIN ols o USING (station) GROUP BY d.station""")

FORMATTED_STATION_KPIS_SQL = with_ctes(*DAILY_CTES, body="""
SELECT station, printf('%.1f °C', sum(CAST("Temp_Avg" AS DECIMAL(20, 2)))::DOUBLE / count("Temp_Avg")) AS temp_text,
       printf('%.1f %%', sum(CAST("RH_Avg" AS DECIMAL(20, 2)))::DOUBLE / count("RH_Avg")) AS rh_text,
       printf('%.1f mm', coalesce(sum(CAST("Rain_Tot" AS DECIMAL(20, 2)))::DOUBLE, 0.0)) AS rain_text,
       count(*) AS days
FROM daily GROUP BY station""")

REPORT_FILE_NAMES_SQL = with_ctes(*DAILY_CTES, body="""
SELECT DISTINCT station, current_date AS run_date, 'Reporte_' || station || '_' || strftime(current_date, '%Y%m%d') AS report_name
FROM daily""")

POPULATED_MEASURES_SQL = with_ctes(*DAILY_CTES, body=" UNION ALL ".join(
    f"""SELECT station, '{m}' AS measure, count("{m}") AS n_values FROM daily GROUP BY station HAVING count("{m}") > 0"""
    for m in MEASURES))

_W7 = 'OVER (PARTITION BY station ORDER BY "Date" ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)'

MOVING_AVERAGE_7_SQL = with_ctes(*DAILY_CTES, body=f"""
SELECT station, "Date", "Temp_Avg", "Rad_Avg", avg("Temp_Avg") {_W7} AS "Temp_MA7", avg("Rad_Avg") {_W7} AS "Rad_MA7"
FROM daily""")

MOVING_AVERAGE_7_STRICT_SQL = with_ctes(*DAILY_CTES, body=f"""
SELECT station, "Date", "Temp_Avg",
       CASE WHEN count("Temp_Avg") {_W7} = 7 THEN avg("Temp_Avg") {_W7} END AS "Temp_MA7"
FROM daily""")

CLIMOGRAPH_SERIES_SQL = with_ctes(*DAILY_CTES, body="""
SELECT station, "Date", strftime("Date", '%b %Y') AS month_label, "Rain_Tot", "Temp_Avg" FROM daily""")

MEASURE_LONG_SERIES_SQL = with_ctes(*DAILY_CTES, body=" UNION ALL ".join(
    f"""SELECT station, "Date", '{m}' AS measure, "{m}" AS value FROM daily WHERE "{m}" IS NOT NULL"""
    for m in MEASURES))


def distinct_stations(spark: SparkSession, tables_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """Stations present in the daily table (a station picker's choices)."""
    return S.distinct_stations(daily_table(spark, tables_dir, daily))


def daily_row_counts(spark: SparkSession, tables_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """Daily rows per station and in total."""
    return S.daily_row_counts(daily_table(spark, tables_dir, daily))


def station_period(spark: SparkSession, tables_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """First and last day of each station's daily table."""
    return S.station_period(daily_table(spark, tables_dir, daily))


def station_summary(spark: SparkSession, tables_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """Headline metrics of each station over its whole daily history."""
    return S.station_summary(daily_table(spark, tables_dir, daily))


def monthly_station_summary(spark: SparkSession, tables_dir: str,
                            daily: DataFrame | None = None) -> DataFrame:
    """Headline metrics per station and calendar month."""
    return S.monthly_station_summary(daily_table(spark, tables_dir, daily))


def annual_station_summary(spark: SparkSession, tables_dir: str,
                           daily: DataFrame | None = None) -> DataFrame:
    """Headline metrics per station and calendar year, for year-over-year report tables."""
    return S.annual_station_summary(daily_table(spark, tables_dir, daily))


def period_summary(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2024, 1, 1),
                   end: dt.date = dt.date(2024, 12, 31), daily: DataFrame | None = None) -> DataFrame:
    """Station metrics over one reporting period (calendar 2024 by default)."""
    return S.period_summary(daily_table(spark, tables_dir, daily), start, end)


def dashboard_station_panel(spark: SparkSession, tables_dir: str,
                            daily: DataFrame | None = None) -> DataFrame:
    """Dashboard indicators and regression line per station."""
    return S.dashboard_station_panel(daily_table(spark, tables_dir, daily))


def formatted_station_kpis(spark: SparkSession, tables_dir: str,
                           daily: DataFrame | None = None) -> DataFrame:
    """The dashboard's indicator texts per station."""
    return S.formatted_station_kpis(S.dashboard_station_panel(daily_table(spark, tables_dir, daily)))


def report_file_names(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None,
                      daily: DataFrame | None = None) -> DataFrame:
    """Report name of each station for a run date (today by default)."""
    return S.report_file_names(daily_table(spark, tables_dir, daily), run_date)


def populated_measures(spark: SparkSession, tables_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """Measures with at least one daily value per station."""
    return S.populated_measures(daily_table(spark, tables_dir, daily))


def moving_average_7(spark: SparkSession, tables_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """Trailing seven-row averages of daily temperature and radiation."""
    return M.moving_average(daily_table(spark, tables_dir, daily), 7)


def moving_average_7_strict(spark: SparkSession, tables_dir: str,
                            daily: DataFrame | None = None) -> DataFrame:
    """Trailing seven-row temperature average, only where all seven values exist."""
    return M.moving_average_strict(daily_table(spark, tables_dir, daily), 7)


def climograph_series(spark: SparkSession, tables_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """Daily rain and temperature with month labels for the climograph."""
    return S.climograph_series(daily_table(spark, tables_dir, daily))


def measure_long_series(spark: SparkSession, tables_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """Long-form daily series for per-measure comparison charts."""
    return S.measure_long_series(daily_table(spark, tables_dir, daily))


def network_day_log(spark: SparkSession, tables_dir: str, daily: DataFrame | None = None, first: int | None = None) -> DataFrame:
    """Daily rows of all stations in order of date, then station; ``first`` previews so many of them.

    Rows are sorted in ranges of dates, each by a task of its own; a preview keeps only its rows in every task.
    """
    rows = daily_table(spark, tables_dir, daily).orderBy(DATE, STATION)
    return rows if first is None else rows.limit(first)
