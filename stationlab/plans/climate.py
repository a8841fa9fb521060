"""Jobs on a station's long-term behaviour: trends, prevailing wind, records, and breaks in its series."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.operators import climate as C
from stationlab.operators.custom import MergeableAggregate, aggregate_groups, group_function
from stationlab.operators.network import monthly_anomalies
from stationlab.plans.daily import cleaned, daily_table
from stationlab.plans.sql_fragments import CLEAN_CTE, DAILY_CTES, LABELLED_CTES, PROFILE_CTE, with_ctes
from stationlab.schema import STATION, TIME

# DuckDB SQL stating each job's result, used by the tests.
_LEVELS = ", ".join(f'"{m}"' for m in C.LEVELS)
_DAILY_LONG = f"""
long AS (SELECT station, measure, "Date" AS day, value FROM (UNPIVOT daily ON {_LEVELS} INTO NAME measure VALUE value))"""

CLIMATE_TRENDS_SQL = with_ctes(*DAILY_CTES, _DAILY_LONG, """
months AS (SELECT station, measure, year(day) AS y, month(day) AS m, avg(value) AS mean FROM long GROUP BY ALL)""", body="""
SELECT a.station, a.measure, CAST(a.m AS INTEGER) AS month_of_year,
       (SELECT count(*) FROM months c WHERE (c.station, c.measure, c.m) = (a.station, a.measure, a.m)) AS n_years,
       10 * median((b.mean - a.mean) / (b.y - a.y)) AS trend_per_decade
FROM months a JOIN months b ON (a.station, a.measure, a.m) = (b.station, b.measure, b.m) AND a.y < b.y
GROUP BY a.station, a.measure, a.m""")

RESULTANT_WIND_SQL = with_ctes(LABELLED_CTES, PROFILE_CTE, CLEAN_CTE, """
sums AS (
  SELECT station, CAST(month("Time") AS INTEGER) AS month_of_year, count(*) AS n_rows, avg("WSpeed_Avg") AS speed,
         avg("WSpeed_Avg" * sin(radians("WDir_Avg"))) AS east, avg("WSpeed_Avg" * cos(radians("WDir_Avg"))) AS north
  FROM clean WHERE "WDir_Avg" IS NOT NULL AND "WSpeed_Avg" >= 0 GROUP BY ALL)""", body="""
SELECT station, month_of_year, n_rows, sqrt(east ** 2 + north ** 2) AS resultant_speed,
       CASE WHEN sqrt(east ** 2 + north ** 2) >= 1e-9 THEN fmod(degrees(atan2(east, north)) + 360, 360) END AS resultant_dir,
       CASE WHEN speed > 0 THEN sqrt(east ** 2 + north ** 2) / speed END AS steadiness
FROM sums""")

STATION_RECORDS_SQL = with_ctes(LABELLED_CTES, PROFILE_CTE, CLEAN_CTE, f"""
long AS (SELECT station, measure, "Time", value + 0.0 AS value FROM (UNPIVOT clean ON {_LEVELS} INTO NAME measure VALUE value))""", """
distinct_values AS (
  SELECT station, measure, value, min("Time") AS first_time, count(DISTINCT "Time") AS n_times,
         row_number() OVER (PARTITION BY station, measure ORDER BY value DESC) AS high,
         row_number() OVER (PARTITION BY station, measure ORDER BY value) AS low
  FROM long GROUP BY station, measure, value)""", body="""
SELECT station, measure, 'highest' AS extreme, CAST(high AS INTEGER) AS rank, value, first_time, n_times FROM distinct_values WHERE high <= 10
UNION ALL
SELECT station, measure, 'lowest', CAST(low AS INTEGER), value, first_time, n_times FROM distinct_values WHERE low <= 10""")

SENSOR_BREAKS_SQL = with_ctes(*DAILY_CTES, _DAILY_LONG, """
d AS (SELECT station, measure, day, value - avg(value) OVER (PARTITION BY station, measure, month(day)) AS d FROM long)""", """
numbered AS (SELECT *, row_number() OVER (PARTITION BY station, measure ORDER BY day) AS place,
                    count(*) OVER (PARTITION BY station, measure) AS n FROM d)""", """
fits AS (
  SELECT b.station, b.measure, b.n, b.day, var_pop(a.d) FILTER (WHERE a.place < b.place) * (b.place - 1)
           + var_pop(a.d) FILTER (WHERE a.place >= b.place) * (b.n - b.place + 1) AS error,
         avg(a.d) FILTER (WHERE a.place >= b.place) - avg(a.d) FILTER (WHERE a.place < b.place) AS shift
  FROM numbered a JOIN numbered b ON (a.station, a.measure) = (b.station, b.measure)
  WHERE b.place BETWEEN 15 AND b.n - 13
  GROUP BY b.station, b.measure, b.n, b.day, b.place HAVING max(a.d) - min(a.d) > 1e-9)""", body="""
SELECT station, measure, n AS n_days, min(day) AS break_date, arg_min(shift, day) AS shift
FROM (SELECT *, min(error) OVER (PARTITION BY station, measure) AS least FROM fits) WHERE error <= least + 1e-6
GROUP BY station, measure, n""")


def climate_trends(spark: SparkSession, tables_dir: str, daily: DataFrame | None = None,
                   trend: Callable[[pd.DataFrame], dict | None] = C.median_slope,
                   columns: str = "n_years long, trend_per_decade double") -> DataFrame:
    """How fast each month of the year changes at a station; ``trend`` may be your own function of a month's years.

    It gets the rows of one station, measure and month of the year (``month``, ``month_mean``), at most one a year, and
    returns the values of ``columns`` by name, or None for no row.
    """
    means = monthly_anomalies(daily_table(spark, tables_dir, daily)).select(
        STATION, "measure", F.month("month").alias("month_of_year"), "month", "month_mean")
    return group_function(means, [STATION, "measure", "month_of_year"], trend, columns)


def resultant_wind(spark: SparkSession, tables_dir: str, aggregate: MergeableAggregate = C.RESULTANT_WIND) -> DataFrame:
    """Mean wind vector per station and month of the year; ``aggregate`` may be your own, over speed and direction."""
    rows = cleaned(spark, tables_dir).where("WDir_Avg is not null and WSpeed_Avg >= 0")
    return aggregate_groups(rows.select(STATION, F.month(TIME).alias("month_of_year"), "WSpeed_Avg", "WDir_Avg"),
                            [STATION, "month_of_year"], aggregate)


def station_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest and lowest values ever measured at each station, and when they first occurred."""
    return C.station_records(cleaned(spark, tables_dir, materialize_profile=True))


def sensor_breaks(spark: SparkSession, tables_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """The day on which each station's series most likely shifted, as after a sensor swap or a move."""
    return C.sensor_breaks(daily_table(spark, tables_dir, daily))
