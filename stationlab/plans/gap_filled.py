"""The gap-filled analysis variant on a regular hourly grid: gap fill, grid cleaning and its daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators import gapfill as G
from stationlab.plans.daily import labelled_readings
from stationlab.plans.io import read_table, write_table
from stationlab.plans.sql_fragments import LABELLED_CTES, circular, gated, keep, r2, with_ctes
from stationlab.schema import DATE, MEASURES, STATION
from stationlab.session import output_dir

# DuckDB SQL stating each job's result, used by the tests.
_AGREE = " AND ".join(
    f'(count("{m}") = 0 OR (count("{m}") = count(*) AND min("{m}") = max("{m}")))' for m in MEASURES
)

GRID_CTES = (LABELLED_CTES, """
spans AS (SELECT station, min("Time") AS first_time, max("Time") AS last_time FROM raw GROUP BY station)""", """
grid AS (SELECT station, unnest(generate_series(first_time, last_time, INTERVAL 1 HOUR)) AS "Time" FROM spans)""", f"""
grouped AS (
  SELECT station, "Time", {_AGREE} AS agree, {", ".join(f'min("{m}") AS "{m}"' for m in MEASURES)}
  FROM raw GROUP BY station, "Time")""", f"""
filled AS (
  SELECT g.station, g."Time", {", ".join(f'CASE WHEN r.agree THEN r."{m}" END AS "{m}"' for m in MEASURES)}
  FROM grid g LEFT JOIN grouped r USING (station, "Time"))""")

HOURLY_GAP_FILL_SQL = with_ctes(*GRID_CTES, body="SELECT * FROM filled")

GAP_CLEAN_CTES = (*GRID_CTES, """
gprofile AS (
  SELECT station, avg("Temp_Avg") AS temp_mean, stddev_samp("Temp_Avg") AS temp_sd,
         avg("WSpeed_Avg") AS wind_mean, stddev_samp("WSpeed_Avg") AS wind_sd,
         avg("Press_Avg") AS press_mean, stddev_samp("Press_Avg") AS press_sd,
         quantile_cont("WSpeed_Max", 0.98) AS gust_p98_linear
  FROM filled GROUP BY station)""", f"""
gclean AS (
  SELECT f.station, f."Time",
         {", ".join(f'CASE WHEN {keep(m, "gust_p98_linear")} THEN f."{m}" END AS "{m}"' for m in MEASURES)}
  FROM filled f LEFT JOIN gprofile p USING (station))""")

CLEAN_GAP_FILLED_OBSERVATIONS_SQL = with_ctes(*GAP_CLEAN_CTES, body="SELECT * FROM gclean")


def _round_then_wrap(measure: str) -> str:
    rounded = r2(circular(measure))
    return f"(fmod(fmod({rounded}, 360) + 360, 360) + 0.0)"


GAP_FILLED_DAILY_CONDITIONS_SQL = with_ctes(*GAP_CLEAN_CTES, body=f"""
SELECT station, CAST("Time" AS DATE) AS "Date",
       {gated("Temp_Avg", r2('avg("Temp_Avg")'))} AS "Temp_Avg",
       {gated("WSpeed_Avg", r2('avg("WSpeed_Avg")'))} AS "WSpeed_AVG",
       {", ".join(f'{gated(m, r2(f"avg({chr(34)}{m}{chr(34)})"))} AS "{m}"'
                  for m in ("WSpeed_Max", "Rain_Tot", "Press_Avg", "Rad_Avg", "RH_Avg"))},
       {gated("WDir_Avg", _round_then_wrap("WDir_Avg"))} AS "WDir_AVG"
FROM gclean GROUP BY station, CAST("Time" AS DATE)""")


def _grid(spark: SparkSession, tables_dir: str, job: str) -> tuple[DataFrame, int]:
    """The hourly grid, written once for ``job`` and read back by each of its steps."""
    lab = labelled_readings(spark, tables_dir)
    grid = G.aligned_readings(lab.readings)
    path = output_dir(spark, f"{job}_grid", tables_dir)
    write_table(grid, path)
    return read_table(spark, path, grid.schema), lab.station_bound


def hourly_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular hourly series per station; writes the stations whose repeated times disagree beside it."""
    aligned, _ = _grid(spark, tables_dir, "hourly_gap_fill")
    conflicts = G.conflicting_times_by_station(aligned)
    path = output_dir(spark, "hourly_gap_fill_conflicts", tables_dir)
    write_table(conflicts, path)
    return aligned.select(STATION, "Time", *MEASURES)


def clean_gap_filled_observations(spark: SparkSession, tables_dir: str, job: str = "clean_gap_filled_observations") -> DataFrame:
    """The masking rules on the hourly grid, with grid statistics and a linear gust percentile."""
    aligned, bound = _grid(spark, tables_dir, job)
    return G.clean_gap_filled(aligned.select(STATION, "Time", *MEASURES), bound)


def gap_filled_daily_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the gap-filled daily table (days without readings kept) and return it."""
    clean = clean_gap_filled_observations(spark, tables_dir, "gap_filled_daily_conditions")
    daily = G.gap_filled_daily(clean)
    path = output_dir(spark, "gap_filled_daily_conditions", tables_dir)
    write_table(daily, path, [STATION], cluster=True, sort_by=[STATION, DATE])
    return read_table(spark, path, daily.schema)
