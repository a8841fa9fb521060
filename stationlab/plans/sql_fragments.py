"""Shared pieces of the DuckDB SQL that states what the station jobs return.

The statements are tests of the Spark jobs: run over the same tables registered as DuckDB views, they must
give the same rows. They are written directly from the rules, row by row, and never used by the jobs.
"""

from __future__ import annotations

from stationlab.schema import MEASURES


def r2(expr: str) -> str:
    """SQL for round-to-2-decimals, ties to even, after rounding to 8 decimals."""
    return f"(round_even(round_even(({expr}) * 1e8, 0) / 1e6, 0) / 100 + 0.0)"


def no_nan(col: str) -> str:
    return f'CASE WHEN isnan("{col}") THEN NULL ELSE "{col}" END'


# CTEs: station labels of files, and readings with their station and NaN read as NULL.
LABELLED_CTES = f"""
files AS (SELECT DISTINCT source_file FROM readings),
hits AS (
  SELECT f.source_file, s.station_code, s.match_order
  FROM files f JOIN stations s ON length(s.station_code) > 0 AND strpos(f.source_file, s.station_code) > 0),
labels AS (
  SELECT f.source_file, coalesce(arg_min(h.station_code, h.match_order), 'Unknown') AS station
  FROM files f LEFT JOIN hits h USING (source_file) GROUP BY f.source_file),
raw AS (
  SELECT l.station, r.source_file, r."RECORD", r."Time",
         {", ".join(f'{no_nan(m)} AS "{m}"' for m in MEASURES)}
  FROM readings r JOIN labels l USING (source_file))"""

# CTE: whole-history station statistics over `raw`.
PROFILE_CTE = """
profile AS (
  SELECT station, count(*) AS n_rows,
         avg("Temp_Avg") AS temp_mean, stddev_samp("Temp_Avg") AS temp_sd,
         avg("WSpeed_Avg") AS wind_mean, stddev_samp("WSpeed_Avg") AS wind_sd,
         avg("Press_Avg") AS press_mean, stddev_samp("Press_Avg") AS press_sd,
         quantile_cont("WSpeed_Avg", 0.99) AS wind_p99,
         quantile_cont("WSpeed_Max", 0.98) AS gust_p98_linear,
         list_sort(list("WSpeed_Max") FILTER (WHERE "WSpeed_Max" IS NOT NULL))[
           CAST(floor((count("WSpeed_Max") - 1) * 0.98 + 0.5) AS BIGINT) + 1] AS gust_p98_nearest
  FROM raw GROUP BY station)"""


def z(col: str, stat: str) -> str:
    return f'("{col}" - p.{stat}_mean) / nullif(p.{stat}_sd, 0)'


# The keep-condition of each cleaning rule, with the profile aliased as p.
KEEP = {
    "Temp_Avg": f"{z('Temp_Avg', 'temp')} BETWEEN -3 AND 3",
    "WSpeed_Avg": f"{z('WSpeed_Avg', 'wind')} BETWEEN -4 AND 4",
    "WSpeed_Max": '"WSpeed_Max" BETWEEN 0 AND p.{cap}',
    "Rain_Tot": '"Rain_Tot" >= 0',
    "Press_Avg": f"{z('Press_Avg', 'press')} BETWEEN -3 AND 3",
    "Rad_Avg": '"Rad_Avg" > 0.001',
    "RH_Avg": '"RH_Avg" BETWEEN 1 AND 99',
    "WDir_Avg": '"WDir_Avg" BETWEEN 0.001 AND 359.999',
}


def keep(measure: str, cap: str = "gust_p98_nearest") -> str:
    return KEEP[measure].format(cap=cap)


# CTE: cleaned readings.
CLEAN_CTE = f"""
clean AS (
  SELECT r.station, r.source_file, r."RECORD", r."Time",
         {", ".join(f'CASE WHEN {keep(m)} THEN r."{m}" END AS "{m}"' for m in MEASURES)}
  FROM raw r LEFT JOIN profile p USING (station))"""


def gated(measure: str, agg: str, threshold: int = 18) -> str:
    return f'CASE WHEN count("{measure}") >= {threshold} THEN {agg} END'


def circular(measure: str) -> str:
    return f'degrees(atan2(avg(sin(radians("{measure}"))), avg(cos(radians("{measure}")))))'


# CTE: the daily table over `clean`.
DAILY_CTE = f"""
daily AS (
  SELECT station, CAST("Time" AS DATE) AS "Date",
         {", ".join(f'{gated(m, r2(f"avg({chr(34)}{m}{chr(34)})"))} AS "{m}"' for m in MEASURES[:-1])},
         {gated("WDir_Avg", r2(f"fmod({circular('WDir_Avg')} + 360, 360)"))} AS "WDir_Avg"
  FROM clean GROUP BY station, CAST("Time" AS DATE))"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body


DAILY_CTES = (LABELLED_CTES, PROFILE_CTE, CLEAN_CTE, DAILY_CTE)

# CTE: stretches of hours without readings, over `raw`.
OUTAGES_CTE = """
outages AS (
  SELECT station, hour + INTERVAL 1 HOUR AS outage_start, following AS outage_end, datediff('hour', hour, following) - 1 AS missing_hours
  FROM (SELECT station, hour, lead(hour) OVER (PARTITION BY station ORDER BY hour) AS following
        FROM (SELECT DISTINCT station, date_trunc('hour', "Time") AS hour FROM raw))
  WHERE following > hour + INTERVAL 1 HOUR)"""
