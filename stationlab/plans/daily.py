"""Main batch jobs: station labels, the station profile, quality control and the daily table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators import labels as L
from stationlab.operators import profile as P
from stationlab.operators import quality as Q
from stationlab.operators import rollup as R
from stationlab.operators.common import checkpointed, registry_bound
from stationlab.plans.io import read_table, write_table
from stationlab.plans.sql_fragments import (
    CLEAN_CTE,
    DAILY_CTES,
    LABELLED_CTES,
    PROFILE_CTE,
    circular,
    gated,
    keep,
    r2,
    with_ctes,
    z,
)
from stationlab.schema import DAILY_SCHEMA, DATE, MEASURES, SOURCE_FILE, STATION
from stationlab.session import output_dir
from stationlab.sources import read_readings, read_stations

# DuckDB SQL stating each job's result, used by the tests.
STATION_FILE_LABELS_SQL = with_ctes(LABELLED_CTES, body="SELECT source_file, station FROM labels")

AMBIGUOUS_FILE_LABELS_SQL = with_ctes(LABELLED_CTES, body="""
SELECT f.source_file,
       coalesce(list(h.station_code ORDER BY h.match_order) FILTER (WHERE h.station_code IS NOT NULL), []) AS codes,
       l.station
FROM files f JOIN labels l USING (source_file) LEFT JOIN hits h USING (source_file)
GROUP BY f.source_file, l.station
HAVING count(h.station_code) <> 1""")

STATION_PROFILE_SQL = with_ctes(LABELLED_CTES, PROFILE_CTE, body="""
SELECT station, n_rows, temp_mean, temp_sd, wind_mean, wind_sd, press_mean, press_sd,
       wind_p99, gust_p98_linear, gust_p98_nearest FROM profile""")

CLEAN_OBSERVATIONS_SQL = with_ctes(LABELLED_CTES, PROFILE_CTE, CLEAN_CTE, body="SELECT * FROM clean")

STATION_ZSCORES_SQL = with_ctes(LABELLED_CTES, PROFILE_CTE, body=f"""
SELECT r.station, r.source_file, r."RECORD", r."Time",
       {z("Temp_Avg", "temp")} AS temp_z, {z("WSpeed_Avg", "wind")} AS wind_z, {z("Press_Avg", "press")} AS press_z
FROM raw r LEFT JOIN profile p USING (station)""")

REJECTED_CELLS_SQL = with_ctes(LABELLED_CTES, PROFILE_CTE, body=" UNION ALL ".join(
    f"""
SELECT r.station, r.source_file, r."RECORD", r."Time", '{m}' AS measure, r."{m}" AS raw_value,
       '{"zscore" if m in ("Temp_Avg", "WSpeed_Avg", "Press_Avg") else "gust_cap" if m == "WSpeed_Max" else "range"}' AS rule
FROM raw r LEFT JOIN profile p USING (station)
WHERE r."{m}" IS NOT NULL AND NOT coalesce({keep(m)}, false)""" for m in MEASURES))

QC_REJECTION_SUMMARY_SQL = with_ctes(LABELLED_CTES, PROFILE_CTE, CLEAN_CTE, body=" UNION ALL ".join(
    f"""
SELECT station, '{m}' AS measure, raw_values, kept, raw_values - kept AS rejected FROM (
  SELECT r.station, (SELECT count(*) FROM raw x WHERE x.station = r.station AND x."{m}" IS NOT NULL) AS raw_values,
         (SELECT count(*) FROM clean c WHERE c.station = r.station AND c."{m}" IS NOT NULL) AS kept
  FROM (SELECT DISTINCT station FROM raw) r)""" for m in MEASURES))

DAILY_STATION_CONDITIONS_SQL = with_ctes(*DAILY_CTES, body="SELECT * FROM daily")

DAILY_VALID_COUNTS_SQL = with_ctes(LABELLED_CTES, PROFILE_CTE, CLEAN_CTE, body=f"""
SELECT station, CAST("Time" AS DATE) AS "Date", count(*) AS n_rows,
       {", ".join(f'count("{m}") AS "n_{m}"' for m in MEASURES)}
FROM clean GROUP BY station, CAST("Time" AS DATE)""")

DIURNAL_CYCLE_SQL = with_ctes(LABELLED_CTES, PROFILE_CTE, CLEAN_CTE, body=" UNION ALL ".join(
    f"""
SELECT station, CAST(month("Time") AS INTEGER) AS month, CAST(hour("Time") AS INTEGER) AS hour, '{m}' AS measure,
       count("{m}") AS n_values,
       {f"fmod({circular(m)} + 360, 360)" if m == "WDir_Avg" else f'avg("{m}")'} AS mean
FROM clean GROUP BY station, month("Time"), hour("Time") HAVING count("{m}") > 0""" for m in MEASURES))

DAILY_ROLLUP_TRUE_TOTALS_SQL = with_ctes(LABELLED_CTES, PROFILE_CTE, CLEAN_CTE, body=f"""
SELECT station, CAST("Time" AS DATE) AS "Date",
       {gated("Temp_Avg", r2('avg("Temp_Avg")'))} AS "Temp_Avg",
       {gated("WSpeed_Avg", r2('avg("WSpeed_Avg")'))} AS "WSpeed_Avg",
       {gated("WSpeed_Max", r2('max("WSpeed_Max")'))} AS "WSpeed_Max",
       {gated("Rain_Tot", r2('sum("Rain_Tot")'))} AS "Rain_Tot",
       {gated("Press_Avg", r2('avg("Press_Avg")'))} AS "Press_Avg",
       {gated("Rad_Avg", r2('avg("Rad_Avg")'))} AS "Rad_Avg",
       {gated("RH_Avg", r2('avg("RH_Avg")'))} AS "RH_Avg",
       {gated("WDir_Avg", r2(f"fmod({circular('WDir_Avg')} + 360, 360)"))} AS "WDir_Avg"
FROM clean GROUP BY station, CAST("Time" AS DATE)""")


@dataclass
class Labelled:
    """Readings with their station, plus what later steps need to size their joins."""

    readings: DataFrame
    stations: DataFrame
    station_bound: int


def labelled_readings(spark: SparkSession, tables_dir: str, *, raw_nan: bool = False) -> Labelled:
    stations = read_stations(spark, tables_dir)
    readings = read_readings(spark, tables_dir, raw_nan=raw_nan)
    bound = registry_bound(stations)
    return Labelled(L.label_readings(readings, stations, bound), stations, bound)


def station_file_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station of every delivered file, as the loader assigns it."""
    readings = read_readings(spark, tables_dir).select(SOURCE_FILE)
    return L.file_labels(readings, read_stations(spark, tables_dir)).select(SOURCE_FILE, STATION)


def ambiguous_file_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files whose name holds no registered code or several, for review of the registry."""
    readings = read_readings(spark, tables_dir).select(SOURCE_FILE)
    return L.ambiguous_files(L.file_labels(readings, read_stations(spark, tables_dir)))


def station_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-history station statistics that drive the cleaning rules."""
    lab = labelled_readings(spark, tables_dir)
    return P.station_profile(lab.readings, lab.station_bound)


def station_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass approximate high percentiles of wind speed and gust per station."""
    return P.station_quantiles_approx(labelled_readings(spark, tables_dir).readings)


def cleaned(spark: SparkSession, tables_dir: str, *, materialize_profile: bool = False) -> DataFrame:
    """Cleaned hourly readings (lazy): labels, whole-history profile, then the masking rules.

    Jobs that read them more than once ask to ``materialize_profile``, so that it is worked out once.
    """
    lab = labelled_readings(spark, tables_dir)
    profile = P.station_profile(lab.readings, lab.station_bound)
    profile = checkpointed(profile) if materialize_profile else profile
    return Q.clean_observations(lab.readings, profile, lab.station_bound)


def daily_table(spark: SparkSession, tables_dir: str, daily: DataFrame | None = None, *,
                materialize: bool = False) -> DataFrame:
    """The quality-controlled daily table, as :func:`daily_station_conditions` writes it.

    Jobs over the daily table accept ``daily=`` -- typically the stored table read back -- so a network
    computes it once from the readings and every report reads it. Without it the table is derived from the
    readings; jobs that read it in several branches ask to ``materialize`` it as a checkpoint, which is far
    smaller than the readings and keeps a lost executor from replaying the whole cleaning.
    """
    if daily is not None:
        return daily
    derived = R.daily_rollup(cleaned(spark, tables_dir))
    return checkpointed(derived) if materialize else derived


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean hourly table (partitioned by station) and return it."""
    clean = cleaned(spark, tables_dir)
    path = output_dir(spark, "clean_observations", tables_dir)
    write_table(clean, path, [STATION])
    return read_table(spark, path, clean.schema)


def station_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-reading standard scores of temperature, wind speed and pressure."""
    lab = labelled_readings(spark, tables_dir)
    return Q.station_zscores(lab.readings, P.station_profile(lab.readings, lab.station_bound), lab.station_bound)


def rejected_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine of rejected hourly values beside the clean table and return it."""
    lab = labelled_readings(spark, tables_dir)
    rejected = Q.rejected_cells(lab.readings, P.station_profile(lab.readings, lab.station_bound), lab.station_bound)
    path = output_dir(spark, "rejected_cells", tables_dir)
    write_table(rejected, path, [STATION])
    return read_table(spark, path, rejected.schema)


def qc_rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw values each station and measure has, keeps and loses to cleaning."""
    lab = labelled_readings(spark, tables_dir)
    return Q.qc_rejection_summary(lab.readings, P.station_profile(lab.readings, lab.station_bound), lab.station_bound)


def write_daily(spark: SparkSession, daily: DataFrame, path: str) -> DataFrame:
    """Store a daily table partitioned by station, one file per station, replacing the previous run."""
    write_table(daily, path, [STATION], cluster=True, sort_by=[STATION, DATE])
    return read_table(spark, path, DAILY_SCHEMA)


def daily_station_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main batch job: write the quality-controlled daily table and return it.

    Reads every delivered reading with the declared schema (a missing measure column fails the job), labels
    stations, masks implausible values against whole-history statistics and rolls up to days.
    """
    daily = R.daily_rollup(cleaned(spark, tables_dir))
    stored = write_daily(spark, daily, output_dir(spark, "daily_station_conditions", tables_dir))
    return stored.orderBy(STATION, DATE)


def daily_valid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and valid cleaned values per station, day and measure."""
    return R.daily_valid_counts(cleaned(spark, tables_dir))


def daily_rollup_true_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily table with rain summed and gusts maximised instead of averaged."""
    return R.daily_rollup(cleaned(spark, tables_dir), R.true_total_aggregates())


def diurnal_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily cycle of each cleaned measure per station and calendar month (hour-of-day climatology)."""
    return R.diurnal_cycle(cleaned(spark, tables_dir))
