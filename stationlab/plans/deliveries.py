"""Jobs that bring delivered files together: combined raw files and the consolidated hourly table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators import deliveries as D
from stationlab.plans.daily import labelled_readings
from stationlab.plans.io import read_table, write_table
from stationlab.plans.sql_fragments import LABELLED_CTES, with_ctes
from stationlab.schema import MEASURES, STATION
from stationlab.session import output_dir
from stationlab.sources import read_landings, read_stations
from stationlab.sources.tables import table_path


def _shared(measure: str) -> str:
    last = "FILTER (WHERE age = 1)"
    return (f'CASE WHEN count("{measure}") {last} = count(*) {last} AND count(DISTINCT "{measure}") {last} = 1 '
            f'THEN min("{measure}") {last} END AS "{measure}"')


# DuckDB SQL: for every measure, the value that all rows of the last arrival share.
CONSOLIDATED_READINGS_SQL = with_ctes(LABELLED_CTES, """
arrivals AS (SELECT file_name, min(landed_at) AS arrived_at FROM landings GROUP BY file_name)""", """
dated AS (SELECT raw.*, a.arrived_at FROM raw LEFT JOIN arrivals a ON a.file_name = raw.source_file)""", """
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY station, "Time" ORDER BY arrived_at DESC NULLS LAST) AS age FROM dated)""", body=f"""
SELECT station, "Time", {", ".join(map(_shared, MEASURES))}, max(arrived_at) AS arrived_at, count(DISTINCT source_file) AS n_files
FROM ranked GROUP BY ALL""")

COMBINED_STATION_FILES_SQL = """
WITH combined AS (SELECT * FROM readings UNION ALL BY NAME SELECT * FROM partner_readings),
labels AS (
  SELECT f.source_file, coalesce(arg_min(s.station_code, s.match_order), 'Unknown') AS station
  FROM (SELECT DISTINCT source_file FROM combined) f
  LEFT JOIN stations s ON length(s.station_code) > 0 AND strpos(f.source_file, s.station_code) > 0
  GROUP BY f.source_file)
SELECT l.station, c.* FROM combined c JOIN labels l USING (source_file)"""


def combined_station_files(spark: SparkSession, tables_dir: str, names: Sequence[str] | None = None) -> DataFrame:
    """Named station files of the own and the partner networks as one labelled raw table with every column."""
    tables = [spark.read.parquet(table_path(tables_dir, t)) for t in ("readings", "partner_readings")]
    return D.combined_files(tables, read_stations(spark, tables_dir), names)


def consolidated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the consolidated hourly table and return it: copies count once, re-deliveries correct earlier files."""
    rows = D.consolidated_readings(labelled_readings(spark, tables_dir).readings, read_landings(spark, tables_dir))
    path = output_dir(spark, "consolidated_readings", tables_dir)
    write_table(rows, path, [STATION])
    return read_table(spark, path, rows.schema)
