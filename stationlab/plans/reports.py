"""Report job: per-station report records stored by run date, so a same-day rerun replaces them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.operators import reports as RP
from stationlab.operators.common import registry_bound
from stationlab.plans.daily import daily_table
from stationlab.plans.io import read_table
from stationlab.schema import STATION
from stationlab.session import output_dir
from stationlab.sources import read_stations


def write_report_records(records: DataFrame, path: str) -> None:
    """Store records partitioned by run date; a rerun replaces all records of its date, other dates stay."""
    (
        records.repartition(STATION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(path)
    )


def station_report_records(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None,
                           daily: DataFrame | None = None) -> DataFrame:
    """Build and store every station's report record for the run date (today by default); return them."""
    day = run_date or spark.range(1).select(F.current_date()).first()[0]
    bound = registry_bound(read_stations(spark, tables_dir))
    records = RP.station_report_records(daily_table(spark, tables_dir, daily, materialize=True), bound, day)
    path = output_dir(spark, "station_report_records", tables_dir)
    write_report_records(records, path)
    return read_table(spark, path, records.schema).where(F.col("run_date") == F.lit(day))
