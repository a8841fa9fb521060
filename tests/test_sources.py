"""Reading station files from folders and lists."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stationlab.operators import labels as L
from stationlab.schema import MEASURES
from stationlab.sources import read_station_files


def write_station_file(folder, name, hours, with_rain=True, extra=True):
    t0 = dt.datetime(2024, 1, 1)
    data = {"Time": pa.array([t0 + dt.timedelta(hours=h) for h in hours], pa.timestamp("us")),
            "Temp_Avg": [10.0 + h for h in hours], "RECORD": list(range(len(hours)))}
    if with_rain:
        data["Rain_Tot"] = [0.5] * len(hours)
    if extra:
        data["BattV_Min"] = [12.1] * len(hours)
    pq.write_table(pa.table(data), os.path.join(folder, name))


def test_folder_scan_labels_from_file_names(spark):
    folder = tempfile.mkdtemp(prefix="stationlab-files-")
    write_station_file(folder, "NET_ABCD_1h_Meteo_202401.parquet", range(3))
    write_station_file(folder, "export ABCD (1).parquet", range(2), with_rain=False)
    write_station_file(folder, "notes.txt", range(1))
    df = read_station_files(spark, folder)
    assert df.columns[:3] == ["source_file", "Time", "RECORD"]
    names = {r.source_file: r.n for r in df.groupBy("source_file").agg(F.count("*").alias("n")).collect()}
    assert names == {"NET_ABCD_1h_Meteo_202401.parquet": 3, "export ABCD (1).parquet": 2}
    rain = df.where(F.col("source_file").startswith("export")).select("Rain_Tot").distinct().collect()
    assert [r.Rain_Tot for r in rain] == [None]
    stations = spark.createDataFrame([("ABCD", 0)], "station_code string, match_order bigint")
    assert {r.station for r in L.label_readings(df, stations).collect()} == {"ABCD"}


def test_explicit_files_and_empty_folder(spark):
    folder = tempfile.mkdtemp(prefix="stationlab-files-")
    write_station_file(folder, "A_WXYZ.parquet", range(4))
    write_station_file(folder, "B_WXYZ.parquet", range(2))
    assert read_station_files(spark, [os.path.join(folder, "A_WXYZ.parquet")]).count() == 4
    empty = read_station_files(spark, tempfile.mkdtemp(prefix="stationlab-empty-"))
    assert empty.count() == 0 and empty.columns == ["source_file", "Time", "RECORD", *MEASURES]


def test_file_names_with_escaped_characters_survive(spark):
    folder = tempfile.mkdtemp(prefix="stationlab-files-")
    names = ["A+B_ABCD.parquet", "x%20y ABCD.parquet", "estación ABCD.parquet"]
    for name in names:
        write_station_file(folder, name, range(1))
    assert sorted(r.source_file for r in read_station_files(spark, folder).collect()) == sorted(names)


def test_file_names_are_read_without_regular_expressions(spark):
    folder = tempfile.mkdtemp(prefix="stationlab-files-")
    write_station_file(folder, "A_WXYZ.parquet", range(1))
    assert "regexp" not in read_station_files(spark, folder)._jdf.queryExecution().optimizedPlan().toString()  # searched anew for every row
