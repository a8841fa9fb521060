"""Hand-written expected rows for the network views and for rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stationlab.functions.expressions import parse_iso_day
from stationlab.operators import distributions as D
from stationlab.operators import network as N
from stationlab.operators.labels import label_readings
from stationlab.operators.summary import daily_row_counts
from stationlab.plans.reports import write_report_records
from stationlab.streaming.files import station_file_stream
from tests.rows import daily, day_row, labelled, reading

T = dt.datetime(2024, 1, 1)


def test_outage_between_readings(spark):
    rows = [reading(hour=10), reading(hour=10, minutes=30), reading(hour=11, minutes=5), reading(hour=14), reading("R", hour=3)]
    got = [tuple(r) for r in N.station_outages(labelled(spark, rows)).collect()]
    assert got == [("S", T.replace(hour=12), T.replace(hour=14), 2)]


def test_registry_check_names_silent_and_unregistered_codes(spark):
    files = spark.createDataFrame([("KVA_WXYZ_1h.parquet",), ("KVA QRST ABCDX.parquet",), ("kva_wxyz_QRST_QRST.parquet",)], "source_file string")
    stations = spark.createDataFrame([("WXYZ", 1), ("ABCD", 2), ("LMNO", 3)], "station_code string, match_order long")
    labels = label_readings(files, stations)
    assert [r.station for r in labels.collect()] == ["WXYZ", "ABCD", "Unknown"]
    got = {tuple(r) for r in N.registry_check(files, labels.select("station").distinct(), stations).collect()}
    assert got == {("LMNO", "silent", 0), ("QRST", "unregistered", 2)}


def test_lowest_match_order_labels_readings_without_a_join(spark):
    files = spark.createDataFrame([("X_WXYZ_ABCD",), ("AB",), ("ABC",), (None,)], "source_file string")
    stations = spark.createDataFrame([("WXYZ", 9), ("ABCD", 2), ("ABC", 4)], "station_code string, match_order long")
    found = label_readings(files, stations)
    assert [r.station for r in found.collect()] == ["ABCD", "Unknown", "ABC", "Unknown"]
    assert "Join" not in found._jdf.queryExecution().toString()


def test_anomalies_of_three_januaries(spark):
    rows = [("S", dt.date(y, 1, 5), t, *[None] * 7) for y, t in ((2021, 10.0), (2022, 12.0), (2023, 17.0))]
    got = sorted(tuple(r) for r in N.monthly_anomalies(daily(spark, rows)).select("month", "normal", "n_years", "anomaly").collect())
    assert got == [(dt.date(2021, 1, 1), 13.0, 3, -3.0), (dt.date(2022, 1, 1), 13.0, 3, -1.0), (dt.date(2023, 1, 1), 13.0, 3, 4.0)]


def test_total_row_of_an_empty_daily_table(spark):
    assert [tuple(r) for r in daily_row_counts(daily(spark, [])).collect()] == [(None, 0)]


@pytest.mark.parametrize("text,valid", [("2024-01-05", True), (" 2024-01-05T00:00:00 ", True), ("2024-01-05T07:30", True),
                                        ("2024-01-05T", False), ("2024-01-05Tomorrow", False), ("2024-13-05", False)])
def test_typed_days(spark, text, valid):
    assert spark.range(1).select(parse_iso_day(F.lit(text))).first()[0] == (dt.date(2024, 1, 5) if valid else None)


def test_band_of_two_pairs_is_the_line(spark):
    rows = [day_row(day=0, Temp_Avg=20.01, RH_Avg=60.0), day_row(day=1, Temp_Avg=20.02, RH_Avg=55.0)]
    for r in D.regression_confidence_band(daily(spark, rows), 2, points=5).collect():
        assert abs(r.lower - r.fit) < 1e-6 and abs(r.upper - r.fit) < 1e-6


def test_constant_values_fall_in_bin_16(spark):
    values = spark.createDataFrame([("S", "m", v) for v in (0.1, 0.1)] + [("R", "m", 17.3)], "station string, measure string, value double")
    got = {(r.station, r.bin): r["count"] for r in D.histogram(values, D.fixed_bin_edges(values), 2).where("count > 0").collect()}
    assert got == {("S", 16): 2, ("R", 16): 1}


def test_rerun_replaces_all_records_of_its_date(spark, tmp_path):
    path, day = str(tmp_path / "records"), dt.date(2024, 1, 2)
    records = lambda *rows: spark.createDataFrame(rows, "station string, run_date date")
    write_report_records(records(("Unknown", day), ("S", dt.date(2024, 1, 1))), path)
    write_report_records(records(("WXYZ", day)), path)
    assert {tuple(r) for r in spark.read.parquet(path).select("station", "run_date").collect()} == {("WXYZ", day), ("S", dt.date(2024, 1, 1))}


def test_late_and_repeated_files_are_read_once(spark, tmp_path):
    landing, now = tmp_path / "landing", dt.datetime.now().timestamp()

    def land(name: str, days_old: int) -> None:
        part = tmp_path / f"{name}-{days_old}"
        labelled(spark, [reading()]).drop("station", "source_file").coalesce(1).write.parquet(str(part))
        landing.mkdir(exist_ok=True)
        data = next(part.glob("*.parquet")).read_bytes()
        (landing / name).write_bytes(data)
        os.utime(landing / name, (now - days_old * 86400,) * 2)

    def run() -> None:
        stream = station_file_stream(spark, str(landing)).writeStream.format("parquet").option("path", str(tmp_path / "out"))
        stream.option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start().awaitTermination()

    land("old.parquet", 30)
    land("new.parquet", 0)
    run()
    land("late.parquet", 20)
    land("old.parquet", 29)
    run()
    names = [r.source_file for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert sorted(names) == ["late.parquet", "new.parquet", "old.parquet"]
