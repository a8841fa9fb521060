"""The refreshed daily table after every batch, replays included, against the batch job over all rows received."""

from __future__ import annotations

import numpy as np
import pytest

from stationlab.operators.profile import merged_counts, profile_of_counts, station_profile, value_counts
from stationlab.operators.quality import clean_observations
from stationlab.operators.labels import label_readings
from stationlab.operators.rollup import daily_rollup
from stationlab.streaming import refresh
from stationlab.streaming.files import LISTING_TASKS_CONF, station_file_stream
from tests.compare import assert_same_rows, spark_rows
from tests.rows import day_row, labelled, reading


def rows_of(station: str, seed: int, days: int = 4, **fixed):
    """Made-up hourly readings with one spike."""
    rng = np.random.default_rng(seed)
    values = lambda h: {"Temp_Avg": round(float(rng.normal(15, 4)), 1) if h else 85.0, "WSpeed_Avg": round(float(rng.gamma(2, 2)), 1),
                        "WSpeed_Max": round(float(rng.gamma(3, 3)), 1), "Press_Avg": 900.0, "Rain_Tot": 0.2}
    return [reading(station, 24 * seed + h, source=f"X_{station}_{seed}", **(values(h) | fixed)) for h in range(24 * days)]


@pytest.fixture
def stations(spark):
    return spark.createDataFrame([("ABCD", 1), ("WXYZ", 2)], "station_code string, match_order long")


def test_counts_of_parts_give_the_whole_profile(spark):
    parts = [labelled(spark, rows_of("ABCD", 1) + rows_of("WXYZ", 1)), labelled(spark, rows_of("ABCD", 2) * 2 + [reading("NULL")])]
    columns = ["station", "temp_mean", "temp_sd", "wind_mean", "wind_sd", "press_mean", "press_sd", "gust_p98_nearest"]
    got = profile_of_counts(merged_counts(*map(value_counts, parts)), 3)
    whole = station_profile(parts[0].union(parts[1]), 3).where("station <> 'NULL'")
    assert_same_rows(spark_rows(got, columns), spark_rows(whole, columns))
    assert {r.press_sd for r in got.collect()} == {0.0}  # exactly, so that no standard score exists


def test_only_gusts_are_kept_value_by_value(spark):
    rows = merged_counts(*(value_counts(labelled(spark, rows_of("ABCD", seed))) for seed in (1, 2))).groupBy("measure").count().collect()
    sizes = {r.measure: r["count"] for r in rows}
    assert sizes.pop("WSpeed_Max") > 10 and sizes == {"Temp_Avg": 1, "WSpeed_Avg": 1, "Press_Avg": 1}


def test_every_batch_and_replay_equals_the_batch_job(spark, stations, tmp_path):
    received = []

    def check(number: int, *parts, codes=stations):
        rows = [r for part in parts for r in part]
        if rows not in [r for _, r in received]:
            received.append((number, rows))
        batch = labelled(spark, rows).drop("station")
        refresh.refresh_batch(batch, number, codes, str(tmp_path / "raw"), str(tmp_path / "daily"), refresh.daily_of)
        history = label_readings(labelled(spark, [r for _, rows in received for r in rows]).drop("station"), codes)
        expected = daily_rollup(clean_observations(history, station_profile(history, 3), 3))
        assert_same_rows(spark_rows(refresh.read_daily(spark, str(tmp_path / "daily"))), spark_rows(expected), what=f"batch {number}")

    check(0, rows_of("ABCD", 3))
    check(0, rows_of("ABCD", 3))  # the first batch derives everything; its replay does so again
    check(1, rows_of("WXYZ", 1), rows_of("NONE", 1))
    check(2, rows_of("ABCD", 1, Temp_Avg=60.0))  # earlier days, and other limits for later ones
    check(2, rows_of("ABCD", 1, Temp_Avg=60.0))
    check(3, rows_of("ABCD", 2), rows_of("WXYZ", 2))
    check(4, rows_of("WXYZ", 4), codes=stations.union(spark.createDataFrame([("NONE", 3)], stations.schema)))
    check(5, rows_of("NONE", 2), codes=stations.union(spark.createDataFrame([("NONE", 3)], stations.schema)))


def test_days_without_any_value_are_stored(spark, stations, tmp_path):
    for number, rows in enumerate([rows_of("ABCD", 1), [reading(source="X_9"), reading(source="X_9")], [], [reading(hour=48, source="X_8", WSpeed_Max=1.0)]]):
        refresh.refresh_batch(labelled(spark, rows).drop("station"), number, stations, str(tmp_path / "raw"), str(tmp_path / "daily"), refresh.daily_of)
    unknown = refresh.read_daily(spark, str(tmp_path / "daily")).where("station = 'Unknown'")
    assert sorted(map(tuple, unknown.collect())) == [day_row("Unknown", 0), day_row("Unknown", 2)]


def test_only_counts_and_touched_stations_are_read(spark, stations, tmp_path):
    for number, station in enumerate(("ABCD", "WXYZ", "ABCD")):
        refresh.refresh_batch(labelled(spark, rows_of(station, number + 1)).drop("station"), number, stations,
                              str(tmp_path / "raw"), str(tmp_path / "daily"), refresh.daily_of)
    stored = spark.read.parquet(str(tmp_path / "daily-counts"))
    versions = {(r.station, r.upto_batch) for r in stored.select("station", "upto_batch").distinct().collect()}
    assert versions == {("ABCD", 0), ("ABCD", 2), ("WXYZ", 1)}


def test_rows_of_a_batch_are_read_once(spark, stations, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    for number in range(2):
        rows = labelled(spark, rows_of("ABCD", number + 1)).drop("station")
        batch = spark.createDataFrame(rows.rdd.map(counted), rows.schema)
        refresh.refresh_batch(batch, number, stations, str(tmp_path / "raw"), str(tmp_path / "daily"), refresh.daily_of)
    assert read.value == 2 * 96


def test_a_batch_is_read_for_statistics_and_cleaning_only(spark, stations, tmp_path, monkeypatch):
    read, read_stored = spark.sparkContext.accumulator(0), refresh.read_stored

    def counted(row):
        read.add(1)
        return row

    def stored(spark, path, schema):
        table = read_stored(spark, path, schema)
        return spark.createDataFrame(table.rdd.map(counted), schema) if path.endswith("raw") else table

    def add(number):
        refresh.refresh_batch(labelled(spark, rows_of("ABCD", number + 1)).drop("station"), number, stations,
                              str(tmp_path / "raw"), str(tmp_path / "daily"), refresh.daily_of)

    add(0)
    monkeypatch.setattr(refresh, "read_stored", stored)
    add(1)
    assert read.value == 3 * 2 * 96  # for moments, for gusts and for cleaning


def test_files_are_listed_batch_by_batch_for_many_stations(spark, stations, tmp_path):
    many = stations.union(spark.createDataFrame([(f"CODE{n}", 10 + n) for n in range(120)], stations.schema))
    raw, board = str(tmp_path / "raw"), str(tmp_path / "board")
    shown = lambda: {r.station: r.value for r in refresh.read_latest(spark, board).where("measure = 'Rain_Tot'").collect()}

    def add(number, source, rain, codes=many):
        rows = [reading(hour=number, source=source, Rain_Tot=rain)]
        refresh.refresh_batch(labelled(spark, rows).drop("station"), number, codes, raw, board, refresh.latest_of)

    add(0, "X_ABCD", 1.0, stations)
    add(1, "X_CODE7", 2.0)  # files of earlier batches are added to the list
    assert shown() == {"ABCD": 1.0, "CODE7": 2.0}
    add(2, "X_ABCD_2", 3.0)
    add(2, "X_ABCD_2", 3.0)
    add(3, None, 4.0)
    assert shown() == {"ABCD": 3.0, "CODE7": 2.0, "Unknown": 4.0}
    listed = spark.read.parquet(f"{board}-files").collect()
    assert {(r.source_file, r.batch_id) for r in listed} == {("X_ABCD", 0), ("X_CODE7", 1), ("X_ABCD_2", 2), (None, 3)} and len(listed) == 4


def test_landed_files_are_listed_by_few_tasks(spark, tmp_path):
    spark.conf.set(LISTING_TASKS_CONF, "10000")
    station_file_stream(spark, str(tmp_path))
    assert int(spark.conf.get(LISTING_TASKS_CONF)) == 4 * spark.sparkContext.defaultParallelism
