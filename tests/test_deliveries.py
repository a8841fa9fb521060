"""Combined files, the consolidated table and tables kept current by streams: hand-written rows and SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from stationlab.operators import deliveries as D
from stationlab.plans import deliveries
from stationlab.streaming import refresh
from tests.compare import assert_matches_sql
from tests.rows import T0, labelled, reading

JOBS = [(deliveries.combined_station_files, deliveries.COMBINED_STATION_FILES_SQL),
        (deliveries.consolidated_readings, deliveries.CONSOLIDATED_READINGS_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_jobs_equal_sql(spark, sf001, duck001, odd_dir, duck_odd, job, sql):
    assert_matches_sql(job(spark, sf001), duck001, sql, what=job.__name__)
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql, what=job.__name__)


def test_named_files_keep_all_columns_and_must_exist(spark):
    own = spark.createDataFrame([("X_WXYZ", 1.0, 5), ("other", 2.0, 6)], "source_file string, t double, n int")
    partner = spark.createDataFrame([("rain", "p1"), ("calm", "p2")], "note string, source_file string")
    stations = spark.createDataFrame([("WXYZ", 1)], "station_code string, match_order long")
    got = D.combined_files([own, partner], stations, ["p1", "X_WXYZ"])
    assert {tuple(r) for r in got.collect()} == {("WXYZ", "X_WXYZ", 1.0, 5, None), ("Unknown", "p1", None, None, "rain")}
    with pytest.raises(FileNotFoundError, match="P1"):
        D.combined_files([own, partner], stations, ["P1"])


def test_last_arrival_counts_and_differing_values_are_null(spark):
    rows = [reading(source="never", Temp_Avg=1.0), reading(source="first", Temp_Avg=2.0, RH_Avg=50.0),
            reading(source="fixed", Temp_Avg=3.0), reading(source="fixed", Temp_Avg=3.0),
            reading(hour=1, source="first", Temp_Avg=4.0), reading(hour=1, source="first", Temp_Avg=5.0, RH_Avg=60.0),
            reading(hour=2, source="never", Temp_Avg=6.0)]
    day = lambda n: dt.datetime(2024, 2, n)
    landings = spark.createDataFrame([("fixed", day(3)), ("first", day(9)), ("first", day(2))], "file_name string, landed_at timestamp_ntz")
    got = D.consolidated_readings(labelled(spark, rows), landings).orderBy("Time")
    assert [tuple(r) for r in got.select("Temp_Avg", "RH_Avg", "arrived_at", "n_files").collect()] == [
        (3.0, None, day(3), 3), (None, None, day(2), 1), (6.0, None, None, 1)]


def test_files_that_arrived_together_must_agree(spark):
    rows = [reading(source=name, Temp_Avg=1.0, RH_Avg=rh, Rain_Tot=rain) for name, rh, rain in
            (("a", 50.0, None), ("b", 50.0, 2.0), ("b", 50.0, 2.0), ("old", 70.0, 2.0), (None, 80.0, 2.0))]
    rows += [reading(hour=1, source=None, Temp_Avg=5.0), reading(hour=1, source=None, Temp_Avg=5.0)]
    landings = spark.createDataFrame([("a", T0), ("b", T0), ("old", T0.replace(year=2020))], "file_name string, landed_at timestamp_ntz")
    got = D.consolidated_readings(labelled(spark, rows), landings).orderBy("Time")
    assert [tuple(r) for r in got.select("Temp_Avg", "RH_Avg", "Rain_Tot", "arrived_at", "n_files").collect()] == [
        (1.0, 50.0, None, T0, 3), (5.0, None, None, None, 0)]


def test_consolidated_readings_are_shuffled_twice(spark):
    landings = spark.createDataFrame([("a", T0)], "file_name string, landed_at timestamp_ntz")
    plan = D.consolidated_readings(labelled(spark, [reading(source="a")]), landings)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_latest_values_are_independent_per_measure(spark):
    rows = [reading(hour=1, RH_Avg=40.0, Temp_Avg=1.0), reading(hour=2, Temp_Avg=2.0), reading(hour=2, Temp_Avg=7.0), reading(hour=3)]
    got = {r.measure: (r.last_time, r.value) for r in D.latest_values(labelled(spark, rows)).collect()}
    assert len(got) == 8 and got["Rain_Tot"] == (None, None)
    assert got["Temp_Avg"] == (T0.replace(hour=2), 7.0) and got["RH_Avg"] == (T0.replace(hour=1), 40.0)


def test_registered_code_takes_over_what_arrived_before(spark, tmp_path):
    def batch(number: int, source: str, codes: list[str]) -> set:
        rows = labelled(spark, [reading(hour=h, source=source, Rain_Tot=1.0) for h in range(20)]).drop("station")
        stations = spark.createDataFrame([(c, n) for n, c in enumerate(codes)], "station_code string, match_order long")
        refresh.refresh_batch(rows, number, stations, str(tmp_path / "raw"), str(tmp_path / "daily"), refresh.daily_of)
        return {(r.station, r.Rain_Tot) for r in refresh.read_daily(spark, str(tmp_path / "daily")).collect()}

    assert refresh.read_daily(spark, str(tmp_path / "daily")).count() == 0
    assert batch(0, "X_WXYZ", ["ABCD"]) == {("Unknown", 1.0)}
    assert batch(1, "X_ABCD", ["ABCD"]) == {("Unknown", 1.0), ("ABCD", 1.0)}
    assert batch(2, "X_ABCD_2", ["ABCD", "WXYZ"]) == {("WXYZ", 1.0), ("ABCD", 1.0)}
