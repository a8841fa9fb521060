"""Climate, neighbours, partners and outages: the jobs against their SQL, the operators on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlab.operators import climate as C
from stationlab.operators import intervals as I
from stationlab.operators import spatial as S
from stationlab.operators.custom import MergeableAggregate, aggregate_groups, group_function
from stationlab.plans import climate, comparisons, network, requests
from stationlab.streaming import silence
from tests.compare import assert_matches_sql
from tests.conftest import duck_for, sample_dir
from tests.rows import T0, daily, day_row, labelled, reading

JOBS = [
    (network.completeness_report, network.COMPLETENESS_REPORT_SQL),
    (comparisons.neighbour_check, comparisons.NEIGHBOUR_CHECK_SQL),
    (comparisons.partner_station_readings, comparisons.PARTNER_STATION_READINGS_SQL),
    (comparisons.shared_outages, comparisons.SHARED_OUTAGES_SQL),
    (climate.climate_trends, climate.CLIMATE_TRENDS_SQL),
    (climate.resultant_wind, climate.RESULTANT_WIND_SQL),
    (climate.station_records, climate.STATION_RECORDS_SQL),
    (climate.sensor_breaks, climate.SENSOR_BREAKS_SQL),
    (requests.reports_to_reissue, requests.REPORTS_TO_REISSUE_SQL),
]


# Jobs without rows in the smaller sample.
RARE = (comparisons.shared_outages, requests.reports_to_reissue)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_jobs_equal_sql(spark, sf001, duck001, odd_dir, duck_odd, job, sql):
    folder, duck = (sample_dir("sf0.1"), duck_for(sample_dir("sf0.1"))) if job in RARE else (sf001, duck001)
    found = job(spark, folder)
    assert found.limit(1).count() == 1
    assert_matches_sql(found, duck, sql, what=job.__name__, abs_=1e-7)
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql, what=job.__name__, abs_=1e-7)


def test_latest_row_is_carried_over_months(spark):
    at = lambda *when: dt.datetime(2024, *when)
    series = spark.createDataFrame([("P", at(1, 1, 10), 1.0), ("P", at(1, 1, 11), None), ("P", at(6, 1), 6.0)], "partner string, Time timestamp_ntz, v double")
    rows = spark.createDataFrame([("a", "P", at(1, 1, 9)), ("b", "P", at(1, 1, 10, 59)), ("c", "P", at(1, 1, 11)), ("d", "P", at(4, 2)),
                                  ("e", "P", at(6, 1)), ("f", "Q", at(6, 1)), ("g", None, at(6, 1))], "id string, partner string, Time timestamp_ntz")
    found = {r.id: r.latest and tuple(r.latest) for r in I.latest_as_of(rows, series, "partner", ["v"]).collect()}
    assert found == {"a": None, "b": (at(1, 1, 10), 1.0), "c": (at(1, 1, 11), None), "d": (at(1, 1, 11), None),
                     "e": (at(6, 1), 6.0), "f": None, "g": None}


def stations_at(spark, places: dict):
    return spark.createDataFrame([(c, *p) for c, p in places.items()], "station_code string, latitude double, longitude double")


def test_stations_meet_across_the_date_line_and_the_pole(spark):
    places = {"EAST": (0.0, 179.5), "WEST": (0.0, -179.5), "POLE": (89.5, 10.0), "BACK": (89.5, -170.0), "FARA": (40.0, 0.0),
              "NONE": (None, 1.0), "NANS": (float("nan"), 1.0), "HIGH": (91.0, 1.0)}
    found = {(r.station, r.other): round(r.distance_km) for r in S.nearby_stations(stations_at(spark, places), 120).collect()}
    assert found == {("EAST", "WEST"): 111, ("WEST", "EAST"): 111, ("POLE", "BACK"): 111, ("BACK", "POLE"): 111}
    closest = {r.station: r.other for r in S.closest_stations(stations_at(spark, places)).collect()}
    assert closest == {"EAST": "WEST", "WEST": "EAST", "POLE": "BACK", "BACK": "POLE", "FARA": "POLE"}


def test_closest_of_many_stations_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    lat, lon = np.concatenate((rng.normal(40, 0.01, 150), rng.uniform(-90, 90, 150))), np.concatenate((rng.normal(5, 0.01, 150), rng.uniform(-180, 180, 150)))
    places = {f"S{k:03}": (float(a), float(b)) for k, (a, b) in enumerate(zip(lat, lon))} | {"TIE1": (10.0, 10.0), "TIE0": (10.0, 10.0), "TIE2": (10.0, 10.0)}
    codes, (lat, lon) = sorted(places), np.radians(np.array([places[c] for c in sorted(places)])).T
    points = np.stack((np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)))
    apart = np.linalg.norm(points[:, :, None] - points[:, None], axis=0) + 9 * np.eye(len(codes))
    expected = {c: codes[k] for c, k in zip(codes, apart.argmin(1))}
    assert {r.station: r.other for r in S.closest_stations(stations_at(spark, places)).collect()} == expected


def test_one_odd_station_among_its_neighbours(spark):
    rows = [(code, dt.date(2024, 1, 1) + dt.timedelta(days=d), 10.0 + d % 3 + level + (90 if (code, d) == ("BBBB", 20) else 0), *[None] * 7)
            for level, code in enumerate(("AAAA", "BBBB", "CCCC", "FARA")) for d in range(40)]
    places = stations_at(spark, {"AAAA": (40.0, 0.0), "BBBB": (40.5, 0.0), "CCCC": (41.0, 0.5), "FARA": (10.0, 0.0)})
    found = S.neighbour_check(daily(spark, rows), places).groupBy("status", "n_neighbours").count().collect()
    assert {(r.status, r.n_neighbours): r["count"] for r in found} == {("ok", 2): 119, ("suspect", 2): 1, ("unchecked", 0): 40}


def test_outages_share_hours_once(spark):
    hour = lambda h: T0 + dt.timedelta(hours=h)
    rows = [("B", hour(2), hour(12), 10), ("A", hour(5), hour(20), 15), ("C", hour(14), hour(400), 386), ("D", hour(0), hour(9000), 9000)]
    outages = spark.createDataFrame(rows, "station string, outage_start timestamp_ntz, outage_end timestamp_ntz, missing_hours long")
    assert sorted(tuple(r) for r in I.shared_outages(outages).collect()) == [("A", "B", hour(5), hour(12), 7), ("A", "C", hour(14), hour(20), 6)]


def test_break_of_a_short_series(spark):
    rows = [day_row(day=k, Temp_Avg=v) for k, v in enumerate([10.0, 10.0, 14.0, 14.0])] + [day_row("FLAT", k, Temp_Avg=5.0) for k in range(9)]
    assert [tuple(r) for r in C.sensor_breaks(daily(spark, rows), 1).collect()] == [("S", "Temp_Avg", 4, dt.date(2024, 1, 3), 4.0)]


def test_records_with_ties_and_repeated_rows(spark):
    rows = [reading(hour=h, Temp_Avg=t) for h, t in enumerate([5.0, 7.0, 7.0, 6.0, -0.0, 0.0])] + [reading(hour=1, Temp_Avg=7.0)]
    found = {(r.extreme, r.rank): (r.value, r.first_time.hour, r.n_times) for r in C.station_records(labelled(spark, rows), 2).collect()}
    assert found == {("highest", 1): (7.0, 1, 2), ("highest", 2): (6.0, 3, 1), ("lowest", 1): (0.0, 4, 2), ("lowest", 2): (5.0, 0, 1)}


def test_trend_of_three_years_and_of_ones_own(spark):
    rows = [("S", dt.date(y, 1, 5), t, *[None] * 7) for y, t in ((2010, 10.0), (2011, 11.0), (2013, 15.0))] + [("S", dt.date(2010, 2, 1), 3.0, *[None] * 7)]
    (found,) = climate.climate_trends(spark, "", daily(spark, rows)).collect()
    assert tuple(found)[:4] == ("S", "Temp_Avg", 1, 3) and abs(found.trend_per_decade - 50 / 3) < 1e-9
    own = climate.climate_trends(spark, "", daily(spark, rows), lambda years: {"warmest": years["month_mean"].max()}, "warmest double")
    assert {(r.month_of_year, r.warmest) for r in own.collect()} == {(1, 15.0), (2, 3.0)}


def test_opposite_winds(spark):
    wind = spark.createDataFrame([("S", 3.0, 90.0), ("S", 1.0, 270.0), ("T", 2.0, 0.5), ("T", 2.0, 180.5), ("U", 0.0, 9.0), (None, 2.0, 45.0)],
                                 "station string, WSpeed_Avg double, WDir_Avg double")
    found = {r.station: r for r in aggregate_groups(wind, ["station"], C.RESULTANT_WIND).collect()}
    assert np.allclose([*found["S"][1:]], [2, 1, 90, 0.5]) and found["T"].resultant_dir is None and found["T"].steadiness < 1e-9
    assert found["U"].steadiness is None and np.allclose([*found[None][1:]], [1, 2, 45, 1])


def test_own_aggregate_merges_states_of_many_tasks(spark, monkeypatch):
    spread = MergeableAggregate(lambda rows: [rows["v"].min(), rows["v"].max()], lambda a, b: np.array([min(a[0], b[0]), max(a[1], b[1])]),
                                lambda state: (state[1] - state[0],), "spread double")
    rows = spark.range(20_000).select((F.col("id") % 7).alias("k"), F.lit("x").alias("name"), F.col("id").cast("double").alias("v")).repartition(16)
    monkeypatch.setattr("stationlab.operators.custom.HELD_STATES", 3)
    assert {r.k: r.spread for r in aggregate_groups(rows, ["k", "name"], spread).collect()} == {k: float((19_999 - k) // 7 * 7) for k in range(7)}
    assert aggregate_groups(rows.limit(0), ["k"], spread).count() == 0


def test_function_of_a_group_may_return_nothing(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 2.0), (None, 5.0), (None, 6.0), ("b", 1.0)], "k string, v double")
    total = lambda frame: {"total": float(frame["v"].sum())} if len(frame) > 1 else None
    assert {r.k: r.total for r in group_function(rows, ["k"], total, "total double").collect()} == {"a": 3.0, None: 11.0}


def test_alarms_are_raised_once_and_disproved_by_late_files(spark, tmp_path):
    stations = spark.createDataFrame([("ABCD", 1)], "station_code string, match_order long")
    hour = lambda h: T0 + dt.timedelta(hours=h)
    days, alarms = str(tmp_path / "days"), str(tmp_path / "alarms")

    def land(batch: int, name: str, hours: list[int]) -> set:
        rows = labelled(spark, [reading(hour=h, source=f"{name}_ABCD", Temp_Avg=1.0, RH_Avg=-9999.0) for h in hours]).drop("station")
        silence.alarm_batch(rows, batch, stations, days, alarms)
        return {(r.silent_since, r.resumed_at) for r in silence.current_silences(spark, days, stations).collect()}

    def raised() -> list:
        return sorted((r.silent_since, r.batch_id) for r in silence.read_alarms(spark, alarms).collect())

    assert land(0, "one", [0, 10, 34]) == set()  # 24 hours are not yet too long
    assert land(1, "two", [100, 200]) == {(hour(34), hour(100)), (hour(100), hour(200))}
    assert land(1, "two", [100, 200]) == {(hour(34), hour(100)), (hour(100), hour(200))}  # a replay
    assert raised() == [(hour(34), 1), (hour(100), 1)]
    assert land(2, "late", [50, 74, 90]) == {(hour(100), hour(200))}
    assert raised() == [(hour(34), 1), (hour(100), 1)]
    with pytest.raises(ValueError):
        silence.silences(spark.createDataFrame([], silence.DAYS_SCHEMA), stations, hours=5)
