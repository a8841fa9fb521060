"""Labels come out the same however many stations are registered; daily rows in order of date."""

from __future__ import annotations

from stationlab.operators import labels
from stationlab.plans.summaries import network_day_log
from tests.rows import daily, day_row

FILES = ["X_WXYZ_ABCD", "AB", "ABC", "x_abcd", None, "ABCDX_1", "ZZZZ"]


def test_labels_by_each_way(spark, monkeypatch):
    files = spark.createDataFrame([(f, "clash") for f in FILES] * 3, "source_file string, labelled_file string")
    stations = spark.createDataFrame([("WXYZ", 9), ("ABCD", 2), ("ABC", 4), ("", 1)], "station_code string, match_order long")
    expected = sorted(["ABCD", "Unknown", "ABC", "Unknown", "Unknown", "ABCD", "Unknown"] * 3)
    found = lambda: sorted(r.station for r in labels.label_readings(files, stations).collect())
    assert found() == expected  # a chain of tests
    monkeypatch.setattr(labels, "FEW_CODES", 1)
    assert found() == expected  # a broadcast list of files
    monkeypatch.setattr(labels, "fits_broadcast", lambda rows: False)
    assert found() == expected  # a search in every name
    assert {r.station for r in labels.label_readings(files, stations.limit(0)).collect()} == {"Unknown"}
    assert {r.station for r in labels.label_as(files, "ABCD").collect()} == {"ABCD"}


def test_daily_rows_in_order_of_date(spark):
    rows = daily(spark, [day_row(s, d) for d in (2, 0, 1) for s in ("B", "A")])
    order = lambda first: [(r.Date.day, r.station) for r in network_day_log(spark, "", rows, first).collect()]
    assert order(None) == [(d, s) for d in (1, 2, 3) for s in "AB"] and order(3) == order(None)[:3]
