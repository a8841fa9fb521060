"""Zone-free reading times: grids, days and offsets do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from stationlab.operators import gapfill as G
from stationlab.operators import validation as V
from tests.rows import labelled


def rows_at(*times):
    return [("S", "f.parquet", i, t, 1.0, None, None, None, None, None, None, None) for i, t in enumerate(times)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Madrid"])
def test_grid_across_daylight_saving_changes(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        spring = rows_at(dt.datetime(2024, 3, 10, 0), dt.datetime(2024, 3, 10, 4), dt.datetime(2024, 3, 31, 5))
        lab = labelled(spark, spring)
        grid = G.hourly_gap_fill(lab)
        assert grid.count() == 21 * 24 + 6
        times = {r.Time for r in grid.collect()}
        assert dt.datetime(2024, 3, 10, 2) in times and dt.datetime(2024, 3, 31, 2) in times
        off = V.off_grid_readings(labelled(spark, rows_at(dt.datetime(2024, 11, 3, 0), dt.datetime(2024, 11, 3, 3),
                                                          dt.datetime(2024, 11, 3, 3, 30))), 10).collect()[0]
        assert (off.n_rows, off.n_off_grid) == (3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
