"""Properties over generated inputs, and randomised operators checked against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationlab.operators import distributions as D
from stationlab.operators import profile as P
from stationlab.operators import quality as Q
from stationlab.operators import rollup as R
from tests.rows import daily, day_row, labelled, reading

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(st.none(), st.floats(-50, 400, allow_nan=False).map(lambda v: round(v, 1)))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("AB"), values, values, values, values), min_size=1, max_size=40))
def test_cleaning_keeps_rows_and_only_nulls_cells(spark, rows):
    raw = [reading(s, h, Temp_Avg=t, WSpeed_Max=g, RH_Avg=r, WDir_Avg=d) for h, (s, t, g, r, d) in enumerate(rows)]
    lab = labelled(spark, raw)
    out = Q.clean_observations(lab, P.station_profile(lab), 10).orderBy("RECORD").collect()
    assert len(out) == len(raw)
    for before, after in zip(sorted(raw, key=lambda r: r[2]), out):
        for m, i in (("Temp_Avg", 4), ("WSpeed_Max", 6), ("RH_Avg", 10), ("WDir_Avg", 11)):
            assert after[m] is None or after[m] == before[i]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("AB"), st.floats(0, 100, allow_nan=False).map(lambda v: round(v, 2))),
                min_size=1, max_size=60))
def test_histogram_counts_sum_to_n(spark, rows):
    d = daily(spark, [day_row(s, i, Temp_Avg=v) for i, (s, v) in enumerate(rows)])
    for hist in (D.histogram_fixed_bins(d, 10), D.histogram_auto_bins(d, 10)):
        sums = {r.station: r.n for r in hist.where("measure = 'Temp_Avg'").groupBy("station")
                .agg(F.sum("count").alias("n")).collect()}
        expected = {s: sum(1 for t, _ in rows if t == s) for s, _ in rows}
        assert sums == expected


@SETTINGS
@given(st.lists(st.tuples(st.floats(0.001, 359.999), st.floats(0, 30)), min_size=1, max_size=50))
def test_wind_rose_percents_sum_to_100(spark, rows):
    d = daily(spark, [day_row("S", i, WDir_Avg=w, WSpeed_Avg=v) for i, (w, v) in enumerate(rows)])
    total = D.wind_rose(d, 10).agg(F.sum("percent")).collect()[0][0]
    assert total == pytest.approx(100.0)


@SETTINGS
@given(st.lists(st.floats(0, 80), min_size=18, max_size=24), st.floats(0, 359))
def test_rotating_directions_rotates_their_mean(spark, spread, shift):
    base = [reading(hour=h, WDir_Avg=10.0 + s) for h, s in enumerate(spread)]
    turned = [reading(hour=h, WDir_Avg=(10.0 + s + shift) % 360 or 360.0) for h, s in enumerate(spread)]
    a = R.daily_rollup(labelled(spark, base)).collect()[0].WDir_Avg
    b = R.daily_rollup(labelled(spark, turned)).collect()[0].WDir_Avg
    diff = (b - a - shift) % 360
    assert min(diff, 360 - diff) < 0.02


def test_approximate_quantiles_within_rank_error(spark):
    rng = np.random.default_rng(7)
    speeds = np.round(rng.gamma(2.0, 2.0, 5000), 1)
    rows = [reading("S", i, WSpeed_Avg=float(v), WSpeed_Max=float(v) * 1.5) for i, v in enumerate(speeds)]
    got = P.station_quantiles_approx(labelled(spark, rows)).collect()[0]
    n = len(speeds)
    for value, column, q in ((got.wind_p99, speeds, 0.99), (got.gust_p98, speeds * 1.5, 0.98)):
        ordered = np.sort(column)
        lo = np.searchsorted(ordered, value, "left") + 1
        hi = np.searchsorted(ordered, value, "right")
        assert value in set(ordered)
        assert lo - 0.001 * n <= q * n <= hi + 0.001 * n


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    gusts = np.round(rng.normal(8, 3, 777), 1)
    rows = [reading("S", i, WSpeed_Max=float(v), WSpeed_Avg=float(v) / 2) for i, v in enumerate(gusts)]
    prof = P.station_profile(labelled(spark, rows)).collect()[0]
    ordered = np.sort(gusts)
    assert prof.gust_p98_linear == pytest.approx(np.quantile(gusts, 0.98))
    assert prof.wind_p99 == pytest.approx(np.quantile(gusts / 2, 0.99))
    assert prof.gust_p98_nearest == ordered[int(np.floor((len(gusts) - 1) * 0.98 + 0.5))]


def test_bootstrap_band_brackets_the_fit_and_matches_resampling(spark):
    rng = np.random.default_rng(11)
    x = np.round(rng.uniform(5, 30, 120), 2)
    y = np.round(90 - 1.5 * x + rng.normal(0, 4, 120), 2)
    d = daily(spark, [day_row("S", i, Temp_Avg=float(a), RH_Avg=float(b)) for i, (a, b) in enumerate(zip(x, y))])
    band = D.regression_confidence_band(d, 10).orderBy("point").collect()
    assert len(band) == 100
    assert all(r.lower <= r.fit <= r.upper for r in band)
    again = D.regression_confidence_band(d, 10).orderBy("point").collect()
    assert [r.upper for r in again] == [r.upper for r in band]
    # Brute force: classic index resampling with numpy gives a band of comparable width.
    grid = np.linspace(x.min(), x.max(), 100)
    preds = []
    for _ in range(1000):
        idx = rng.integers(0, len(x), len(x))
        b, a = np.polyfit(x[idx], y[idx], 1)
        preds.append(a + b * grid)
    lo, hi = np.percentile(np.array(preds), [2.5, 97.5], axis=0)
    ours = np.array([r.upper - r.lower for r in band])
    assert np.allclose(ours, hi - lo, rtol=0.2)


def test_sliced_ranking_equals_single_task_ranking(spark):
    rng = np.random.default_rng(5)
    rows = [reading(s, i, WSpeed_Max=float(v), WSpeed_Avg=float(v) / 3)
            for i, (s, v) in enumerate(zip(rng.choice(["A", "B", "C"], 3000), np.round(rng.gamma(3, 2, 3000), 2)))]
    lab = labelled(spark, rows)
    single = {r.station: tuple(r)[1:] for r in P.station_profile(lab, 10).collect()}
    spark.conf.set("spark.stationlab.rank.singleTaskMaxRows", "10")
    try:
        sliced = {r.station: tuple(r)[1:] for r in P.station_profile(lab, 10).collect()}
    finally:
        spark.conf.unset("spark.stationlab.rank.singleTaskMaxRows")
    assert sliced.keys() == single.keys()
    for station, stats in single.items():
        assert sliced[station][-3:] == stats[-3:]


def test_joint_distribution_panels(spark):
    rng = np.random.default_rng(2)
    t = np.round(rng.uniform(5, 30, 80), 2)
    h = np.round(85 - 1.2 * t + rng.normal(0, 3, 80), 2)
    rows = [day_row("S", i, Temp_Avg=float(a), RH_Avg=float(b)) for i, (a, b) in enumerate(zip(t, h))]
    rows += [day_row("S", 100, Temp_Avg=12.0), day_row("S", 101, RH_Avg=40.0)]
    out = D.joint_distribution(daily(spark, rows), 10)
    panels = {r.panel: r.n for r in out.groupBy("panel").agg(F.count("*").alias("n")).collect()}
    assert panels["fit"] == 100 and panels["density"] == 2 * 200
    counts = {r.measure: r.n for r in out.where("panel = 'histogram'").groupBy("measure")
              .agg(F.sum("value").alias("n")).collect()}
    assert counts == {"Temp_Avg": 80.0, "RH_Avg": 80.0}
    fit = out.where("panel = 'fit'").collect()
    assert all(r.lower <= r.value <= r.upper for r in fit)
