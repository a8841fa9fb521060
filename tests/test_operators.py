"""Operators on small hand-built inputs, one test per rule and boundary."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stationlab.functions.expressions import round2
from stationlab.operators import distributions as D
from stationlab.operators import gapfill as G
from stationlab.operators import labels as L
from stationlab.operators import profile as P
from stationlab.operators import quality as Q
from stationlab.operators import rollup as R
from stationlab.operators import smoothing as M
from stationlab.operators import summary as S
from tests.rows import daily, day_row, labelled, reading

BOUND = 10


def clean(spark, rows):
    lab = labelled(spark, rows)
    return Q.clean_observations(lab, P.station_profile(lab), BOUND)


def column(df, name, order="RECORD"):
    return [r[0] for r in df.orderBy(order).select(name).collect()]


# Station labels ----------------------------------------------------------------------------------------------

def registry(spark, codes):
    return spark.createDataFrame(
        [(c, i) for i, c in enumerate(codes)], "station_code string, match_order bigint"
    )


def test_file_labels_first_code_in_match_order(spark):
    stations = registry(spark, ["MORE", "SLLO", "AGSC"])
    names = ["x_SLLO.parquet", "x_SLLO_MORE.parquet", "x_more.parquet", "MORE", "aAGSC", "SLLOSLLO.parquet",
             "x SLLO (1).parquet", "x_SLLOX.parquet"]
    files = spark.createDataFrame([(n,) for n in names], "source_file string")
    got = {r.source_file: (r.station, list(r.codes)) for r in L.file_labels(files, stations).collect()}
    assert got == {
        "x_SLLO.parquet": ("SLLO", ["SLLO"]),
        "x_SLLO_MORE.parquet": ("MORE", ["MORE", "SLLO"]),
        "x_more.parquet": ("Unknown", []),
        "MORE": ("MORE", ["MORE"]),
        "aAGSC": ("AGSC", ["AGSC"]),
        "SLLOSLLO.parquet": ("SLLO", ["SLLO"]),
        "x SLLO (1).parquet": ("SLLO", ["SLLO"]),
        "x_SLLOX.parquet": ("SLLO", ["SLLO"]),
    }
    ambiguous = {r.source_file for r in L.ambiguous_files(L.file_labels(files, stations)).collect()}
    assert ambiguous == {"x_SLLO_MORE.parquet", "x_more.parquet"}


def test_file_labels_with_codes_of_several_lengths(spark):
    stations = spark.createDataFrame([("AB", 5), ("ABCDE", 1)], "station_code string, match_order bigint")
    files = spark.createDataFrame([("zABCDEz",), ("zABz",), ("A",)], "source_file string")
    got = {r.source_file: r.station for r in L.file_labels(files, stations).collect()}
    assert got == {"zABCDEz": "ABCDE", "zABz": "AB", "A": "Unknown"}


def test_empty_registry_labels_everything_unknown(spark):
    stations = spark.createDataFrame([], "station_code string, match_order bigint")
    files = spark.createDataFrame([("x_SLLO.parquet",)], "source_file string")
    assert [r.station for r in L.file_labels(files, stations).collect()] == ["Unknown"]


# Cleaning rules ----------------------------------------------------------------------------------------------

@pytest.mark.parametrize("n_normal,kept", [(10, False), (9, True)])
def test_temperature_zscore_bound(spark, n_normal, kept):
    rows = [reading(hour=h, Temp_Avg=10.0) for h in range(n_normal)] + [reading(hour=99, Temp_Avg=100.0)]
    out = column(clean(spark, rows), "Temp_Avg")
    assert (out[-1] == 100.0) is kept
    assert out[:-1] == [10.0] * n_normal


@pytest.mark.parametrize("n_normal,kept", [(17, False), (16, True)])
def test_wind_zscore_bound(spark, n_normal, kept):
    rows = [reading(hour=h, WSpeed_Avg=10.0) for h in range(n_normal)] + [reading(hour=99, WSpeed_Avg=100.0)]
    assert (column(clean(spark, rows), "WSpeed_Avg")[-1] == 100.0) is kept


def test_constant_or_single_series_has_no_zscore(spark):
    rows = [reading("A", h, Temp_Avg=10.0, Press_Avg=800.0) for h in range(5)] + [reading("B", 0, Temp_Avg=3.0)]
    out = clean(spark, rows)
    assert out.where(F.col("Temp_Avg").isNotNull() | F.col("Press_Avg").isNotNull()).count() == 0
    assert out.count() == 6


def test_gust_cap_nearest_and_linear(spark):
    lab = labelled(spark, [reading(hour=h, WSpeed_Max=float(h + 1)) for h in range(10)])
    prof = P.station_profile(lab).collect()[0]
    assert prof.gust_p98_nearest == 10.0
    assert prof.gust_p98_linear == pytest.approx(9.82)
    nearest = Q.clean_observations(lab, P.station_profile(lab), BOUND)
    linear = Q.clean_observations(lab, P.station_profile(lab), BOUND, Q.default_rules("gust_p98_linear"))
    assert column(nearest, "WSpeed_Max") == [float(h + 1) for h in range(10)]
    assert column(linear, "WSpeed_Max") == [float(h + 1) for h in range(9)] + [None]


def test_nearest_percentile_of_thirty(spark):
    lab = labelled(spark, [reading(hour=h, WSpeed_Max=float(h + 1)) for h in range(30)])
    prof = P.station_profile(lab).collect()[0]
    assert prof.gust_p98_nearest == 29.0
    assert prof.gust_p98_linear == pytest.approx(29.42)


def test_negative_gust_is_rejected(spark):
    rows = [reading(hour=h, WSpeed_Max=5.0) for h in range(5)] + [reading(hour=9, WSpeed_Max=-1.0)]
    assert column(clean(spark, rows), "WSpeed_Max")[-1] is None


@pytest.mark.parametrize("measure,values,expected", [
    ("Rain_Tot", [-0.1, 0.0, None], [None, 0.0, None]),
    ("Rad_Avg", [0.0, 0.001, 0.002], [None, None, 0.002]),
    ("RH_Avg", [0.9, 1.0, 99.0, 100.0], [None, 1.0, 99.0, None]),
    ("WDir_Avg", [0.0, 0.001, 359.999, 360.0], [None, 0.001, 359.999, None]),
])
def test_fixed_ranges(spark, measure, values, expected):
    rows = [reading(hour=h, **{measure: v}) for h, v in enumerate(values)]
    assert column(clean(spark, rows), measure) == expected


def test_nan_reads_as_null_and_rejected_cells_agree_with_summary(spark):
    rows = [reading(hour=h, Temp_Avg=10.0, RH_Avg=50.0) for h in range(10)] + [
        reading(hour=10, Temp_Avg=100.0, RH_Avg=100.0), reading(hour=11, Rain_Tot=-1.0)]
    lab = labelled(spark, rows)
    prof = P.station_profile(lab)
    rejected = Q.rejected_cells(lab, prof, BOUND)
    got = sorted((r.measure, r.raw_value, r.rule) for r in rejected.collect())
    assert got == [("RH_Avg", 100.0, "range"), ("Rain_Tot", -1.0, "range"), ("Temp_Avg", 100.0, "zscore")]
    summary = {(r.measure): (r.raw_values, r.kept, r.rejected)
               for r in Q.qc_rejection_summary(lab, prof, BOUND).collect()}
    assert summary["Temp_Avg"] == (11, 10, 1)
    assert summary["Rain_Tot"] == (1, 0, 1)
    assert summary["WDir_Avg"] == (0, 0, 0)


# Daily roll-up -----------------------------------------------------------------------------------------------

def test_gate_keeps_incomplete_day_as_null_row(spark):
    rows = [reading(hour=h, Rain_Tot=float(h + 1)) for h in range(18)]
    rows += [reading(hour=24 + h, Rain_Tot=float(h + 1)) for h in range(17)]
    out = R.daily_rollup(labelled(spark, rows)).orderBy("Date").collect()
    assert [r.Rain_Tot for r in out] == [9.5, None]
    counts = R.daily_valid_counts(labelled(spark, rows)).orderBy("Date").collect()
    assert [(r.n_rows, r.n_Rain_Tot, r.n_Temp_Avg) for r in counts] == [(18, 18, 0), (17, 17, 0)]


def test_repeated_rows_count_toward_the_gate(spark):
    rows = [reading(hour=h, Temp_Avg=1.0) for h in range(9)] * 2
    assert R.daily_rollup(labelled(spark, rows)).collect()[0].Temp_Avg == 1.0


def test_circular_mean_crosses_north(spark):
    rows = [reading(hour=h, WDir_Avg=350.0) for h in range(9)] + [reading(hour=9 + h, WDir_Avg=30.0) for h in range(9)]
    assert R.daily_rollup(labelled(spark, rows)).collect()[0].WDir_Avg == 10.0


def test_direction_wrap_order(spark):
    rows = labelled(spark, [reading(hour=h, WDir_Avg=359.999) for h in range(18)])
    assert R.daily_rollup(rows).collect()[0].WDir_Avg == 360.0
    assert R.daily_rollup(rows, direction_order="round_then_wrap").collect()[0].WDir_Avg == 0.0


def test_true_totals_sum_rain_and_take_max_gust(spark):
    rows = [reading(hour=h, Rain_Tot=1.0, WSpeed_Max=float(h)) for h in range(24)]
    out = R.daily_rollup(labelled(spark, rows), R.true_total_aggregates()).collect()[0]
    assert (out.Rain_Tot, out.WSpeed_Max) == (24.0, 23.0)


def test_round2_ties_go_to_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.675,), (-0.005,), (1.005,)], "x double")
    assert [r[0] for r in df.select(round2(F.col("x"))).collect()] == [0.12, 0.14, 2.68, 0.0, 1.0]


# Hourly grid -------------------------------------------------------------------------------------------------

def test_grid_anchored_on_first_reading(spark):
    rows = [reading(hour=0, Temp_Avg=1.0), reading(hour=1, minutes=30, Temp_Avg=2.0), reading(hour=3, Temp_Avg=3.0)]
    out = G.hourly_gap_fill(labelled(spark, rows)).orderBy("Time").collect()
    assert [(r.Time.hour, r.Temp_Avg) for r in out] == [(0, 1.0), (1, None), (2, None), (3, 3.0)]


def test_grid_nulls_disagreeing_repeats(spark):
    rows = [reading(hour=0, Temp_Avg=1.0, RH_Avg=50.0), reading(hour=0, Temp_Avg=1.0, RH_Avg=51.0),
            reading(hour=1, Temp_Avg=2.0), reading(hour=1, Temp_Avg=2.0)]
    aligned = G.aligned_readings(labelled(spark, rows)).orderBy("Time").collect()
    assert [(r.Temp_Avg, r.RH_Avg, r.conflicting) for r in aligned] == [(None, None, True), (2.0, None, False)]


def test_grid_adds_empty_hours_after_combining_readings(spark):
    rows = [reading("A", 0, Temp_Avg=1.0), reading("A", 49, Temp_Avg=2.0), reading("B", 5, Temp_Avg=3.0)]
    aligned = G.aligned_readings(labelled(spark, rows))
    assert sorted((r.station, r.n_readings) for r in aligned.collect()) == [("A", 0)] * 48 + [("A", 1)] * 2 + [("B", 1)]
    plan = aligned._jdf.queryExecution().optimizedPlan().toString()  # from the last step to the first
    assert plan.index("Union") < plan.index("Aggregate")


def test_grid_is_combined_by_more_tasks_the_more_readings_there_are(spark, monkeypatch):
    monkeypatch.setattr(G, "READINGS_PER_TASK", 20)
    aligned = G.aligned_readings(labelled(spark, [reading("A", h, Temp_Avg=1.0) for h in range(0, 24 * 80, 2)]))
    sizes = [r["count"] for r in aligned.where("n_readings > 0").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 960 and len(sizes) > 24 and max(sizes) <= 12 * 8  # 48 tasks; days are dealt by hash


def test_gap_filled_daily_keeps_empty_days(spark):
    rows = [reading(hour=0, Temp_Avg=1.0), reading(hour=50, Temp_Avg=1.0)]
    grid = G.hourly_gap_fill(labelled(spark, rows))
    out = G.gap_filled_daily(G.clean_gap_filled(grid, BOUND)).orderBy("Date").collect()
    assert len(out) == 3
    assert out[0].asDict().keys() >= {"WSpeed_AVG", "WDir_AVG"}


# Summaries and smoothing -------------------------------------------------------------------------------------

def test_rain_total_sums_daily_means_and_defaults_to_zero(spark):
    rows = [reading("A", h, Rain_Tot=1.0) for h in range(48)] + [reading("B", h, Temp_Avg=5.0) for h in range(24)]
    summary = {r.station: r.rain_total for r in S.station_summary(R.daily_rollup(labelled(spark, rows))).collect()}
    assert summary == {"A": 2.0, "B": 0.0}


def test_moving_averages(spark):
    temps = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, None, 10.0]
    d = daily(spark, [day_row(day=i, Temp_Avg=t) for i, t in enumerate(temps)])
    lenient = [r.Temp_MA7 for r in M.moving_average(d).orderBy("Date").collect()]
    assert lenient == pytest.approx([1, 1.5, 2, 2.5, 3, 3.5, 4, 5, 5.5, 6.6666667])
    strict = [r.Temp_MA7 for r in M.moving_average_strict(d).orderBy("Date").collect()]
    assert strict == [None] * 6 + [4.0, 5.0, None, None]


def test_formatted_texts(spark):
    panel = spark.createDataFrame([("S", 17.25, 0.15, 0.0, 3), ("T", None, 1234.56, 2.0, 1)],
                                  "station string, temp_mean double, rh_mean double, rain_total double, total_days bigint")
    got = {r.station: (r.temp_text, r.rh_text, r.rain_text, r.days) for r in S.formatted_station_kpis(panel).collect()}
    assert got == {"S": ("17.2 °C", "0.1 %", "0.0 mm", 3), "T": (None, "1234.6 %", "2.0 mm", 1)}


def test_report_names(spark):
    d = daily(spark, [day_row("ABCD", 0)])
    r = S.report_file_names(d, dt.date(2024, 1, 5)).collect()[0]
    assert r.report_name == "Reporte_ABCD_20240105"


def test_period_summary_filters_after_cleaning(spark):
    d = daily(spark, [day_row(day=0, Temp_Avg=1.0, WSpeed_Max=3.0), day_row(day=400, Temp_Avg=9.0)])
    out = S.period_summary(d, dt.date(2024, 1, 1), dt.date(2024, 12, 31)).collect()[0]
    assert (out.total_days, out.temp_mean, out.gust_max, out.rain_total) == (1, 1.0, 3.0, 0.0)


# Distributions -----------------------------------------------------------------------------------------------

def test_regression_example(spark):
    d = daily(spark, [day_row(day=i, Temp_Avg=t, RH_Avg=h) for i, (t, h) in
                      enumerate([(10.0, 80.0), (20.0, 60.0), (30.0, 40.0), (40.0, None)])])
    r = D.temp_humidity_regression(d).collect()[0]
    assert (r.n_pairs, r.slope, r.intercept) == (3, pytest.approx(-2.0), pytest.approx(100.0))
    assert r.r2 == pytest.approx(1.0)


def test_regression_undefined_cases(spark):
    d = daily(spark, [day_row("A", 0, Temp_Avg=10.0, RH_Avg=50.0), day_row("A", 1, Temp_Avg=10.0, RH_Avg=60.0),
                      day_row("B", 0, Temp_Avg=10.0, RH_Avg=50.0), day_row("B", 1, Temp_Avg=20.0, RH_Avg=50.0)])
    got = {r.station: (r.slope, r.r2) for r in D.temp_humidity_regression(d).collect()}
    assert got["A"] == (None, None)
    assert got["B"][0] == 0.0 and got["B"][1] is None


def test_fixed_bins_put_the_maximum_in_the_last_bin(spark):
    d = daily(spark, [day_row(day=i, Temp_Avg=float(i)) for i in range(31)])
    rows = D.histogram_fixed_bins(d, BOUND).where("measure = 'Temp_Avg'").orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1] * 29 + [2]
    assert (rows[0].bin_lo, rows[-1].bin_hi) == (0.0, pytest.approx(30.0))


def test_constant_values_get_one_centred_range(spark):
    d = daily(spark, [day_row(day=i, Temp_Avg=5.0) for i in range(3)])
    fixed = D.histogram_fixed_bins(d, BOUND).where("count > 0").collect()
    assert [(r.bin, r["count"]) for r in fixed] == [(16, 3)]
    auto = D.histogram_auto_bins(d, BOUND).collect()
    assert [(r.bin, r.bin_lo, r.bin_hi, r["count"]) for r in auto] == [(1, 4.5, 5.5, 3)]


def test_kernel_density_example(spark):
    d = daily(spark, [day_row(day=i, Temp_Avg=float(i)) for i in range(3)])
    kde = D.kernel_density_curves(d, BOUND, points=3).orderBy("point").collect()
    h = 1.0 * 3 ** -0.2
    assert h == pytest.approx(0.8027, abs=1e-4)
    assert kde[1].x == 1.0
    assert kde[1].density == pytest.approx(0.3182, abs=1e-4)


def test_wind_rose_example(spark):
    pairs = [(348.75, 1.0), (11.24, 2.0), (11.25, 5.9), (360.0, 6.0)]
    d = daily(spark, [day_row(day=i, WDir_Avg=w, WSpeed_Avg=v) for i, (w, v) in enumerate(pairs)])
    got = sorted((r.sector, r.speed_class, r.days, r.percent) for r in D.wind_rose(d, BOUND).collect())
    assert got == [(0, 1, 1, 25.0), (0, 2, 1, 25.0), (0, 6, 1, 25.0), (1, 5, 1, 25.0)]


def test_wind_rose_constant_speed_is_class_one(spark):
    d = daily(spark, [day_row(day=i, WDir_Avg=90.0, WSpeed_Avg=3.0) for i in range(4)])
    assert [(r.sector, r.speed_class, r.percent) for r in D.wind_rose(d, BOUND).collect()] == [(4, 1, 100.0)]


def test_violin_quartiles_and_range(spark):
    d = daily(spark, [day_row(day=i, RH_Avg=float(i)) for i in range(5)])
    rows = D.violin_summary(d, BOUND).orderBy("point").collect()
    assert (rows[0].q1, rows[0].q2, rows[0].q3) == (1.0, 2.0, 3.0)
    h = math.sqrt(2.5) * 5 ** -0.2
    assert rows[0].x == pytest.approx(-2 * h) and rows[-1].x == pytest.approx(4 + 2 * h)
    assert len(rows) == 100
