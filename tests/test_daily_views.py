"""Jobs over the daily table agree with SQL written directly from their definitions."""

from __future__ import annotations

import pytest

from stationlab.plans import charts, summaries
from tests.compare import assert_matches_sql

JOBS = [
    (summaries, "distinct_stations", summaries.DISTINCT_STATIONS_SQL),
    (summaries, "daily_row_counts", summaries.DAILY_ROW_COUNTS_SQL),
    (summaries, "station_period", summaries.STATION_PERIOD_SQL),
    (summaries, "station_summary", summaries.STATION_SUMMARY_SQL),
    (summaries, "monthly_station_summary", summaries.MONTHLY_STATION_SUMMARY_SQL),
    (summaries, "annual_station_summary", summaries.ANNUAL_STATION_SUMMARY_SQL),
    (summaries, "period_summary", summaries.PERIOD_SUMMARY_SQL),
    (summaries, "dashboard_station_panel", summaries.DASHBOARD_STATION_PANEL_SQL),
    (summaries, "formatted_station_kpis", summaries.FORMATTED_STATION_KPIS_SQL),
    (summaries, "report_file_names", summaries.REPORT_FILE_NAMES_SQL),
    (summaries, "populated_measures", summaries.POPULATED_MEASURES_SQL),
    (summaries, "moving_average_7", summaries.MOVING_AVERAGE_7_SQL),
    (summaries, "moving_average_7_strict", summaries.MOVING_AVERAGE_7_STRICT_SQL),
    (summaries, "climograph_series", summaries.CLIMOGRAPH_SERIES_SQL),
    (summaries, "measure_long_series", summaries.MEASURE_LONG_SERIES_SQL),
    (charts, "temp_humidity_regression", charts.TEMP_HUMIDITY_REGRESSION_SQL),
    (charts, "histogram_fixed_bins", charts.HISTOGRAM_FIXED_BINS_SQL),
    (charts, "histogram_auto_bins", charts.HISTOGRAM_AUTO_BINS_SQL),
    (charts, "kernel_density_curves", charts.KERNEL_DENSITY_CURVES_SQL),
    (charts, "violin_summary", charts.VIOLIN_SUMMARY_SQL),
    (charts, "wind_rose", charts.WIND_ROSE_SQL),
]


@pytest.mark.parametrize("module,name,sql", JOBS, ids=[j[1] for j in JOBS])
def test_view_matches_sql(spark, sf001, duck001, module, name, sql):
    assert_matches_sql(getattr(module, name)(spark, sf001), duck001, sql, rel=1e-9, abs_=1e-9, what=name)


@pytest.mark.parametrize("module,name,sql", JOBS, ids=[j[1] for j in JOBS])
def test_view_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, module, name, sql):
    assert_matches_sql(getattr(module, name)(spark, odd_dir), duck_odd, sql, rel=1e-9, abs_=1e-9, what=name)
