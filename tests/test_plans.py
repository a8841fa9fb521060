"""Physical plans of the batch jobs: built-in operators only, no single-task steps, no pairing of rows."""

from __future__ import annotations

import contextlib
import io

import pytest

from stationlab.plans import charts, daily, gap_filled, reports, requests, summaries, validation

JOBS = [
    (daily, ["station_file_labels", "ambiguous_file_labels", "station_profile", "station_quantiles_approx",
             "clean_observations", "station_zscores", "rejected_cells", "qc_rejection_summary",
             "daily_station_conditions", "daily_valid_counts", "daily_rollup_true_totals", "diurnal_cycle"]),
    (summaries, ["distinct_stations", "daily_row_counts", "station_period", "station_summary",
                 "monthly_station_summary", "annual_station_summary", "period_summary", "dashboard_station_panel", "formatted_station_kpis",
                 "report_file_names", "populated_measures", "moving_average_7", "moving_average_7_strict",
                 "climograph_series", "measure_long_series"]),
    (charts, ["temp_humidity_regression", "regression_confidence_band", "histogram_fixed_bins",
              "histogram_auto_bins", "kernel_density_curves", "violin_summary", "wind_rose", "joint_distribution"]),
    (gap_filled, ["hourly_gap_fill", "clean_gap_filled_observations", "gap_filled_daily_conditions"]),
    (validation, ["duplicate_time_check", "off_grid_readings", "file_inventory", "landing_reconciliation"]),
    (requests, ["report_request_validation", "request_daily_slices", "requested_period_reports"]),
    (reports, ["station_report_records"]),
]
CASES = [(module, name) for module, names in JOBS for name in names]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "AggregateInPandas", "MapInPandas")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_plan_stays_in_the_jvm_and_parallel(spark, sf001, module, name):
    plan = physical_plan(getattr(module, name)(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan], plan
    assert not [n for n in PAIRING_NODES if n in plan], plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only pre-aggregated rows (a global count or set of a few values) may meet in one task.
            assert "partial_" in lines[i + 1], plan


def test_readings_scan_is_pruned_and_labelled_in_place(spark, sf001):
    plan = physical_plan(daily.daily_table(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "readings.parquet" in line]
    assert scans
    for line in scans:
        assert "RECORD" not in line and "LoggerMsg" not in line and "BattV_Min" not in line
    # Stations are labelled inside the scan: no join or shuffle of readings by their file.
    assert not [line for line in plan.splitlines() if ("Join" in line or "Exchange" in line) and "source_file" in line]
