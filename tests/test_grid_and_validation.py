"""Gap fill, grid cleaning and validation jobs agree with SQL written from their definitions."""

from __future__ import annotations

import pytest

from stationlab.plans import gap_filled, validation
from tests.compare import assert_matches_sql

JOBS = [
    (gap_filled, "hourly_gap_fill", gap_filled.HOURLY_GAP_FILL_SQL),
    (gap_filled, "clean_gap_filled_observations", gap_filled.CLEAN_GAP_FILLED_OBSERVATIONS_SQL),
    (gap_filled, "gap_filled_daily_conditions", gap_filled.GAP_FILLED_DAILY_CONDITIONS_SQL),
    (validation, "duplicate_time_check", validation.DUPLICATE_TIME_CHECK_SQL),
    (validation, "off_grid_readings", validation.OFF_GRID_READINGS_SQL),
    (validation, "file_inventory", validation.FILE_INVENTORY_SQL),
    (validation, "landing_reconciliation", validation.LANDING_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("module,name,sql", JOBS, ids=[j[1] for j in JOBS])
def test_job_matches_sql(spark, sf001, duck001, module, name, sql):
    assert_matches_sql(getattr(module, name)(spark, sf001), duck001, sql, what=name)


@pytest.mark.parametrize("module,name,sql", JOBS, ids=[j[1] for j in JOBS])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, module, name, sql):
    assert_matches_sql(getattr(module, name)(spark, odd_dir), duck_odd, sql, what=name)
