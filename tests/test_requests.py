"""Report request jobs agree with SQL written from their definitions; typed dates parse as documented."""

from __future__ import annotations

import datetime as dt

import pytest

from stationlab.functions.expressions import parse_iso_day
from stationlab.plans import requests
from tests.compare import assert_matches_sql

JOBS = [
    ("report_request_validation", requests.REPORT_REQUEST_VALIDATION_SQL),
    ("request_daily_slices", requests.REQUEST_DAILY_SLICES_SQL),
    ("requested_period_reports", requests.REQUESTED_PERIOD_REPORTS_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, sf001, duck001, name, sql):
    assert_matches_sql(getattr(requests, name)(spark, sf001), duck001, sql, what=name)


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_matches_sql(getattr(requests, name)(spark, odd_dir), duck_odd, sql, what=name)


def test_typed_days(spark):
    from pyspark.sql import functions as F

    texts = ["2024-01-05", " 2024-01-05T00:00:00 ", "05/01/2024", "", None, "2024-13-01", "2024-02-30", "2024-1-5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_day(F.col("t"))).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None, None]
