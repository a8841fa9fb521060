"""The main jobs agree with SQL written directly from the rules, on a sample and on the odd-rows sample."""

from __future__ import annotations

import pytest

from stationlab.plans import daily
from stationlab.plans.sql_fragments import LABELLED_CTES, with_ctes
from tests.compare import assert_matches_sql

JOBS = [
    ("station_file_labels", daily.STATION_FILE_LABELS_SQL),
    ("ambiguous_file_labels", daily.AMBIGUOUS_FILE_LABELS_SQL),
    ("station_profile", daily.STATION_PROFILE_SQL),
    ("clean_observations", daily.CLEAN_OBSERVATIONS_SQL),
    ("station_zscores", daily.STATION_ZSCORES_SQL),
    ("rejected_cells", daily.REJECTED_CELLS_SQL),
    ("qc_rejection_summary", daily.QC_REJECTION_SUMMARY_SQL),
    ("daily_station_conditions", daily.DAILY_STATION_CONDITIONS_SQL),
    ("daily_valid_counts", daily.DAILY_VALID_COUNTS_SQL),
    ("daily_rollup_true_totals", daily.DAILY_ROLLUP_TRUE_TOTALS_SQL),
    ("diurnal_cycle", daily.DIURNAL_CYCLE_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, sf001, duck001, name, sql):
    assert_matches_sql(getattr(daily, name)(spark, sf001), duck001, sql, what=name)


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_matches_sql(getattr(daily, name)(spark, odd_dir), duck_odd, sql, what=name)


@pytest.mark.parametrize("name,sql", [("daily_station_conditions", daily.DAILY_STATION_CONDITIONS_SQL),
                                      ("station_profile", daily.STATION_PROFILE_SQL)])
def test_shuffle_joins_beyond_the_broadcast_limit(spark, sf001, duck001, name, sql):
    spark.conf.set("spark.stationlab.broadcast.maxRows", "1")
    try:
        assert_matches_sql(getattr(daily, name)(spark, sf001), duck001, sql, what=name)
    finally:
        spark.conf.unset("spark.stationlab.broadcast.maxRows")


def test_approximate_quantiles_meet_their_rank_error_on_the_sample(spark, sf001, duck001):
    got = {r.station: r for r in daily.station_quantiles_approx(spark, sf001).collect()}
    exact = duck001.sql(with_ctes(LABELLED_CTES, body="""
        SELECT station, list_sort(list("WSpeed_Avg") FILTER (WHERE "WSpeed_Avg" IS NOT NULL)) AS wind,
               list_sort(list("WSpeed_Max") FILTER (WHERE "WSpeed_Max" IS NOT NULL)) AS gust
        FROM raw GROUP BY station""")).fetchall()
    assert {s for s, _, _ in exact} == set(got)
    for station, wind, gust in exact:
        row = got[station]
        assert (row.n_wind, row.n_gust) == (len(wind), len(gust))
        for values, value, q in ((wind, row.wind_p99, 0.99), (gust, row.gust_p98, 0.98)):
            if not values:
                assert value is None
                continue
            n = len(values)
            first = values.index(value) + 1
            last = n - values[::-1].index(value)
            assert first - 0.001 * n <= q * n <= last + 0.001 * n
