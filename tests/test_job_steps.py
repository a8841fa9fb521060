"""Steps the stored jobs must take: declared schema, missing columns, empty input, replacing earlier runs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stationlab.plans import daily, reports
from stationlab.schema import DAILY_SCHEMA, MEASURES, MissingColumnError
from tests.compare import assert_same_rows, spark_rows


def tables_folder(readings: pa.Table) -> str:
    folder = tempfile.mkdtemp(prefix="stationlab-tables-")
    pq.write_table(readings, os.path.join(folder, "readings.parquet"))
    stations = pa.table({"station_code": ["ABCD"], "station_name": ["Estación"], "network": ["NET"],
                         "latitude": [19.0], "longitude": [-99.0], "elevation_m": [2000.0], "match_order": [0],
                         "commissioned": pa.array([None], pa.date32()), "sensors": [["thermometer"]]})
    pq.write_table(stations, os.path.join(folder, "stations.parquet"))
    return folder


def readings_table(n: int, drop: str | None = None) -> pa.Table:
    t0 = dt.datetime(2024, 1, 1)
    cols = {"source_file": ["NET_ABCD_1h_Meteo_202401.parquet"] * n,
            "Time": pa.array([t0 + dt.timedelta(hours=h) for h in range(n)], pa.timestamp("us")),
            **{m: pa.array([10.0 + (h % 5) for h in range(n)], pa.float64()) for m in MEASURES},
            "RECORD": pa.array(list(range(n)), pa.int64()), "LoggerMsg": pa.array([None] * n, pa.string())}
    if drop:
        cols.pop(drop)
    return pa.table(cols)


def test_empty_input_gives_empty_daily_table_with_full_schema(spark):
    out = daily.daily_station_conditions(spark, tables_folder(readings_table(0)))
    assert out.count() == 0
    assert out.schema == DAILY_SCHEMA


def test_missing_measure_column_fails(spark):
    with pytest.raises(MissingColumnError, match="Rain_Tot"):
        daily.daily_station_conditions(spark, tables_folder(readings_table(30, drop="Rain_Tot")))


def test_extra_columns_are_dropped_and_rerun_replaces(spark):
    folder = tables_folder(readings_table(48))
    first = daily.daily_station_conditions(spark, folder)
    again = daily.daily_station_conditions(spark, folder)
    assert first.columns == ["station", "Date", *MEASURES]
    assert again.count() == 2


def test_report_records_rerun_same_day_replaces(spark):
    folder = tables_folder(readings_table(72))
    day = dt.date(2024, 2, 1)
    reports.station_report_records(spark, folder, day)
    out = reports.station_report_records(spark, folder, day)
    rows = out.collect()
    assert len(rows) == 1 and rows[0].report_name == "Reporte_ABCD_20240201"
    assert rows[0].metrics.total_days == 3 and len(rows[0].trend) == 3


def test_reports_from_the_stored_daily_table_equal_derived_ones(spark, sf001):
    from stationlab.plans import charts, requests, summaries

    stored = daily.daily_station_conditions(spark, sf001)
    for job in (summaries.station_summary, charts.wind_rose, requests.requested_period_reports,
                charts.histogram_auto_bins):
        # Stored jobs replace their output on each run, so take the rows before running again.
        derived = spark_rows(job(spark, sf001))
        reused = spark_rows(job(spark, sf001, daily=stored))
        assert_same_rows(reused, derived, what=job.__name__)


def test_cluster_conf_sizes_partitions_from_what_is_shuffled():
    from stationlab.session import cluster_conf

    conf = cluster_conf(100 * 1024 ** 4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 20480
    assert int(cluster_conf(100 * 1024 ** 4, shuffled_share=1.0)["spark.sql.shuffle.partitions"]) == 409600
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(cluster_conf(1024)["spark.sql.shuffle.partitions"]) == 200
