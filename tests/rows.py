"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt

from stationlab.schema import MEASURES

LABELLED_DDL = "station string, source_file string, RECORD bigint, Time timestamp_ntz, " + ", ".join(
    f"{m} double" for m in MEASURES
)
DAILY_DDL = "station string, Date date, " + ", ".join(f"{m} double" for m in MEASURES)

T0 = dt.datetime(2024, 1, 1)


def reading(station="S", hour=0, minutes=0, source="f.parquet", **values):
    """One labelled reading at T0 + hour hours (+ minutes); unspecified measures are NULL."""
    t = T0 + dt.timedelta(hours=hour, minutes=minutes)
    return (station, source, hour, t, *[values.get(m) for m in MEASURES])


def labelled(spark, rows):
    return spark.createDataFrame(rows, LABELLED_DDL)


def day_row(station="S", day=0, **values):
    return (station, dt.date(2024, 1, 1) + dt.timedelta(days=day), *[values.get(m) for m in MEASURES])


def daily(spark, rows):
    return spark.createDataFrame(rows, DAILY_DDL)
