"""Validation of deliveries: repeated times, off-grid readings, per-file inventories and landing logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.functions.expressions import ntz_micros
from stationlab.operators.common import broadcast_if_bounded
from stationlab.operators.gapfill import HOUR_MICROS, station_spans
from stationlab.schema import MEASURES, SOURCE_FILE, STATION, TIME


def duplicate_times(labelled_raw: DataFrame) -> DataFrame:
    """(station, Time) delivered more than once: rows, distinct files, and whether the copies disagree.

    ``labelled_raw`` keeps NaN as read; NULL equals NULL and NaN equals NaN when copies are compared.
    """
    aggs, agree = [], []
    for m in MEASURES:
        x = F.col(m)
        aggs += [
            F.sum(F.when(x.isNull(), 1).otherwise(0)).alias(f"{m}__null"),
            F.sum(F.when(F.isnan(x), 1).otherwise(0)).alias(f"{m}__nan"),
            F.min(F.when(~F.isnan(x), x)).alias(f"{m}__lo"),
            F.max(F.when(~F.isnan(x), x)).alias(f"{m}__hi"),
        ]
        nulls, nans, n = F.col(f"{m}__null"), F.col(f"{m}__nan"), F.col("n_rows")
        agree.append((nulls == n) | (nans == n) | ((nulls == 0) & (nans == 0) & (F.col(f"{m}__lo") == F.col(f"{m}__hi"))))
    grouped = labelled_raw.groupBy(STATION, TIME).agg(
        F.count("*").alias("n_rows"), F.count_distinct(SOURCE_FILE).alias("n_files"), *aggs
    )
    return grouped.where(F.col("n_rows") >= 2).select(
        STATION, TIME, "n_rows", "n_files", (~reduce(lambda a, b: a & b, agree)).alias("conflicting")
    )


def off_grid_readings(labelled: DataFrame, station_bound: int) -> DataFrame:
    """Per station: first reading time, rows, and rows not a whole number of hours after the first reading."""
    spans = station_spans(labelled).select(STATION, "first_time")
    offset = ntz_micros(F.col(TIME)) - ntz_micros(F.col("first_time"))
    return (
        labelled.select(STATION, TIME)
        .join(broadcast_if_bounded(spans, station_bound), STATION)
        .groupBy(STATION, "first_time")
        .agg(F.count("*").alias("n_rows"),
             F.sum(F.when(F.pmod(offset, F.lit(HOUR_MICROS)) != 0, 1).otherwise(0)).cast("long").alias("n_off_grid"))
    )


def file_inventory(readings_raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Per delivered file: station label, rows, time range and values held per measure (NaN and NULL excluded)."""
    per_file = readings_raw.groupBy(SOURCE_FILE).agg(
        F.count("*").alias("n_rows"), F.min(TIME).alias("first_time"), F.max(TIME).alias("last_time"),
        *[F.count(F.when(~F.isnan(m), F.col(m))).alias(f"nn_{m}") for m in MEASURES],
    )
    return per_file.join(labels, SOURCE_FILE).select(
        SOURCE_FILE, STATION, "n_rows", "first_time", "last_time", *[f"nn_{m}" for m in MEASURES]
    )


def landing_reconciliation(landings: DataFrame, readings: DataFrame) -> DataFrame:
    """Landed files against files that yielded readings, by exact name.

    Both sides are reduced to one row per name before a full outer join, so only file-level rows meet.
    """
    landed = landings.groupBy(F.col("file_name")).agg(
        F.count("*").alias("n_landings"), F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    read = readings.groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(F.count("*").alias("n_rows"))
    return landed.join(read, "file_name", "full").select(
        "file_name",
        F.coalesce("n_landings", F.lit(0)).alias("n_landings"),
        "first_landed_at", "last_landed_at",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
    )
