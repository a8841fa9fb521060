"""Per-station report records: everything a station report shows, as one nested row per station and run date.

Each section is computed for all stations at once and folded to one row per station (arrays of structs
sorted by their position), then the sections are joined on station -- tables of one row per station. A
record's trend section grows with the station's days of history, never with its raw reading rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.operators import distributions as D
from stationlab.operators import smoothing as M
from stationlab.operators import summary as S
from stationlab.schema import DATE, MEASURES, STATION


def _fold(df: DataFrame, name: str, *fields: str) -> DataFrame:
    """One row per station holding ``fields`` of all its rows, sorted, as an array of structs."""
    return df.groupBy(STATION).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))


def station_report_records(daily: DataFrame, station_bound: int, run_date: dt.date | None = None) -> DataFrame:
    """One record per station: name, period and metrics, trend series, regression and distributions."""
    group_bound = station_bound * len(MEASURES)
    summary = S.station_summary(daily)
    metrics = summary.select(
        STATION,
        F.struct("first_day", "last_day",
                 F.date_format("first_day", "dd/MM/yyyy").alias("first_day_text"),
                 F.date_format("last_day", "dd/MM/yyyy").alias("last_day_text"),
                 "total_days", "temp_mean", "temp_max", "temp_min", "rh_mean", "rain_total").alias("metrics"),
    )
    trend = _fold(M.moving_average(daily), "trend", DATE, "Temp_Avg", "Temp_MA7", "Rad_Avg", "Rad_MA7")
    regression = D.temp_humidity_regression(daily).select(
        STATION, F.struct("n_pairs", "slope", "intercept", "r2").alias("regression")
    )
    histograms = _fold(D.histogram_auto_bins(daily, group_bound), "histograms", "measure", "bin", "bin_lo", "bin_hi",
                       "count")
    densities = _fold(D.kernel_density_curves(daily, group_bound), "densities", "measure", "point", "x", "scaled")
    names = S.report_file_names(daily, run_date)
    record = names
    for section in (metrics, trend, regression, histograms, densities):
        record = record.join(section, STATION, "left")
    return record.select(
        STATION, "run_date", "report_name", "metrics", "trend", "regression",
        F.coalesce("histograms", F.array().cast(histograms.schema["histograms"].dataType)).alias("histograms"),
        F.coalesce("densities", F.array().cast(densities.schema["densities"].dataType)).alias("densities"),
    )
