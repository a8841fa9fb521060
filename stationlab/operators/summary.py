"""Station summaries over the daily table: periods, counts, headline metrics and indicator texts.

The daily table has one row per station and day, so every summary is one partial/final aggregate; none of
them touches hourly data. Inputs are the rounded daily values and results are not rounded again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.functions.expressions import format_fixed
from stationlab.operators.common import measures_long
from stationlab.schema import DATE, STATION


def distinct_stations(daily: DataFrame) -> DataFrame:
    """Stations present in the daily table, as offered by a station picker."""
    return daily.select(STATION).distinct()


def daily_row_counts(daily: DataFrame) -> DataFrame:
    """Daily rows per station (all-NULL days included) plus a row with NULL station for the total, 0 if there is none."""
    count = F.count("*").alias("n_days")
    return daily.groupBy(STATION).agg(count).union(daily.agg(F.lit(None).cast("string").alias(STATION), count))


def station_period(daily: DataFrame) -> DataFrame:
    """First and last day with a daily row, per station."""
    return daily.groupBy(STATION).agg(F.min(DATE).alias("first_day"), F.max(DATE).alias("last_day"))


def rain_total() -> Column:
    """Sum of daily rain, 0.0 when the station has none (daily rain is itself a mean of hourly totals)."""
    return F.coalesce(F.sum("Rain_Tot"), F.lit(0.0)).alias("rain_total")


def headline_metrics() -> list[Column]:
    return [
        F.count("*").alias("total_days"),
        F.avg("Temp_Avg").alias("temp_mean"),
        F.max("Temp_Avg").alias("temp_max"),
        F.min("Temp_Avg").alias("temp_min"),
        F.avg("RH_Avg").alias("rh_mean"),
    ]


def station_summary(daily: DataFrame) -> DataFrame:
    """Period, day count, temperature mean and extremes, mean humidity and summed rain per station."""
    return daily.groupBy(STATION).agg(
        F.min(DATE).alias("first_day"), F.max(DATE).alias("last_day"), *headline_metrics(), rain_total()
    )


def monthly_station_summary(daily: DataFrame) -> DataFrame:
    """The station summary per calendar month; ``month`` is the month's first day."""
    return daily.groupBy(STATION, F.trunc(DATE, "month").alias("month")).agg(*headline_metrics(), rain_total())


def annual_station_summary(daily: DataFrame) -> DataFrame:
    """The station summary per calendar year (``year`` an int), with mean wind and highest daily gust."""
    return daily.groupBy(STATION, F.year(DATE).alias("year")).agg(
        *headline_metrics(), F.avg("WSpeed_Avg").alias("wind_mean"), F.max("WSpeed_Max").alias("gust_max"),
        rain_total(),
    )


def period_summary(daily: DataFrame, start: dt.date = dt.date(2024, 1, 1),
                   end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Station metrics over a fixed period, both ends inclusive; stations without a day in it have no row.

    The filter applies to the daily table, so station statistics behind the cleaning still use all history.
    """
    return (
        daily.where(F.col(DATE).between(F.lit(start), F.lit(end)))
        .groupBy(STATION)
        .agg(*headline_metrics(), F.avg("WSpeed_Avg").alias("wind_mean"), F.max("WSpeed_Max").alias("gust_max"),
             rain_total())
    )


def regression_columns(x: str = "Temp_Avg", y: str = "RH_Avg") -> list[Column]:
    """Least-squares line of ``y`` on ``x`` over rows where both are present; NULL when x does not vary."""
    return [
        F.regr_count(y, x).alias("n_pairs"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
    ]


def exact2(column: str) -> Column:
    """A daily value (2 decimals) as an exact decimal, so sums and means do not depend on summation order."""
    return F.col(column).cast("decimal(20,2)")


def exact_mean(column: str) -> Column:
    """Mean of 2-decimal daily values: the exact decimal sum divided by the count, NULL when there is none."""
    return F.try_divide(F.sum(exact2(column)).cast("double"), F.count(column).cast("double"))


def dashboard_station_panel(daily: DataFrame) -> DataFrame:
    """Headline indicators and the humidity-on-temperature line shown on a station's dashboard page.

    The indicators are shown as rounded text, so means and the rain total are summed exactly in decimal and
    then converted: a double sum's last bit depends on summation order and could flip a displayed tie.
    """
    return daily.groupBy(STATION).agg(
        F.count("*").alias("total_days"),
        exact_mean("Temp_Avg").alias("temp_mean"),
        exact_mean("RH_Avg").alias("rh_mean"),
        F.coalesce(F.sum(exact2("Rain_Tot")).cast("double"), F.lit(0.0)).alias("rain_total"),
        *regression_columns(),
    )


def formatted_station_kpis(panel: DataFrame) -> DataFrame:
    """The four indicator texts: one decimal, correctly rounded, with the unit; NULL stays NULL."""
    return panel.select(
        STATION,
        format_fixed(F.col("temp_mean"), 1, " °C").alias("temp_text"),
        format_fixed(F.col("rh_mean"), 1, " %").alias("rh_text"),
        format_fixed(F.col("rain_total"), 1, " mm").alias("rain_text"),
        F.col("total_days").alias("days"),
    )


def report_file_names(daily: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """``Reporte_<station>_<yyyyMMdd>`` per station for a run date (today by default)."""
    day = F.lit(run_date) if run_date is not None else F.current_date()
    return distinct_stations(daily).select(
        STATION,
        day.alias("run_date"),
        F.concat(F.lit("Reporte_"), F.col(STATION), F.lit("_"), F.date_format(day, "yyyyMMdd")).alias("report_name"),
    )


def populated_measures(daily: DataFrame) -> DataFrame:
    """(station, measure) pairs with at least one daily value, and how many: the measures a report draws."""
    return measures_long(daily, [STATION, DATE]).groupBy(STATION, "measure").agg(F.count("*").alias("n_values"))


def climograph_series(daily: DataFrame) -> DataFrame:
    """Daily rain and temperature with an English month label such as ``Jan 2024``; the grain stays daily."""
    return daily.select(STATION, DATE, F.date_format(DATE, "MMM yyyy").alias("month_label"), "Rain_Tot", "Temp_Avg")


def measure_long_series(daily: DataFrame) -> DataFrame:
    """One row per non-NULL daily cell: (station, Date, measure, value)."""
    return measures_long(daily, [STATION, DATE])
