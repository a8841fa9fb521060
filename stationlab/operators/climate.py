"""Long-term views of a station: records, trends, prevailing wind, and breaks in its series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.operators.common import broadcast_if_small, checkpointed, measures_long
from stationlab.operators.custom import MergeableAggregate
from stationlab.schema import DATE, MEASURES, STATION, TIME

#: Direction has no extremes and no mean level.
LEVELS = tuple(m for m in MEASURES if m != "WDir_Avg")


def station_records(clean: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` highest and lowest distinct values per station and measure, when each first occurred and how often.

    Distinct values are few; their ranks are cut in every task before anything is shuffled. Times are then counted
    only for the values that made it. ``clean`` is read twice.
    """
    values = measures_long(clean, [STATION, TIME], LEVELS).withColumn("value", F.col("value") + 0.0)  # -0.0 is 0.0
    distinct = values.select(STATION, "measure", "value").distinct()

    def ranked(extreme: str, order) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(STATION, "measure").orderBy(order))
        return distinct.withColumn("rank", place).where(F.col("rank") <= most).withColumn("extreme", F.lit(extreme))

    places = checkpointed(ranked("highest", F.desc("value")).union(ranked("lowest", F.asc("value"))))
    extremes = places.select(STATION, "measure", "value").distinct()
    times = (values.join(broadcast_if_small(extremes), [STATION, "measure", "value"], "left_semi")
             .groupBy(STATION, "measure", "value").agg(F.min(TIME).alias("first_time"), F.count_distinct(TIME).alias("n_times")))
    return places.join(times, [STATION, "measure", "value"]).select(
        STATION, "measure", "extreme", "rank", "value", "first_time", "n_times")


def sensor_breaks(daily: DataFrame, least_days: int = 14) -> DataFrame:
    """The day on which each station and measure most likely shifted, and by how much.

    Values are taken relative to the station's mean of that month of the year. Of all days that leave ``least_days``
    values on both sides, the break is the one around which two means fit best; of equally good ones (within 1e-6) the
    earliest. Sums over a series run along its days: a station has a few thousand, however often it measures.
    """
    values = measures_long(daily, [STATION, DATE], LEVELS)
    season = Window.partitionBy(STATION, "measure", F.month(DATE))
    series = Window.partitionBy(STATION, "measure")
    before = series.orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    d = values.select(STATION, "measure", DATE, (F.col("value") - F.avg("value").over(season)).alias("d"))
    split = d.select(STATION, "measure", DATE, F.count("*").over(series).alias("n_days"), F.sum("d").over(series).alias("total"),
                     F.sum(F.col("d") * F.col("d")).over(series).alias("squares"),
                     (F.max("d").over(series) - F.min("d").over(series)).alias("range"),
                     F.count("*").over(before).alias("n_before"), F.sum("d").over(before).alias("before"))
    later = F.col("n_days") - F.col("n_before")
    rest = F.col("total") - F.col("before")
    error = F.col("squares") - F.col("before") ** 2 / F.col("n_before") - rest ** 2 / later
    candidates = (split.where((F.col("n_before") >= least_days) & (later >= least_days) & (F.col("range") > 1e-9))
                  .select(STATION, "measure", "n_days", DATE, error.alias("error"), (rest / later - F.col("before") / F.col("n_before")).alias("shift")))
    best = candidates.withColumn("least", F.min("error").over(series)).where("error <= least + 1e-6")
    return (best.groupBy(STATION, "measure").agg(F.min(F.struct(DATE, "n_days", "shift")).alias("b"))
            .select(STATION, "measure", "b.n_days", F.col(f"b.{DATE}").alias("break_date"), "b.shift"))


def median_slope(years: pd.DataFrame) -> dict | None:
    """Trend of a month's yearly means: the median slope between any two years, which single odd years do not move."""
    year, mean = years["month"].map(lambda day: day.year).to_numpy(), years["month_mean"].to_numpy()
    a, b = np.triu_indices(len(year), 1)
    if not len(a):
        return None
    return {"n_years": len(year), "trend_per_decade": 10 * float(np.median((mean[b] - mean[a]) / (year[b] - year[a])))}


def _wind_sums(rows: pd.DataFrame) -> list[float]:
    speed, angle = rows["WSpeed_Avg"].to_numpy(), np.radians(rows["WDir_Avg"].to_numpy())
    return [len(rows), speed.sum(), (speed * np.sin(angle)).sum(), (speed * np.cos(angle)).sum()]


def _resultant(sums: np.ndarray) -> tuple:
    n, speed, east, north = sums
    length = float(np.hypot(east, north)) / n
    direction = float(np.degrees(np.arctan2(east, north))) % 360 % 360  # a tiny negative angle gives 360 at first
    return int(n), length, direction if length >= 1e-9 else None, min(length * n / speed, 1.0) if speed else None


#: Speed, direction and steadiness of the mean wind vector, from columns ``WSpeed_Avg`` and ``WDir_Avg``.
RESULTANT_WIND = MergeableAggregate(_wind_sums, np.add, _resultant,
                                    "n_rows long, resultant_speed double, resultant_dir double, steadiness double")
