"""Daily roll-up of cleaned readings with a completeness gate.

A measure's daily value exists only when the day holds at least ``threshold`` non-NULL cleaned values
(counting rows, repeats included); otherwise the day keeps its row with NULL. Every aggregate reduces to
counts, sums and extremes, so the ``(station, Date)`` group-by runs as a partial aggregate before the
shuffle: only one small row per task and group crosses the network, whatever the station's size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.functions.expressions import circular_mean_degrees, round2, wrap_degrees
from stationlab.schema import DATE, MEASURES, STATION, TIME

DEFAULT_THRESHOLD = 18


@dataclass(frozen=True)
class DailyAggregate:
    """How one measure becomes a daily value: ``mean``, ``sum``, ``max`` or ``circular`` (degrees)."""

    measure: str
    how: str = "mean"
    threshold: int = DEFAULT_THRESHOLD
    output: str | None = None

    def column(self, direction_order: str) -> Column:
        x = F.col(self.measure)
        if self.how == "mean":
            value = round2(F.avg(x))
        elif self.how == "sum":
            value = round2(F.sum(x))
        elif self.how == "max":
            value = round2(F.max(x))
        elif self.how == "circular":
            angle = circular_mean_degrees(x)
            if direction_order == "wrap_then_round":
                value = round2(wrap_degrees(angle + F.lit(360.0)))
            else:
                value = wrap_degrees(round2(angle)) + F.lit(0.0)
        else:
            raise ValueError(f"unknown daily aggregate {self.how!r}")
        return F.when(F.count(x) >= self.threshold, value).alias(self.output or self.measure)


def pipeline_aggregates(threshold: int = DEFAULT_THRESHOLD) -> tuple[DailyAggregate, ...]:
    """Means for seven measures and the circular mean for wind direction; rain and gusts stay means."""
    return tuple(
        DailyAggregate(m, "circular" if m == "WDir_Avg" else "mean", threshold) for m in MEASURES
    )


def true_total_aggregates(threshold: int = DEFAULT_THRESHOLD) -> tuple[DailyAggregate, ...]:
    """As :func:`pipeline_aggregates`, but rain is summed and the gust is the day's maximum."""
    how = {"Rain_Tot": "sum", "WSpeed_Max": "max", "WDir_Avg": "circular"}
    return tuple(DailyAggregate(m, how.get(m, "mean"), threshold) for m in MEASURES)


def with_date(df: DataFrame) -> DataFrame:
    """Calendar day of ``Time``; 00:00 opens a day. ``Time`` has no zone, so the day never depends on one."""
    return df.withColumn(DATE, F.col(TIME).cast("date"))


def daily_rollup(clean: DataFrame, aggregates: Sequence[DailyAggregate] | None = None,
                 direction_order: str = "wrap_then_round") -> DataFrame:
    """One row per (station, Date) having at least one reading, each measure gated and rounded to 2 decimals.

    ``direction_order`` is ``wrap_then_round`` (360.0 can occur) or ``round_then_wrap`` (it becomes 0.0).
    """
    aggregates = aggregates or pipeline_aggregates()
    return with_date(clean).groupBy(STATION, DATE).agg(*[a.column(direction_order) for a in aggregates])


def daily_valid_counts(clean: DataFrame) -> DataFrame:
    """Rows and non-NULL cleaned values per measure for each (station, Date): the basis of the gate."""
    return with_date(clean).groupBy(STATION, DATE).agg(
        F.count("*").alias("n_rows"), *[F.count(m).alias(f"n_{m}") for m in MEASURES]
    )


def diurnal_cycle(clean: DataFrame) -> DataFrame:
    """Mean of each cleaned measure per station, calendar month (1-12) and hour of day (0-23), long form.

    Wind direction uses the circular mean, wrapped to [0, 360). Groups with no value have no row. The
    aggregate has at most 288 keys per station and runs partially before the shuffle.
    """
    keyed = clean.select(STATION, F.month(TIME).alias("month"), F.hour(TIME).alias("hour"), *MEASURES)
    aggs = []
    for m in MEASURES:
        mean = wrap_degrees(circular_mean_degrees(F.col(m)) + F.lit(360.0)) if m == "WDir_Avg" else F.avg(m)
        aggs.append(F.struct(F.count(m).alias("n_values"), mean.alias("mean")).alias(m))
    wide = keyed.groupBy(STATION, "month", "hour").agg(*aggs)
    long = wide.unpivot([STATION, "month", "hour"], list(MEASURES), "measure", "stats")
    return long.where(F.col("stats.n_values") > 0).select(
        STATION, "month", "hour", "measure", F.col("stats.n_values").alias("n_values"), F.col("stats.mean").alias("mean")
    )
