"""Regular hourly grid per station, the input of the gap-filled analysis variant.

Each station's grid runs from its first reading in steps of one hour up to its last reading, so it is anchored
on the first reading rather than on the clock hour. Readings on the grid are combined per ``(station, Time)`` -- all
NULL if they disagree -- and readings off the grid fall away. The hours without a reading are told from the hours that
each day holds; their empty rows are made last and never shuffled, however long the gaps are.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.functions.expressions import ntz_micros
from stationlab.operators.common import broadcast_if_bounded, broadcast_if_small, checkpointed
from stationlab.operators.profile import rank_percentiles, station_moments
from stationlab.operators.quality import apply_rules, default_rules
from stationlab.operators.rollup import DailyAggregate, daily_rollup
from stationlab.schema import MEASURES, STATION, TIME

HOUR_MICROS = 3_600_000_000

#: Readings that one task combines at a time. It holds some 600 bytes for each, so it needs about 150 MB however many there are.
READINGS_PER_TASK = 250_000


def station_spans(labelled: DataFrame) -> DataFrame:
    """First and last reading time per station, and its number of readings."""
    return labelled.groupBy(STATION).agg(F.min(TIME).alias("first_time"), F.max(TIME).alias("last_time"), F.count("*").alias("n_readings"))


def missing_hours(spans: DataFrame, on_grid: DataFrame) -> DataFrame:
    """(station, Time) for every grid time without a reading in ``on_grid``, which has ``day`` and ``hour`` of the grid.

    A day is one row until its missing hours are listed, and stations are dealt out before they become days.
    """
    parts = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hours = F.floor((ntz_micros(F.col("last_time")) - ntz_micros(F.col("first_time"))) / HOUR_MICROS).cast("long")
    days = spans.repartition(parts, STATION).select(STATION, "first_time", hours.alias("hours"),
                                                    F.explode(F.sequence(F.lit(0).cast("long"), F.floor(hours / 24))).alias("day"))
    held = on_grid.groupBy(STATION, "day").agg(F.bit_or(F.expr("shiftleft(1, cast(hour AS int))")).alias("held"))
    last = F.least(F.lit(23).cast("long"), F.col("hours") - F.col("day") * 24)
    hour = F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("hour")
    return (days.join(held, [STATION, "day"], "left").select(STATION, "first_time", "day", "held", hour)
            .where(F.expr("held IS NULL OR getbit(held, cast(hour AS int)) = 0"))
            .select(STATION, (F.col("first_time") + F.make_dt_interval(hours=F.col("day") * 24 + F.col("hour"))).alias(TIME)))


def _all_agree(n: Column) -> Column:
    """Per (station, Time) group: every measure is NULL in all readings or equal and present in all."""
    checks = [
        (F.count(m) == 0) | ((F.count(m) == n) & (F.min(m) == F.max(m))) for m in MEASURES
    ]
    return reduce(lambda a, b: a & b, checks)


def aligned_readings(labelled: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """One row per grid time with the readings' measures (all NULL on disagreement), plus ``n_readings`` and
    ``conflicting`` flags for reporting. ``spans`` are the :func:`station_spans`, if known already."""
    spans = checkpointed(spans if spans is not None else station_spans(labelled))
    readings = spans.agg(F.sum("n_readings")).first()[0] or 0
    parts = max(spans.sparkSession.sparkContext.defaultParallelism, ceil(readings / READINGS_PER_TASK))
    offset = ntz_micros(F.col(TIME)) - ntz_micros(F.col("first_time"))
    since = F.expr(f"since DIV {HOUR_MICROS}")
    on_grid = (labelled.join(broadcast_if_small(spans), STATION).withColumn("since", offset).where(F.col("since") % HOUR_MICROS == 0)
               .select(STATION, TIME, F.floor(since / 24).alias("day"), (since % 24).alias("hour"), *MEASURES))
    n = F.count("*")
    # A day's readings stay together, so that whatever is later taken by day is combined before it moves again.
    held = on_grid.repartition(parts, STATION, "day").groupBy(STATION, "day", TIME).agg(
        n.alias("n_readings"), _all_agree(n).alias("agree"), *[F.min(m).alias(m) for m in MEASURES]
    ).select(
        STATION, TIME, "n_readings",
        ((F.col("n_readings") > 1) & ~F.col("agree")).alias("conflicting"),
        *[F.when(F.col("agree"), F.col(m)).alias(m) for m in MEASURES],
    )
    missing = missing_hours(spans, on_grid).select(
        STATION, TIME, F.lit(0).cast("long").alias("n_readings"), F.lit(False).alias("conflicting"),
        *[F.lit(None).cast("double").alias(m) for m in MEASURES])
    return held.unionByName(missing)


def hourly_gap_fill(labelled: DataFrame) -> DataFrame:
    """The regular hourly series per station: (station, Time, eight measures)."""
    return aligned_readings(labelled).select(STATION, TIME, *MEASURES)


def conflicting_times_by_station(aligned: DataFrame) -> DataFrame:
    """Stations whose repeated readings of one grid time disagree, with how many such times they have."""
    return aligned.where("conflicting").groupBy(STATION).agg(F.count("*").alias("conflicting_times"))


def gap_filled_profile(grid: DataFrame, station_bound: int | None = None) -> DataFrame:
    """Station statistics over grid rows (each grid time once): moments and the linear p98 of gusts."""
    gust = rank_percentiles(grid, "WSpeed_Max", {"gust_p98_linear": (0.98, "linear")}, group_bound=station_bound)
    return station_moments(grid).join(gust, STATION, "left")


def clean_gap_filled(grid: DataFrame, station_bound: int) -> DataFrame:
    """The cleaning rules applied to the hourly grid, with statistics of the grid and a linear gust cap."""
    profile = gap_filled_profile(grid, station_bound)
    joined = grid.join(broadcast_if_bounded(profile, station_bound), STATION, "left")
    return apply_rules(joined, [STATION, TIME, *MEASURES], default_rules(gust_cap="gust_p98_linear"))


def gap_filled_daily(clean_grid: DataFrame, threshold: int = 18) -> DataFrame:
    """Daily roll-up of the cleaned grid: round-then-wrap direction and the wind columns named ``*_AVG``."""
    aggregates = [
        DailyAggregate(m, "circular" if m == "WDir_Avg" else "mean", threshold,
                       {"WSpeed_Avg": "WSpeed_AVG", "WDir_Avg": "WDir_AVG"}.get(m))
        for m in MEASURES
    ]
    return daily_rollup(clean_grid, aggregates, direction_order="round_then_wrap")
