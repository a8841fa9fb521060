"""Stations near each other, found on a grid over the globe, and daily values judged by those of their neighbours.

Stations become points on a unit sphere, where distances have no seam at the date line and no narrow cells at the poles.
The grid's cubes are as wide as the distance looked for, so a station meets only those of the 27 cubes around it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.operators.common import broadcast_if_small, checkpointed, measures_long
from stationlab.schema import DATE, STATION

EARTH_KM = 6371.0


def located(stations: DataFrame) -> DataFrame:
    """``station`` and its point ``x``, ``y``, ``z``; stations without two valid coordinates are left out."""
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)  # NaN is above every number
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return stations.where(valid).select(F.col("station_code").alias(STATION), (F.cos(lat) * F.cos(lon)).alias("x"),
                                        (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def _pairs(some: DataFrame, others: DataFrame, chord: float) -> DataFrame:
    """(``station``, ``other``, ``chord``) for all points at most ``chord`` apart, and for some farther ones."""
    cell = lambda axis: F.floor(F.col(axis) / chord)
    steps = F.array(*(F.struct(*(F.lit(d).alias(n) for n, d in zip("ijk", (i, j, k))))
                      for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)))
    around = some.withColumn("step", F.explode(steps)).select(
        STATION, "x", "y", "z", *((cell(axis) + F.col("step")[n]).alias(f"cell_{axis}") for axis, n in zip("xyz", "ijk")))
    there = others.select(F.col(STATION).alias("other"), *(F.col(a).alias(f"other_{a}") for a in "xyz"), *(cell(a).alias(f"cell_{a}") for a in "xyz"))
    square = sum((F.pow(F.col(a) - F.col(f"other_{a}"), 2) for a in "yz"), F.pow(F.col("x") - F.col("other_x"), 2))
    return (around.join(there, [f"cell_{a}" for a in "xyz"]).where(F.col(STATION) != F.col("other"))
            .select(STATION, "other", F.sqrt(square).alias("chord")))


def nearby_stations(stations: DataFrame, km: float) -> DataFrame:
    """Every two stations at most ``km`` apart, in both orders: (``station``, ``other``, ``distance_km``)."""
    points = checkpointed(located(stations))
    distance = 2 * EARTH_KM * F.asin(F.least(F.col("chord") / 2, F.lit(1.0)))
    reach = 2 * math.sin(min(km / EARTH_KM / 2, math.pi / 2)) * (1 + 1e-9)
    return _pairs(points, points, reach).select(STATION, "other", distance.alias("distance_km")).where(F.col("distance_km") <= km)


def closest_stations(stations: DataFrame) -> DataFrame:
    """The closest ``other`` station of each; at equal distance the first in code-point order.

    The search begins within the usual distance between stations and doubles it for those that found none, so only
    remote stations are ever compared with many others.
    """
    points = checkpointed(located(stations))
    reach = math.sqrt(4 * math.pi / max(points.count(), 1)) / 2
    waiting, found = points, []
    while True:
        nearest = _pairs(waiting, points, reach).groupBy(STATION).agg(F.min(F.struct("chord", "other")).alias("nearest"))
        # Beyond the grid's width a closer station may stand in a cell that was not looked at.
        found.append(checkpointed(nearest.where((F.col("nearest.chord") <= reach) | F.lit(reach >= 2))))
        waiting = checkpointed(waiting.join(found[-1], STATION, "left_anti"))
        if reach >= 2 or waiting.isEmpty():
            break
        reach *= 2
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more)
    return rows.select(STATION, F.col("nearest.other").alias("other"))


def neighbour_check(daily: DataFrame, stations: DataFrame, km: float = 300.0, most_apart: float = 3.0,
                    measures: Sequence[str] = ("Temp_Avg", "Press_Avg", "RH_Avg")) -> DataFrame:
    """Daily values whose standard score at their station departs from that of stations at most ``km`` away.

    ``neighbour_score`` is the median score of the neighbours on that day. A value is ``suspect`` if the two differ by
    more than ``most_apart``, and ``unchecked`` without a score or neighbours. Scores make stations comparable whose
    levels differ, as in the mountains.
    """
    values = measures_long(daily, [STATION, DATE], measures)
    usual = values.groupBy(STATION, "measure").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
                                                   (F.min("value") < F.max("value")).alias("varies"))
    score: Column = F.when(F.col("varies"), (F.col("value") - F.col("mean")) / F.col("sd"))
    scored = checkpointed(values.join(broadcast_if_small(checkpointed(usual)), [STATION, "measure"])
                          .select(STATION, DATE, "measure", "value", score.alias("score")))
    near = broadcast_if_small(checkpointed(nearby_stations(stations, km).select(F.col("other").alias("neighbour"), F.col(STATION).alias("checked"))))
    around = (scored.where("score is not null").join(near, F.col(STATION) == F.col("neighbour"))
              .groupBy(F.col("checked").alias(STATION), DATE, "measure")
              .agg(F.count("*").alias("n_neighbours"), F.percentile("score", F.lit(0.5)).alias("neighbour_score")))
    apart = F.abs(F.col("score") - F.col("neighbour_score"))
    status = F.when(apart.isNull(), "unchecked").when(apart > most_apart, "suspect").otherwise("ok")
    return (scored.join(around, [STATION, DATE, "measure"], "left")
            .select(STATION, DATE, "measure", "value", "score", F.coalesce("n_neighbours", F.lit(0)).cast("long").alias("n_neighbours"),
                    "neighbour_score", status.alias("status")))
