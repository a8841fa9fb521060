"""Joins over time: the latest row of another series as of each row, and intervals that overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.schema import STATION, TIME


def latest_as_of(rows: DataFrame, series: DataFrame, key: str, columns: Sequence[str], time: str = TIME) -> DataFrame:
    """``rows`` plus ``latest``: the row of ``series`` with the same ``key`` and the greatest time not after theirs.

    ``latest`` is a struct of ``time`` and ``columns``, NULLs included, or NULL if there is no such row or no key. Times
    of a key should be unique in ``series``. The search runs within calendar months, each in a task of its own; what a
    month has not seen yet is carried over from the months before, so a long series is never sorted in one task.
    """
    month = F.trunc(F.col(time).cast("date"), "month")
    seen, own = F.struct(time, *columns), F.struct(*(F.col(c) for c in rows.columns))
    seen_type = series.select(seen.alias("s")).schema["s"].dataType
    own_type = rows.select(own.alias("s")).schema["s"].dataType
    both = (series.where(F.col(key).isNotNull())
            .select(F.col(key).alias("_key"), month.alias("_month"), F.col(time).alias("_time"), seen.alias("_seen"), F.lit(None).cast(own_type).alias("_row"))
            .union(rows.where(F.col(key).isNotNull())
                   .select(F.col(key), month, F.col(time), F.lit(None).cast(seen_type), own)))
    ordered = Window.partitionBy("_key", "_month").orderBy("_time", F.col("_row").isNotNull())
    within = both.withColumn("_within", F.last("_seen", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    before = Window.partitionBy("_key").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy("_key", "_month").agg(F.max_by("_seen", F.when(F.col("_seen").isNotNull(), F.col("_time"))).alias("_newest"))
               .select("_key", "_month", F.last("_newest", ignorenulls=True).over(before).alias("_carried")))
    found = (within.where(F.col("_row").isNotNull()).join(carried, ["_key", "_month"])
             .select("_row.*", F.coalesce("_within", "_carried").alias("latest")))
    return found.union(rows.where(F.col(key).isNull()).select(*rows.columns, F.lit(None).cast(seen_type).alias("latest")))


def shared_outages(outages: DataFrame, least_hours: int = 6, most_hours: int = 8760, bin_days: int = 7) -> DataFrame:
    """Times when two stations were silent together for ``least_hours`` or more, each pair of outages once.

    Outages of more than ``most_hours`` say nothing (closed stations, wrong clocks) and are left out. An outage is
    entered in every bin of ``bin_days`` days that it touches; pairs meet within bins, and only the bin in which the
    shared time begins reports them.
    """
    day = lambda c: F.datediff(F.col(c).cast("date"), F.lit("1970-01-01").cast("date"))
    bin_of = lambda c: F.floor(day(c) / bin_days)
    binned = outages.where(F.col("missing_hours") <= most_hours).select(
        F.col(STATION).alias("code"), "outage_start", "outage_end", F.explode(F.sequence(bin_of("outage_start"), bin_of("outage_end"))).alias("bin"))
    sides = [binned.select(F.col("code").alias(f"station_{s}"), F.col("outage_start").alias(f"start_{s}"), F.col("outage_end").alias(f"end_{s}"), "bin")
             for s in "ab"]
    met = sides[0].join(sides[1], "bin").where("station_a < station_b").select(
        "bin", "station_a", "station_b", F.greatest("start_a", "start_b").alias("shared_start"), F.least("end_a", "end_b").alias("shared_end"))
    hours = F.timestamp_diff("HOUR", "shared_start", "shared_end").cast("long")
    return (met.where(F.col("bin") == bin_of("shared_start")).withColumn("shared_hours", hours).where(F.col("shared_hours") >= least_hours)
            .drop("bin"))
