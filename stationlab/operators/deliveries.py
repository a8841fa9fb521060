"""Many delivered files as one table: files with differing columns side by side, or one reading per station and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.operators.common import broadcast_if_small, checkpointed
from stationlab.operators.labels import label_readings
from stationlab.schema import MEASURES, SOURCE_FILE, STATION, TIME


def combined_files(tables: Sequence[DataFrame], stations: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Rows of the named files of all ``tables`` with their station; without ``names``, of all files.

    Columns are matched by name and copied as they are; a column that a file's table lacks is NULL. Names compare
    exactly, and one that no table holds raises ``FileNotFoundError``. Only rows of named files are read.
    """
    if names is not None:
        tables = [t.where(F.col(SOURCE_FILE).isin(list(names))) for t in tables]
        found = {r[0] for t in tables for r in t.select(SOURCE_FILE).distinct().collect()}
        if missing := sorted(set(names) - found):
            raise FileNotFoundError(f"no station file named {', '.join(missing)}")
    combined = tables[0]
    for table in tables[1:]:
        combined = combined.unionByName(table, allowMissingColumns=True)
    return label_readings(combined, stations)


def consolidated_readings(labelled: DataFrame, landings: DataFrame) -> DataFrame:
    """One row per station and time, taken from the file that arrived last.

    A file arrives when it first landed; files that never did come before all others. Where rows of the last
    arrival differ in a measure (NULL differs from a value), the measure is NULL. ``n_files`` counts all files
    that hold the station and time. A file's rows of a time are combined before any shuffle, so heavily repeated times
    stay cheap; what is left, one row per file and time, is brought together by station and time once.
    """
    arrivals = checkpointed(landings.groupBy(F.col("file_name").alias(SOURCE_FILE)).agg(F.min("landed_at").alias("arrived_at")))
    # A file rarely repeats a time, so its lowest and highest values are the same; side by side they take little room in a shuffle.
    parts = [f(m).alias(f"{name}_{m}") for name, f in (("low", F.min), ("high", F.max), ("n", F.count)) for m in MEASURES]
    kept = [F.when((F.col(f"n_{m}") == F.col("n")) & (F.col(f"low_{m}") == F.col(f"high_{m}")), F.col(f"low_{m}")).alias(m) for m in MEASURES]
    by_file = (labelled.groupBy(STATION, TIME, SOURCE_FILE).agg(*parts, F.count("*").alias("n")).select(STATION, TIME, SOURCE_FILE, *kept)
               .join(broadcast_if_small(arrivals), SOURCE_FILE, "left"))
    together = by_file.select(STATION, TIME, "arrived_at", F.col(SOURCE_FILE).isNotNull().alias("named"), *MEASURES).repartition(STATION, TIME)
    newest_first = Window.partitionBy(STATION, TIME).orderBy(F.desc("arrived_at"))
    arrival = newest_first.rangeBetween(Window.currentRow, Window.currentRow)  # all rows that arrived with the current one
    every = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def same(m: str) -> Column:
        low, high = F.min(m).over(arrival), F.max(m).over(arrival)
        return F.when((F.count(m).over(arrival) == F.count("*").over(arrival)) & (low == high), low).alias(m)

    return (together.select(STATION, TIME, *map(same, MEASURES), "arrived_at", F.count_if("named").over(every).alias("n_files"),
                            F.row_number().over(newest_first).alias("place"))
            .where("place = 1").drop("place"))


def latest_values(clean: DataFrame) -> DataFrame:
    """Per station and measure, the newest valid value and its time; both NULL if the station has none.

    Of several values at that time the largest counts.
    """
    newest = clean.groupBy(STATION).agg(*(F.max(F.when(F.col(m).isNotNull(), F.struct(TIME, m))).alias(m) for m in MEASURES))
    rows = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m)[TIME].alias("last_time"), F.col(m)[m].alias("value")) for m in MEASURES))
    return newest.select(STATION, F.inline(rows))
