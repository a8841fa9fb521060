"""Trailing moving averages over a station's daily rows.

Windows are partitioned by station and ordered by day. They run on the daily table, whose rows per station
grow with the number of days observed, never with the raw reading rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.schema import DATE, STATION


def trailing_rows(n: int):
    """The row itself and the ``n - 1`` rows before it: rows, not calendar days, so gaps stretch the window."""
    return Window.partitionBy(STATION).orderBy(DATE).rowsBetween(-(n - 1), Window.currentRow)


def moving_average(daily: DataFrame, n: int = 7) -> DataFrame:
    """``Temp_MA7`` and ``Rad_MA7``: mean of the non-NULL values in the window, NULL only if there are none."""
    w = trailing_rows(n)
    return daily.select(
        STATION, DATE, "Temp_Avg", "Rad_Avg",
        F.avg("Temp_Avg").over(w).alias("Temp_MA7"),
        F.avg("Rad_Avg").over(w).alias("Rad_MA7"),
    )


def moving_average_strict(daily: DataFrame, n: int = 7) -> DataFrame:
    """``Temp_MA7`` defined only where the window holds ``n`` rows, all with a temperature."""
    w = trailing_rows(n)
    return daily.select(
        STATION, DATE, "Temp_Avg",
        F.when(F.count("Temp_Avg").over(w) == n, F.avg("Temp_Avg").over(w)).alias("Temp_MA7"),
    )
