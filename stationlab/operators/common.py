"""Helpers shared by operators: size-checked broadcasts, lineage cuts and the long (unpivoted) form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.schema import MEASURES
from stationlab.session import shared_dir

# Largest number of rows a side may have to be shipped to every executor in a broadcast hash join; the widest
# such side (file labels, about 60 bytes a row) then stays near 60 MB.
BROADCAST_MAX_ROWS_CONF = "spark.stationlab.broadcast.maxRows"
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000


def broadcast_max_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_MAX_ROWS_CONF, str(DEFAULT_BROADCAST_MAX_ROWS)))


def broadcast_if_bounded(small: DataFrame, row_bound: int) -> DataFrame:
    """Hint a broadcast of ``small`` when a proven upper bound of its rows is under the limit.

    Beyond the limit the join is left to the planner (sort-merge join, with adaptive skew splitting).
    """
    return F.broadcast(small) if row_bound <= broadcast_max_rows(small) else small


def broadcast_if_small(small: DataFrame) -> DataFrame:
    """Count ``small`` (at most limit + 1 rows are counted) and hint a broadcast only if it fits.

    ``small`` should already be materialized (see :func:`checkpointed`) so the count is cheap.
    """
    return F.broadcast(small) if fits_broadcast(small) else small


def fits_broadcast(small: DataFrame) -> bool:
    """Whether ``small`` has few enough rows to be shipped to every executor."""
    limit = broadcast_max_rows(small)
    return small.limit(limit + 1).count() <= limit


def registry_bound(stations: DataFrame) -> int:
    """Upper bound of the number of station labels: registered codes plus the ``Unknown`` label."""
    return stations.count() + 1


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder, cutting its lineage.

    Used for small intermediate tables that several branches of a plan reuse and whose size decides the
    join strategy; a lost executor then re-reads the checkpoint instead of recomputing the inputs.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def measures_long(df: DataFrame, ids: Sequence[str], measures: Sequence[str] = MEASURES,
                  keep_nulls: bool = False) -> DataFrame:
    """Unpivot ``measures`` into (``*ids``, ``measure``, ``value``) rows; NULL values are dropped by default."""
    long = df.unpivot(list(ids), list(measures), "measure", "value")
    return long if keep_nulls else long.where(F.col("value").isNotNull())
