"""Per-station statistics over all raw history, used by the cleaning rules.

Means and deviations are plain partial/final aggregates. Exact percentiles rank the table of
(station, value, count) -- small when sensor precision is fixed, but never assumed to be: the table is
range-partitioned on (station, value) once it is too large for one task per station, so a station with many
distinct values spans many tasks; each task takes running counts over its own slice and adds the counts of the
slices before it, found from a small table of per-slice totals.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.operators.common import broadcast_if_bounded, checkpointed
from stationlab.schema import STATION


def _value_at_rank(rank: Column, value: str) -> Column:
    """Aggregate over a ranked count table: the value whose 1-based rank interval holds ``rank``."""
    hit = (F.col("rank_upto") - F.col("value_count") < rank) & (rank <= F.col("rank_upto"))
    return F.max(F.when(hit, F.col(value)))


# A count table of at most this many rows is ranked with one window task per group.
SINGLE_TASK_MAX_ROWS_CONF = "spark.stationlab.rank.singleTaskMaxRows"
DEFAULT_SINGLE_TASK_MAX_ROWS = 2_000_000


def _window_ranks(counts: DataFrame, value: str, keys: tuple[str, ...]) -> DataFrame:
    upto = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select(
        *keys, value, "value_count",
        F.sum("value_count").over(upto).alias("rank_upto"),
        F.sum("value_count").over(Window.partitionBy(*keys)).alias("n"),
    )


def _sliced_ranks(counts: DataFrame, value: str, keys: tuple[str, ...], group_bound: int | None) -> DataFrame:
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Slice ids come from the range partitioner's sample; they are fixed in a checkpoint so both branches
    # below read the same assignment.
    sliced = checkpointed(counts.repartitionByRange(parts, *keys, value).withColumn("slice", F.spark_partition_id()))
    totals = sliced.groupBy(*keys, "slice").agg(F.sum("value_count").alias("slice_total"))
    before = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "slice",
        F.coalesce(F.sum("slice_total").over(before), F.lit(0)).alias("offset"),
        F.sum("slice_total").over(Window.partitionBy(*keys)).alias("n"),
    )
    within = Window.partitionBy(*keys, "slice").orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                           Window.currentRow)
    local = sliced.select(*keys, "slice", value, "value_count", F.sum("value_count").over(within).alias("local_upto"))
    if group_bound is not None:
        offsets = broadcast_if_bounded(offsets, parts + group_bound)
    return local.join(offsets, [*keys, "slice"]).select(
        *keys, value, "value_count", (F.col("offset") + F.col("local_upto")).alias("rank_upto"), "n"
    )


def running_counts(counts: DataFrame, value: str, keys: tuple[str, ...], group_bound: int | None = None,
                   spread: bool = True) -> DataFrame:
    """Add ``rank_upto`` (count of values <= this one within its group) and the group total ``n``.

    ``counts`` holds one row per (keys, value) with ``value_count``. Without ``spread`` each group is ranked by
    one window task -- for groups bounded by construction, such as one value per calendar day. With
    ``spread`` the table is checkpointed and counted: up to ``spark.stationlab.rank.singleTaskMaxRows`` rows
    in all, no group can be larger, so windows still serve; beyond it the rows are range-partitioned on
    (keys, value), each slice takes running counts over its own rows and adds the totals of the slices before
    it, so a group with any number of distinct values is ranked across many tasks. The table of slice offsets
    has at most one row per slice and group boundary, which ``group_bound`` bounds for a broadcast.
    """
    if not spread:
        return _window_ranks(counts, value, keys)
    counts = checkpointed(counts)
    limit = int(counts.sparkSession.conf.get(SINGLE_TASK_MAX_ROWS_CONF, str(DEFAULT_SINGLE_TASK_MAX_ROWS)))
    if counts.limit(limit + 1).count() <= limit:
        return _window_ranks(counts, value, keys)
    return _sliced_ranks(counts, value, keys, group_bound)


def rank_percentiles(df: DataFrame, value: str, specs: Mapping[str, tuple[float, str]],
                     keys: tuple[str, ...] = (STATION,), group_bound: int | None = None,
                     spread: bool = True) -> DataFrame:
    """Exact percentiles of ``value`` per ``keys``, NULLs ignored.

    ``specs`` maps an output name to (q, method). ``linear`` interpolates between the values at 0-based
    positions floor((n-1)q) and ceil((n-1)q); ``nearest`` takes the value at 1-based rank
    floor((n-1)q + 0.5) + 1. A group without values gets NULL. ``spread`` as in :func:`running_counts`.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("value_count"))
    return count_percentiles(counts, value, specs, keys, group_bound, spread)


def count_percentiles(counts: DataFrame, value: str, specs: Mapping[str, tuple[float, str]],
                      keys: tuple[str, ...] = (STATION,), group_bound: int | None = None, spread: bool = True) -> DataFrame:
    """As :func:`rank_percentiles`, from a table of (``*keys``, ``value``, ``value_count``)."""
    ranked = running_counts(counts, value, keys, group_bound, spread)
    aggs, finals = [], []
    for name, (q, method) in specs.items():
        pos = (F.col("n") - 1) * F.lit(q)
        if method == "nearest":
            aggs.append(_value_at_rank(F.floor(pos + 0.5) + 1, value).alias(name))
            finals.append(F.col(name))
        elif method == "linear":
            aggs += [
                _value_at_rank(F.floor(pos) + 1, value).alias(f"{name}__lo"),
                _value_at_rank(F.ceil(pos) + 1, value).alias(f"{name}__hi"),
                F.max(pos - F.floor(pos)).alias(f"{name}__frac"),
            ]
            lo, hi, frac = F.col(f"{name}__lo"), F.col(f"{name}__hi"), F.col(f"{name}__frac")
            finals.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(name))
        else:
            raise ValueError(f"unknown percentile method {method!r}")
    return ranked.groupBy(*keys).agg(*aggs).select(*keys, *finals)


def station_moments(labelled: DataFrame) -> DataFrame:
    """Row count, and mean and sample deviation of temperature, wind speed and pressure, per station."""
    return labelled.groupBy(STATION).agg(
        F.count("*").alias("n_rows"),
        F.avg("Temp_Avg").alias("temp_mean"),
        F.stddev_samp("Temp_Avg").alias("temp_sd"),
        F.avg("WSpeed_Avg").alias("wind_mean"),
        F.stddev_samp("WSpeed_Avg").alias("wind_sd"),
        F.avg("Press_Avg").alias("press_mean"),
        F.stddev_samp("Press_Avg").alias("press_sd"),
    )


def station_profile(labelled: DataFrame, station_bound: int | None = None) -> DataFrame:
    """One row per station: moments, the linear p99 of wind speed and the linear and nearest p98 of gusts.

    Computed over every labelled row -- repeated rows, outliers and sentinels included -- with NaN already
    read as NULL. Take it before any date filter: it defines what the cleaning rules call implausible. Wind
    speed and gust are ranked together in one (station, measure, value) table, so one pass serves all three
    percentiles.
    """
    values = labelled.select(STATION, "WSpeed_Avg", "WSpeed_Max").unpivot(
        [STATION], ["WSpeed_Avg", "WSpeed_Max"], "measure", "value"
    )
    ranked = rank_percentiles(
        values, "value",
        {"p99_linear": (0.99, "linear"), "p98_linear": (0.98, "linear"), "p98_nearest": (0.98, "nearest")},
        keys=(STATION, "measure"),
        group_bound=None if station_bound is None else 2 * station_bound,
    )

    def pick(measure: str, column: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(column)))

    percentiles = ranked.groupBy(STATION).agg(
        pick("WSpeed_Avg", "p99_linear").alias("wind_p99"),
        pick("WSpeed_Max", "p98_linear").alias("gust_p98_linear"),
        pick("WSpeed_Max", "p98_nearest").alias("gust_p98_nearest"),
    )
    return (
        station_moments(labelled)
        .join(percentiles, STATION, "left")
        .select(STATION, "n_rows", "temp_mean", "temp_sd", "wind_mean", "wind_sd", "press_mean", "press_sd",
                "wind_p99", "gust_p98_linear", "gust_p98_nearest")
    )


def station_quantiles_approx(labelled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate p99 wind speed and p98 gust per station (rank error at most n / accuracy).

    ``percentile_approx`` keeps a mergeable sketch per group, so a station of any size is summarised with
    partial aggregation and bounded memory; the result is always a value of the column.
    """
    return labelled.groupBy(STATION).agg(
        F.count("WSpeed_Avg").alias("n_wind"),
        F.count("WSpeed_Max").alias("n_gust"),
        F.percentile_approx("WSpeed_Avg", 0.99, accuracy).alias("wind_p99"),
        F.percentile_approx("WSpeed_Max", 0.98, accuracy).alias("gust_p98"),
    )


#: Measures whose cleaning rules need the mean and deviation of the station's whole history, by their names in the profile.
MOMENTS = {"Temp_Avg": "temp", "WSpeed_Avg": "wind", "Press_Avg": "press"}
#: The measure whose rule needs a percentile, and so every value.
GUST = "WSpeed_Max"


def value_counts(labelled: DataFrame) -> DataFrame:
    """What a part of the history adds to the statistics: (station, measure, value, value_count, squares, lowest, highest).

    A row sums up ``value_count`` readings of mean ``value``, with their squared deviations from it and their extremes. Gusts
    have a row for each value, with the last three columns NULL; the other measures have one row a station, also when it
    has no value of them, so every station of ``labelled`` occurs.
    """
    spread = lambda m: F.when(F.min(m) == F.max(m), 0.0).otherwise(F.var_pop(m) * F.count(m))
    moments = labelled.groupBy(STATION).agg(F.array(*(
        F.struct(F.lit(m).alias("measure"), F.avg(m).alias("value"), F.count(m).alias("value_count"),
                 spread(m).alias("squares"), F.min(m).alias("lowest"), F.max(m).alias("highest")) for m in MOMENTS)).alias("rows"))
    gusts = (labelled.where(F.col(GUST).isNotNull()).groupBy(STATION, F.lit(GUST).alias("measure"), F.col(GUST).alias("value"))
             .agg(F.count("*").alias("value_count")))
    return moments.select(STATION, F.inline("rows")).unionByName(gusts, allowMissingColumns=True)


def merged_counts(*parts: DataFrame) -> DataFrame:
    """The :func:`value_counts` of the parts of a history, added up."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    rows = rows.where("value_count > 0")
    gusts = rows.where(F.col("measure") == GUST).groupBy(STATION, "measure", "value").agg(F.sum("value_count").alias("value_count"))
    total, mean = F.sum("value_count"), F.sum(F.col("value_count") * F.col("value")) / F.sum("value_count")
    moments = rows.where(F.col("measure") != GUST).groupBy(STATION, "measure").agg(
        mean.alias("value"), total.alias("value_count"), F.collect_list(F.struct("value", "value_count", "squares")).alias("parts"),
        F.min(F.coalesce("lowest", "value")).alias("lowest"), F.max(F.coalesce("highest", "value")).alias("highest"))
    # Around the common mean, each part also deviates by the distance of its own.
    squares = F.aggregate("parts", F.lit(0.0), lambda done, part: done + F.coalesce(part["squares"], F.lit(0.0))
                          + part["value_count"] * F.pow(part["value"] - F.col("value"), 2))
    return moments.withColumn("squares", squares).drop("parts").unionByName(gusts, allowMissingColumns=True)


def profile_of_counts(counts: DataFrame, station_bound: int) -> DataFrame:
    """What the cleaning rules need of :func:`station_profile`, from :func:`value_counts`.

    A measure of one value throughout has a deviation of exactly zero.
    """
    deviation = F.when(F.col("value_count") > 1, F.when(F.col("lowest") == F.col("highest"), 0.0)
                       .otherwise(F.sqrt(F.col("squares") / (F.col("value_count") - 1))))
    pick = lambda measure, column: F.max(F.when(F.col("measure") == measure, column))
    profile = counts.groupBy(STATION).agg(*(
        column for measure, stat in MOMENTS.items()
        for column in (pick(measure, F.col("value")).alias(f"{stat}_mean"), pick(measure, deviation).alias(f"{stat}_sd"))))
    gusts = counts.where(F.col("measure") == GUST).select(STATION, "value", "value_count")
    caps = count_percentiles(gusts, "value", {"gust_p98_nearest": (0.98, "nearest")}, group_bound=station_bound)
    return profile.join(caps, STATION, "left")
