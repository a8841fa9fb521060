"""Statistics behind the report charts, for all stations at once.

Distribution operators work on the long form (station, measure, value) of the daily table with NULLs
removed. Per-group statistics (one row per station and measure) are broadcast behind the registry bound;
values are never gathered per group: histograms count, densities explode each *distinct* value over the
fixed grid and sum with partial aggregation, so work is linear in the data and bounded per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.operators.common import broadcast_if_bounded, measures_long
from stationlab.operators.profile import rank_percentiles
from stationlab.schema import DATE, STATION

GROUP = (STATION, "measure")
SQRT_2PI = math.sqrt(2.0 * math.pi)


def value_stats(long: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """n, lo, hi and sample deviation s of ``value`` per group."""
    return long.groupBy(*keys).agg(
        F.count("value").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.stddev_samp("value").alias("s"),
    )


def fixed_bin_edges(long: DataFrame, k: int = 30, keys: Sequence[str] = GROUP) -> DataFrame:
    """``k`` equal bins on [lo, hi]; a constant group gets [lo - 0.5, hi + 0.5] instead."""
    flat = F.col("hi") == F.col("lo")
    return value_stats(long, keys).select(
        *keys, "n",
        F.when(flat, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo_e"),
        F.when(flat, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi_e"),
        F.lit(k).alias("k"), flat.alias("flat"),
    ).withColumn("w", (F.col("hi_e") - F.col("lo_e")) / F.col("k"))


def auto_bin_edges(long: DataFrame, keys: Sequence[str] = GROUP, group_bound: int | None = None) -> DataFrame:
    """Data-driven bin count: the larger of the Freedman-Diaconis width and r / (2 sqrt n), capped by Sturges.

    With r = hi - lo: width = min(max(2 IQR n^(-1/3), r / (2 sqrt n)), r / (log2 n + 1)) and k = ceil(r / width);
    when r or width is 0 the group gets one bin on [lo - 0.5, hi + 0.5].
    """
    # Daily values: at most one per calendar day in a group, so each group is ranked in one task.
    quartiles = rank_percentiles(long, "value", {"q1": (0.25, "linear"), "q3": (0.75, "linear")}, keys=tuple(keys),
                                 group_bound=group_bound, spread=False)
    stats = value_stats(long, keys).join(quartiles, list(keys))
    n, r = F.col("n"), F.col("hi") - F.col("lo")
    fd = 2.0 * (F.col("q3") - F.col("q1")) * F.pow(n, F.lit(-1.0 / 3.0))
    width = F.least(F.greatest(fd, r / (2.0 * F.sqrt(n))), r / (F.log2(n) + 1.0))
    single = (r == 0) | (width == 0)
    return stats.select(
        *keys, "n",
        F.when(single, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo_e"),
        F.when(single, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi_e"),
        F.when(single, F.lit(1)).otherwise(F.ceil(r / width)).cast("int").alias("k"), single.alias("flat"),
    ).withColumn("w", (F.col("hi_e") - F.col("lo_e")) / F.col("k"))


def histogram(long: DataFrame, edges: DataFrame, group_bound: int, keys: Sequence[str] = GROUP) -> DataFrame:
    """Counts per bin 1..k, empty bins included with 0: bin b covers [lo + (b-1)w, lo + bw), the top value in k."""
    keys = list(keys)
    e = broadcast_if_bounded(edges, group_bound)
    v = F.col("value")
    b = F.when(v >= F.col("hi_e"), F.col("k")).otherwise(
        F.least(F.floor((v - F.col("lo_e")) / F.col("w")) + 1, F.col("k"))
    )
    # A constant group's bins are centred on its value, which opens the upper half of them.
    b = F.when(F.col("flat"), F.floor(F.col("k") / 2) + 1).otherwise(b)
    counts = long.join(e, keys).withColumn("bin", b.cast("int")).groupBy(*keys, "bin").agg(
        F.count("*").alias("count")
    )
    bins = edges.select(*keys, "lo_e", "w", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin"))
    return bins.join(counts, [*keys, "bin"], "left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo_e") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
        (F.col("lo_e") + F.col("bin") * F.col("w")).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def gaussian_kde(long: DataFrame, group_bound: int, points: int = 200, widen: float = 0.0,
                 keys: Sequence[str] = GROUP) -> DataFrame:
    """Gaussian kernel density at ``points`` grid points on [lo - widen h, hi + widen h], Scott's bandwidth.

    Only groups with n >= 2 and s > 0. h = s n^(-1/5); density(x) = sum exp(-((x - v) / h)^2 / 2) / (n h sqrt(2 pi)).
    Each distinct value, weighted by its count, contributes to every grid point of its group; the sums are
    partial aggregates, so no group's values meet in one place.
    """
    keys = list(keys)
    stats = value_stats(long, keys).where((F.col("n") >= 2) & (F.col("s") > 0)).select(
        *keys, "n", (F.col("s") * F.pow(F.col("n"), F.lit(-0.2))).alias("h"), "lo", "hi"
    ).select(
        *keys, "n", "h",
        (F.col("lo") - F.lit(widen) * F.col("h")).alias("g_lo"),
        (F.col("hi") + F.lit(widen) * F.col("h")).alias("g_hi"),
    )
    x = F.col("g_lo") + F.col("point") * (F.col("g_hi") - F.col("g_lo")) / F.lit(points - 1)
    distinct_values = long.groupBy(*keys, "value").agg(F.count("*").alias("c"))
    sums = (
        distinct_values.join(broadcast_if_bounded(stats, group_bound), keys)
        .select(*keys, "value", "c", "h", "g_lo", "g_hi",
                F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
        .groupBy(*keys, "point")
        .agg(F.sum(F.col("c") * F.exp(-F.pow((x - F.col("value")) / F.col("h"), 2) / 2.0)).alias("ksum"))
    )
    return sums.join(stats, keys).select(
        *keys,
        F.col("point").cast("int").alias("point"),
        x.alias("x"),
        (F.col("ksum") / (F.col("n") * F.col("h") * F.lit(SQRT_2PI))).alias("density"),
        "n",
    )


def histogram_fixed_bins(daily: DataFrame, group_bound: int, k: int = 30) -> DataFrame:
    """Thirty equal-width bins per station and measure over the daily values, empty bins included."""
    long = measures_long(daily, [STATION, DATE])
    return histogram(long, fixed_bin_edges(long, k), group_bound)


def histogram_auto_bins(daily: DataFrame, group_bound: int) -> DataFrame:
    """Histogram per station and measure with the data-driven bin count of :func:`auto_bin_edges`."""
    long = measures_long(daily, [STATION, DATE])
    return histogram(long, auto_bin_edges(long, group_bound=group_bound), group_bound)


def kernel_density_curves(daily: DataFrame, group_bound: int, points: int = 200) -> DataFrame:
    """Density on a 200-point grid over [lo, hi], and scaled by n x the automatic bin width to overlay counts."""
    long = measures_long(daily, [STATION, DATE])
    kde = gaussian_kde(long, group_bound, points)
    widths = auto_bin_edges(long, group_bound=group_bound).select(*GROUP, "w")
    return kde.join(broadcast_if_bounded(widths, group_bound), list(GROUP)).select(
        *GROUP, "point", "x", "density", (F.col("density") * F.col("n") * F.col("w")).alias("scaled")
    )


def violin_summary(daily: DataFrame, group_bound: int, points: int = 100) -> DataFrame:
    """Quartiles and an unscaled density over [lo - 2h, hi + 2h] per station and measure (n >= 2, s > 0)."""
    long = measures_long(daily, [STATION, DATE])
    kde = gaussian_kde(long, group_bound, points, widen=2.0)
    quartiles = rank_percentiles(
        long, "value", {"q1": (0.25, "linear"), "q2": (0.5, "linear"), "q3": (0.75, "linear")}, keys=GROUP,
        group_bound=group_bound, spread=False,
    )
    return kde.join(broadcast_if_bounded(quartiles, group_bound), list(GROUP)).select(
        *GROUP, "point", "x", "density", "q1", "q2", "q3"
    )


def wind_rose(daily: DataFrame, station_bound: int) -> DataFrame:
    """Percentage of days per direction sector (16, sector 0 centred on north) and speed class (6).

    Speed classes have lower edges evenly spaced from the station's lowest to highest daily speed; the last
    class holds the maximum only. Days need both direction and speed.
    """
    days = daily.where(F.col("WDir_Avg").isNotNull() & F.col("WSpeed_Avg").isNotNull()).select(
        STATION, F.col("WDir_Avg").alias("d"), F.col("WSpeed_Avg").alias("v")
    )
    stats = days.groupBy(STATION).agg(F.count("*").alias("N"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo, hi, v = F.col("lo"), F.col("hi"), F.col("v")
    sector = F.floor(F.pmod(F.col("d") + 11.25, F.lit(360.0)) / 22.5).cast("int")
    speed_class = (
        F.when(lo == hi, F.lit(1)).when(v >= hi, F.lit(6)).otherwise(F.floor(5 * (v - lo) / (hi - lo)) + 1).cast("int")
    )
    return (
        days.join(broadcast_if_bounded(stats, station_bound), STATION)
        .groupBy(STATION, sector.alias("sector"), speed_class.alias("speed_class"), "N")
        .agg(F.count("*").alias("days"))
        .select(STATION, "sector", "speed_class", "days", (100.0 * F.col("days") / F.col("N")).alias("percent"))
    )


def temp_humidity_regression(daily: DataFrame) -> DataFrame:
    """Least-squares line of daily humidity on daily temperature per station, with r^2.

    Slope and intercept are NULL when fewer than 2 pairs exist or temperatures do not vary; r^2 is NULL also
    when humidity does not vary (a constant response explains nothing).
    """
    pair_y = F.when(F.col("Temp_Avg").isNotNull(), F.col("RH_Avg"))
    return daily.groupBy(STATION).agg(
        F.regr_count("RH_Avg", "Temp_Avg").alias("n_pairs"),
        F.regr_slope("RH_Avg", "Temp_Avg").alias("slope"),
        F.regr_intercept("RH_Avg", "Temp_Avg").alias("intercept"),
        F.when(F.var_pop(pair_y) > 0, F.regr_r2("RH_Avg", "Temp_Avg")).alias("r2"),
    )


def _poisson1_thresholds(k_max: int = 12) -> list[float]:
    """Cumulative probabilities P(K <= k) of a Poisson(1) variable, k = 0..k_max."""
    out, term, total = [], math.exp(-1.0), 0.0
    for k in range(k_max + 1):
        total += term
        out.append(total)
        term /= k + 1
    return out


def poisson1_weight(u: Column) -> Column:
    """Inverse-CDF draw of a Poisson(1) weight from a uniform ``u`` in [0, 1)."""
    thresholds = _poisson1_thresholds()
    expr = F.when(u < thresholds[0], F.lit(0))
    for k, t in enumerate(thresholds[1:], start=1):
        expr = expr.when(u < t, F.lit(k))
    return expr.otherwise(F.lit(len(thresholds)))


def uniform_hash(*cols: Column, seed: int) -> Column:
    """A repeatable uniform draw in [0, 1) from a hash of ``cols``."""
    bits = F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / float(1 << 53)


def regression_confidence_band(daily: DataFrame, station_bound: int, replicates: int = 1000, points: int = 100,
                               level: float = 0.95, seed: int = 20240101) -> DataFrame:
    """95 % band of the humidity-on-temperature line from bootstrap refits, at ``points`` temperatures.

    Each refit weights every daily pair by an independent Poisson(1) draw (the Poisson bootstrap), so a refit
    is a set of weighted sums: replicates are exploded per pair and summed with partial aggregation, with no
    resampled copy of the data and no join back to numbered rows. Draws come from a hash of (station, day,
    replicate), so results repeat exactly. The band reads the (1 - level)/2 and (1 + level)/2 percentiles of
    the refitted lines at each temperature of the observed range.
    """
    pairs = daily.where(F.col("Temp_Avg").isNotNull() & F.col("RH_Avg").isNotNull()).select(
        STATION, DATE, F.col("Temp_Avg").alias("x"), F.col("RH_Avg").alias("y")
    )
    full = pairs.groupBy(STATION).agg(
        F.count("*").alias("n_pairs"), F.min("x").alias("x_lo"), F.max("x").alias("x_hi"), F.avg("x").alias("x_mean"),
        F.avg("y").alias("y_mean"), F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
    ).where(F.col("n_pairs") >= 2)
    # Sums around the station's means: far from zero, rounding would swamp the spread of a few close pairs.
    weighted = pairs.join(broadcast_if_bounded(full.select(STATION, "x_mean", "y_mean"), station_bound), STATION).select(
        STATION, DATE, (F.col("x") - F.col("x_mean")).alias("x"), (F.col("y") - F.col("y_mean")).alias("y"),
        F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("rep"))
    weighted = weighted.withColumn("wt", poisson1_weight(uniform_hash(F.col(STATION), F.col(DATE), F.col("rep"),
                                                                      seed=seed)))
    sums = weighted.groupBy(STATION, "rep").agg(
        F.sum("wt").alias("sw"), F.sum(F.col("wt") * F.col("x")).alias("sx"), F.sum(F.col("wt") * F.col("y")).alias("sy"),
        F.sum(F.col("wt") * F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("wt") * F.col("x") * F.col("y")).alias("sxy"),
    )
    # A refit whose temperatures are all equal has no line.
    spread = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    varied = sums.withColumn("spread", spread).where(F.col("spread") > 1e-9 * F.col("sw") * F.col("sxx"))
    fits = varied.withColumn("b", (F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy")) / F.col("spread"))
    fits = fits.select(STATION, "rep", "b", ((F.col("sy") - F.col("b") * F.col("sx")) / F.col("sw")).alias("a"))
    x = F.col("x_lo") + F.col("point") * (F.col("x_hi") - F.col("x_lo")) / F.lit(points - 1)
    at_points = (
        fits.join(broadcast_if_bounded(full, station_bound), STATION)
        .select(STATION, "a", "b", "x_lo", "x_hi", "x_mean", "y_mean", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
        .select(STATION, "point", x.alias("x"), (F.col("y_mean") + F.col("a") + F.col("b") * (x - F.col("x_mean"))).alias("pred"))
        .groupBy(STATION, "point", "x")
        .agg(F.percentile("pred", [(1 - level) / 2, (1 + level) / 2]).alias("band"))
    )
    return at_points.join(full, STATION).select(
        STATION, F.col("point").cast("int").alias("point"), "x",
        (F.col("intercept") + F.col("slope") * F.col("x")).alias("fit"),
        F.col("band")[0].alias("lower"), F.col("band")[1].alias("upper"), "n_pairs",
    )


def joint_distribution(daily: DataFrame, station_bound: int) -> DataFrame:
    """Temperature-humidity view over complete pairs: fit and band, marginal histograms and densities.

    One long table with a ``panel`` column: ``fit`` rows (x, fitted humidity, band), ``histogram`` rows
    (bin edges and count) and ``density`` rows (x and the density scaled to the histogram), the last two for
    both Temp_Avg and RH_Avg, computed over the days that have both.
    """
    pairs = daily.where(F.col("Temp_Avg").isNotNull() & F.col("RH_Avg").isNotNull())
    long = measures_long(pairs, [STATION, DATE], ["Temp_Avg", "RH_Avg"])
    group_bound = station_bound * 2
    edges = auto_bin_edges(long, group_bound=group_bound)
    hist = histogram(long, edges, group_bound)
    kde = gaussian_kde(long, group_bound, 200).join(edges.select(*GROUP, "w"), list(GROUP))
    band = regression_confidence_band(pairs, station_bound)
    dbl = F.lit(None).cast("double")
    return (
        band.select(STATION, F.lit("fit").alias("panel"), F.lit("RH_Avg").alias("measure"), F.col("point").alias("idx"),
                    "x", dbl.alias("x_end"), F.col("fit").alias("value"), "lower", "upper")
        .unionByName(hist.select(STATION, F.lit("histogram").alias("panel"), "measure", F.col("bin").alias("idx"),
                                 F.col("bin_lo").alias("x"), F.col("bin_hi").alias("x_end"),
                                 F.col("count").cast("double").alias("value"), dbl.alias("lower"), dbl.alias("upper")))
        .unionByName(kde.select(STATION, F.lit("density").alias("panel"), "measure", F.col("point").alias("idx"), "x",
                                dbl.alias("x_end"), (F.col("density") * F.col("n") * F.col("w")).alias("value"),
                                dbl.alias("lower"), dbl.alias("upper")))
    )

