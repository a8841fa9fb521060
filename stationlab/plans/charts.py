"""Jobs behind the report charts: regression, histograms, densities, violins, wind roses and the joint view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators import distributions as D
from stationlab.operators.common import registry_bound
from stationlab.plans.daily import daily_table
from stationlab.plans.sql_fragments import DAILY_CTES, with_ctes
from stationlab.schema import MEASURES
from stationlab.sources import read_stations

# DuckDB SQL stating each job's result, used by the tests.
_LONG = "long AS (" + " UNION ALL ".join(
    f"""SELECT station, '{m}' AS measure, "{m}" AS value FROM daily WHERE "{m}" IS NOT NULL""" for m in MEASURES
) + ")"

_STATS = """stats AS (SELECT station, measure, count(*) AS n, min(value) AS lo, max(value) AS hi,
                      stddev_samp(value) AS s FROM long GROUP BY station, measure)"""

_FIXED_EDGES = """edges AS (
  SELECT station, measure, lo_e, hi_e, k, (hi_e - lo_e) / k AS w FROM (
    SELECT station, measure, CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS lo_e,
           CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS hi_e, 30 AS k FROM stats))"""

_AUTO_EDGES = """quart AS (SELECT station, measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
          FROM long GROUP BY station, measure),
auto AS (
  SELECT s.station, s.measure, s.n, s.lo, s.hi, s.hi - s.lo AS r,
         least(greatest(2.0 * (q.q3 - q.q1) * pow(s.n, -1.0::DOUBLE / 3.0::DOUBLE), (s.hi - s.lo) / (2.0 * sqrt(s.n))),
               (s.hi - s.lo) / (log2(s.n) + 1.0)) AS width
  FROM stats s JOIN quart q USING (station, measure)),
edges AS (
  SELECT station, measure, lo_e, hi_e, k, (hi_e - lo_e) / k AS w FROM (
    SELECT station, measure,
           CASE WHEN r = 0 OR width = 0 THEN lo - 0.5 ELSE lo END AS lo_e,
           CASE WHEN r = 0 OR width = 0 THEN hi + 0.5 ELSE hi END AS hi_e,
           CASE WHEN r = 0 OR width = 0 THEN 1 ELSE CAST(ceil(r / width) AS INTEGER) END AS k FROM auto))"""

_BINNED = """binned AS (
  SELECT l.station, l.measure,
         CASE WHEN value >= hi_e THEN k ELSE least(CAST(floor((value - lo_e) / w) AS BIGINT) + 1, k) END AS bin
  FROM long l JOIN edges USING (station, measure)),
counts AS (SELECT station, measure, bin, count(*) AS c FROM binned GROUP BY station, measure, bin),
bins AS (SELECT station, measure, lo_e, w, unnest(range(1, k + 1)) AS bin FROM edges)"""

_HISTOGRAM_BODY = """
SELECT b.station, b.measure, CAST(b.bin AS INTEGER) AS bin, b.lo_e + (b.bin - 1) * b.w AS bin_lo,
       b.lo_e + b.bin * b.w AS bin_hi, coalesce(c.c, 0) AS count
FROM bins b LEFT JOIN counts c USING (station, measure, bin)"""

HISTOGRAM_FIXED_BINS_SQL = with_ctes(*DAILY_CTES, _LONG, _STATS, _FIXED_EDGES, _BINNED, body=_HISTOGRAM_BODY)

HISTOGRAM_AUTO_BINS_SQL = with_ctes(*DAILY_CTES, _LONG, _STATS, _AUTO_EDGES, _BINNED, body=_HISTOGRAM_BODY)


def _kde_ctes(points: int, widen: float) -> str:
    return f"""kde_groups AS (
  SELECT station, measure, n, h, lo - {widen} * h AS g_lo, hi + {widen} * h AS g_hi FROM (
    SELECT station, measure, n, lo, hi, s * pow(n, -0.2) AS h FROM stats WHERE n >= 2 AND s > 0)),
grid AS (SELECT station, measure, n, h, g_lo, g_hi, unnest(range(0, {points})) AS point FROM kde_groups),
grid_x AS (SELECT *, g_lo + point * (g_hi - g_lo) / {points - 1} AS x FROM grid),
kde AS (
  SELECT g.station, g.measure, g.point, g.x, g.n,
         sum(exp(-pow((g.x - l.value) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
  FROM grid_x g JOIN long l USING (station, measure)
  GROUP BY g.station, g.measure, g.point, g.x, g.n, g.h)"""


KERNEL_DENSITY_CURVES_SQL = with_ctes(*DAILY_CTES, _LONG, _STATS, _AUTO_EDGES, _kde_ctes(200, 0.0), body="""
SELECT k.station, k.measure, CAST(k.point AS INTEGER) AS point, k.x, k.density, k.density * k.n * e.w AS scaled
FROM kde k JOIN edges e USING (station, measure)""")

VIOLIN_SUMMARY_SQL = with_ctes(*DAILY_CTES, _LONG, _STATS, _kde_ctes(100, 2.0), body="""
SELECT k.station, k.measure, CAST(k.point AS INTEGER) AS point, k.x, k.density, q.q1, q.q2, q.q3
FROM kde k JOIN (SELECT station, measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
                        quantile_cont(value, 0.75) AS q3 FROM long GROUP BY station, measure) q
USING (station, measure)""")

WIND_ROSE_SQL = with_ctes(*DAILY_CTES, """
days AS (SELECT station, "WDir_Avg" AS d, "WSpeed_Avg" AS v FROM daily
         WHERE "WDir_Avg" IS NOT NULL AND "WSpeed_Avg" IS NOT NULL)""", """
st AS (SELECT station, count(*) AS big_n, min(v) AS lo, max(v) AS hi FROM days GROUP BY station)""", """
classed AS (
  SELECT station, big_n, CAST(floor(((d + 11.25) % 360) / 22.5) AS INTEGER) AS sector,
         CASE WHEN lo = hi THEN 1 WHEN v >= hi THEN 6 ELSE CAST(floor(5 * (v - lo) / (hi - lo)) AS INTEGER) + 1 END
           AS speed_class
  FROM days JOIN st USING (station))""", body="""
SELECT station, sector, speed_class, count(*) AS days, 100.0::DOUBLE * count(*) / any_value(big_n) AS percent
FROM classed GROUP BY station, sector, speed_class""")

TEMP_HUMIDITY_REGRESSION_SQL = with_ctes(*DAILY_CTES, """
stations_in AS (SELECT DISTINCT station FROM daily)""", """
pairs AS (SELECT station, "Temp_Avg" AS x, "RH_Avg" AS y FROM daily
          WHERE "Temp_Avg" IS NOT NULL AND "RH_Avg" IS NOT NULL)""", """
ols AS (SELECT station, count(*) AS n_pairs, var_pop(x) AS vx, var_pop(y) AS vy,
               covar_pop(x, y) / nullif(var_pop(x), 0) AS slope, avg(x) AS mx, avg(y) AS my, corr(x, y) AS r
        FROM pairs GROUP BY station)""", body="""
SELECT s.station, coalesce(o.n_pairs, 0) AS n_pairs, CASE WHEN o.vx > 0 THEN o.slope END AS slope,
       CASE WHEN o.vx > 0 THEN o.my - o.slope * o.mx END AS intercept,
       CASE WHEN o.vx > 0 AND o.vy > 0 THEN o.r * o.r END AS r2
FROM stations_in s LEFT JOIN ols o USING (station)""")


def _daily_and_bound(spark: SparkSession, tables_dir: str,
                     daily: DataFrame | None = None) -> tuple[DataFrame, int]:
    return daily_table(spark, tables_dir, daily, materialize=True), registry_bound(read_stations(spark, tables_dir))


def temp_humidity_regression(spark: SparkSession, tables_dir: str,
                             daily: DataFrame | None = None) -> DataFrame:
    """Per station, the least-squares line of daily humidity on daily temperature, with r^2."""
    return D.temp_humidity_regression(daily_table(spark, tables_dir, daily))


def regression_confidence_band(spark: SparkSession, tables_dir: str,
                               daily: DataFrame | None = None) -> DataFrame:
    """Per station, the 95 % bootstrap band of the humidity-on-temperature line at 100 temperatures."""
    daily, bound = _daily_and_bound(spark, tables_dir, daily)
    return D.regression_confidence_band(daily, bound)


def histogram_fixed_bins(spark: SparkSession, tables_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """Thirty equal-width bins per station and measure, empty bins included."""
    daily, bound = _daily_and_bound(spark, tables_dir, daily)
    return D.histogram_fixed_bins(daily, bound * len(MEASURES))


def histogram_auto_bins(spark: SparkSession, tables_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """Histogram per station and measure with a data-driven bin count."""
    daily, bound = _daily_and_bound(spark, tables_dir, daily)
    return D.histogram_auto_bins(daily, bound * len(MEASURES))


def kernel_density_curves(spark: SparkSession, tables_dir: str,
                          daily: DataFrame | None = None) -> DataFrame:
    """Gaussian density per station and measure on 200 points, scaled to overlay the histogram."""
    daily, bound = _daily_and_bound(spark, tables_dir, daily)
    return D.kernel_density_curves(daily, bound * len(MEASURES))


def violin_summary(spark: SparkSession, tables_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """Quartiles and a widened density curve per station and measure."""
    daily, bound = _daily_and_bound(spark, tables_dir, daily)
    return D.violin_summary(daily, bound * len(MEASURES))


def wind_rose(spark: SparkSession, tables_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """Percentage of days by direction sector and speed class per station."""
    daily, bound = _daily_and_bound(spark, tables_dir, daily)
    return D.wind_rose(daily, bound)


def joint_distribution(spark: SparkSession, tables_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """Joint temperature-humidity view: fit and band, marginal histograms and densities over complete pairs."""
    daily, bound = _daily_and_bound(spark, tables_dir, daily)
    return D.joint_distribution(daily, bound)
