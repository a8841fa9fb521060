"""Jobs that compare stations with each other: neighbours, partners and shared outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.operators import intervals as I
from stationlab.operators import spatial as S
from stationlab.operators.common import broadcast_if_small, checkpointed
from stationlab.plans import deliveries
from stationlab.plans.daily import daily_table
from stationlab.plans.network import station_outages
from stationlab.plans.sql_fragments import DAILY_CTES, OUTAGES_CTE, LABELLED_CTES, with_ctes
from stationlab.schema import MEASURES, STATION, TIME, UNKNOWN_STATION
from stationlab.sources import read_stations

# DuckDB SQL stating each job's result, used by the tests.
_LOCATED = """
located AS (
  SELECT station_code AS station, radians(latitude) AS lat, radians(longitude) AS lon FROM stations
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"""
_DISTANCES = """
distances AS (
  SELECT a.station, b.station AS other,
         2 * 6371 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS km
  FROM located a JOIN located b ON a.station <> b.station)"""

NEIGHBOUR_CHECK_SQL = with_ctes(*DAILY_CTES, _LOCATED, _DISTANCES, """
long AS (SELECT station, "Date", measure, value FROM (UNPIVOT daily ON "Temp_Avg", "Press_Avg", "RH_Avg" INTO NAME measure VALUE value))""", """
scored AS (
  SELECT *, CASE WHEN min(value) OVER w < max(value) OVER w THEN (value - avg(value) OVER w) / stddev_samp(value) OVER w END AS score
  FROM long WINDOW w AS (PARTITION BY station, measure))""", """
around AS (
  SELECT d.station, s."Date", s.measure, count(*) AS n, median(s.score) AS score
  FROM distances d JOIN scored s ON s.station = d.other AND s.score IS NOT NULL WHERE d.km <= 300 GROUP BY ALL)""", body="""
SELECT s.station, s."Date", s.measure, s.value, s.score, coalesce(a.n, 0) AS n_neighbours, a.score AS neighbour_score,
       CASE WHEN s.score IS NULL OR a.score IS NULL THEN 'unchecked' WHEN abs(s.score - a.score) > 3 THEN 'suspect' ELSE 'ok' END AS status
FROM scored s LEFT JOIN around a USING (station, "Date", measure)""")

PARTNER_STATION_READINGS_SQL = f"""
WITH consolidated AS (SELECT * FROM ({deliveries.CONSOLIDATED_READINGS_SQL}) WHERE station <> 'Unknown'),{_LOCATED},{_DISTANCES},
partners AS (
  SELECT station, arg_min(other, (km, other)) AS partner FROM distances
  WHERE other IN (SELECT station FROM consolidated) GROUP BY station),
rows AS (SELECT c.*, p.partner FROM consolidated c LEFT JOIN partners p USING (station))
SELECT r.station, r."Time", {", ".join(f'r."{m}"' for m in MEASURES)}, r.partner, c."Time" AS partner_time,
       {", ".join(f'c."{m}" AS "partner_{m}"' for m in MEASURES)}
FROM rows r ASOF LEFT JOIN consolidated c ON r.partner = c.station AND r."Time" >= c."Time" """

SHARED_OUTAGES_SQL = with_ctes(LABELLED_CTES, OUTAGES_CTE, """
kept AS (SELECT * FROM outages WHERE station <> 'Unknown' AND missing_hours <= 8760)""", """
pairs AS (
  SELECT a.station AS station_a, b.station AS station_b, greatest(a.outage_start, b.outage_start) AS shared_start,
         least(a.outage_end, b.outage_end) AS shared_end
  FROM kept a JOIN kept b ON a.station < b.station AND a.outage_start < b.outage_end AND b.outage_start < a.outage_end)""", body="""
SELECT *, datediff('hour', shared_start, shared_end) AS shared_hours FROM pairs
WHERE datediff('hour', shared_start, shared_end) >= 6""")


def neighbour_check(spark: SparkSession, tables_dir: str, daily: DataFrame | None = None, km: float = 300.0) -> DataFrame:
    """Mark daily values that stand far from what nearby stations measured on the same day."""
    return S.neighbour_check(daily_table(spark, tables_dir, daily), read_stations(spark, tables_dir), km)


def partner_station_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each consolidated reading beside what the closest other station had last reported by then."""
    rows = deliveries.consolidated_readings(spark, tables_dir).where(F.col(STATION) != UNKNOWN_STATION).select(STATION, TIME, *MEASURES)
    reporting = rows.select(F.col(STATION).alias("station_code")).distinct()
    partners = S.closest_stations(read_stations(spark, tables_dir).join(reporting, "station_code", "left_semi"))
    partners = checkpointed(partners.select(STATION, F.col("other").alias("partner")))
    # Many stations are nobody's closest; their readings are not looked up.
    series = rows.withColumnRenamed(STATION, "partner").join(broadcast_if_small(partners.select("partner").distinct()), "partner", "left_semi")
    found = I.latest_as_of(rows.join(broadcast_if_small(partners), STATION, "left"), series, "partner", MEASURES)
    return found.select(STATION, TIME, *MEASURES, "partner", F.col("latest")[TIME].alias("partner_time"),
                        *(F.col("latest")[m].alias(f"partner_{m}") for m in MEASURES))


def shared_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times when two stations were silent together, to tell common causes from single failures."""
    outages = checkpointed(station_outages(spark, tables_dir).where(F.col(STATION) != UNKNOWN_STATION))
    return I.shared_outages(outages)
