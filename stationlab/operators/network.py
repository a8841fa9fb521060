"""Views for running the network: outages, the registry against deliveries, climate anomalies, scatter points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.operators.common import broadcast_if_bounded, measures_long, registry_bound
from stationlab.schema import DATE, MEASURES, SOURCE_FILE, STATION, TIME


def station_hours(labelled: DataFrame) -> DataFrame:
    """The distinct clock hours in which each station delivered a reading."""
    hour = F.make_timestamp_ntz(F.year(TIME), F.month(TIME), F.day(TIME), F.hour(TIME), F.lit(0), F.lit(0))
    return labelled.select(STATION, hour.alias("hour")).distinct()


def station_outages(labelled: DataFrame) -> DataFrame:
    """Stretches of whole clock hours without any reading, between a station's first and last hour with one.

    Readings collapse to distinct station hours before anything is ordered.
    """
    hours = station_hours(labelled)
    following = F.lead("hour").over(Window.partitionBy(STATION).orderBy("hour"))
    start = F.col("hour") + F.expr("INTERVAL 1 HOUR")
    missing = F.timestamp_diff("HOUR", "outage_start", "outage_end").cast("long")
    return (hours.select(STATION, start.alias("outage_start"), following.alias("outage_end"))
            .where("outage_end > outage_start").withColumn("missing_hours", missing))


def completeness_report(labelled: DataFrame, stations: DataFrame, most_hours: int = 8760) -> DataFrame:
    """Share of expected hours with data by network, station and month, with totals over each and over all.

    Hours are expected from a station's first to its last one with data, but not during outages of more than
    ``most_hours``. The columns that a total leaves out are NULL. Hours are first summed per station and month; the
    totals come from that small table in one pass.
    """
    month_of = lambda c: F.trunc(F.col(c).cast("date"), "month")
    delivered = (station_hours(labelled).groupBy(STATION, month_of("hour").alias("month"))
                 .agg(F.count("*").alias("delivered"), F.lit(0).cast("long").alias("missing")))
    month = F.explode(F.sequence(month_of("outage_start"), month_of("outage_end"), F.expr("INTERVAL 1 MONTH")))
    begins = lambda c: F.col(c).cast("timestamp_ntz")
    inside = F.timestamp_diff("HOUR", F.greatest("outage_start", begins("month")),
                              F.least("outage_end", begins("next_month")))
    missing = (station_outages(labelled).where(F.col("missing_hours") <= most_hours).withColumn("month", month)
               .withColumn("next_month", F.add_months("month", 1)).withColumn("missing", inside).where("missing > 0")
               .select(STATION, "month", F.lit(0).cast("long").alias("delivered"), F.col("missing").cast("long").alias("missing")))
    hours = (delivered.unionByName(missing).groupBy(STATION, "month").agg(F.sum("delivered").alias("delivered"), F.sum("missing").alias("missing"))
             .join(broadcast_if_bounded(stations.select(F.col("station_code").alias(STATION), "network"), registry_bound(stations)), STATION))
    keys = [F.col(c) for c in ("network", STATION, "month")]
    network, station, by_month = keys
    totals = hours.groupingSets([[network, station, by_month], [network, station], [network, by_month], [network], [by_month], []], *keys).agg(
        F.count_distinct(F.col(STATION)).alias("n_stations"), F.sum(F.col("delivered") + F.col("missing")).alias("expected_hours"),
        F.sum("delivered").alias("delivered_hours"))
    return totals.where("expected_hours > 0").withColumn("percent", 100 * F.col("delivered_hours") / F.col("expected_hours"))


def registry_check(files: DataFrame, labels: DataFrame, stations: DataFrame) -> DataFrame:
    """Registered codes that label no delivered file (``silent``) and codes named by files but not registered.

    ``files`` holds distinct ``source_file`` values and ``labels`` their station. A file names the pieces of its
    name, cut at underscores, spaces and dots, that are four letters A-Z.
    """
    silent = (stations.select("station_code").join(labels.select(F.col(STATION).alias("station_code")), "station_code", "left_anti")
              .select("station_code", F.lit("silent").alias("status"), F.lit(0).cast("long").alias("n_files")))
    pieces = F.array_distinct(F.filter(F.split(SOURCE_FILE, "[_ .]"), lambda p: p.rlike("^[A-Z]{4}$")))
    named = files.select(F.explode(pieces).alias("station_code")).groupBy("station_code").agg(F.count("*").alias("n_files"))
    unregistered = (named.join(stations.select("station_code"), "station_code", "left_anti")
                    .select("station_code", F.lit("unregistered").alias("status"), "n_files"))
    return silent.union(unregistered)


def monthly_anomalies(daily: DataFrame) -> DataFrame:
    """Each month's mean against the mean of that calendar month over all years, per station and measure."""
    measures = [m for m in MEASURES if m != "WDir_Avg"]
    month = F.trunc(DATE, "month").alias("month")
    means = measures_long(daily, [STATION, DATE], measures).groupBy(STATION, month, "measure").agg(F.avg("value").alias("month_mean"))
    years = Window.partitionBy(STATION, "measure", F.month("month"))
    means = means.withColumns({"normal": F.avg("month_mean").over(years), "n_years": F.count("*").over(years)})
    return means.withColumn("anomaly", F.col("month_mean") - F.col("normal"))


def temperature_humidity_points(daily: DataFrame) -> DataFrame:
    """Days that have both a temperature and a humidity."""
    return daily.where("Temp_Avg is not null and RH_Avg is not null").select(STATION, DATE, "Temp_Avg", "RH_Avg")
