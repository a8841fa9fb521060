"""Report requests: resolve the typed station and period, then serve each valid request from the daily table.

Daily rows meet requests through a month-bucketed equi-join: a request expands to the calendar months of
its period -- clamped to the station's observed days -- and joins the daily rows of those months on
(station, month) before the exact day filter. Candidates per request are therefore its own days plus at most
two partial months, never the station's whole history times its requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.functions.expressions import parse_iso_day
from stationlab.operators.common import broadcast_if_bounded, broadcast_if_small, checkpointed
from stationlab.operators.summary import rain_total
from stationlab.schema import DATE, MEASURES, SOURCE_FILE, STATION, TIME

STATUS_OK = "ok"


def validate_requests(requests: DataFrame, stations: DataFrame, station_bound: int) -> DataFrame:
    """One row per request: resolved station, parsed days and the first failing check as ``status``.

    The station is the typed code trimmed of white space and upper-cased, when a registered code; days are
    ``yyyy-MM-dd`` with an optional ``T...`` time suffix. Checks in order: bad_station, bad_date, empty_period.
    """
    codes = stations.where(F.col("station_code").isNotNull()).select(F.col("station_code").alias("code"))
    typed = requests.select(
        "request_id",
        F.upper(F.regexp_replace("station_ref", r"(?U)^\s+|\s+$", "")).alias("ref"),
        parse_iso_day(F.col("start_date")).alias("start_day"),
        parse_iso_day(F.col("end_date")).alias("end_day"),
    )
    resolved = typed.join(broadcast_if_bounded(codes, station_bound), F.col("ref") == F.col("code"), "left")
    status = (
        F.when(F.col("code").isNull(), "bad_station")
        .when(F.col("start_day").isNull() | F.col("end_day").isNull(), "bad_date")
        .when(F.col("start_day") > F.col("end_day"), "empty_period")
        .otherwise(STATUS_OK)
    )
    return resolved.select("request_id", F.col("code").alias(STATION), "start_day", "end_day", status.alias("status"))


def valid_requests(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("status") == STATUS_OK)


def request_daily_slices(validated: DataFrame, daily: DataFrame, station_bound: int) -> DataFrame:
    """For each valid request, its station's daily rows with start_day <= Date <= end_day."""
    periods = daily.groupBy(STATION).agg(F.min(DATE).alias("first_day"), F.max(DATE).alias("last_day"))
    clamped = (
        valid_requests(validated)
        .join(broadcast_if_bounded(periods, station_bound), STATION)
        .select("request_id", STATION, "start_day", "end_day",
                F.greatest("start_day", "first_day").alias("lo"), F.least("end_day", "last_day").alias("hi"))
        .where(F.col("lo") <= F.col("hi"))
    )
    months = clamped.select(
        "request_id", STATION, "start_day", "end_day",
        F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    bucketed = daily.withColumn("month", F.trunc(DATE, "month"))
    return (
        months.join(bucketed, [STATION, "month"])
        .where(F.col(DATE).between(F.col("start_day"), F.col("end_day")))
        .select("request_id", STATION, DATE, *MEASURES)
    )


def requested_period_reports(validated: DataFrame, daily: DataFrame, station_bound: int) -> DataFrame:
    """Metrics of each valid request's station over the requested period (first/last day as requested)."""
    slices = request_daily_slices(validated, daily, station_bound)
    metrics = slices.groupBy("request_id").agg(
        F.count("*").alias("total_days"),
        F.avg("Temp_Avg").alias("temp_mean"),
        F.max("Temp_Avg").alias("temp_max"),
        F.min("Temp_Avg").alias("temp_min"),
        F.avg("RH_Avg").alias("rh_mean"),
        F.avg("WSpeed_Avg").alias("wind_mean"),
        F.max("WSpeed_Max").alias("gust_max"),
        rain_total(),
    )
    return valid_requests(validated).join(metrics, "request_id", "left").select(
        "request_id", STATION, F.col("start_day").alias("first_day"), F.col("end_day").alias("last_day"),
        F.coalesce("total_days", F.lit(0)).alias("total_days"),
        "temp_mean", "temp_max", "temp_min", "rh_mean", "wind_mean", "gust_max",
        F.coalesce("rain_total", F.lit(0.0)).alias("rain_total"),
    )


def reports_to_reissue(validated: DataFrame, labelled: DataFrame, landings: DataFrame, station_bound: int) -> DataFrame:
    """Valid requests whose period has received files after the request, with their number and the last arrival.

    ``validated`` also holds ``requested_at``. A file arrives when it first lands, and belongs to a period if one of its
    readings does. Readings are reduced to the days of each file and month first; requests meet only the months of their
    period in which the station has files.
    """
    month, day = F.trunc("day", "month"), F.col(TIME).cast("date")
    arrivals = checkpointed(landings.groupBy(F.col("file_name").alias(SOURCE_FILE)).agg(F.min("landed_at").alias("arrived_at")))
    files = checkpointed(labelled.select(STATION, SOURCE_FILE, day.alias("day")).groupBy(STATION, SOURCE_FILE, month.alias("month"))
                         .agg(F.collect_set("day").alias("days")).join(broadcast_if_small(arrivals), SOURCE_FILE))
    held = files.groupBy(STATION).agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    months = (valid_requests(validated).join(broadcast_if_bounded(held, station_bound), STATION)
              .withColumns({"lo": F.greatest(F.trunc("start_day", "month"), "first_month"), "hi": F.least(F.trunc("end_day", "month"), "last_month")})
              .where("lo <= hi")
              .select("request_id", STATION, "requested_at", "start_day", "end_day",
                      F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    late = months.join(files, [STATION, "month"]).where(
        (F.col("arrived_at") > F.col("requested_at")) & F.exists("days", lambda d: d.between(F.col("start_day"), F.col("end_day"))))
    return late.groupBy("request_id", STATION, "requested_at").agg(
        F.count_distinct(SOURCE_FILE).alias("n_late_files"), F.max("arrived_at").alias("last_arrival"))
