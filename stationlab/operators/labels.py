"""Station labels: which registered station a delivered file belongs to.

A file belongs to the station whose registered code occurs in its name as a case-sensitive substring; when
several codes occur, the lowest ``match_order`` wins, and a name without any code is labelled ``Unknown``.

Readings are labelled inside the scan by an expression. Lists of files, with all codes found in each name, come
from an equi-join: every substring of a name as long as some registered code is joined with the codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.operators.common import broadcast_if_bounded, checkpointed, fits_broadcast, registry_bound
from stationlab.schema import SOURCE_FILE, STATION, UNKNOWN_STATION

#: So many codes are tested one by one in every row; a test takes some ten nanoseconds.
FEW_CODES = 100


def code_matches(files: DataFrame, stations: DataFrame, station_bound: int | None = None) -> DataFrame:
    """(``source_file``, ``station_code``, ``match_order``) for every occurrence of a registered code in a name."""
    codes = stations.where(F.length("station_code") > 0).select("station_code", "match_order")
    lengths = codes.select(F.collect_set(F.length("station_code"))).scalar()
    name = F.col(SOURCE_FILE)
    candidates = (
        files.select(SOURCE_FILE, F.explode(lengths).alias("code_len"))
        .where(F.length(name) >= F.col("code_len"))
        .select(SOURCE_FILE, "code_len",
                F.explode(F.sequence(F.lit(1), F.length(name) - F.col("code_len") + 1)).alias("pos"))
        .select(SOURCE_FILE, F.substring(name, F.col("pos"), F.col("code_len")).alias("station_code"))
    )
    bound = station_bound if station_bound is not None else registry_bound(stations)
    return candidates.join(broadcast_if_bounded(codes, bound), "station_code")


def file_labels(files: DataFrame, stations: DataFrame, station_bound: int | None = None) -> DataFrame:
    """One row per distinct ``source_file`` of ``files``: its ``station`` and the ``codes`` found, by match order."""
    distinct_files = files.select(SOURCE_FILE).distinct()
    found = (
        code_matches(distinct_files, stations, station_bound)
        .groupBy(SOURCE_FILE)
        .agg(F.array_sort(F.collect_set(F.struct("match_order", "station_code"))).alias("found"))
    )
    return distinct_files.join(found, SOURCE_FILE, "left").select(
        SOURCE_FILE,
        F.coalesce(F.col("found")[0]["station_code"], F.lit(UNKNOWN_STATION)).alias(STATION),
        F.coalesce(F.transform("found", lambda s: s["station_code"]), F.array().cast("array<string>")).alias("codes"),
    )


def ambiguous_files(labels: DataFrame) -> DataFrame:
    """Files whose name holds no registered code or several, with the station the labelling rule picks."""
    return labels.where(F.size("codes") != 1).select(SOURCE_FILE, "codes", STATION)


def station_of(name: Column, codes: list[str]) -> Column:
    """The first of ``codes`` that ``name`` contains, or ``Unknown``: a plain expression, evaluated in the scan.

    Every substring of a code's length is looked up in the hashed set of codes, so the cost of a row follows the
    length of its file name and not the number of stations.
    """
    if not codes:
        return F.lit(UNKNOWN_STATION)

    def codes_of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(name) - size + 1, F.lit(1)))
        return F.filter(F.transform(starts, lambda at: F.substring(name, at, size)), lambda part: part.isin(codes))

    found = F.concat(*(codes_of(size) for size in sorted({len(c) for c in codes})))
    order = F.array(*(F.lit(c) for c in codes))
    first = F.when(F.size(found) <= 1, F.get(found, F.lit(0))).otherwise(
        F.get(order, F.array_min(F.transform(found, lambda c: F.array_position(order, c))).cast("int") - 1))
    return F.coalesce(first, F.lit(UNKNOWN_STATION))


def first_contained(name: Column, codes: list[str]) -> Column:
    """As :func:`station_of`, trying one code after the other: much faster for few codes."""
    return F.coalesce(*(F.when(F.contains(name, F.lit(c)), F.lit(c)) for c in codes), F.lit(UNKNOWN_STATION))


def label_readings(readings: DataFrame, stations: DataFrame, station_bound: int | None = None, files: DataFrame | None = None) -> DataFrame:
    """Add ``station`` to every readings row; readings are never shuffled for it.

    Up to ``FEW_CODES`` registered codes go into the scan as a chain of tests. With more, every distinct file is labelled
    once and the list of files is broadcast; if it is too long for that, each row's name is searched for codes. ``files``
    holds every ``source_file`` of ``readings``, for callers that know them; else all rows are read once to list them.
    """
    codes = [r.station_code for r in stations.where(F.length("station_code") > 0).orderBy("match_order").select("station_code").collect()]
    if len(codes) <= FEW_CODES:
        return readings.select(first_contained(F.col(SOURCE_FILE), codes).alias(STATION), *readings.columns)
    labels = checkpointed((readings if files is None else files).select(SOURCE_FILE).distinct()
                          .select(F.col(SOURCE_FILE).alias("labelled_file"), station_of(F.col(SOURCE_FILE), codes).alias(STATION)))
    if not fits_broadcast(labels):
        return readings.select(station_of(F.col(SOURCE_FILE), codes).alias(STATION), *readings.columns)
    joined = readings.join(F.broadcast(labels), readings[SOURCE_FILE].eqNullSafe(labels["labelled_file"]))
    return joined.select(labels[STATION], *(readings[c] for c in readings.columns))


def label_as(readings: DataFrame, station: str) -> DataFrame:
    """``readings`` of one known station, whatever their files are called."""
    return readings.select(F.lit(station).alias(STATION), *(c for c in readings.columns if c != STATION))
