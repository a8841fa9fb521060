"""Quality control: turn implausible readings into NULL, one cell at a time, never dropping a row.

The rules are data (:class:`Rule`), compiled into one projection over the readings joined to the station
profile. The profile has one row per station label, a count bounded by the registry, so it is broadcast
behind that bound and the readings are never shuffled for cleaning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.operators.common import broadcast_if_bounded
from stationlab.schema import MEASURES, STATION


@dataclass(frozen=True)
class Rule:
    """Keep ``measure`` when its check holds; otherwise the cell becomes NULL.

    ``kind`` is ``zscore`` (bounds apply to (x - mean) / sd with the profile's ``<stat>_mean`` and
    ``<stat>_sd``; an undefined z-score rejects), ``gust_cap`` (``lo <= x <=`` the profile column ``cap``) or
    ``range`` (fixed bounds; ``lo_strict`` makes the lower bound exclusive).
    """

    measure: str
    kind: str
    lo: float | None = None
    hi: float | None = None
    lo_strict: bool = False
    stat: str | None = None
    cap: str | None = None

    def zscore(self) -> Column:
        mean, sd = F.col(f"{self.stat}_mean"), F.col(f"{self.stat}_sd")
        return F.try_divide(F.col(self.measure) - mean, sd)

    def keep(self) -> Column:
        x = F.col(self.measure)
        if self.kind == "zscore":
            return self.zscore().between(self.lo, self.hi)
        if self.kind == "gust_cap":
            return x.between(F.lit(self.lo), F.col(self.cap))
        lower = (x > self.lo if self.lo_strict else x >= self.lo) if self.lo is not None else F.lit(True)
        upper = x <= self.hi if self.hi is not None else F.lit(True)
        return lower & upper


def default_rules(gust_cap: str = "gust_p98_nearest") -> tuple[Rule, ...]:
    """The network's plausibility rules; ``gust_cap`` names the profile percentile that caps gusts."""
    return (
        Rule("Temp_Avg", "zscore", -3, 3, stat="temp"),
        Rule("WSpeed_Avg", "zscore", -4, 4, stat="wind"),
        Rule("WSpeed_Max", "gust_cap", 0, cap=gust_cap),
        Rule("Rain_Tot", "range", 0),
        Rule("Press_Avg", "zscore", -3, 3, stat="press"),
        Rule("Rad_Avg", "range", 0.001, lo_strict=True),
        Rule("RH_Avg", "range", 1, 99),
        Rule("WDir_Avg", "range", 0.001, 359.999),
    )


def with_profile(labelled: DataFrame, profile: DataFrame, station_bound: int) -> DataFrame:
    """Attach each row's station statistics; ``station_bound`` bounds the profile's rows for the broadcast."""
    return labelled.join(broadcast_if_bounded(profile, station_bound), STATION, "left")


def apply_rules(joined: DataFrame, keep_columns: Sequence[str], rules: Sequence[Rule]) -> DataFrame:
    """Project ``keep_columns`` with every rule's measure masked: the raw value when the rule holds, else NULL."""
    masked = {r.measure: F.when(r.keep(), F.col(r.measure)).alias(r.measure) for r in rules}
    return joined.select(*[masked.get(c, F.col(c)) for c in keep_columns])


def clean_observations(labelled: DataFrame, profile: DataFrame, station_bound: int,
                       rules: Sequence[Rule] | None = None,
                       keys: Sequence[str] = (STATION, "source_file", "RECORD", "Time")) -> DataFrame:
    """One row per labelled row, same multiplicity, each measure raw or NULL (NULL stays NULL)."""
    rules = rules or default_rules()
    return apply_rules(with_profile(labelled, profile, station_bound), [*keys, *MEASURES], rules)


def station_zscores(labelled: DataFrame, profile: DataFrame, station_bound: int) -> DataFrame:
    """Standard scores of temperature, wind speed and pressure against the station's whole history."""
    joined = with_profile(labelled, profile, station_bound)
    rules = {r.measure: r for r in default_rules()}
    return joined.select(
        STATION, "source_file", "RECORD", "Time",
        rules["Temp_Avg"].zscore().alias("temp_z"),
        rules["WSpeed_Avg"].zscore().alias("wind_z"),
        rules["Press_Avg"].zscore().alias("press_z"),
    )


def _rule_name(rule: Rule) -> str:
    return "zscore" if rule.kind == "zscore" else "gust_cap" if rule.kind == "gust_cap" else "range"


def rejected_cells(labelled: DataFrame, profile: DataFrame, station_bound: int,
                   rules: Sequence[Rule] | None = None) -> DataFrame:
    """Every non-NULL raw value a rule rejects, with the rule's kind, one row per (readings row, measure).

    Computed in the same pass as cleaning: each row emits only its rejected cells, so nothing is joined back.
    """
    rules = rules or default_rules()
    joined = with_profile(labelled, profile, station_bound)
    cells = F.array(*[
        F.struct(F.lit(r.measure).alias("measure"), F.col(r.measure).alias("raw_value"),
                 F.lit(_rule_name(r)).alias("rule"),
                 (F.col(r.measure).isNotNull() & ~F.coalesce(r.keep(), F.lit(False))).alias("rejected"))
        for r in rules
    ])
    return (
        joined.select(STATION, "source_file", "RECORD", "Time", F.inline(F.filter(cells, lambda c: c["rejected"])))
        .drop("rejected")
    )


def qc_rejection_summary(labelled: DataFrame, profile: DataFrame, station_bound: int,
                         rules: Sequence[Rule] | None = None) -> DataFrame:
    """Per station and measure: raw non-NULL values, values kept by cleaning, and the difference.

    Raw and kept counts come from one pass over the readings joined to the profile: each rule's kept value is
    counted beside its raw value, so the readings are scanned and aggregated once.
    """
    rules = rules or default_rules()
    joined = with_profile(labelled, profile, station_bound)
    counts = joined.groupBy(STATION).agg(*[
        F.struct(F.count(r.measure).alias("raw_values"), F.count(F.when(r.keep(), F.col(r.measure))).alias("kept"))
        .alias(r.measure) for r in rules
    ])
    long = counts.unpivot([STATION], [r.measure for r in rules], "measure", "c")
    return long.select(
        STATION, "measure", F.col("c.raw_values").alias("raw_values"), F.col("c.kept").alias("kept"),
        (F.col("c.raw_values") - F.col("c.kept")).alias("rejected"),
    )
