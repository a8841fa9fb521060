"""Column expressions: rounding, circular statistics, NaN handling, text formatting and date parsing.

Everything here is built from ``pyspark.sql.functions`` so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; Spark otherwise treats NaN as a value that passes range checks (NaN >= 0 is true)."""
    return F.nanvl(c, F.lit(None).cast("double"))


def round2(c: Column) -> Column:
    """Round to 2 decimals, ties to even, after first rounding to 8 decimals.

    Means of fixed-precision readings often land exactly on a tie, where the summation order of the mean
    decides the last bit; rounding to 8 decimals first removes that noise so every engine agrees. ``+ 0.0``
    turns a negative zero into zero.
    """
    return F.rint(F.rint(c * F.lit(1e8)) / F.lit(1e6)) / F.lit(100.0) + F.lit(0.0)


def wrap_degrees(c: Column) -> Column:
    """Wrap an angle into [0, 360); Spark's ``%`` keeps the sign of the dividend, ``pmod`` does not."""
    return F.pmod(c, F.lit(360.0))


def circular_mean_degrees(degrees: Column) -> Column:
    """Aggregate: direction of the unweighted mean unit vector of ``degrees``, in (-180, 180].

    NULL inputs are skipped. The result is not wrapped; callers choose wrap-then-round or round-then-wrap.
    """
    r = F.radians(degrees)
    return F.degrees(F.atan2(F.avg(F.sin(r)), F.avg(F.cos(r))))


def format_fixed(c: Column, decimals: int, suffix: str = "") -> Column:
    """Fixed-point text of a double, correctly rounded from its binary value with ties to even; NULL stays NULL.

    ``format_number`` with an explicit pattern avoids grouping separators; unlike ``format_string`` it rounds
    the exact binary value half-to-even (17.25 gives 17.2, 0.15 gives 0.1).
    """
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    text = F.call_function("format_number", c, F.lit(pattern))
    return F.when(c.isNotNull(), F.concat(text, F.lit(suffix)))


def parse_iso_day(text: Column) -> Column:
    """Read a typed day as ``yyyy-MM-dd``, optionally followed by ``T`` and a time (``hh:mm``, with
    seconds and an offset if given), which is ignored.

    Surrounding white space is ignored. Other layouts, empty text and impossible dates give NULL.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    day = F.regexp_extract(trimmed, r"^(\d{4}-\d{2}-\d{2})(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$", 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 of a zone-free timestamp, whatever the session time zone.

    Built from the calendar day and the clock fields, which a zone-free timestamp holds as written; casting to a
    zoned timestamp instead would shift by the session zone and lose or gain an hour at daylight-saving changes.
    """
    day = F.unix_date(ts.cast("date")).cast("long")
    clock = (
        F.hour(ts).cast("long") * 3_600_000_000
        + F.minute(ts).cast("long") * 60_000_000
        + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    )
    return day * 86_400_000_000 + clock


def file_base_name(path: Column) -> Column:
    """Base name of a file from its URI, decoded back to the delivered name.

    The URI escapes characters such as spaces and ``%``; ``url_decode`` would also read a literal ``+`` as a
    space, so ``+`` is escaped first and survives. This runs for every row of a file, so names without escapes, which
    are most, are taken as they are.
    """
    name = F.substring_index(path, "/", -1)
    return F.when(F.contains(name, F.lit("%")), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))).otherwise(name)
