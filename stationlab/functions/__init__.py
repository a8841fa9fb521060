"""Column expressions shared by the operators; all of them stay inside the JVM."""

from stationlab.functions.expressions import (
    circular_mean_degrees,
    file_base_name,
    format_fixed,
    nan_to_null,
    ntz_micros,
    parse_iso_day,
    round2,
    wrap_degrees,
)

__all__ = ["circular_mean_degrees", "file_base_name", "format_fixed", "nan_to_null", "ntz_micros", "parse_iso_day", "round2", "wrap_degrees"]
