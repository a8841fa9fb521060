"""Readers for the station network's tables, always with declared schemas."""

from stationlab.sources.tables import (
    read_landings,
    read_readings,
    read_requests,
    read_station_files,
    read_stations,
    table_path,
)

__all__ = ["read_landings", "read_readings", "read_requests", "read_station_files", "read_stations", "table_path"]
