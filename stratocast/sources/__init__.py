"""Table readers and text-file scanners."""

from stratocast.sources.tables import (
    SCHEMAS,
    conform,
    forecast_requests,
    obs_lines,
    prediction_parts,
    read_table,
    readings,
    station_directory,
    table_path,
    wanted_stations,
)

__all__ = [
    "SCHEMAS",
    "conform",
    "forecast_requests",
    "obs_lines",
    "prediction_parts",
    "read_table",
    "readings",
    "station_directory",
    "table_path",
    "wanted_stations",
]
