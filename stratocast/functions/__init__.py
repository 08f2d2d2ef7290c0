"""Column expressions shared by the operators."""

from stratocast.functions.columns import (
    blank_to_null,
    hours_between,
    key_from_file_name,
    location_from_name,
    normalized_sky,
    star_field_ok,
    star_field_to_double,
    station_key,
    strip_space,
    utc_date,
    without_stars,
)
from stratocast.functions.errors import (
    absolute_error,
    metric_columns,
    squared_error,
    squared_log_error,
)

__all__ = [
    "absolute_error",
    "blank_to_null",
    "hours_between",
    "key_from_file_name",
    "location_from_name",
    "metric_columns",
    "normalized_sky",
    "squared_error",
    "squared_log_error",
    "star_field_ok",
    "star_field_to_double",
    "station_key",
    "strip_space",
    "utc_date",
    "without_stars",
]
