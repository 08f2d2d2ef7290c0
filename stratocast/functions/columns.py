"""Column expressions shared by the operators.

All are built from Spark's own functions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus sign, digits, optional fraction.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
# Characters that count as white space around a text.
WHITE_SPACE = " \t\n\x0b\f\r"

MICROS_PER_HOUR = 3_600_000_000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, CR included)."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def blank_to_null(c: str | Column) -> Column:
    """Empty text becomes NULL."""
    c = col(c)
    return F.when(c != "", c)


def station_key(usaf: str | Column = "usaf", wban: str | Column = "wban") -> Column:
    """The station key ``usaf-wban``."""
    return F.concat(col(usaf), F.lit("-"), col(wban))


def key_from_file_name(file_name: str | Column = "file_name") -> Column:
    """A station-year file name starts with ``usaf-wban-``: the text before the second dash."""
    return F.substring_index(col(file_name), "-", 2)


def location_from_name(name: str | Column = "station_name") -> Column:
    """The first two words of a station name joined by '-'.

    Words are split on white-space runs; a one-word name ``w`` gives ``w-``; a NULL or
    blank name gives NULL.  Case and characters are kept.
    """
    stripped = strip_space(name)
    words = F.split(stripped, r"\s+")
    return F.when(
        stripped != "",
        F.concat(F.get(words, 0), F.lit("-"), F.coalesce(F.get(words, 1), F.lit(""))),
    )


def normalized_sky(sky: str | Column = "sky") -> Column:
    """Sky cover code trimmed and upper-cased; empty text is missing."""
    return blank_to_null(F.upper(strip_space(sky)))


def utc_date(ts: str | Column = "obs_ts") -> Column:
    """Calendar date of a timestamp; sessions of this library run in UTC."""
    return F.to_date(col(ts))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in hours, as a fraction."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(MICROS_PER_HOUR)


def without_stars(c: str | Column) -> Column:
    """Delete every '*' (a run of stars marks a missing value)."""
    return F.replace(col(c), F.lit("*"), F.lit(""))


def star_field_to_double(c: str | Column) -> Column:
    """Delete stars; empty means NULL; a plain number becomes a double."""
    cleaned = without_stars(c)
    return F.when(cleaned.rlike(PLAIN_NUMBER), cleaned.cast("double"))


def star_field_ok(c: str | Column) -> Column:
    """True when the field, stars deleted, is empty or a plain number."""
    cleaned = without_stars(c)
    return (cleaned == "") | cleaned.rlike(PLAIN_NUMBER)
