"""Typing of raw text fields.

The rules follow the export format: fields are trimmed of Unicode white
space, an id that is not a plain integer becomes 0, a reading that is not a
plain decimal number (or does not fit a 32-bit float) becomes null, and the
day and hour are cut out of the timestamp text without parsing it as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters (the set trimmed from both ends of a field).
WHITE_SPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# A plain signed integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A plain decimal number with optional exponent (no NaN, Inf, hex or suffix).
FLOAT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Valid calendar-date shape of a day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# The same characters as one string, for trimming without a regular expression.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def unicode_trim(col: Column) -> Column:
    """Strip Unicode white space from both ends (``trim`` only strips spaces)."""
    return F.btrim(col, F.lit(WHITE_SPACE_CHARS))


def _only(text: Column, chars: str) -> Column:
    # True when every character of text is one of chars (a character map,
    # much cheaper per row than a regular expression).
    return (F.length(text) > 0) & (F.translate(text, chars, "") == F.lit(""))


def parse_sensor_id(text: Column) -> Column:
    """A plain integer (``INTEGER_PATTERN``) that fits 64 bits, else 0.
    Never null.  Over the characters ``0-9+-`` the cast accepts exactly the
    pattern's strings."""
    return int_or_zero(text, "bigint")


def float32_candidate(text: Column) -> Column:
    """First step of ``parse_float32``: the cast of a plain number, which
    may still be infinite."""
    return F.when(_only(text, "0123456789+-.eE"), text.try_cast("float"))


def finite(value: Column) -> Column:
    """Second step of ``parse_float32``: infinities become null."""
    return F.when(F.abs(value) < F.lit(float("inf")), value).cast("float")


def hour_text(timestamp: Column) -> Column:
    """The text between the first ``T`` and the next ``:`` or ``T``."""
    first_t = F.instr(timestamp, "T")
    after_t = F.when(first_t > 0, timestamp.substr(first_t + 1, F.length(timestamp)))
    return F.substring_index(F.substring_index(after_t, ":", 1), "T", 1)


def int_or_zero(text: Column, kind: str = "int") -> Column:
    """A plain signed integer of the given type, else 0."""
    return F.coalesce(F.when(_only(text, "0123456789+-"), text.try_cast(kind)), F.lit(0).cast(kind))


def parse_float32(text: Column) -> Column:
    """The nearest float32 of a plain decimal number (``FLOAT_PATTERN``);
    null if the text is not one or the value overflows to infinity.  Over the
    characters ``0-9+-.eE`` the cast accepts exactly the pattern's strings,
    so NaN, infinities, hex floats and type suffixes never get through."""
    return finite(float32_candidate(text))


def day_of(timestamp: Column) -> Column:
    """Timestamp text before its first ``T``; the whole text if it has none."""
    return F.substring_index(timestamp, "T", 1)


def hour_of(timestamp: Column) -> Column:
    """The signed integer between the first ``T`` and the next ``:`` or ``T``,
    else 0.  Not range-checked, so hour 25 stays 25."""
    return int_or_zero(hour_text(timestamp))


def type_key_of(sensor_type: Column) -> Column:
    """Dataset type: the sensor type in lower case, so spellings share a dataset."""
    return F.lower(sensor_type)


def dataset_name(type_key: Column, day: Column) -> Column:
    """Name of a dataset: prefix, type and day, with every ``-`` as ``_``."""
    return F.replace(
        F.concat(F.lit("sensor_measurements_"), type_key, F.lit("_"), day),
        F.lit("-"),
        F.lit("_"),
    )


def is_calendar_date(day: Column) -> Column:
    """True when ``day`` is a real ``YYYY-MM-DD`` date."""
    return day.rlike(DATE_PATTERN) & F.try_to_date(day, "yyyy-MM-dd").isNotNull()


def normalize_type(sensor_type: str) -> str:
    """Dataset type of a user-supplied type name (case does not matter)."""
    return sensor_type.lower()


def normalize_day(day: str) -> str:
    """Accept a day as ``YYYY-MM-DD`` or ``YYYY_MM_DD``."""
    return day.replace("_", "-")


def micros_of(time: Column) -> Column:
    """Microseconds since 1970 of a time without a zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)
