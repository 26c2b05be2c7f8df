"""Lenient casts from landed text to the eight bronze types.

Each value is parsed on its own: a bad value becomes null instead of failing
the run or nulling its neighbours. All conversions use ``try_*`` built-ins so
they work with ANSI mode on and stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltlake.functions.text import strip_ws

BRONZE_TYPES = ("string", "integer", "bigint", "float", "decimal", "boolean", "date", "timestamp")

# ISO-8601 date-time text: date, 'T' or space, hours and minutes, optional
# seconds and fraction, optional zone ('Z' or an offset).
_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_US_DATETIME = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} ?(AM|PM|am|pm)$"


# Java would also read '12d' or '0x1p3' as numbers.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _text(col: Column) -> Column:
    value = strip_ws(col.cast("string"))
    return F.when(value != "", value)


def to_double(col: Column) -> Column:
    """Double from text; bad text, NaN and empty text become null."""
    value = _text(col)
    return F.when(value.rlike(_NUMBER), value.try_cast("double"))


def nan_to_null(col: Column) -> Column:
    """NaN in a double column becomes null."""
    return F.when(~F.isnan(col), col)


def to_long(col: Column) -> Column:
    """Whole number from text: '2', '2.0' and '1e3' parse; fractions and
    other text become null."""
    value = _text(col)
    exact = value.try_cast("decimal(38,18)")
    return F.when(value.rlike(_NUMBER) & (exact == F.floor(exact)), exact.try_cast("bigint"))


def to_boolean(col: Column) -> Column:
    """Boolean from text: true/false, yes/no, y/n, 1/0 (any case)."""
    value = F.lower(_text(col))
    return (
        F.when(value.isin("true", "t", "yes", "y", "1"), F.lit(True))
        .when(value.isin("false", "f", "no", "n", "0"), F.lit(False))
    )


def to_timestamp_utc(col: Column) -> Column:
    """UTC timestamp from ISO-8601 (with or without 'Z' or seconds),
    'yyyy-MM-dd HH:mm:ss' and 'M/d/yyyy h:mm:ss AM|PM'. Zoneless text is UTC
    (the session zone). Anything else is null."""
    value = _text(col)
    iso = F.when(value.rlike(_ISO_DATETIME), (value).try_cast("timestamp"))
    iso_minutes = F.when(
        value.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}Z$"),
        F.try_to_timestamp(F.regexp_replace(value, "Z$", ""), F.lit("yyyy-MM-dd'T'HH:mm")),
    )
    us = F.when(
        value.rlike(_US_DATETIME),
        F.try_to_timestamp(F.upper(F.regexp_replace(value, r" ?([AaPp][Mm])$", " $1")), F.lit("M/d/yyyy h:mm:ss a")),
    )
    return F.coalesce(iso, iso_minutes, us)


def to_timestamp_us(col: Column) -> Column:
    """UTC timestamp from 'M/d/yyyy h:mm:ss AM|PM' text only."""
    value = _text(col)
    return F.when(
        value.rlike(_US_DATETIME),
        F.try_to_timestamp(F.upper(F.regexp_replace(value, r" ?([AaPp][Mm])$", " $1")), F.lit("M/d/yyyy h:mm:ss a")),
    )


def to_date_lenient(col: Column, formats: tuple[str, ...] = ("yyyy-MM-dd", "MM/dd/yyyy")) -> Column:
    """Date from text in one of the given layouts; impossible dates are null."""
    value = _text(col)
    guards = {
        "yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}$",
        "MM/dd/yyyy": r"^\d{2}/\d{2}/\d{4}$",
    }
    parsed = [
        F.when(value.rlike(guards.get(fmt, ".*")), F.to_date(F.try_to_timestamp(value, F.lit(fmt))))
        for fmt in formats
    ]
    return F.coalesce(*parsed)


def cast_declared(col: Column, bronze_type: str) -> Column:
    """Lenient cast of text to a declared bronze type."""
    kind = (bronze_type or "string").strip().lower()
    if kind in ("integer", "bigint"):
        return to_long(col)
    if kind == "float":
        return to_double(col)
    if kind == "decimal":
        return to_double(col)
    if kind == "boolean":
        return to_boolean(col)
    if kind == "date":
        return to_date_lenient(col)
    if kind == "timestamp":
        return to_timestamp_utc(col)
    return empty_to_null(col)


def empty_to_null(col: Column) -> Column:
    """Text kept exactly as landed, except that empty text is null."""
    value = col.cast("string")
    return F.when(value != "", value)
