"""Lenient integer parsing of text fields.

Delivered numeric fields are free text. The ingest rule accepts an optional
sign followed by ASCII digits, after trimming surrounding ASCII white space,
when the value fits the target type; anything else becomes 0, never null.
The rule is spelled out with a regular expression instead of relying on the
cast alone, because casts accept forms such as ``4.0`` in non-ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and one or more ASCII digits, nothing else.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def trim_blanks(c: Column) -> Column:
    """Remove leading and trailing ASCII white space (space, tab, CR, LF, VT, FF)."""
    return F.regexp_replace(c, r"^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$", "")


def is_plain_integer(c: Column, type_name: str = "int") -> Column:
    """True when ``c`` trims to a signed ASCII integer that fits ``type_name``.

    Null input gives false, so the result is never null.
    """
    t = trim_blanks(c)
    ok = t.rlike(PLAIN_INTEGER) & t.try_cast(type_name).isNotNull()
    return F.coalesce(ok, F.lit(False))


def lenient_int(c: Column, type_name: str = "int") -> Column:
    """Parse ``c`` by the ingest rule; every failure gives 0 of ``type_name``."""
    t = trim_blanks(c)
    parsed = F.when(t.rlike(PLAIN_INTEGER), t.try_cast(type_name))
    return F.coalesce(parsed, F.lit(0).cast(type_name))


def written_seconds(review_time: Column, landed_at: Column) -> Column:
    """When a review was written, in Unix seconds; null if that is missing, not positive or after its delivery."""
    written = lenient_int(review_time, "bigint")
    return F.when((written > 0) & (written <= F.unix_seconds(landed_at)), written)


def utc_date(seconds: Column) -> Column:
    """The UTC day of a Unix time, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86_400).cast("int"))
