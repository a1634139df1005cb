"""Parsers for the mixed text forms of raw feeds, as column expressions.

Instants: a date ``YYYY-MM-DD``, or a date, a space or ``T``, ``HH:MM`` with
optional ``:SS`` and fraction, then optional ``Z`` or ``+HH:MM``/``-HH:MM``.
No zone means UTC; impossible dates and every other form are unparsable
(NULL).  Integers: a decimal number after trimming, whose fraction is zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regiolens.functions.text import is_blank, strip

_INSTANT = (
    r"^\d{4}-\d{2}-\d{2}"  # date
    r"(?:[ T]\d{2}:\d{2}"  # hours and minutes
    r"(?::\d{2}(?:\.\d{1,9})?)?"  # seconds and fraction
    r"(?:Z|[+-]\d{2}:\d{2})?)?$"  # zone
)


def parse_instant(c: Column) -> Column:
    """Parse a mixed-form instant text to a UTC timestamp; NULL when unparsable.

    A cast is several times faster than a date pattern with optional sections.  It reads every allowed form but a zone
    right after the minutes, which gets its seconds first; no zone means the session zone (UTC).
    """
    t = strip(c)
    with_seconds = F.regexp_replace(t, r"^(.{16})([Z+-])", "$1:00$2")
    return F.when(t.rlike(_INSTANT), F.coalesce(t.try_cast("timestamp"), with_seconds.try_cast("timestamp")))


def instant_status(c: Column) -> Column:
    """'missing' for NULL or blank text, 'unparsable' for other failures, else 'ok'."""
    return (
        F.when(is_blank(c), F.lit("missing"))
        .when(parse_instant(c).isNull(), F.lit("unparsable"))
        .otherwise(F.lit("ok"))
    )


_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_integer(c: Column) -> Column:
    """Whole number from text: '12', ' 12.0 ' -> 12; blank, text, 12.5 -> NULL."""
    t = strip(c)
    exact = F.regexp_extract(t, r"^([+-]?\d+)(\.0*)?$", 1).try_cast("bigint")  # a double would round beyond 2^53
    value = F.when(t.rlike(_NUMBER), t.try_cast("double"))
    as_long = value.try_cast("bigint")
    return F.coalesce(exact, F.when(
        value.isNotNull() & (value == F.floor(value)) & (as_long.cast("double") == value),
        as_long,
    )).cast("bigint")


def clean_double(c: Column) -> Column:
    """NaN becomes NULL so that missing coordinates are never compared."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c).cast("double")


DAY_US = 86_400_000_000


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (truncated toward zero)."""
    return ((F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp")))
            / F.lit(DAY_US)).cast("bigint")
