"""Lenient parsing of raw text into dates and numbers.

Raw drops carry every value as text. Dates are accepted in exactly two
spellings, ISO ``yyyy-MM-dd`` and short day-first ``dd-MM-yy`` (read as year
2000 + yy); anything else, including padded values, values with a time, other
separators and impossible days, becomes NULL. Numbers are accepted only when
they look like a plain decimal or scientific literal; ``NaN``, ``Infinity``,
thousands separators, type suffixes and underscores become NULL.

All checks use anchored regular expressions plus ``try_cast``, so they never raise
under ANSI mode and stay inside whole-stage codegen. The expression has settled the
spelling by then, so a plain cast will do, which is several times faster than
parsing by a date pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z anchors at the very end of the text (a Java "$" would also accept a
# trailing newline).
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
SHORT_DATE_PATTERN = r"^\d{2}-\d{2}-\d{2}\z"
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _short_as_iso_text(c: Column) -> Column:
    # dd-MM-yy -> 20yy-MM-dd
    return F.concat(F.lit("20"), F.substring(c, 7, 2), F.lit("-"),
                    F.substring(c, 4, 2), F.lit("-"), F.substring(c, 1, 2))


def parse_date(c) -> Column:
    """Date from ISO or short day-first text; NULL for anything else."""
    c = _col(c)
    return (F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))
             .when(c.rlike(SHORT_DATE_PATTERN),
                   _short_as_iso_text(c).try_cast("date")))


def short_date_to_iso(c) -> Column:
    """ISO text of a short day-first date, NULL when the day does not exist."""
    c = _col(c)
    return F.when(c.rlike(SHORT_DATE_PATTERN),
                  F.date_format(_short_as_iso_text(c).try_cast("date"),
                                "yyyy-MM-dd"))


def date_format_class(c) -> Column:
    """How a raw date value is written: null, iso, short or invalid."""
    c = _col(c)
    return (F.when(c.isNull(), F.lit("null"))
             .when(c.rlike(ISO_DATE_PATTERN)
                   & c.try_cast("date").isNotNull(), F.lit("iso"))
             .when(c.rlike(SHORT_DATE_PATTERN)
                   & _short_as_iso_text(c).try_cast("date").isNotNull(),
                   F.lit("short"))
             .otherwise(F.lit("invalid")))


def parse_number(c) -> Column:
    """Double from a plain decimal or scientific literal; NULL otherwise, and when it is
    too large for a double."""
    c = _col(c)
    value = c.try_cast("double")  # which ignores white space around the number
    return F.when(c.rlike(NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
