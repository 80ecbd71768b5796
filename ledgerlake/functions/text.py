"""Text normalisation used by cleansing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c) -> Column:
    """Trim spaces, then upper-case the first letter of each space-separated word
    and lower-case the rest (``o'NEIL`` becomes ``O'neil``)."""
    return F.initcap(F.trim(_col(c)))


def normalize_code(c) -> Column:
    """Trim spaces and lower-case; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def non_blank(c) -> Column:
    """True when the value is present and not empty after trimming spaces."""
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def lowercase_columns(df):
    """The same rows with every column name lower-cased."""
    return df.toDF(*[c.lower() for c in df.columns])
