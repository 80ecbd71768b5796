"""Exact money arithmetic.

Money is parsed into doubles, but sums over doubles depend on row order. Amounts
below ``EXACT_BELOW`` are therefore summed over ``decimal(38,6)`` (exact for amounts
written with up to six decimals) and rounded half away from zero to cents at the end.
Larger ones do not fit a decimal that leaves room for a sum; they are summed as
doubles, which carry no cents at that size, and added to the total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 6)
EXACT_BELOW = 1e20


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_money(c) -> Column:
    """The amount as an exact decimal, NULL when it is too large for one."""
    return F.when(F.abs(_col(c)) < EXACT_BELOW, _col(c).cast(MONEY))


def large_money(c) -> Column:
    """The amount when it is too large for an exact decimal, else NULL."""
    return F.when(F.abs(_col(c)) >= EXACT_BELOW, _col(c))


def add_large(exact, large) -> Column:
    """Double total of an exact part and a part of large amounts; NULL when both are."""
    exact, large = _col(exact).cast("double"), _col(large)
    return F.when(large.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + large)


def round_money(c) -> Column:
    """Round an exact (decimal) amount half away from zero to 2 places, as double."""
    return F.round(_col(c), 2).cast("double")


def money_sum(c) -> Column:
    """Aggregate: the sum of a money column, not rounded, as double."""
    return add_large(F.sum(exact_money(c)), F.sum(large_money(c)))


def money_total(c) -> Column:
    """Aggregate: the sum of a money column rounded to cents, as double."""
    return add_large(F.round(F.sum(exact_money(c)), 2), F.sum(large_money(c)))


def money_mean(total, n) -> Column:
    """An exact total divided by ``n``, rounded half away from zero to cents, as double.

    Divides whole micro-units, so that no decimal in between can shift a mean across
    half a cent. The total must not be negative.
    """
    whole = "decimal(38,0)"
    step = (_col(n) * 20000).cast(whole)
    twice = (_col(total) * 1000000).cast(whole) * 2 + (_col(n) * 10000).cast(whole)
    return ((twice - twice % step) / step).cast("double") / 100.0
