"""Business rules of the marts and the score pipeline."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three loan risk labels, from riskiest to safest.
RISK_FLAGS = ("High Risk", "Medium Risk", "Low Risk")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def health_score(total_balance) -> Column:
    """Financial health 2..5 from the total balance; bounds are strict."""
    b = _col(total_balance)
    return (F.when(b > 10000, 5).when(b > 5000, 4).when(b > 1000, 3)
             .otherwise(2).cast("int"))


def outstanding_principal(principal, paid) -> Column:
    return _col(principal) - _col(paid)


def repayment_ratio(principal, paid) -> Column:
    """Principal repaid / principal lent when lent > 0, else 0; not capped."""
    p = _col(principal)
    return F.when(p > 0, _col(paid) / p).otherwise(F.lit(0.0))


def risk_flag(ratio) -> Column:
    r = _col(ratio)
    return (F.when(r < 0.25, F.lit(RISK_FLAGS[0]))
             .when(r < 0.75, F.lit(RISK_FLAGS[1]))
             .otherwise(F.lit(RISK_FLAGS[2])))


def run_id_from_key(key) -> Column:
    """Third '/'-separated segment of an ``ml/predictions/<run>/...`` key, else 'unknown'."""
    parts = F.split(_col(key), "/", -1)
    return F.when((F.get(parts, 0) == "ml") & (F.get(parts, 1) == "predictions")
                  & (F.size(parts) >= 3), F.get(parts, 2)).otherwise(F.lit("unknown"))
