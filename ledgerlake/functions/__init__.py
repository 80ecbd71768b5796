"""Column expressions shared by every job (all JVM-side, codegen friendly)."""

from ledgerlake.functions.parsing import (
    ISO_DATE_PATTERN,
    NUMBER_PATTERN,
    SHORT_DATE_PATTERN,
    date_format_class,
    parse_date,
    parse_number,
    short_date_to_iso,
    utc_date,
)
from ledgerlake.functions.text import lowercase_columns, normalize_code, non_blank, title_case
from ledgerlake.functions.money import MONEY, exact_money, round_money
from ledgerlake.functions.rules import (
    RISK_FLAGS,
    health_score,
    outstanding_principal,
    repayment_ratio,
    risk_flag,
    run_id_from_key,
)

__all__ = [
    "ISO_DATE_PATTERN", "NUMBER_PATTERN", "SHORT_DATE_PATTERN", "date_format_class",
    "parse_date", "parse_number", "short_date_to_iso", "utc_date", "normalize_code",
    "non_blank", "title_case", "lowercase_columns", "MONEY", "exact_money", "round_money", "RISK_FLAGS",
    "health_score", "outstanding_principal", "repayment_ratio", "risk_flag",
    "run_id_from_key",
]
