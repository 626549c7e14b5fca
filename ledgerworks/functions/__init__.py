"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from ledgerworks.functions.codes import (ACTIVE_CHAR_TYPE, LOCAL_CURRENCY_CODES, PASSIVE_CHAR_TYPE, is_active,
                                         is_local_currency, ledger_prefix, normalize_code)
from ledgerworks.functions.dates import date_spine, parse_text_date, report_period, valid_on
from ledgerworks.functions.money import money, round2, round8, to_rub

__all__ = [
    "ACTIVE_CHAR_TYPE", "PASSIVE_CHAR_TYPE", "LOCAL_CURRENCY_CODES", "is_active", "is_local_currency",
    "ledger_prefix", "normalize_code", "date_spine", "parse_text_date", "report_period", "valid_on",
    "money", "round2", "round8", "to_rub",
]
