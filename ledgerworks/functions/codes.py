"""Codes and markers of the chart of accounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account type markers: Cyrillic capital A (U+0410) for active (asset)
# accounts and Cyrillic capital Pe (U+041F) for passive ones.
ACTIVE_CHAR_TYPE = "А"
PASSIVE_CHAR_TYPE = "П"

# Numeric ISO codes that mean the rouble: the current one and the legacy one.
LOCAL_CURRENCY_CODES = ("810", "643")


def is_active(char_type: Column) -> Column:
    """True only for the Cyrillic active marker; a Latin 'A' is passive."""
    return F.coalesce(char_type == F.lit(ACTIVE_CHAR_TYPE), F.lit(False))


def is_local_currency(code: Column, codes: tuple[str, ...] = LOCAL_CURRENCY_CODES) -> Column:
    """True for rouble codes; NULL is neither local nor foreign (stays NULL)."""
    return code.isin(*codes)


def ledger_prefix(account_number: Column) -> Column:
    """The five-digit ledger account of an account number, as an integer; anything but digits is an error."""
    prefix = F.substring(account_number, 1, 5)
    wrong = F.raise_error(F.concat(F.lit("no ledger account in account number "), account_number)).cast("int")
    return F.when(prefix.isNull() | prefix.rlike("^[0-9]+$"), prefix.try_cast("int")).otherwise(wrong)


def normalize_code(code: Column) -> Column:
    """A text code without the tail of a number format: '036.0' becomes '036'; any other text stays as it is."""
    return F.regexp_replace(code, r"\.0\z", "")
