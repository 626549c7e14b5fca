"""Money arithmetic on decimals: rounding, conversion and signed movement."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerworks.schemas import MONEY, RATE


def money(col: Column | str) -> Column:
    """Cast to the warehouse money type, decimal(23,8)."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def round2(col: Column) -> Column:
    """Round to kopecks, ties away from zero (``round`` is HALF_UP on decimals)."""
    return F.round(col, 2).cast(MONEY)


def kopecks(col: Column) -> Column:
    """Whole kopecks as a long, ties away from zero: they add up exactly, and much quicker than wide decimals."""
    return (F.round(col, 2) * 100).cast("long")


def from_kopecks(col: Column) -> Column:
    """Whole kopecks as money again."""
    return money(col.cast("decimal(20,0)") * F.lit(Decimal("0.01")))


def round8(col: Column) -> Column:
    """Round to the money scale, ties away from zero."""
    return F.round(col, 8).cast(MONEY)


def rate_or_one(rate: Column) -> Column:
    """A missing rate means 1, of the rate's own type: a wider one would round products before their time."""
    return F.coalesce(rate.cast(RATE), F.lit(1).cast(RATE))


def to_rub(amount: Column, rate: Column) -> Column:
    """Amount in roubles at ``rate`` roubles per unit; a missing rate means 1.

    The amount is cast to money first so the product stays an exact
    decimal(38,16) before it is rounded back to 8 places.
    """
    return round8(money(amount) * rate_or_one(rate))

