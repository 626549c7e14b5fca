"""A month close sees everything that has arrived; only one that stopped part-way is resumed."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerworks.functions.money import to_rub
from ledgerworks.plans.analytics import negative_balance_periods
from ledgerworks.plans.inputs import LedgerTables
from ledgerworks.plans.ledger_jobs import balance_backfill
from ledgerworks.plans.month_close import LedgerMarts
from ledgerworks.sources.warehouse import Warehouse
from tests.conftest import canonical


def test_second_close_includes_late_postings(spark, small_dir):
    full = LedgerTables.read(spark, small_dir)
    late = F.col("oper_date") == F.lit(dt.date(2018, 1, 15))
    marts = LedgerMarts(Warehouse.scratch(spark, "t"), replace(full, postings=full.postings.where(~late)))
    marts.month_close("2018-02-01")
    marts.t = full
    again = marts.month_close("2018-02-01")
    fresh = LedgerMarts(Warehouse.scratch(spark, "t"), full)
    assert canonical(again.collect()) == canonical(fresh.month_close("2018-02-01").collect())
    assert canonical(marts.turnover().collect()) == canonical(fresh.turnover().collect())


def test_conversion_rounds_once(spark):
    row = spark.sql("select cast(0.00000001 as decimal(23,8)) a, cast(0.49999999 as decimal(14,8)) r, "
                    "cast(null as decimal(14,8)) n")
    assert tuple(row.select(to_rub(F.col("a"), F.col("r")), to_rub(F.col("a"), F.col("n"))).first()) == (
        Decimal("0E-8"), Decimal("1E-8"))


def test_negative_periods_cover_every_negative_day(spark, small_dir):
    periods = negative_balance_periods(spark, small_dir).collect()
    days = {(r.account_rk, r.on_date): r.balance_out for r in balance_backfill(spark, small_dir).collect()
            if r.balance_out < 0 and r.on_date >= dt.date(2018, 1, 1)}
    assert sum(p.days for p in periods) == len(days) > 0
    for p in periods:
        run = [days[p.account_rk, p.first_day + dt.timedelta(days=i)] for i in range(p.days)]
        assert (min(run), run[-1]) == (p.lowest_balance, p.last_balance)
        assert (p.account_rk, p.first_day - dt.timedelta(days=1)) not in days
        assert (p.account_rk, p.last_day + dt.timedelta(days=1)) not in days
    later = negative_balance_periods(spark, small_dir, dt.date(2018, 4, 1), dt.date(2018, 4, 30)).collect()
    assert later and all(p.first_day.month == p.last_day.month == 4 for p in later)
