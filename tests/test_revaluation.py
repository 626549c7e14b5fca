"""Currency revaluation: an example worked out by hand, and all accounts of the small tables from their daily balances."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerworks import schemas as S
from ledgerworks.plans import ledger_jobs, revaluation
from ledgerworks.plans.inputs import LedgerTables
from tests.conftest import sf_dir

D = dt.date
JANUARY, FEBRUARY = D(2018, 1, 31), D(2018, 2, 28)


def test_worked_example(spark):
    """Made up: 100 dollars at 60 on 31 December, 10 more at 61, and month ends at 62 and 59.

    January: 110 x 62 = 6820 against 6000 + 610 booked, a gain of 210. February: 110 x 59 = 6490, so the gap goes from
    +210 to -120, a loss of 330. On a passive account the same moves are a loss, then a gain.
    """
    def frame(rows, spec):
        return spark.createDataFrame(rows, spec.schema)

    accounts = [(D(2018, 1, 1), D(2999, 12, 31), rk, f"4081784000000000000{rk}", kind, currency, code)
                for rk, kind, currency, code in ((1, "А", 5, "840"), (2, "П", 5, "840"), (3, "А", 9, "810"))]
    balances = [(D(2017, 12, 31), rk, 5, Decimal(100)) for rk in (1, 2)] + [(D(2017, 12, 31), 3, 9, Decimal(100))]
    rates = [(D(2017, 12, 31), D(2017, 12, 31), 5, Decimal(60), "840"), (D(2018, 1, 1), D(2018, 1, 30), 5, Decimal(61), "840"),
             (JANUARY, D(2018, 2, 27), 5, Decimal(62), "840"), (FEBRUARY, None, 5, Decimal(59), "840")]
    t = LedgerTables(frame([(D(2018, 1, 10), 2, 1, Decimal(10), Decimal(10))], S.FT_POSTING_F), frame(accounts, S.MD_ACCOUNT_D),
                     frame(balances, S.FT_BALANCE_F), frame(rates, S.MD_EXCHANGE_RATE_D), frame([], S.MD_LEDGER_ACCOUNT_S))
    found = {(r.on_date, r.account_rk): (r.balance_out_rub, r.revalued_rub, r.result_rub)
             for r in revaluation.month_results(t, D(2017, 12, 31), D(2018, 1, 1), FEBRUARY).collect()}
    assert found == {(JANUARY, 1): (6610, 6820, 210), (FEBRUARY, 1): (6610, 6490, -330),
                     (JANUARY, 2): (6610, 6820, -210), (FEBRUARY, 2): (6610, 6490, 330)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_daily_balances(spark, folder):
    source = sf_dir(folder)
    t = LedgerTables.read(spark, source)
    daily = {(r.account_rk, r.on_date): (r.balance_out, r.balance_out_rub)
             for q in (ledger_jobs.opening_balances, ledger_jobs.balance_backfill) for r in q(spark, source).collect()}
    versions, rates = t.accounts.collect(), t.rates.collect()

    def gap(account, day, currency):
        balance, roubles = daily.get((account, day), (None, None))
        valid = [r for r in rates if r.currency_rk == currency and r.data_actual_date <= day <= (r.data_actual_end_date or day)]
        rate = max(valid, key=lambda r: r.data_actual_date).reduced_cource if valid else None
        worth = None if balance is None else balance * (1 if rate is None else rate)
        return 0 if worth is None else worth.quantize(Decimal("0.01"), ROUND_HALF_UP) - roubles

    wanted = {}
    for before, day in ((D(2017, 12, 31), JANUARY), (JANUARY, FEBRUARY), (FEBRUARY, D(2018, 3, 31))):
        for account in {a for a, on in daily if on == day}:
            version = max((v for v in versions if v.account_rk == account and v.data_actual_date <= day <= v.data_actual_end_date),
                          key=lambda v: v.data_actual_date)
            if version.currency_code not in ("810", "643"):
                new, old = (gap(account, d, version.currency_rk) for d in (day, before))
                growth = new - old if version.char_type == "А" else old - new
                wanted[day, account] = (version.currency_rk, *daily[account, day], daily[account, day][1] + new, growth)
    found = {(r.on_date, r.account_rk): tuple(r)[2:] for r in revaluation.currency_revaluation(spark, source).collect()}
    assert found == wanted and wanted
