"""Ledger rules on small hand-built tables: the worked example and the tricky rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerworks import schemas as S
from ledgerworks.plans import ledger, reports
from ledgerworks.plans.inputs import LedgerTables

D = dt.date
A, P = "А", "П"  # Cyrillic active / passive markers


def frame(spark, spec, rows):
    return spark.createDataFrame(rows, spec.schema)


def example_tables(spark) -> LedgerTables:
    """Three accounts in roubles, dollars and the legacy rouble code; two days of postings."""
    accounts = frame(spark, S.MD_ACCOUNT_D, [
        (D(2018, 1, 1), D(2018, 1, 31), 1, "30102810000000000001", A, 810, "810"),
        (D(2018, 1, 1), D(2018, 1, 31), 2, "40702840000000000002", P, 840, "840"),
        (D(2018, 1, 1), D(2018, 1, 31), 3, "30102643000000000003", A, 643, "643"),
    ])
    balances = frame(spark, S.FT_BALANCE_F, [
        (D(2017, 12, 31), 1, 810, Decimal(100)), (D(2017, 12, 31), 2, 840, Decimal(10)),
        (D(2017, 12, 31), 3, 643, Decimal(50))])
    rates = frame(spark, S.MD_EXCHANGE_RATE_D, [
        (D(2017, 1, 1), D(2050, 12, 31), 810, Decimal(1), "810"),
        (D(2017, 1, 1), D(2050, 12, 31), 840, Decimal(60), "840")])
    postings = frame(spark, S.FT_POSTING_F, [
        (D(2018, 1, 9), 2, 1, Decimal(1), Decimal(60)),
        (D(2018, 1, 9), 2, 1, Decimal(2), Decimal(120)),
        (D(2018, 1, 10), 1, 3, Decimal(30), Decimal(30))])
    ledger_df = spark.createDataFrame(
        [tuple({"chapter": A, "ledger_account": la, "start_date": D(2014, 1, 1)}.get(f.name)
               for f in S.MD_LEDGER_ACCOUNT_S.schema.fields) for la in (30102, 40702, 99999)],
        S.MD_LEDGER_ACCOUNT_S.schema)
    return LedgerTables(postings=postings, accounts=accounts, balances=balances, rates=rates, ledger=ledger_df)


def as_dict(rows, key, cols):
    return {tuple(r[k] for k in key): tuple(float(r[c]) for c in cols) for r in rows}


def test_turnover_counts_each_leg_once(spark):
    t = example_tables(spark)
    rows = ledger.account_turnover(t, D(2018, 1, 1), D(2018, 1, 31)).collect()
    got = as_dict(rows, ["on_date", "account_rk"], ["credit_amount_rub", "debet_amount_rub"])
    assert got == {(D(2018, 1, 9), 1): (0.0, 180.0), (D(2018, 1, 9), 2): (180.0, 0.0),
                   (D(2018, 1, 10), 1): (30.0, 0.0), (D(2018, 1, 10), 3): (0.0, 30.0)}


def test_balances_and_form_101_corrected(spark):
    t = example_tables(spark)
    turnover = ledger.account_turnover(t, D(2018, 1, 1), D(2018, 1, 31))
    seed = ledger.opening_balances(t, D(2017, 12, 31))
    bal = ledger.balance_series(seed, turnover, t.accounts, D(2018, 1, 1), D(2018, 1, 31))
    last = as_dict(bal.where(F.col("on_date") == D(2018, 1, 31)).collect(), ["account_rk"], ["balance_out_rub"])
    assert last == {(1,): (250.0,), (2,): (780.0,), (3,): (80.0,)}
    report = reports.form_101(t.ledger, t.accounts, bal.unionByName(seed), turnover, D(2018, 2, 1)).collect()
    got = {(r.ledger_account, r.characteristic): (float(r.balance_in_total), float(r.turn_deb_total),
                                                  float(r.turn_cre_total), float(r.balance_out_total),
                                                  float(r.balance_out_val)) for r in report}
    assert got == {("30102", A): (150.0, 210.0, 30.0, 330.0, 0.0),
                   ("40702", P): (600.0, 0.0, 180.0, 780.0, 780.0),
                   ("99999", None): (0.0, 0.0, 0.0, 0.0, 0.0)}


def test_latin_a_is_passive_and_gap_restarts_from_zero(spark):
    accounts = frame(spark, S.MD_ACCOUNT_D, [
        (D(2018, 1, 1), D(2018, 1, 2), 7, "30102810000000000007", "A", 810, "810"),  # Latin A
        (D(2018, 1, 4), D(2018, 1, 5), 7, "30102810000000000007", "A", 810, "810"),
    ])
    seed = spark.createDataFrame([(7, Decimal("10.005"), Decimal("10.005"))],
                                 "account_rk bigint, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    turnover = spark.createDataFrame(
        [(D(2018, 1, 2), 7, Decimal("1"), Decimal("1"), Decimal("0.005"), Decimal("0.005")),
         (D(2018, 1, 4), 7, Decimal("0"), Decimal("0"), Decimal("3"), Decimal("3"))],
        "on_date date, account_rk bigint, credit_amount decimal(23,8), credit_amount_rub decimal(23,8), "
        "debet_amount decimal(23,8), debet_amount_rub decimal(23,8)")
    rows = ledger.balance_series(seed, turnover, accounts, D(2018, 1, 1), D(2018, 1, 5)).collect()
    got = {r.on_date: float(r.balance_out) for r in rows}
    # Passive: p - (round(debit) - round(credit)); seed 10.005 rounds to 10.01; the 3rd is a gap.
    assert got == {D(2018, 1, 1): 10.01, D(2018, 1, 2): 11.0, D(2018, 1, 4): -3.0, D(2018, 1, 5): -3.0}


def test_missing_rate_converts_at_one_and_null_amounts_count_zero(spark):
    t = example_tables(spark)
    extra = frame(spark, S.FT_POSTING_F, [(D(2018, 1, 11), 3, 3, None, Decimal("5"))])
    t2 = LedgerTables(postings=t.postings.unionByName(extra), accounts=t.accounts, balances=t.balances,
                      rates=t.rates, ledger=t.ledger)
    row = ledger.account_turnover(t2, D(2018, 1, 11), D(2018, 1, 11)).collect()
    assert [(r.account_rk, float(r.credit_amount_rub), float(r.debet_amount_rub)) for r in row] == [(3, 0.0, 5.0)]


@pytest.mark.parametrize("report_date,expected", [
    (D(2018, 2, 1), (D(2018, 1, 1), D(2018, 1, 31))),
    (D(2018, 3, 31), (D(2018, 2, 28), D(2018, 3, 30))),
])
def test_report_period(report_date, expected):
    from ledgerworks.functions.dates import report_period
    assert report_period(report_date) == expected
