"""Corrections of closed periods give what closing them anew would."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerworks.plans import corrections, ledger, reports
from ledgerworks.plans.inputs import LedgerTables, read
from ledgerworks.plans.ledger_jobs import open_marts
from tests.conftest import canonical, sf_dir

JANUARY = dt.date(2018, 1, 1), dt.date(2018, 1, 31)


def full_run(t: LedgerTables) -> dict:
    """January's rouble figures per day and account, computed from all postings."""
    found = {}
    for r in ledger.account_turnover(t, *JANUARY).collect():
        found.setdefault((r.on_date, r.account_rk), [0, 0, 0])[:2] = r.debet_amount_rub, r.credit_amount_rub
    for r in ledger.balance_backfill(t, "2017-12-31", *JANUARY).collect():
        found.setdefault((r.on_date, r.account_rk), [0, 0, 0])[2] = r.balance_out_rub
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_postings_change_what_two_full_runs_differ_in(spark, folder):
    source, t = sf_dir(folder), LedgerTables.read(spark, sf_dir(folder))
    stored = [tuple(r) for r in read(spark, source, "ft_posting_f").collect()]
    close = next(i for i, r in enumerate(stored) if r[0] >= dt.date(2018, 2, 1))
    late = {r for r in stored[close:] if r[0].year == 2018 and r[0].month == 1} - set(stored[:close])
    in_time = spark.createDataFrame(sorted(set(stored) - late, key=str), t.postings.schema)
    assert late
    before, after = full_run(replace(t, postings=in_time)), full_run(t)
    wanted = {}
    for key in before.keys() | after.keys():
        change = tuple(b - a for a, b in zip(before.get(key, (0, 0, 0)), after.get(key, (0, 0, 0))))
        if any(change):
            wanted[key] = change
    rows = corrections.late_posting_impact(spark, source).collect()
    assert {(r.on_date, r.account_rk): tuple(r)[4:] for r in rows} == wanted and len(rows) == len(wanted)
    listed = {(r.ledger_account, r.characteristic) for r in rows if r.ledger_account}
    report = reports.form_101(t.ledger, t.accounts, t.balances.select("on_date", "account_rk", F.lit(0).alias(
        "balance_out_rub")), ledger.account_turnover(t, *JANUARY), "2018-02-01")
    assert listed and listed <= {(r.ledger_account, r.characteristic) for r in report.collect()}


def test_changed_figures_pair_old_and_new(spark):
    row = (*JANUARY, "А", "30102", None, *[Decimal(1)] * 12)
    schema = reports.F101_SCHEMA
    new = spark.createDataFrame([(*row[:5], Decimal(2), *row[6:]), (*row[:3], "405", *row[4:])], schema)
    found = corrections.changed_figures(spark.createDataFrame([row], schema), new).collect()
    assert {tuple(r)[3:] for r in found if r.ledger_account == "30102"} == {("30102", None, "balance_in_rub", 1, 2)}
    assert [r.old_value for r in found if r.ledger_account == "405"] == [None] * 12


def test_bad_postings_are_found_once_among_copies(spark):
    # Postings and reviews are made up for the test.
    columns = "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount decimal(23,8), debet_amount decimal(23,8)"
    bad, good = (JANUARY[0], 1, 2, Decimal(5), None), (JANUARY[0], 1, 2, Decimal(6), None)
    reviews = spark.createDataFrame([(*bad, True), (*bad, False), (*good, False)], f"{columns}, is_bad boolean")
    found = corrections.reviewed_as_bad(spark.createDataFrame([bad, good, bad], columns), reviews)
    assert [tuple(r) for r in found.collect()] == [bad]


def test_reversed_postings_leave_marts_as_if_never_posted(spark, small_dir, monkeypatch):
    made = []
    monkeypatch.setattr(corrections, "correct", lambda marts, *rest, to=corrections.correct: (
        made.append((marts, canonical(marts.balances().collect()))), to(marts, *rest)))
    changed = corrections.reverse_bad_postings(spark, small_dir).collect()
    marts, stored = made[0]
    fresh = open_marts(spark, small_dir)
    fresh.t = marts.t
    assert marts.t.postings.count() < LedgerTables.read(spark, small_dir).postings.count()
    fresh.fill_opening_balances("2017-12-31")
    fresh.fill_turnover("2018-01-01", "2018-03-31")
    fresh.fill_balances("2018-01-01", "2018-03-31")
    fresh.fill_form_101("2018-02-01", "2018-03-01", "2018-04-01")
    for mart in ("turnover", "balances", "report"):
        assert canonical(getattr(marts, mart)().collect()) == canonical(getattr(fresh, mart)().collect())
    old = {r[:2]: r[2:] for r in stored}
    new = {r[:2]: r[2:] for r in canonical(fresh.balances().collect())}
    wanted = {(*k, old[k][0], new[k][0], old[k][1], new[k][1]) for k in old if old[k] != new[k]}
    assert set(canonical(changed)) == wanted and len(changed) == len(wanted) > 0
