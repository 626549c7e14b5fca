"""Ledger jobs over a set of extracts, each returning what it wrote.

Every function takes a session and the folder holding the extract tables,
runs the job against a fresh warehouse in the shared checkpoint folder and
returns the written rows read back from the warehouse. The default dates
are those of the first-quarter 2018 close: opening snapshot 2017-12-31,
business days 2018-01-01 to 2018-03-31.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions.codes import is_active
from ledgerworks.functions.dates import as_date, lit_date, report_period
from ledgerworks.functions.money import round2
from ledgerworks.plans import ledger, reports
from ledgerworks.plans.inputs import LedgerTables
from ledgerworks.plans.month_close import LedgerMarts
from ledgerworks.sources.warehouse import Warehouse

SEED_DATE = dt.date(2017, 12, 31)
QUARTER_START = dt.date(2018, 1, 1)
QUARTER_END = dt.date(2018, 3, 31)
QUARTER_REPORT_DATES = (dt.date(2018, 2, 1), dt.date(2018, 3, 1), dt.date(2018, 4, 1))


def open_marts(spark: SparkSession, source_dir: str, label: str = "ledger") -> LedgerMarts:
    return LedgerMarts(Warehouse.scratch(spark, label), LedgerTables.read(spark, source_dir))


def _slice(df: DataFrame, start, end) -> DataFrame:
    return df.where(F.col("on_date").between(lit_date(start), lit_date(end)))


def account_turnover_day(spark: SparkSession, source_dir: str, day=dt.date(2018, 1, 15)) -> DataFrame:
    """Turnover mart slice of one day: each posting leg once, converted at that day's rate."""
    marts = open_marts(spark, source_dir)
    marts.fill_turnover(day, day)
    return _slice(marts.turnover(), day, day)


def turnover_backfill(spark: SparkSession, source_dir: str, start=QUARTER_START, end=QUARTER_END) -> DataFrame:
    """Turnover mart for every day of a range, written one slice per day in one job."""
    marts = open_marts(spark, source_dir)
    marts.fill_turnover(start, end)
    return _slice(marts.turnover(), start, end)


def opening_balances(spark: SparkSession, source_dir: str, seed_date=SEED_DATE) -> DataFrame:
    """Seed slice of the balance mart: the balance snapshot converted to roubles."""
    marts = open_marts(spark, source_dir)
    marts.fill_opening_balances(seed_date)
    return _slice(marts.balances(), seed_date, seed_date)


def account_balance_day(spark: SparkSession, source_dir: str, day=QUARTER_START) -> DataFrame:
    """Balances of one day from the previous day's slice plus the day's signed turnover."""
    marts = open_marts(spark, source_dir)
    marts.fill_opening_balances(as_date(day) - dt.timedelta(days=1))
    marts.fill_turnover(day, day)
    marts.fill_balances(day, day)
    return _slice(marts.balances(), day, day)


def balance_backfill(spark: SparkSession, source_dir: str, start=QUARTER_START, end=QUARTER_END,
                     seed_date=SEED_DATE) -> DataFrame:
    """Daily balances of every valid account across a range, idle days included."""
    marts = open_marts(spark, source_dir)
    marts.fill_opening_balances(seed_date)
    marts.fill_turnover(start, end)
    marts.fill_balances(start, end)
    return _slice(marts.balances(), start, end)


def form_101(spark: SparkSession, source_dir: str, report_date=QUARTER_REPORT_DATES[0]) -> DataFrame:
    """Form 101 for one report date, built on freshly filled daily marts."""
    frm, to = report_period(report_date)
    marts = open_marts(spark, source_dir)
    marts.fill_opening_balances(frm - dt.timedelta(days=1))
    marts.fill_turnover(frm, to)
    marts.fill_balances(frm, to)
    marts.fill_form_101(report_date)
    return marts.report().where((F.col("from_date") == lit_date(frm)) & (F.col("to_date") == lit_date(to)))


def quarter_marts(spark: SparkSession, source_dir: str, report_dates=QUARTER_REPORT_DATES,
                  seed_date=SEED_DATE) -> LedgerMarts:
    """Marts for the whole quarter and one report slice per month."""
    marts = open_marts(spark, source_dir)
    first = report_period(report_dates[0])[0]
    last = report_period(report_dates[-1])[1]
    marts.fill_opening_balances(seed_date)
    marts.fill_turnover(first, last)
    marts.fill_balances(first, last)
    marts.fill_form_101(*report_dates)
    return marts


def form_101_quarter(spark: SparkSession, source_dir: str, report_dates=QUARTER_REPORT_DATES) -> DataFrame:
    """Form 101 for each month of the quarter, three periods in one report table."""
    return quarter_marts(spark, source_dir, report_dates).report()


def ledger_month_close(spark: SparkSession, source_dir: str, report_date=QUARTER_REPORT_DATES[0]) -> DataFrame:
    """Month close entry point: seed, January turnover and balances, Form 101."""
    return open_marts(spark, source_dir).month_close(report_date)


def form_101_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closing balance against opening plus signed turnover for every report row."""
    return reports.reconciliation(form_101_quarter(spark, source_dir))


def trial_balance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active versus passive balances and debit versus credit turnover per chapter."""
    return reports.trial_balance(form_101_quarter(spark, source_dir))


def account_statement(spark: SparkSession, source_dir: str, start=QUARTER_START, end=QUARTER_END,
                      seed_date=SEED_DATE) -> DataFrame:
    """Daily rouble statement: opening, debit, credit and closing per account and day."""
    t = LedgerTables.read(spark, source_dir)
    turnover = ledger.account_turnover(t, start, end)
    seed = ledger.opening_balances(t, seed_date)
    return statement(ledger.balance_series(seed, turnover, t.accounts, start, end, keep=("char_type",),
                                           amounts=("debet_amount_rub", "credit_amount_rub")))


def statement(balances: DataFrame) -> DataFrame:
    """Statement rows from balance rows with their account type and the turnover of their day.

    A day opens with what it closes with, less its own movement.
    """
    debit, credit = (round2(F.coalesce(c, F.lit(0))) for c in ("debet_amount_rub", "credit_amount_rub"))
    movement = F.when(is_active(F.col("char_type")), debit - credit).otherwise(credit - debit)
    return balances.select(
        "on_date", "account_rk", round2(F.col("balance_out_rub") - movement).alias("opening_rub"),
        debit.alias("debet_rub"), credit.alias("credit_rub"), F.col("balance_out_rub").alias("closing_rub"))
