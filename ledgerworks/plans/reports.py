"""Form 101: the monthly trial balance per chapter, ledger account and characteristic.

Per account of the period, each figure is rounded to kopecks: the opening
balance (closing rouble balance of the day before the period), debit and
credit turnover summed over the period, and the closing balance of its last
day. Figures are split by currency class - roubles ('810', '643') versus
foreign - and summed per ledger account and account type. Turnover is summed
per account before any join, so a balance is never counted once per
turnover row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.codes import is_local_currency, ledger_prefix
from ledgerworks.functions.dates import as_date, lit_date, report_period
from ledgerworks.functions.money import money, round2
from ledgerworks.operators.versions import latest_version_on
from ledgerworks.schemas import F101_SCHEMA

MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
F101_OUTPUT = [f.name for f in F101_SCHEMA.fields]


def ledger_versions_on(ledger: DataFrame, day) -> DataFrame:
    """Ledger accounts valid on ``day`` (NULL end open), latest start per account."""
    return latest_version_on(ledger, ["ledger_account"], "start_date", "end_date", day)


def account_versions_on(accounts: DataFrame, day) -> DataFrame:
    """Account versions valid on ``day``, latest start per account; closed ones are out."""
    return latest_version_on(accounts, ["account_rk"], "data_actual_date", "data_actual_end_date", day,
                             open_end_null=False)


def account_figures(accounts: DataFrame, balances: DataFrame, turnover: DataFrame, from_date, to_date) -> DataFrame:
    """Per account valid on ``to_date``: the four rounded rouble figures of the period."""
    frm, to = as_date(from_date), as_date(to_date)
    before = frm - dt.timedelta(days=1)
    acc = account_versions_on(accounts, to).select(
        "account_rk", "char_type", "currency_code", ledger_prefix(F.col("account_number")).alias("ledger"))
    bal = (balances.where(F.col("on_date").isin(lit_date(before), lit_date(to)))
           .groupBy("account_rk")
           .agg(F.sum(F.when(F.col("on_date") == lit_date(before), F.col("balance_out_rub"))).alias("balance_in"),
                F.sum(F.when(F.col("on_date") == lit_date(to), F.col("balance_out_rub"))).alias("balance_out")))
    turn = (turnover.where(F.col("on_date").between(lit_date(frm), lit_date(to)))
            .groupBy("account_rk")
            .agg(F.sum("debet_amount_rub").alias("turn_deb"), F.sum("credit_amount_rub").alias("turn_cre")))
    per_account = acc.join(bal, "account_rk", "left").join(turn, "account_rk", "left")
    return per_account.select(
        "account_rk", "ledger", "char_type", "currency_code",
        *[round2(F.coalesce(F.col(m), F.lit(0))).alias(m) for m in MEASURES])


def split_by_currency_class(df: DataFrame) -> DataFrame:
    """Add ``<m>_rub``, ``<m>_val`` and ``<m>_total`` for each measure."""
    local = F.coalesce(is_local_currency(F.col("currency_code")), F.lit(False))
    zero = F.lit(0)
    cols = []
    for m in MEASURES:
        cols += [F.when(local, F.col(m)).otherwise(zero).alias(f"{m}_rub"),
                 F.when(local, zero).otherwise(F.col(m)).alias(f"{m}_val"),
                 F.col(m).alias(f"{m}_total")]
    return df.select("ledger", "char_type", *cols)


def form_101(ledger: DataFrame, accounts: DataFrame, balances: DataFrame, turnover: DataFrame,
             report_date) -> DataFrame:
    """Form 101 rows for the period that ends the day before ``report_date``.

    ``balances`` and ``turnover`` are the daily marts (the balance mart must
    hold the day before the period). A ledger account without accounts gives
    one row with a NULL characteristic and zeros.
    """
    frm, to = report_period(report_date)
    figures = split_by_currency_class(account_figures(accounts, balances, turnover, frm, to))
    value_cols = [c for c in figures.columns if c not in ("ledger", "char_type")]
    grouped = figures.groupBy("ledger", "char_type").agg(*[F.sum(c).alias(c) for c in value_cols])
    led = ledger_versions_on(ledger, to).select("ledger_account", "chapter")
    joined = led.join(grouped, led["ledger_account"] == grouped["ledger"], "left")
    return joined.select(
        F.lit(frm).alias("from_date"), F.lit(to).alias("to_date"), "chapter",
        F.lpad(F.col("ledger_account").cast("string"), 5, "0").alias("ledger_account"),
        F.col("char_type").alias("characteristic"),
        *[money(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in value_cols])


def rows_of_accounts(ledger: DataFrame, accounts: DataFrame, day) -> DataFrame:
    """The report row that holds each account in a period ending on ``day``; accounts that no row holds are absent."""
    led = ledger_versions_on(ledger, day).select("ledger_account")
    acc = account_versions_on(accounts, day).select("account_rk", F.col("char_type").alias("characteristic"),
                                                    ledger_prefix(F.col("account_number")).alias("ledger_account"))
    return acc.join(led, "ledger_account").select(
        "account_rk", F.lpad(F.col("ledger_account").cast("string"), 5, "0").alias("ledger_account"), "characteristic")


def form_101_periods(ledger: DataFrame, accounts: DataFrame, balances: DataFrame, turnover: DataFrame,
                     report_dates) -> DataFrame:
    """Form 101 for several report dates, one independent period each."""
    parts = [form_101(ledger, accounts, balances, turnover, d) for d in report_dates]
    return reduce(DataFrame.unionByName, parts)


def reconciliation(report: DataFrame) -> DataFrame:
    """Closing total against opening total plus signed turnover, per report row."""
    active = F.coalesce(F.col("characteristic") == F.lit("А"), F.lit(False))
    expected = F.when(active, F.col("balance_in_total") + F.col("turn_deb_total") - F.col("turn_cre_total")) \
                .otherwise(F.col("balance_in_total") - F.col("turn_deb_total") + F.col("turn_cre_total"))
    return report.select(
        "from_date", "to_date", "chapter", "ledger_account", "characteristic", "balance_out_total",
        money(expected).alias("expected_out"),
        money(F.col("balance_out_total") - expected).alias("difference"))


def trial_balance(report: DataFrame) -> DataFrame:
    """Per period and chapter: active versus passive balances, debit versus credit turnover."""
    active = F.coalesce(F.col("characteristic") == F.lit("А"), F.lit(False))

    def side(col: str, is_active: bool):
        cond = active if is_active else ~active
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0))

    g = report.groupBy("from_date", "to_date", "chapter").agg(
        side("balance_in_total", True).alias("active_in"), side("balance_in_total", False).alias("passive_in"),
        side("balance_out_total", True).alias("active_out"), side("balance_out_total", False).alias("passive_out"),
        F.coalesce(F.sum("turn_deb_total"), F.lit(0)).alias("turn_deb"),
        F.coalesce(F.sum("turn_cre_total"), F.lit(0)).alias("turn_cre"))
    return g.select(
        "from_date", "to_date", "chapter",
        money("active_in").alias("active_in"), money("passive_in").alias("passive_in"),
        money(F.col("active_in") - F.col("passive_in")).alias("in_difference"),
        money("active_out").alias("active_out"), money("passive_out").alias("passive_out"),
        money(F.col("active_out") - F.col("passive_out")).alias("out_difference"),
        money("turn_deb").alias("turn_deb"), money("turn_cre").alias("turn_cre"),
        money(F.col("turn_deb") - F.col("turn_cre")).alias("turn_difference"))
