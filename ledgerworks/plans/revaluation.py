"""Month-end revaluation of balances in foreign currency.

Rouble balances are carried at the rates of the days on which money moved. At a
month's end a foreign balance is worth what that day's rate makes of it; what
this gap has grown by since the month before is the month's exchange result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions.codes import is_active, is_local_currency
from ledgerworks.functions.money import money, rate_or_one, round2
from ledgerworks.plans import ledger
from ledgerworks.plans.inputs import LedgerTables
from ledgerworks.plans.ledger_jobs import QUARTER_END, QUARTER_START, SEED_DATE
from ledgerworks.plans.rates import rate_calendar


def month_results(t: LedgerTables, seed_date, start, end) -> DataFrame:
    """One row per month end in [start, end] and account in foreign currency with a balance that day.

    ``revalued_rub`` is the balance at the month end's rate. ``result_rub`` is
    the month's gain, or its loss if negative: more roubles on an active
    account, fewer on any other. Currency and type are those of the version
    valid on the month end; a missing rate means 1.
    """
    seed = ledger.opening_balances(t, seed_date)
    daily = ledger.balance_series(seed, ledger.account_turnover(t, start, end), t.accounts, start, end,
                                  keep=("currency_rk", "currency_code", "char_type"))
    ends = daily.where(F.col("on_date") == F.last_day("on_date"))
    now = ends.where(~F.coalesce(is_local_currency(F.col("currency_code")), F.lit(False)))
    before = ends.select(*ledger.BALANCE_COLUMNS).unionByName(seed.select(*ledger.BALANCE_COLUMNS)).select(
        "account_rk", F.last_day(F.date_add("on_date", 1)).alias("on_date"), F.col("balance_out").alias("old_balance"),
        F.col("balance_out_rub").alias("old_rub"))
    rates = rate_calendar(t.rates, seed_date, end).where(F.col("on_date") == F.last_day("on_date"))
    old_rates = rates.select("currency_rk", F.last_day(F.date_add("on_date", 1)).alias("on_date"),
                             F.col("reduced_cource").alias("old_rate"))

    def gap(balance: str, roubles: str, rate: str) -> Column:
        return F.coalesce(round2(money(balance) * rate_or_one(F.col(rate))) - F.col(roubles), F.lit(0))

    rows = (now.join(before, ["account_rk", "on_date"], "left").join(rates, ["currency_rk", "on_date"], "left")
            .join(old_rates, ["currency_rk", "on_date"], "left")
            .withColumn("gap", gap("balance_out", "balance_out_rub", "reduced_cource"))
            .withColumn("growth", F.col("gap") - gap("old_balance", "old_rub", "old_rate")))
    return rows.select(
        "on_date", "account_rk", "currency_rk", "balance_out", "balance_out_rub",
        money(F.col("balance_out_rub") + F.col("gap")).alias("revalued_rub"),
        money(F.when(is_active(F.col("char_type")), F.col("growth")).otherwise(-F.col("growth"))).alias("result_rub"))


def currency_revaluation(spark: SparkSession, source_dir: str, start=QUARTER_START, end=QUARTER_END,
                         seed_date=SEED_DATE) -> DataFrame:
    """Exchange gains and losses of every account in foreign currency, for each month of the quarter."""
    return month_results(LedgerTables.read(spark, source_dir), seed_date, start, end)
