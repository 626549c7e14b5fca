"""Forecast of account turnover for liquidity planning.

Few postings of very uneven size say little about what an account's next one
will be. So each account's mean amount is weighed against that of all accounts
in its currency by credibility: the more postings it has, and the more accounts
differ beyond chance, the more its own mean counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions.dates import as_date, lit_date
from ledgerworks.functions.money import rate_or_one
from ledgerworks.operators.legs import posting_legs
from ledgerworks.plans.inputs import LedgerTables
from ledgerworks.plans.ledger import account_currency
from ledgerworks.plans.rates import rate_calendar
from ledgerworks.plans.reports import account_versions_on

HISTORY_START, FORECAST_DAY, FORECAST_END = dt.date(2018, 1, 1), dt.date(2018, 2, 28), dt.date(2018, 3, 31)


def credible_means(history: DataFrame) -> DataFrame:
    """``currency_rk``, ``common`` mean, and variance ``within`` accounts and ``between`` them.

    ``history`` has one row per account with its ``legs``, their sum ``amount`` and the sum of their ``squares``.
    """
    own = F.col("amount") * F.col("amount") / F.col("legs")
    sums = history.groupBy("currency_rk").agg(
        F.count("*").alias("accounts"), F.sum("legs").alias("all"), F.sum("amount").alias("total"), F.sum(own).alias("own"),
        F.sum("squares").alias("squares"), F.sum(F.col("legs").cast("double") * F.col("legs")).alias("legs2"))
    within = (F.col("squares") - F.col("own")) / F.nullif(F.col("all") - F.col("accounts"), F.lit(0))
    between = ((F.col("own") - F.col("total") * F.col("total") / F.col("all") - (F.col("accounts") - 1) * F.col("within"))
               / F.nullif(F.col("all") - F.col("legs2") / F.col("all"), F.lit(0.0)))
    return sums.withColumn("within", within).select(
        "currency_rk", (F.col("total") / F.col("all")).alias("common"), "within",
        F.greatest(between, F.lit(0.0)).alias("between"))


def turnover_forecast(t: LedgerTables, start, day, end) -> DataFrame:
    """``account_rk`` and ``forecast_rub``, the turnover expected after ``day`` until ``end``, for accounts open on ``day``.

    Learned from postings in [``start``, ``day``]; nothing dated later is read. Amounts are converted at the day's rate.
    Accounts without postings, or of unknown currency, get 0.
    """
    today = lit_date(day)
    accounts = account_versions_on(t.accounts, day).select("account_rk", today.alias("on_date"))
    known = account_currency(accounts, t.balances.where(F.col("on_date") <= today), t.accounts)
    amount = F.coalesce("credit_amount", "debet_amount", F.lit(0)).cast("double")
    legs = (posting_legs(t.postings.where(F.col("oper_date").between(lit_date(start), today))).groupBy("account_rk")
            .agg(F.count("*").alias("legs"), F.sum(amount).alias("amount"), F.sum(amount * amount).alias("squares")))
    history = known.select("account_rk", "currency_rk").join(legs, "account_rk")
    rates = rate_calendar(t.rates.where(F.col("data_actual_date") <= today), day, day).drop("on_date")
    weight = F.coalesce(F.col("legs") * F.col("between")
                        / F.nullif(F.col("legs") * F.col("between") + F.col("within"), F.lit(0.0)), F.lit(0.0))
    mean = weight * F.col("amount") / F.col("legs") + (1 - weight) * F.col("common")
    days = (as_date(end) - as_date(day)).days / ((as_date(day) - as_date(start)).days + 1)
    expected = (history.join(credible_means(history), "currency_rk").join(rates, "currency_rk", "left")
                .select("account_rk", (F.col("legs") * days * mean * rate_or_one(F.col("reduced_cource"))).alias("expected")))
    return accounts.join(expected, "account_rk", "left").select(
        "account_rk", F.greatest(F.coalesce("expected", F.lit(0.0)), F.lit(0.0)).alias("forecast_rub"))


def account_turnover_forecast(spark: SparkSession, source_dir: str, start=HISTORY_START, day=FORECAST_DAY,
                              end=FORECAST_END) -> DataFrame:
    """Each open account's rouble turnover, debit plus credit, expected for March 2018 at the end of February."""
    return turnover_forecast(LedgerTables.read(spark, source_dir), start, day, end)
