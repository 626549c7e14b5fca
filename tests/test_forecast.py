"""The turnover forecast against the turnover that followed."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from ledgerworks.functions.dates import lit_date
from ledgerworks.plans import forecast, ledger
from ledgerworks.plans.inputs import LedgerTables

PERIOD = forecast.HISTORY_START, forecast.FORECAST_DAY, forecast.FORECAST_END


def test_close_to_the_following_month(spark, medium_dir):
    t = LedgerTables.read(spark, medium_dir)
    found = forecast.account_turnover_forecast(spark, medium_dir).toPandas().set_index("account_rk")["forecast_rub"]
    march = ledger.account_turnover(t, "2018-03-01", "2018-03-31").groupBy("account_rk").agg(
        F.sum(F.col("debet_amount_rub") + F.col("credit_amount_rub")).cast("double").alias("rub")).toPandas()
    actual = march.set_index("account_rk")["rub"].reindex(found.index).fillna(0)
    assert found.index.is_unique and (found >= 0).all() and found.map(math.isfinite).all()
    assert found.rank().corr(actual.rank()) >= 0.8
    assert 0.75 < found.sum() / actual.sum() < 1.25


def test_reads_nothing_dated_later(spark, small_dir):
    t, today = LedgerTables.read(spark, small_dir), lit_date(forecast.FORECAST_DAY)
    past = LedgerTables(t.postings.where(F.col("oper_date") <= today), t.accounts, t.balances.where(F.col("on_date") <= today),
                        t.rates.where(F.col("data_actual_date") <= today), t.ledger)
    whole, cut = (forecast.turnover_forecast(x, *PERIOD).toPandas().set_index("account_rk").sort_index() for x in (t, past))
    pd.testing.assert_frame_equal(whole, cut)


def test_own_mean_counts_as_far_as_accounts_differ(spark):
    # Made up: two accounts whose postings are always 10 and always 1000, then two that differ by chance only.
    rows = [(1, 1, 50, 500.0, 5000.0), (2, 1, 50, 50000.0, 5e7), (3, 2, 2, 20.0, 20000.0), (4, 2, 2, 22.0, 20000.0)]
    history = spark.createDataFrame(rows, "account_rk long, currency_rk long, legs long, amount double, squares double")
    found = {r.currency_rk: r for r in forecast.credible_means(history).collect()}
    assert found[1].common == 505 and found[1].within == 0 and found[1].between > 0
    assert found[2].common == 10.5 and found[2].within > 0 and found[2].between == 0
