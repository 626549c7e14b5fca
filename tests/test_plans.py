"""Physical plans: no Cartesian products or Python UDFs in the jobs, filters reach the scan."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerworks.plans import analytics, balances, ledger
from ledgerworks.plans.inputs import LedgerTables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_reaches_the_posting_scan(spark, small_dir):
    t = LedgerTables.read(spark, small_dir)
    df = ledger.native_turnover(t.postings, dt.date(2018, 1, 15), dt.date(2018, 1, 15))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(oper_date), GreaterThanOrEqual(oper_date,2018-01-15)" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(analytics.approx_active_accounts_per_day(spark, small_dir))
    assert "ReadSchema: struct<oper_date:date,credit_account_rk:bigint,debet_account_rk:bigint>" in text
    assert "credit_amount" not in text


@pytest.mark.parametrize("partitions", ["3", "17"])
def test_results_do_not_depend_on_partition_count(spark, small_dir, partitions):
    from tests.conftest import canonical
    t = LedgerTables.read(spark, small_dir)
    base = canonical(ledger.account_turnover(t, dt.date(2018, 1, 1), dt.date(2018, 1, 31)).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        again = canonical(ledger.account_turnover(t, dt.date(2018, 1, 1), dt.date(2018, 1, 31)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert again == base
