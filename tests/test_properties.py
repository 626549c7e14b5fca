"""Laws between jobs: a range equals its days, repairs are idempotent, inspections agree."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.plans import analytics, balances, deals, ledger, quality
from ledgerworks.plans.inputs import LedgerTables, read
from tests.conftest import canonical

D = dt.date


def test_turnover_range_equals_union_of_days(spark, small_dir):
    t = LedgerTables.read(spark, small_dir)
    days = [D(2018, 1, d) for d in range(1, 11)]
    whole = canonical(ledger.account_turnover(t, days[0], days[-1]).collect())
    parts = reduce(DataFrame.unionByName, [ledger.account_turnover(t, d, d) for d in days])
    assert canonical(parts.collect()) == whole


def test_balance_range_equals_day_by_day(spark, small_dir):
    t = LedgerTables.read(spark, small_dir)
    days = [D(2018, 1, d) for d in range(1, 8)]
    turnover = ledger.account_turnover(t, days[0], days[-1]).cache()
    seed = ledger.opening_balances(t, D(2017, 12, 31))
    whole = canonical(ledger.balance_series(seed, turnover, t.accounts, days[0], days[-1]).collect())
    prev = seed.select("account_rk", "balance_out", "balance_out_rub")
    rows = []
    for d in days:
        day_rows = ledger.balance_series(prev, turnover.where(F.col("on_date") == d), t.accounts, d, d).cache()
        rows += day_rows.collect()
        prev = day_rows.select("account_rk", "balance_out", "balance_out_rub")
    assert canonical(rows) == whole


def test_rouble_plus_foreign_is_total(spark, small_dir):
    from ledgerworks.plans import ledger_jobs
    rows = ledger_jobs.form_101_quarter(spark, small_dir).collect()
    for r in rows:
        for m in ("balance_in", "turn_deb", "turn_cre", "balance_out"):
            assert r[f"{m}_rub"] + r[f"{m}_val"] == r[f"{m}_total"]


def test_repair_twice_equals_once(spark, small_dir):
    once = balances.repaired(read(spark, small_dir, "account_balance")).cache()
    twice = balances.repaired(once)
    assert canonical(twice.collect()) == canonical(once.collect())


def test_closing_inspections_agree_ascending_and_descending(spark, small_dir):
    asc = balances.inspect_closing_breaks(spark, small_dir).collect()
    desc = balances.inspect_closing_breaks_desc(spark, small_dir).collect()
    assert canonical(asc) == canonical(desc)
    keys = [(r.account_rk, r.effective_date is None, r.effective_date) for r in asc]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2] or D.min))


def test_removed_plus_kept_is_the_client_table(spark, small_dir):
    kept = deals.first_per_key(read(spark, small_dir, "client", with_order=True), deals.CLIENT_KEY)
    removed = deals.removed_client_rows(spark, small_dir)
    assert canonical(kept.unionByName(removed).collect()) == canonical(read(spark, small_dir, "client").collect())
    again = deals.first_per_key(kept.withColumn("_file", F.lit("x")).withColumn(
        "_pos", F.struct(F.lit(0).alias("block"), F.monotonically_increasing_id().alias("row"))), deals.CLIENT_KEY)
    assert canonical(again.collect()) == canonical(kept.collect())


def test_duplicate_copies_account_for_all_repeats(spark, small_dir):
    p = read(spark, small_dir, "ft_posting_f")
    extra = sum(r.copies - 1 for r in quality.duplicate_postings(spark, small_dir).collect())
    assert extra == p.count() - p.distinct().count()


def test_approximate_reports_within_tolerance(spark, medium_dir):
    p = read(spark, medium_dir, "ft_posting_f")
    legs = (p.select("oper_date", F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("a")))
    exact = {r.oper_date: r.n for r in legs.groupBy("oper_date").agg(F.countDistinct("a").alias("n")).collect()}
    est = {r.oper_date: r.active_accounts_est for r in analytics.approx_active_accounts_per_day(spark, medium_dir).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert est[day] == n if n <= 1000 else abs(est[day] - n) <= 0.05 * n

    total = 2 * p.count()
    shares = {r.a: r.n / total for r in legs.groupBy("a").agg(F.count("*").alias("n")).collect()}
    heavy = {r.account_rk: r.share_est for r in analytics.approx_heavy_accounts(spark, medium_dir).collect()}
    assert {a for a, s in shares.items() if s >= 0.01} <= heavy.keys()
    assert all(shares[a] >= 0.005 and abs(s - shares[a]) <= 0.1 * shares[a] for a, s in heavy.items())


def test_quantiles_within_rank_tolerance(spark, medium_dir):
    p = (read(spark, medium_dir, "ft_posting_f").distinct()
         .where(F.col("oper_date").between(D(2018, 1, 1), D(2018, 3, 31)) & F.col("credit_amount").isNotNull()))
    by_month = {}
    for r in p.select(F.trunc("oper_date", "month").alias("m"), "credit_amount").collect():
        by_month.setdefault(r.m, []).append(r.credit_amount)
    for r in analytics.approx_posting_amount_quantiles(spark, medium_dir).collect():
        values = sorted(by_month[r.month_start])
        n = len(values)
        assert r.postings == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            import math
            exact_rank = math.ceil(q * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.005 * n <= exact_rank <= hi + 0.005 * n


def test_audit_sample_is_reproducible_and_within_bounds(spark, medium_dir):
    a = canonical(analytics.posting_audit_sample(spark, medium_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        b = canonical(analytics.posting_audit_sample(spark, medium_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    distinct = read(spark, medium_dir, "ft_posting_f").distinct()
    counts = {r.oper_date: r.n for r in distinct.groupBy("oper_date").agg(F.count("*").alias("n")).collect()}
    kept = {}
    for r in analytics.posting_audit_sample(spark, medium_dir).collect():
        kept[r.oper_date] = kept.get(r.oper_date, 0) + 1
    for day, n in counts.items():
        assert abs(kept.get(day, 0) - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5 + 1
