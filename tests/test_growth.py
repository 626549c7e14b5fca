"""Jobs whose cost must follow their input: few batches for a backlog, no accounts spread over days on Spark's driver."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerworks.plans import analytics, ledger, ledger_jobs, models
from ledgerworks.plans.inputs import LedgerTables, read
from ledgerworks.plans.month_close import LedgerMarts
from ledgerworks.session import matching_paths
from ledgerworks.sources.warehouse import Warehouse
from ledgerworks.streaming import jobs
from tests.conftest import canonical


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles_after_spreading(df) -> int:
    """Shuffles of rows that accounts have already been spread over the days of a range into."""
    return plan_of(df).split("explode(sequence")[0].count("Exchange")


def backlog(spark, source_dir, name, tmp_path) -> str:
    """A table that has arrived as three files."""
    read(spark, source_dir, name).repartition(3).write.parquet(f"{tmp_path}/{name}")
    return f"{tmp_path}/{name}"


def batches(spark, wh, name) -> int:
    """Batches that a stream has finished, by its checkpoint."""
    return spark.read.text(f"{wh.root}/_streams/{name}/commits/*", wholetext=True).count()


def test_a_backlog_of_postings_is_loaded_in_one_batch(spark, small_dir, tmp_path):
    wh = Warehouse.scratch(spark, "t")
    got = jobs.stream_load_postings_into(wh, backlog(spark, small_dir, "ft_posting_f", tmp_path))
    assert canonical(got.collect()) == canonical(read(spark, small_dir, "ft_posting_f").distinct().collect())
    assert batches(spark, wh, "postings") == 1


def test_a_backlog_of_deals_is_topped_up_in_one_batch(spark, small_dir, tmp_path):
    wh = Warehouse.scratch(spark, "t")
    jobs.stream_deal_topup_into(wh, backlog(spark, small_dir, "deal_info", tmp_path))
    assert batches(spark, wh, "deals") == 1


def test_a_backlog_of_balance_rows_is_compared_in_one_batch(spark, small_dir, tmp_path):
    wh = Warehouse.scratch(spark, "t")
    jobs.stream_balance_breaks_into(wh, backlog(spark, small_dir, "account_balance", tmp_path))
    assert batches(spark, wh, "breaks") == 1


@pytest.mark.parametrize("files_per_batch, expected", [(None, 1), (1, 3)])
def test_turnover_takes_a_backlog_at_once_unless_told_otherwise(spark, small_dir, tmp_path, files_per_batch, expected):
    marts = LedgerMarts(Warehouse.scratch(spark, "t"), LedgerTables.read(spark, small_dir))
    jobs.stream_turnover_into(marts, backlog(spark, small_dir, "ft_posting_f", tmp_path), files_per_batch=files_per_batch)
    assert batches(spark, marts.wh, "turnover") == expected


def test_balances_take_a_backlog_at_once(spark, small_dir, tmp_path):
    marts = jobs.StreamingMarts(Warehouse.scratch(spark, "t"), LedgerTables.read(spark, small_dir))
    jobs.start_balances(marts)
    jobs.stream_turnover_into(marts, backlog(spark, small_dir, "ft_posting_f", tmp_path), with_balances=True)
    assert batches(spark, marts.wh, "turnover") == 1


def test_first_streamed_postings_carry_all_accounts_at_once(spark, small_dir, monkeypatch):
    monkeypatch.delattr(jobs, "recarry_accounts")
    got = jobs.stream_account_balances(spark, small_dir).where("on_date >= '2018-01-01'")
    assert canonical(got.collect()) == canonical(ledger_jobs.balance_backfill(spark, small_dir).collect())


def test_slices_are_written_once(spark, small_dir):
    marts = ledger_jobs.open_marts(spark, small_dir)
    marts.fill_turnover("2018-01-10", "2018-01-12")
    assert marts.turnover().count() and not matching_paths(spark, f"{marts.wh.root}/_staging/*")


def test_days_of_turnover_and_balances_are_not_gathered(spark, small_dir, monkeypatch):
    """Tasks write their rows of all days; only the opening balances, a single day, are gathered."""
    frame, gathered = type(spark.range(1)), []
    monkeypatch.setattr(frame, "hint", lambda self, name, *columns, to=frame.hint: (
        gathered.append((name, *columns)), to(self, name, *columns))[1])
    marts = ledger_jobs.open_marts(spark, small_dir)
    marts.fill_opening_balances("2017-12-31")
    marts.fill_turnover("2018-01-01", "2018-01-03")
    marts.fill_balances("2018-01-01", "2018-01-03")
    assert gathered == [("rebalance", "on_date")]


def test_correspondence_keeps_accounts_whole(spark, small_dir):
    """Only exchange rates are spread over their days."""
    assert plan_of(analytics.turnover_by_correspondence(spark, small_dir)).count("explode(sequence") == 2


def test_balances_of_idle_days_are_not_shuffled(spark, small_dir):
    t = LedgerTables.read(spark, small_dir)
    assert shuffles_after_spreading(ledger.balance_backfill(
        t, dt.date(2017, 12, 31), dt.date(2018, 1, 1), dt.date(2018, 3, 31))) == 0


def test_statement_takes_openings_and_turnover_from_the_balance_rows(spark, small_dir):
    assert shuffles_after_spreading(ledger_jobs.account_statement(spark, small_dir)) == 0


def test_anomaly_scores_leave_account_histories_behind(spark, small_dir):
    """Postings go to the next join with scores, not with what is known about their accounts."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    threshold = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # small tables would be broadcast
    try:
        lines = plan_of(models.posting_anomaly_scores(spark, small_dir)).splitlines()
    finally:
        spark.conf.set(setting, threshold)
    moved = [below for line, below in zip(lines, lines[1:]) if "Exchange" in line and "oper_date" in below]
    assert len(moved) >= 2 and not any("_versions" in line for line in moved)
