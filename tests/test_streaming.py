"""Streams over several files, with a stop and restart part-way, end in the batch result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerworks.plans import ledger
from ledgerworks.plans.inputs import LedgerTables, read
from ledgerworks.plans.month_close import LedgerMarts
from ledgerworks.sources.warehouse import Warehouse
from ledgerworks.streaming import jobs
from tests.conftest import canonical


def split_in_stored_order(spark, source_dir, name, folder, parts):
    """Write a table as ``parts`` files, in stored order, one folder each (test input)."""
    df = read(spark, source_dir, name, with_order=True)
    n = df.count()
    size = n // parts + 1
    for i in range(parts):
        chunk = df.where((F.col("_pos.row") >= i * size) & (F.col("_pos.row") < (i + 1) * size)).drop("_file", "_pos")
        chunk.coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return f"{folder}/part-*/*.parquet"


def run_stream_twice(spark, small_dir, tmp_path, name, into):
    """Stream part of a table, stop, then stream all of it with the same checkpoint."""
    src = tmp_path / name
    pattern = split_in_stored_order(spark, small_dir, name, str(src), 4)
    staging = tmp_path / f"{name}-arriving"
    staging.mkdir()
    import shutil
    parts = sorted(p for p in src.iterdir() if p.name.startswith("part-"))
    for p in parts[:2]:
        shutil.copytree(p, staging / p.name)
    into(f"{staging}/part-*/*.parquet")
    for p in parts[2:]:
        shutil.copytree(p, staging / p.name)
    return into(f"{staging}/part-*/*.parquet")


def test_streams_end_in_the_batch_result(spark, small_dir, tmp_path):
    wh = Warehouse.scratch(spark, "t")
    got = run_stream_twice(spark, small_dir, tmp_path, "ft_posting_f",
                           lambda path: jobs.stream_load_postings_into(wh, path))
    assert canonical(got.collect()) == canonical(read(spark, small_dir, "ft_posting_f").distinct().collect())

    wh = Warehouse.scratch(spark, "t")
    got = run_stream_twice(spark, small_dir, tmp_path, "deal_info", lambda path: jobs.stream_deal_topup_into(wh, path))
    assert canonical(got.collect()) == canonical(read(spark, small_dir, "deal_info").distinct().collect())

    wh = Warehouse.scratch(spark, "t")
    got = run_stream_twice(spark, small_dir, tmp_path, "md_exchange_rate_d",
                           lambda path: jobs.stream_latest_rates_into(wh, path))
    first = LedgerTables.read(spark, small_dir).rates
    assert canonical(got.collect()) == canonical(jobs.latest_rates(first).collect())

    wh = Warehouse.scratch(spark, "t")
    got = run_stream_twice(spark, small_dir, tmp_path, "account_balance",
                           lambda path: jobs.stream_balance_breaks_into(wh, path))
    rows = read(spark, small_dir, "account_balance").withColumn("bucket", F.lit(0))
    expected = jobs.breaks_of(rows).drop("bucket")
    assert canonical(got.collect()) == canonical(expected.collect())


def test_turnover_and_balance_streams_with_late_rows(spark, small_dir, tmp_path):
    t = LedgerTables.read(spark, small_dir)
    marts = jobs.StreamingMarts(Warehouse.scratch(spark, "t"), t, buckets=3)
    jobs.start_balances(marts)
    run_stream_twice(spark, small_dir, tmp_path, "ft_posting_f",
                     lambda path: jobs.stream_turnover_into(marts, path, with_balances=True))
    start, end = dt.date(2018, 1, 1), dt.date(2018, 3, 31)
    turnover = ledger.account_turnover(t, start, end)
    assert canonical(marts.turnover().collect()) == canonical(turnover.collect())
    seed = ledger.opening_balances(t, dt.date(2017, 12, 31))
    expected = ledger.balance_series(seed, turnover, t.accounts, start, end).unionByName(seed)
    assert canonical(marts.balances().collect()) == canonical(expected.collect())


def test_streams_survive_a_stop_inside_a_batch(spark, small_dir, monkeypatch):
    """The handler stops after its first write; the repeated batch must still update what depends on it."""
    t = LedgerTables.read(spark, small_dir)
    marts = LedgerMarts(Warehouse.scratch(spark, "t"), t)
    source = jobs.stream_path(small_dir, "ft_posting_f")

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(Exception, match="stopped"):
        m.setattr(jobs, "_refresh_turnover_days", stopped)
        jobs.stream_turnover_into(marts, source)
    jobs.stream_turnover_into(marts, source)
    expected = ledger.account_turnover(t, dt.date(2018, 1, 1), dt.date(2018, 3, 31))
    assert canonical(marts.turnover().collect()) == canonical(expected.collect())

    wh = Warehouse.scratch(spark, "t")
    source = jobs.stream_path(small_dir, "account_balance")
    with monkeypatch.context() as m, pytest.raises(Exception, match="stopped"):
        m.setattr(jobs, "breaks_of", stopped)
        jobs.stream_balance_breaks_into(wh, source)
    got = jobs.stream_balance_breaks_into(wh, source)
    expected = jobs.breaks_of(read(spark, small_dir, "account_balance").withColumn("bucket", F.lit(0))).drop("bucket")
    assert canonical(got.collect()) == canonical(expected.collect())
