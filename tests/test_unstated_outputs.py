"""Queries without a fixed output, checked by held-out accuracy, brute force or round trips."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerworks import schemas as S
from ledgerworks.plans import audit, ingest, models
from ledgerworks.plans.inputs import read
from ledgerworks.plans.ledger_jobs import form_101_quarter
from tests.conftest import sf_dir


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Area under the ROC curve by ranks, ties counting half."""
    ranks = pd.Series(scores).rank(method="average").to_numpy()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_holiday_model_ranks_held_out_deals(spark):
    src = sf_dir("sf0.1")
    scored = models.holiday_propensity_model(spark, src).toPandas()
    deals = read(spark, src, "deal_info").select("deal_rk").distinct().toPandas()
    held_out = set(deals.deal_rk[deals.deal_rk % 5 == 0])
    assert set(scored.deal_rk) == held_out and len(scored) == len(held_out)
    assert scored.score.between(0, 1).all()
    took = set(read(spark, src, "loan_holiday").select("deal_rk").distinct().toPandas().deal_rk)
    labels = scored.deal_rk.isin(took).astype(int).to_numpy()
    assert len(held_out) >= 2000
    assert auc(scored.score.to_numpy(), labels) >= 0.63


def test_holiday_model_scores_in_a_session_with_observed_queries(spark, tmp_path):
    day = dt.date(2018, 1, 1)
    dates = {"effective_from_date": day, "effective_to_date": day}
    for spec, rows in ((S.DEAL_INFO, [{"deal_rk": k, "deal_type_cd": "AB"[k % 2], **dates} for k in range(20)]),
                       (S.LOAN_HOLIDAY, [{"deal_rk": k, **dates} for k in range(1, 20, 4)])):
        full = [tuple(row.get(c) for c in spec.columns) for row in rows]
        spark.createDataFrame(full, spec.row_schema).write.parquet(f"{tmp_path}/{spec.name}.parquet")
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get == {"rows": 3}
    scored = models.holiday_propensity_model(spark, str(tmp_path)).collect()
    assert sorted(r.deal_rk for r in scored) == [0, 5, 10, 15] and all(0 <= r.score <= 1 for r in scored)


def test_anomaly_rarities_match_brute_force(spark, small_dir):
    got = models.posting_anomaly_scores(spark, small_dir).toPandas()
    p = read(spark, small_dir, "ft_posting_f").distinct().toPandas()
    assert len(got) == len(p)
    n_credit = p.groupby("credit_account_rk").size()
    n_pair = p.groupby(["credit_account_rk", "debet_account_rk"]).size()
    weekday = pd.to_datetime(p.oper_date).dt.dayofweek
    p["weekday"] = weekday
    n_weekday = p.groupby(["credit_account_rk", "weekday"]).size()
    for row in got.sample(min(200, len(got)), random_state=1).itertuples():
        c, d = row.credit_account_rk, row.debet_account_rk
        wd = pd.Timestamp(row.oper_date).dayofweek
        assert math.isclose(row.pair_rarity, -math.log10(n_pair[(c, d)] / n_credit[c]), abs_tol=1e-9)
        assert math.isclose(row.weekday_rarity, -math.log10(n_weekday[(c, wd)] / n_credit[c]), abs_tol=1e-9)
        assert row.amount_z >= 0 and math.isfinite(row.anomaly_score)


def test_run_audit_has_one_row_per_run(spark, small_dir):
    rows = audit.run_audit(spark, small_dir).collect()
    assert len({r.id for r in rows}) == len(rows) > 0
    for r in rows:
        assert r.start_timestamp <= r.end_timestamp
        assert r.duration == r.end_timestamp - r.start_timestamp
        assert r.action and r.table


def test_every_declared_table_is_created(spark, small_dir):
    rows = ingest.create_warehouse_tables(spark, small_dir).collect()
    assert {r.table_name for r in rows} == set(S.BY_NAME)
    assert {r.database.rsplit("_", 1)[-1] for r in rows} == {spec.layer for spec in S.BY_NAME.values()}
    found = {(r.table_name, r.column_name): r for r in rows}
    assert found["ft_posting_f", "credit_amount"].data_type == "decimal(23,8)"
    assert found["ft_posting_f", "oper_date"].is_partition
