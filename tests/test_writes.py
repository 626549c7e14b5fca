"""Warehouse write policies: slice replacement, failed writes, upserts, constraint checks, reruns."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerworks import schemas as S
from ledgerworks.plans import balances, deals, ingest
from ledgerworks.plans.inputs import read
from ledgerworks.plans.ledger_jobs import open_marts
from ledgerworks.sources.warehouse import Warehouse
from tests.conftest import canonical

D = dt.date


def test_rerun_replaces_and_empty_day_clears(spark, small_dir):
    marts = open_marts(spark, small_dir)
    marts.fill_turnover(D(2018, 1, 1), D(2018, 1, 31))
    first = canonical(marts.turnover().collect())
    marts.fill_turnover(D(2018, 1, 10), D(2018, 1, 10))
    marts.fill_turnover(D(2018, 1, 10), D(2018, 1, 10))
    stray = marts.turnover().limit(1).withColumn("on_date", F.lit(D(2018, 4, 15)))
    marts.wh.append(S.DM_ACCOUNT_TURNOVER_F, marts.wh.staged(stray))
    marts.fill_turnover(D(2018, 4, 15), D(2018, 4, 15))
    assert canonical(marts.turnover().collect()) == first


def test_failed_rewrite_keeps_previous_slice(spark, small_dir):
    marts = open_marts(spark, small_dir)
    day = D(2018, 1, 15)
    marts.fill_turnover(day, day)
    before = canonical(marts.turnover().collect())
    # A rewrite whose rows fail part-way through (an injected error, made up for the test).
    failing = marts.turnover().withColumn(
        "credit_amount", F.when(F.col("account_rk") % 2 == 0, F.raise_error(F.lit("stop"))).otherwise(F.col("credit_amount")))
    with pytest.raises(Exception):
        marts.wh.replace_slices(S.DM_ACCOUNT_TURNOVER_F, marts.wh.table(S.DM_ACCOUNT_TURNOVER_F)
                                .unionByName(failing), [(day,)])
    assert canonical(marts.turnover().collect()) == before


def test_upsert_overwrites_every_column_with_nulls(spark):
    wh = Warehouse.scratch(spark, "t")
    row = (D(2018, 1, 1), D(2018, 12, 31), 1, "30102810000000000001", "А", 810, "810")
    wh.full_refresh(S.MD_ACCOUNT_D, spark.createDataFrame([row, (D(2018, 1, 1), D(2018, 12, 31), 2, "x", "П", 1, "1")],
                                                          S.MD_ACCOUNT_D.schema))
    batch = spark.createDataFrame([(D(2018, 1, 1), D(2018, 6, 30), 1, "30102810000000000001", "П", 810, None)],
                                  S.MD_ACCOUNT_D.schema)
    wh.upsert(S.MD_ACCOUNT_D, batch)
    wh.upsert(S.MD_ACCOUNT_D, batch)
    got = {r.account_rk: (r.data_actual_end_date, r.char_type, r.currency_code) for r in wh.table(S.MD_ACCOUNT_D).collect()}
    assert got == {1: (D(2018, 6, 30), "П", None), 2: (D(2018, 12, 31), "П", "1")}


def test_replacement_that_stops_leaves_the_old_table(spark, monkeypatch):
    """Errors made up for the test: in the middle of the rows, and between a complete version and the switch to it."""
    def rows(*keys):
        return spark.createDataFrame([(k, None, None) for k in keys], "client_rk long, client_name string, inn string") \
            .select("client_rk", F.lit(None).cast("date").alias("effective_from_date"),
                    F.lit(None).cast("date").alias("effective_to_date"), "client_name",
                    F.lit("FL").alias("client_type_cd"), "inn", F.lit(1).cast("long").alias("department_rk"))

    def stored(warehouse):
        return sorted(r.client_rk for r in warehouse.table(S.CLIENT).collect())

    wh = Warehouse.scratch(spark, "t")
    wh.full_refresh(S.CLIENT, rows(1, 2))
    half = rows(3, 4).withColumn("inn", F.when(F.col("client_rk") == 4, F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception, match="stop"):
        wh.full_refresh(S.CLIENT, half)
    assert stored(wh) == [1, 2]
    assert stored(Warehouse(spark, wh.root, "reopened_a_")) == [1, 2]

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(wh, "_switch", stop)
        with pytest.raises(InterruptedError):
            wh.full_refresh(S.CLIENT, rows(5))
    assert stored(wh) == [1, 2]
    reader = wh.table(S.CLIENT)
    wh.full_refresh(S.CLIENT, wh.table(S.CLIENT).unionByName(rows(6)))  # reads what it replaces
    wh.append(S.CLIENT, rows(7))
    assert stored(wh) == [1, 2, 6, 7] and reader.count() == 2
    assert stored(Warehouse(spark, wh.root, "reopened_b_")) == [1, 2, 6, 7]


def test_constraint_violation_writes_nothing(spark):
    wh = Warehouse.scratch(spark, "t")
    good = (D(2018, 1, 1), D(2018, 12, 31), 1, "30102810000000000001", "А", 810, "810")
    too_long = (D(2018, 1, 1), D(2018, 12, 31), 2, "301028100000000000019", "А", 810, "810")
    same_key = (D(2018, 1, 1), D(2018, 12, 31), 1, "30102810000000000001", "П", 810, "810")
    for bad in (too_long, same_key):
        extract = spark.createDataFrame([good, bad], S.MD_ACCOUNT_D.schema)
        with pytest.raises(ingest.ConstraintError):
            ingest.load_batches(wh, {"md_account_d": extract})
        assert wh.table(S.MD_ACCOUNT_D).count() == 0


def test_rate_load_keeps_first_stored_row(spark, tmp_path):
    # A rate file whose second line repeats the first line's key with another rate (made up for the test).
    path = tmp_path / "md_exchange_rate_d.csv"
    path.write_text("DATA_ACTUAL_DATE;Data_Actual_End_Date;CURRENCY_RK;REDUCED_COURCE;CODE_ISO_NUM\n"
                    "2018-01-09;2018-01-09;44;60.5;036\n2018-01-09;2018-01-09;44;61.0;036\n"
                    "2018-01-10;;44;;643\n")
    wh = Warehouse.scratch(spark, "t")
    extract = ingest.read_csv_extract(spark, str(path), "md_exchange_rate_d")
    ingest.load_batches(wh, {"md_exchange_rate_d": extract})
    got = sorted((r.data_actual_date, r.reduced_cource, r.code_iso_num) for r in wh.table(S.MD_EXCHANGE_RATE_D).collect())
    assert got == [(D(2018, 1, 9), Decimal("60.50000000"), "036"), (D(2018, 1, 10), None, "643")]


def test_cp1251_and_two_date_formats(spark, tmp_path):
    # A Cyrillic product file in windows-1251 with both date layouts (made up for the test).
    path = tmp_path / "product_info.csv"
    path.write_bytes("product_rk,product_name,effective_from_date,effective_to_date\n"
                     "1,Кредит наличными ,2018-01-01,31.12.2018\n1,Кредит наличными ,01.01.2018,2018-12-31\n"
                     "2,\"Ипотека, семейная\",2019-01-01,\n".encode("cp1251"))
    from ledgerworks.sources.extracts import read_csv
    extract = read_csv(spark, str(path), S.PRODUCT_EXTRACT, sep=",", encoding="cp1251")
    rows = sorted(tuple(r) for r in deals.parse_products(extract).collect())
    assert rows == [(1, "Кредит наличными ", D(2018, 1, 1), D(2018, 12, 31)),
                    (2, "Ипотека, семейная", D(2019, 1, 1), None)]


def test_unparseable_product_date_fails(spark):
    bad = spark.createDataFrame([(1, "x", "2018/01/01", None)], S.PRODUCT_EXTRACT)
    with pytest.raises(Exception, match="unparseable"):
        deals.parse_products(bad).collect()


def test_top_up_adds_only_new_rows(spark, small_dir):
    from ledgerworks.plans.inputs import read
    wh = Warehouse.scratch(spark, "t")
    extract = read(spark, small_dir, "deal_info")
    deals.top_up(wh, S.DEAL_INFO, extract.where(F.col("effective_from_date") < D(2020, 1, 1)))
    deals.top_up(wh, S.DEAL_INFO, extract)
    deals.top_up(wh, S.DEAL_INFO, extract)
    assert canonical(wh.table(S.DEAL_INFO).collect()) == canonical(extract.distinct().collect())


def test_load_directory_routes_files_by_name(spark, tmp_path):
    # Small extract files in their delivery layouts, made up for the test.
    (tmp_path / "ft_posting_f.csv").write_text(
        "OPER_DATE;Credit_Account_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT\n"
        "2018-01-09;2;1;1.0;60\n2018-01-09;2;1;1.00;60.0\n2018-01-10;1;1;;5\n")
    (tmp_path / "md_currency_d.csv").write_bytes(
        "CURRENCY_RK;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_CODE;CODE_ISO_CHAR\n"
        "30;2018-01-01;;643.0;RUB\n47;2018-01-01;;036;AUD\n".encode("latin-1"))
    (tmp_path / "deal_info.csv").write_bytes(
        ("deal_rk,deal_num,deal_name,deal_sum,client_rk,agreement_rk,deal_start_date,department_rk,product_rk,"
         "deal_type_cd,effective_from_date,effective_to_date\n"
         "1, LN-1,Crédit à la consommation,100.5,7,8,2019-05-01,101,5,cons,2019-01-01,2999-12-31\n"
         "1, LN-1,Crédit à la consommation,100.5,7,8,2019-05-01,101,5,cons,2019-01-01,2999-12-31\n").encode("latin-1"))
    (tmp_path / "product_info.csv").write_bytes(
        "product_rk,product_name,effective_from_date,effective_to_date\n5,Потребительский,01.01.2019,\n"
        .encode("cp1251"))
    (tmp_path / "notes.txt").write_text("not an extract")
    wh = Warehouse.scratch(spark, "t")
    summary = {r.table_name: (r.rows_read, r.rows_written) for r in ingest.load_directory(wh, str(tmp_path)).collect()}
    assert summary == {"ft_posting_f": (3, 2), "md_currency_d": (2, 2), "deal_info": (2, 1), "product": (1, 1)}
    codes = sorted(r.currency_code for r in wh.table(S.MD_CURRENCY_D).collect())
    assert codes == ["036", "643"]
    assert [r.deal_name for r in wh.table(S.DEAL_INFO).collect()] == ["Crédit à la consommation"]
    assert [(r.product_name, r.effective_from_date) for r in wh.table(S.PRODUCT).collect()] == [
        ("Потребительский", D(2019, 1, 1))]


def test_delivered_text_comes_back_exactly(spark):
    """Made-up names with outer spaces, quotes, delimiters and letters that an encoding lacks ('?')."""
    from ledgerworks.sources.extracts import read_csv, write_csv
    names = [' outer ', 'say "no"', '"', "a;b,c", "\\", "«Дом» ё", "café £", None, "#x", "字"]
    rows = spark.createDataFrame([(i, n, Decimal(i) / 10) for i, n in enumerate(names)],
                                 "id long, name string, part decimal(23,8)").coalesce(1)
    root = Warehouse.scratch(spark, "t").root
    for encoding, sep in (("UTF-8", ";"), ("latin-1", ","), ("cp1251", ",")):
        write_csv(rows, f"{root}/{encoding}", sep, encoding=encoding)
        back = {r.id: (r.name, r.part) for r in read_csv(spark, f"{root}/{encoding}", rows.schema, sep, encoding).collect()}
        assert back == {i: (n and n.encode(encoding, "replace").decode(encoding), Decimal(i) / 10)
                        for i, n in enumerate(names)}


def test_profile_counts_every_column(spark):
    rows = spark.createDataFrame([(1, "b"), (1, "é"), (None, "Z"), (2, None)], "n int, t string")
    assert [tuple(r) for r in ingest.column_profile(rows, "x").collect()] == [
        ("x", "n", 3, 2, None), ("x", "t", 3, 3, "é")]


def stored_files(table) -> set[str]:
    return {r[0] for r in table.select("_metadata.file_path").distinct().collect()}


def test_corrections_rewrite_only_their_buckets(spark, small_dir):
    wh, spec = Warehouse.scratch(spark, "t"), balances.BUCKETED_BALANCE
    wh.append(spec, read(spark, small_dir, "account_balance"))
    before, rows = stored_files(wh.stored(spec)), {(r.account_rk, r.effective_date): r for r in wh.table(spec).collect()}
    (account, day), unknown = min(rows), (-5, D(2018, 1, 1))
    fix = spark.createDataFrame([(account, day, Decimal(7)), (*unknown, Decimal(8))], wh.table(spec).schema[:3])
    wh.update(spec, fix, ["account_in_sum"])
    after = {(r.account_rk, r.effective_date): r for r in wh.table(spec).collect()}
    assert {k for k in rows if rows[k] != after[k]} == {(account, day)} and after.keys() == rows.keys()
    assert after[account, day].account_in_sum == 7
    assert len(before - stored_files(wh.stored(spec))) <= 2 < len(before)
    with pytest.raises(Exception, match="more than once"):
        wh.update(spec, fix.unionByName(fix), ["account_in_sum"])
    assert len(wh.table(spec).collect()) == len(rows)


def test_top_up_reads_only_the_buckets_of_its_batch(spark, small_dir):
    wh, deal = Warehouse.scratch(spark, "t"), read(spark, small_dir, "deal_info").dropDuplicates()
    deals.top_up(wh, S.DEAL_INFO, deal)
    batch = deal.where(F.col("deal_rk") == deal.agg(F.min("deal_rk")).scalar())
    near = wh.in_buckets(S.DEAL_INFO, wh.buckets_of(S.DEAL_INFO, batch))
    assert len(near.inputFiles()) > 0 and len(stored_files(near)) == 1 < len(stored_files(wh.stored(S.DEAL_INFO)))
    assert deals.top_up(wh, S.DEAL_INFO, batch).isEmpty()


def test_update_from_sets_null_when_missing_and_fails_on_repeats(spark):
    from ledgerworks.operators.merge import update_from
    target = spark.createDataFrame([(1, D(2018, 1, 1), Decimal("1")), (2, D(2018, 1, 1), Decimal("2"))],
                                   "account_rk bigint, effective_date date, account_in_sum decimal(23,8)")
    source = spark.createDataFrame([(1, D(2018, 1, 1), Decimal("9"))],
                                   "account_rk bigint, effective_date date, account_in_sum decimal(23,8)")
    got = sorted(tuple(r) for r in update_from(target, source, ["account_rk", "effective_date"],
                                               ["account_in_sum"]).collect())
    assert got == [(1, D(2018, 1, 1), Decimal("9.00000000")), (2, D(2018, 1, 1), None)]
    with pytest.raises(Exception, match="more than once"):
        update_from(target, source.unionByName(source), ["account_rk", "effective_date"], ["account_in_sum"]).collect()


def test_snapshot_upsert_rewrites_only_touched_days(spark):
    wh = Warehouse.scratch(spark, "t")
    first = spark.createDataFrame([(D(2017, 12, 31), 1, 810, Decimal("1")), (D(2018, 1, 31), 1, 810, Decimal("2")),
                                   (D(2018, 1, 31), 2, 840, Decimal("3"))], S.FT_BALANCE_F.schema)
    wh.upsert(S.FT_BALANCE_F, first)
    batch = spark.createDataFrame([(D(2018, 1, 31), 2, None, None), (D(2018, 1, 31), 3, 643, Decimal("4"))],
                                  S.FT_BALANCE_F.schema)
    wh.upsert(S.FT_BALANCE_F, batch)
    wh.upsert(S.FT_BALANCE_F, batch)
    got = sorted(tuple(r) for r in wh.table(S.FT_BALANCE_F).collect())
    assert got == [(D(2017, 12, 31), 1, 810, Decimal("1.00000000")), (D(2018, 1, 31), 1, 810, Decimal("2.00000000")),
                   (D(2018, 1, 31), 2, None, None), (D(2018, 1, 31), 3, 643, Decimal("4.00000000"))]
