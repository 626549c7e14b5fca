"""Account balance series of the raw-deal warehouse: repair, mart rebuild, inspections.

A daily balance row should open with the previous row's closing sum. The
repair rewrites opening sums that disagree (closing sums stay), the mart
joins accounts with their balance rows and currency names, and the
inspections show the corrected value beside each mart row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerworks import schemas as S
from ledgerworks.functions.dates import lit_date
from ledgerworks.plans.inputs import read
from ledgerworks.sources.warehouse import Warehouse

ASOF_DAY = dt.date(2018, 2, 15)
MART_COLUMNS = [f.name for f in S.ACCOUNT_BALANCE_TURNOVER.schema.fields]


def _differs(a: Column, b: Column) -> Column:
    """SQL ``a <> b`` where NULL on either side counts as no difference."""
    return F.coalesce(a != b, F.lit(False))


def corrected_opening(df: DataFrame, date_col: str = "effective_date") -> Column:
    """Previous row's closing sum where it differs from this row's opening sum."""
    w = Window.partitionBy("account_rk").orderBy(F.col(date_col).asc_nulls_last())
    p = F.lag("account_out_sum").over(w)
    return F.when(_differs(p, F.col("account_in_sum")), p).otherwise(F.col("account_in_sum"))


def corrected_closing(df: DataFrame, date_col: str = "effective_date") -> Column:
    """Next row's opening sum where it differs from this row's closing sum."""
    w = Window.partitionBy("account_rk").orderBy(F.col(date_col).asc_nulls_last())
    n = F.lead("account_in_sum").over(w)
    return F.when(_differs(n, F.col("account_out_sum")), n).otherwise(F.col("account_out_sum"))


def corrected_closing_desc(df: DataFrame, date_col: str = "effective_date") -> Column:
    """The same correction read over descending dates (the preceding row is the next day)."""
    w = Window.partitionBy("account_rk").orderBy(F.col(date_col).desc_nulls_first())
    n = F.lag("account_in_sum").over(w)
    return F.when(_differs(n, F.col("account_out_sum")), n).otherwise(F.col("account_out_sum"))


def repaired(balances: DataFrame) -> DataFrame:
    """Balance rows with opening sums repaired; fails on a NULL or repeated key.

    The key check runs inside the same plan (a per-key count over the window
    the repair already needs), so a bad key stops the job before any write.
    """
    key = Window.partitionBy("account_rk", "effective_date")
    bad = (F.col("account_rk").isNull() | F.col("effective_date").isNull()
           | (F.count(F.lit(1)).over(key) > 1))
    new_in = corrected_opening(balances)
    return balances.select(
        "account_rk", "effective_date",
        F.when(bad, F.raise_error(F.lit("account_balance: NULL or repeated (account_rk, effective_date)")))
         .otherwise(new_in).cast(S.MONEY).alias("account_in_sum"),
        "account_out_sum")


def balance_mart(accounts: DataFrame, balances: DataFrame, currencies: DataFrame) -> DataFrame:
    """Each account with every balance row of it and its currency name ('-1' if unknown)."""
    a = accounts.alias("a")
    j = (a.join(balances.alias("b"), F.col("a.account_rk") == F.col("b.account_rk"), "left")
         .join(currencies.alias("c"), F.col("a.currency_cd") == F.col("c.currency_cd"), "left"))
    return j.select(F.col("a.account_rk").alias("account_rk"),
                    F.coalesce(F.col("c.currency_name"), F.lit("-1")).alias("currency_name"),
                    F.col("a.department_rk").alias("department_rk"),
                    F.col("b.effective_date").alias("effective_date"),
                    F.col("b.account_in_sum").alias("account_in_sum"),
                    F.col("b.account_out_sum").alias("account_out_sum"))


def _mart_inputs(spark: SparkSession, source_dir: str):
    return (read(spark, source_dir, "account"), read(spark, source_dir, "account_balance"),
            read(spark, source_dir, "dict_currency"))


def repair_account_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair opening sums and replace the balance table in one staged write."""
    wh = Warehouse.scratch(spark, "balances")
    with wh.logged_run("update", S.ACCOUNT_BALANCE.name, "repair opening sums"):
        wh.full_refresh(S.ACCOUNT_BALANCE, repaired(read(spark, source_dir, "account_balance")))
    return wh.table(S.ACCOUNT_BALANCE)


#: The balance table as stored where corrections arrive in lists, a few accounts at a time.
BUCKETED_BALANCE = S.ACCOUNT_BALANCE.in_buckets("account_rk", 32)


def opening_corrections(balances: DataFrame) -> DataFrame:
    """The rows that don't open with the previous row's closing sum, with the sum that they should open with."""
    fixed = balances.withColumn("corrected", corrected_opening(balances))
    return fixed.where(_differs(F.col("corrected"), F.col("account_in_sum"))).select(
        "account_rk", "effective_date", F.col("corrected").alias("account_in_sum"))


def correct_opening_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the balance series, list its wrong opening sums, and correct just these in the stored table."""
    wh = Warehouse.scratch(spark, "balances")
    wh.append(BUCKETED_BALANCE, read(spark, source_dir, "account_balance"))
    with wh.logged_run("update", BUCKETED_BALANCE.name, "correct opening sums"):
        wh.update(BUCKETED_BALANCE, opening_corrections(wh.table(BUCKETED_BALANCE)), ["account_in_sum"])
    return wh.table(BUCKETED_BALANCE)


def account_balance_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fully refresh the account balance mart from accounts, balances and currency names."""
    wh = Warehouse.scratch(spark, "balances")
    accounts, balances, currencies = _mart_inputs(spark, source_dir)
    with wh.logged_run("insert", S.ACCOUNT_BALANCE_TURNOVER.name, "account balance mart"):
        wh.full_refresh(S.ACCOUNT_BALANCE_TURNOVER, balance_mart(accounts, balances, currencies))
    return wh.table(S.ACCOUNT_BALANCE_TURNOVER)


def rebuild_after_repair(wh: Warehouse, accounts: DataFrame, balances: DataFrame,
                         currencies: DataFrame) -> DataFrame:
    """Repair the balance table, then rebuild the mart from it; nothing is written if the repair fails."""
    fixed = wh.staged(repaired(balances))
    with wh.logged_run("update", S.ACCOUNT_BALANCE.name, "repair opening sums"):
        wh.full_refresh(S.ACCOUNT_BALANCE, fixed)
    with wh.logged_run("insert", S.ACCOUNT_BALANCE_TURNOVER.name, "account balance mart"):
        wh.full_refresh(S.ACCOUNT_BALANCE_TURNOVER,
                        balance_mart(accounts, wh.table(S.ACCOUNT_BALANCE), currencies))
    return wh.table(S.ACCOUNT_BALANCE_TURNOVER)


def balance_repair_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole balance-repair job into an empty warehouse; returns the rebuilt mart."""
    wh = Warehouse.scratch(spark, "balances")
    accounts, balances, currencies = _mart_inputs(spark, source_dir)
    return rebuild_after_repair(wh, accounts, balances, currencies)


def _mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return balance_mart(*_mart_inputs(spark, source_dir))


def inspect_opening_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart rows beside the opening sum they should have, sorted by account and date."""
    m = _mart(spark, source_dir)
    return (m.select(*MART_COLUMNS, corrected_opening(m).alias("correct_account_in_sum"))
            .orderBy(F.col("account_rk").asc(), F.col("effective_date").asc_nulls_last()))


def inspect_closing_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart rows beside the closing sum they should have, sorted by account and date."""
    m = _mart(spark, source_dir)
    return (m.select(*MART_COLUMNS, corrected_closing(m).alias("correct_account_out_sum"))
            .orderBy(F.col("account_rk").asc(), F.col("effective_date").asc_nulls_last()))


def inspect_closing_breaks_desc(spark: SparkSession, source_dir: str) -> DataFrame:
    """The closing-sum inspection over descending dates, newest first per account."""
    m = _mart(spark, source_dir)
    return (m.select(*MART_COLUMNS, corrected_closing_desc(m).alias("correct_account_out_sum"))
            .orderBy(F.col("account_rk").asc(), F.col("effective_date").desc_nulls_first()))


def account_balance_asof(spark: SparkSession, source_dir: str, day=ASOF_DAY) -> DataFrame:
    """Each account's latest closing sum on or before a day, and how stale it is."""
    d = lit_date(day)
    b = read(spark, source_dir, "account_balance").where(F.col("effective_date") <= d)
    rank = F.struct(F.col("effective_date"), F.col("account_out_sum").isNotNull(), -F.col("account_out_sum"))
    latest = b.groupBy("account_rk").agg(
        F.max_by(F.struct("effective_date", "account_out_sum"), rank).alias("v"))
    out = read(spark, source_dir, "account").select("account_rk").join(latest, "account_rk", "left")
    return out.select("account_rk", F.col("v.effective_date").alias("balance_date"),
                      F.col("v.account_out_sum").alias("account_out_sum"),
                      F.datediff(d, F.col("v.effective_date")).cast("int").alias("days_stale"))


def balance_series_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing days inside each account's balance series."""
    days = read(spark, source_dir, "account_balance").select("account_rk", "effective_date").distinct()
    w = Window.partitionBy("account_rk").orderBy("effective_date")
    nxt = days.select("account_rk", "effective_date", F.lead("effective_date").over(w).alias("next_date"))
    gaps = nxt.where(F.col("next_date") > F.date_add("effective_date", 1))
    return gaps.select("account_rk", F.date_add("effective_date", 1).alias("gap_start"),
                       F.date_sub("next_date", 1).alias("gap_end"),
                       (F.datediff("next_date", "effective_date") - 1).cast("int").alias("missing_days"))


def department_currency_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily opening and closing sums per department and currency name from the mart."""
    m = _mart(spark, source_dir).where(F.col("effective_date").isNotNull())
    return m.groupBy("department_rk", "currency_name", "effective_date").agg(
        F.countDistinct("account_rk").alias("accounts"),
        F.sum("account_in_sum").cast(S.MONEY).alias("in_sum"),
        F.sum("account_out_sum").cast(S.MONEY).alias("out_sum"))
